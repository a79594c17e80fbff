"""The result-log jobs, each a function of (spark, folder of tables).

Jobs that write take an output folder; by default they write under a fresh
folder in the session's shared checkpoint folder.  Reports take ``saved=``, the
folder of archive versions that merges write (``<out_dir>/archive``), to report on
what was saved last instead of merging again.  A job that writes returns
what it wrote, read back, so the returned DataFrame does not recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from typestats.functions.stats import exact_mean
from typestats.functions.text import double_text, value_text
from typestats.functions.timefn import epoch_ms_to_timestamp
from typestats.operators import encoding, profile, report, summary
from typestats.operators.merge import merge_conflicts, merge_counting_changes, merge_history
from typestats.operators.ranking import falling, index_within, newest_first, oldest_first, rising, running_before, top_n_per_group
from typestats.plans.tables import Tables
from typestats.schema import FIXED_INFERENCE_TYPES, HISTORY_COLUMNS, KEY, METRIC, RESTARTS, STORAGE_COLUMNS, STORAGE_TYPES, TIME, USER
from typestats.session import frozen, scratch_path, tune
from typestats.sources import archive as store
from typestats.sources import exports
from typestats.sources.sinks import write_lines_per_user, write_parquet
from typestats.sources.textfiles import read_numbered_lines

ANALYSIS_COLUMNS = HISTORY_COLUMNS + ["index"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def _analysis(df: DataFrame) -> DataFrame:
    """Storage columns with time as a timestamp, then user_id and index."""
    cols = [epoch_ms_to_timestamp(F.col(c)).alias(c) if c == TIME else F.col(c) for c in STORAGE_COLUMNS]
    return df.select(*cols, USER, "index")


# ---------------------------------------------------------------- export files

def read_exports_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid data line of every export file, bound by header name and typed."""
    t = Tables(spark, folder)
    return exports.read_exports_validated(t.export_lines, t.export_files)


def write_quarantine(parsed: DataFrame, out: str) -> str:
    """Write the unreadable lines as Parquet where the merge can be audited."""
    return write_parquet(exports.quarantined_lines(parsed), out)


def export_line_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine list of export lines that cannot be read, written and returned."""
    t = Tables(spark, folder)
    out = write_quarantine(exports.parse_export_lines(t.export_lines, t.export_files), _out(spark, out_dir, "quarantine"))
    return spark.read.parquet(out)


def read_exports_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows with types inferred from their contents, six column types fixed."""
    t = Tables(spark, folder)
    return exports.read_exports_inferred(t.export_lines, t.export_files, FIXED_INFERENCE_TYPES)


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return exports.export_manifest(t.export_lines, t.export_files)


def latest_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.latest_export(Tables(spark, folder).export_files)


def _indexed_in_file(rows: DataFrame) -> DataFrame:
    """index: 0-based place among the file's valid rows in line order (gap-free, skew-safe)."""
    return index_within(rows, ["path"], [F.col("line_no").asc()], rising("line_no"))


def export_rows_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid export row in analysis shape with its position in the file."""
    t = Tables(spark, folder)
    rows = _indexed_in_file(exports.read_exports_validated(t.export_lines, t.export_files))
    cols = [epoch_ms_to_timestamp(F.col(c)).alias(c) if c == TIME else F.col(c) for c in STORAGE_COLUMNS]
    return rows.select("path", USER, "index", *cols)


def _latest_rows(t: Tables) -> DataFrame:
    picked, _ = exports.latest_export_lines(t.export_lines, t.export_files)
    return _indexed_in_file(exports.read_exports_validated(picked, t.export_files))


def compact_latest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest export in compact shape."""
    rows = encoding.to_compact(_latest_rows(Tables(spark, folder)))
    return rows.select(USER, "path", "index", *STORAGE_COLUMNS)


PROFILE_SIZES = {"worst": 15, "earliest": 15, "best": 20}


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, restart rate, worst 15, earliest 15 and best 20 of each user's latest export, no window."""
    rows = _latest_rows(Tables(spark, folder)).select(USER, METRIC, "index", TIME, "restartCount")
    m, idx = F.col(METRIC), F.col("index")
    stats = rows.groupBy(USER).agg(
        exact_mean(m).alias("mean_wpm"),
        (F.coalesce(F.sum("restartCount"), F.lit(0)) / F.count("*")).cast("double").alias("restart_rate"),
    )
    rated = rows.where(m.isNotNull())
    worst = top_n_per_group(rated, [USER], [m.asc(), idx.desc()], PROFILE_SIZES["worst"], "_r")
    worst = worst.withColumn("pos", (F.row_number().over(Window.partitionBy(USER).orderBy(idx.desc())) - 1).cast("bigint"))
    earliest = top_n_per_group(rows, [USER], [F.col(TIME).asc_nulls_first(), idx.desc()], PROFILE_SIZES["earliest"], "pos")
    best = top_n_per_group(rated, [USER], [m.desc(), idx.desc()], PROFILE_SIZES["best"], "pos")
    lists = (
        worst.select(USER, F.lit("worst").alias("ranking"), "pos", METRIC, "index")
        .unionByName(earliest.select(USER, F.lit("earliest").alias("ranking"), "pos", METRIC, "index"))
        .unionByName(best.select(USER, F.lit("best").alias("ranking"), "pos", METRIC, "index"))
    )
    return lists.join(stats, USER).select(USER, "ranking", F.col("pos").cast("bigint"), METRIC, "index", "mean_wpm", "restart_rate")


def transposed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The worst and earliest lists turned sideways: a 'wpm' row and an 'index' row of 15 columns each."""
    prof = export_profile(spark, folder).where(F.col("ranking").isin("worst", "earliest"))
    long = prof.select(
        USER, "ranking", "pos",
        F.col(METRIC).cast("double").alias("wpm"), F.col("index").cast("double").alias("index"),
    ).unpivot([USER, "ranking", "pos"], ["wpm", "index"], "variable", "value")
    wide = long.groupBy(USER, "ranking", "variable").pivot("pos", list(range(15))).agg(F.first("value"))
    # every profiled user gets both lists, even one its data leaves empty
    pairs = F.array(*[F.struct(F.lit(r).alias("ranking"), F.lit(v).alias("variable"))
                      for r in ("worst", "earliest") for v in ("wpm", "index")])
    grid = prof.select(USER).distinct().select(USER, F.explode(pairs).alias("_g")).select(USER, "_g.ranking", "_g.variable")
    cols = [F.col(str(i)).cast("double").alias(f"column_{i}") for i in range(15)]
    return grid.join(wide, [USER, "ranking", "variable"], "left").select(USER, "ranking", "variable", *cols)


# ---------------------------------------------------------------- merge

def _parsed_once(lines: DataFrame, files: DataFrame | None, out: str) -> DataFrame:
    """All parsed export lines, for jobs that need both the rows and the quarantine.

    The quarantine is written under ``out``, as a version of its own for each run.
    """
    parsed = frozen(exports.without_read_text(exports.parse_export_lines(lines, files)))
    store.write_next_version(lines.sparkSession, exports.quarantined_lines(parsed), f"{out}/quarantine")
    return parsed


def save_merge(
    archive: DataFrame | None,
    lines: DataFrame,
    files: DataFrame | None,
    out: str,
    time_mode: str = "round",
    changes: Observation | None = None,
) -> DataFrame:
    """Merge export lines into the newest archive version under ``out`` and save the next one, which is returned.

    The first run starts from ``archive``.  Later runs start from what the last
    one saved, so tests stay although the export that brought them is gone.
    ``changes`` gets the counts of ``merge_counting_changes``, for runs that start from a saved version.
    """
    spark = lines.sparkSession
    rows = exports.valid_export_rows(_parsed_once(lines, files, out))
    saved = store.read_latest(spark, f"{out}/archive")
    if changes is None or saved is None:
        merged = merge_history(archive if saved is None else saved, rows, time_mode)
    else:
        merged = merge_counting_changes(saved, rows, changes, time_mode)
    _, path = store.write_next_version(spark, merged, f"{out}/archive")
    return spark.read.parquet(path)


def merge_export_files(
    spark: SparkSession,
    path_glob: str,
    out_dir: str,
    files: DataFrame | None = None,
    archive: DataFrame | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """Merge export files on disk into the archive under ``out_dir``.

    ``files`` names each path's user_id.  ``archive`` is where the first run starts, by default with nothing.
    ``name_glob``, such as ``results*.csv``, picks files by name in all folders below ``path_glob``.
    """
    tune(spark)
    lines = frozen(read_numbered_lines(spark, path_glob, name_glob))  # opens each of many small files once for all that follows
    return save_merge(archive, lines, files, out_dir.rstrip("/"))


SUMMARY_COLUMNS = [USER, TIME, METRIC, RESTARTS]


def _merged_history(t: Tables, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """The merged history, computed once for a report of several branches."""
    return frozen(t.history(columns))


def merge_into_archive(spark: SparkSession, folder: str, out_dir: str | None = None, time_mode: str = "round") -> DataFrame:
    """Merge every export file into the archive and save it as a new archive version.

    With an output folder that holds earlier versions, the merge builds on the
    newest complete one.  The quarantine of unreadable lines is written next to
    it.  Returns the saved version, read back.
    """
    t = Tables(spark, folder)
    return save_merge(t.archive, t.export_lines, t.export_files, _out(spark, out_dir, "merge"), time_mode)


def merge_truncated_time(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The merge with timestamps truncated to the second instead of rounded."""
    return merge_into_archive(spark, folder, out_dir, time_mode="truncate")


def merge_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose inputs disagree, their number of versions and whether the merged row mixes them."""
    t = Tables(spark, folder)
    return merge_conflicts(t.archive, t.export_rows())


def consolidate_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All valid export rows without exact repeats, numbered per user by recency, written back as exports.

    Writes one pipe-delimited export per user (newest first, with a header)
    and the quarantine of unreadable lines.  The numbered rows are written
    once as Parquet; the export text and the returned frame both read that
    table, so the parse, distinct and numbering run a single time.
    """
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "consolidated")
    rows = exports.valid_export_rows(_parsed_once(t.export_lines, t.export_files, out)).select(*HISTORY_COLUMNS).distinct()
    numbered = index_within(rows, [USER], newest_first(), falling(TIME))
    table = write_parquet(numbered.select(*HISTORY_COLUMNS, "index"), f"{out}/rows")
    numbered = spark.read.parquet(table)
    write_export_files(numbered, f"{out}/exports", order=["index"])
    return numbered


# ---------------------------------------------------------------- export writing

def export_line_text(df: DataFrame) -> DataFrame:
    """Each row as a pipe-delimited export line; text holding '|' or a line break fails the job."""
    parts = []
    for c in STORAGE_COLUMNS:
        kind = STORAGE_TYPES[c]
        v = value_text(F.col(c), kind)
        if kind == "string":
            v = F.when(F.col(c).isNull() | ~F.col(c).rlike(r"[|\r\n]"), v).otherwise(
                F.raise_error(F.concat(F.lit(f"column {c} holds '|' or a line break: "), F.col(c)))
            )
        parts.append(F.coalesce(v, F.lit("")))
    return df.select("*", F.concat_ws("|", *parts).alias("text"))


def write_export_files(rows: DataFrame, out: str, order: list[str]) -> str:
    """One pipe-delimited export per user: a header line, then rows in ``order``."""
    data = export_line_text(rows).select(USER, F.lit(1).alias("_o"), *[F.col(o) for o in order], "text")
    header = rows.select(USER).distinct().select(
        USER, F.lit(0).alias("_o"), *[F.lit(None).cast(rows.schema[o].dataType).alias(o) for o in order],
        F.lit("|".join(STORAGE_COLUMNS)).alias("text"),
    )
    return write_lines_per_user(header.unionByName(data), out, ["_o", *order])


def archive_as_export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged archive as one export file per user, newest first, and read the files back."""
    out = _out(spark, out_dir, "as-export")
    ordered = index_within(Tables(spark, folder).history(HISTORY_COLUMNS), [USER], newest_first(), falling(TIME), name="_newest")
    write_export_files(ordered, out, order=["_newest"])
    lines = frozen(read_numbered_lines(spark, out, "*.txt"))  # opens each of many small files once for all that follows
    files = lines.where(F.col("line_no") == 0).select(
        "path", F.regexp_extract("path", rf"{USER}=(-?[0-9]+)/", 1).cast("bigint").alias(USER)
    )
    back = exports.read_exports_validated(lines, files)
    return back.select(USER, "line_no", *STORAGE_COLUMNS)


# ---------------------------------------------------------------- archive history views

def recent_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's newest 1000 archive tests in analysis shape, index 0 at the newest."""
    return _analysis(summary.recent_window(Tables(spark, folder).archive_history()))


def recency_index(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archive history, every test numbered per user from 0 at the newest."""
    hist = Tables(spark, folder).archive_history()
    return _analysis(index_within(hist, [USER], newest_first(), falling(TIME)))


def global_time_index(spark: SparkSession, folder: str) -> DataFrame:
    """One gap-free position per test over all users, oldest first."""
    hist = Tables(spark, folder).archive_history([USER, TIME])
    return index_within(hist, [], oldest_first(), rising(TIME)).select(KEY, USER, TIME, "index")


def _indexed_history(spark: SparkSession, folder: str, columns: Sequence[str] = (USER, TIME, METRIC)) -> DataFrame:
    hist = Tables(spark, folder).archive_history(columns)
    return index_within(hist, [USER], newest_first(), falling(TIME))


def top_k_fastest(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each user's k fastest tests over the whole history, fastest first; equal speed lists the older first."""
    hist = _indexed_history(spark, folder).where(F.col(METRIC).isNotNull())
    top = top_n_per_group(hist, [USER], [F.col(METRIC).desc(), F.col("index").desc()], k, "pos")
    return top.select(USER, "pos", KEY, METRIC, TIME, "index")


def bottom_k_slowest(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Each user's k slowest tests over the whole history, listed oldest first."""
    hist = _indexed_history(spark, folder).where(F.col(METRIC).isNotNull())
    low = top_n_per_group(hist, [USER], [F.col(METRIC).asc(), F.col("index").desc()], k, "_r")
    listed = low.withColumn("pos", (F.row_number().over(Window.partitionBy(USER).orderBy(F.col("index").desc())) - 1).cast("bigint"))
    return listed.select(USER, "pos", KEY, METRIC, TIME, "index")


def earliest_k(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Each user's k oldest tests, oldest first.

    The oldest rows come from a skew-safe top-n; their recency index is the
    user's row count minus their place from the oldest, so no full index is needed.
    """
    hist = frozen(Tables(spark, folder).archive_history([USER, TIME, METRIC]))
    sizes = hist.groupBy(USER).agg(F.count("*").alias("_n"))
    old = top_n_per_group(hist, [USER], oldest_first(), k, "pos")
    return old.join(sizes, USER).select(
        USER, "pos", KEY, METRIC, TIME, (F.col("_n") - 1 - F.col("pos")).cast("bigint").alias("index")
    )


def history_before_window(spark: SparkSession, folder: str, n: int = summary.RECENT) -> DataFrame:
    """Each user's tests older than the newest n, ranked fastest first (null speeds last, older first)."""
    older = _indexed_history(spark, folder).where(F.col("index") >= n).select(USER, KEY, METRIC, TIME, "index")
    ranked = index_within(older, [USER], [F.col(METRIC).desc_nulls_last(), F.col("index").desc()], falling(METRIC), name="rank")
    return ranked.select(USER, "rank", KEY, METRIC, TIME, "index")


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history packed: two-integer ids, counter structs, timestamps and the recency index."""
    rows = encoding.to_compact(_indexed_history(spark, folder, HISTORY_COLUMNS), keep_text_id="id_text")
    return rows.select(USER, "id_text", "index", *STORAGE_COLUMNS)


def user_lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.lifetime_stats(Tables(spark, folder).archive_history())


def wpm_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return summary.speed_histogram(frozen(Tables(spark, folder).archive_history([USER, METRIC])))


# ---------------------------------------------------------------- packed tables

def restore_packed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.restore_packed_ids(Tables(spark, folder).packed)


def packed_to_storage(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.packed_to_storage(Tables(spark, folder).packed)


def flagged_personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.flagged_personal_bests(Tables(spark, folder).packed)


def normalized_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The archive in normalized shape, written as zstd Parquet and read back."""
    out = write_parquet(encoding.to_normalized(Tables(spark, folder).archive), _out(spark, out_dir, "normalized"), "zstd")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- profiles

def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_cardinality(Tables(spark, folder).archive)


def constant_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.constant_column_profile(Tables(spark, folder).archive)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.drop_constant_columns(Tables(spark, folder).archive)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_column_cardinality(Tables(spark, folder).archive)


# ---------------------------------------------------------------- summaries and reports

def recent_summary(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Per user: total merged tests and mean, best and worst speed over the newest 1000."""
    return summary.summarize(_merged_history(Tables(spark, folder, saved)), [USER])


def global_recent_summary(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """One summary over all merged tests together: the newest 1000 regardless of user."""
    return summary.summarize(_merged_history(Tables(spark, folder, saved)), [])


MODE_KEYS = [USER, "mode", "mode2"]


def per_mode_summary(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Per user and test mode (mode, mode2): the recent summary over that mode's newest 1000 merged tests.

    Speeds of a 15-second test and of a long quote are not comparable, so the
    figures are also given per mode; total_rows counts the user's tests in that
    mode and the indexes count within it.
    """
    figures = summary.summarize(_merged_history(Tables(spark, folder, saved), [*SUMMARY_COLUMNS, "mode", "mode2"]), MODE_KEYS, with_restarts=True)
    return figures.select(*MODE_KEYS, "total_rows", "mean_wpm", "best_wpm", "best_index", "worst_wpm", "worst_index",
                          "restart_rate")


def restart_trend(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Per user and UTC calendar month of the merged history: tests, restarts per test and mean speed.

    Shows whether a user restarts less often as their speed rises.
    """
    return summary.monthly_trend(Tables(spark, folder, saved).history(SUMMARY_COLUMNS), [USER])


def stats_report(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Per user: latest export file, restart rate of the recent window and the summary figures."""
    t = Tables(spark, folder, saved)
    figures = summary.summarize(_merged_history(t), [USER], with_restarts=True)
    latest = exports.latest_export(t.export_files).select(USER, F.col("path").alias("latest_path"))
    return figures.join(latest, USER, "left").select(
        USER, "latest_path", "restart_rate", "total_rows", "mean_wpm", "best_wpm", "best_index", "worst_wpm", "worst_index"
    )


def leaderboard(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    return report.leaderboard(_merged_history(Tables(spark, folder, saved)), [USER])


def global_leaderboard(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    return report.global_leaderboard(_merged_history(Tables(spark, folder, saved)))


def padded_leaderboard(spark: SparkSession, folder: str, out_dir: str | None = None, saved: str | None = None) -> DataFrame:
    """The leaderboard as padded text, written per user as tab-separated text with a header line."""
    out = _out(spark, out_dir, "leaderboard")
    padded = report.padded_leaderboard(report.leaderboard(_merged_history(Tables(spark, folder, saved)), [USER]))
    written = write_parquet(padded, f"{out}/table")
    padded = spark.read.parquet(written)
    body = report.board_lines(padded).select(USER, (F.col("pos") + 1).alias("_line"), "text")
    head = padded.select(USER).distinct().select(USER, F.lit(0).cast("bigint").alias("_line"), F.lit("\t".join(report.BOARD_COLUMNS)).alias("text"))
    write_lines_per_user(head.unionByName(body), f"{out}/tsv", ["_line"])
    return padded


def append_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The archive update run: merge, save the new archive version, write each user's four summary lines.

    The summary is computed from the saved version, read back.  A further run into
    the same output folder builds on the archive there and adds its own outputs.
    """
    out = _out(spark, out_dir, "append")
    t = Tables(spark, folder)
    saved = save_merge(t.archive, t.export_lines, t.export_files, out)
    lines = report.summary_lines(summary.summarize(saved, [USER]))
    _, written = store.write_next_version(spark, lines, f"{out}/summary_table")
    lines = spark.read.parquet(written)
    texts = f"{out}/summary"
    write_lines_per_user(lines, store.version_path(texts, store.next_version(spark, texts)), ["line_no"])
    return lines


def stats_report_text(spark: SparkSession, folder: str, out_dir: str | None = None, saved: str | None = None) -> DataFrame:
    """The full printed report per user, written as one text file per user."""
    out = _out(spark, out_dir, "report")
    t = Tables(spark, folder, saved)
    merged = _merged_history(t)
    window = frozen(summary.recent_window(merged))  # ranked once for the figures and the leaderboard
    figures = summary.summarize(merged, [USER], with_restarts=True, window=window)
    latest = exports.latest_export(t.export_files).select(USER, F.col("path").alias("latest_path"))
    stats = figures.join(latest, USER, "left")
    board = report.board_lines(report.padded_leaderboard(report.window_leaderboard(window, [USER])))
    text = report.report_text(stats, board)
    written = write_parquet(text, f"{out}/table")
    text = spark.read.parquet(written)
    write_lines_per_user(text, f"{out}/text", ["line_no"])
    return text


def personal_best_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, every test that raised the user's best speed at the time it was taken.

    previous_best is the best speed of all the user's earlier tests (null for
    the first rated test); flagged tells whether the export marked the test
    as a personal best ('true'), to audit the flag against the speeds.
    Earlier means oldest first: time ascending (null time oldest), then id.
    """
    hist = Tables(spark, folder).history([USER, TIME, METRIC, "isPb"])
    prior = running_before(hist, [USER], oldest_first(), rising(TIME), F.col(METRIC), "previous_best", F.max)
    raised = prior.where(F.col(METRIC).isNotNull() & (F.col("previous_best").isNull() | (F.col(METRIC) > F.col("previous_best"))))
    return raised.select(USER, KEY, TIME, METRIC, "previous_best", F.coalesce(F.col("isPb") == "true", F.lit(False)).alias("flagged"))
