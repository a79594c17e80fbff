"""Merging overlapping inputs into one row per test id.

The merge takes, for every column separately, its maximum over the id's rows:
nulls lose, true beats false and text compares by code point, so a merged row
can mix values of different inputs.  Max is associative, commutative and
idempotent, which is what makes the merge independent of file order, repeats
and batching, and lets a streaming job replay a batch safely.

Plan: union of the inputs, one projection that normalizes the sentinel and
the time, a partial max per id on the map side, one shuffle on the id and a
final max.  No distinct and no sort: both would add shuffles the max makes
redundant.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from typestats.functions.encoding import sentinel_to_null
from typestats.functions.timefn import TIME_MODES
from typestats.schema import HISTORY_COLUMNS, KEY, SENTINEL_COLUMN, STORAGE_TYPES, TIME, USER
from typestats.session import checkpoint_dir


def to_history_columns(df: DataFrame) -> DataFrame:
    """The 24 storage columns and user_id, cast to their storage types."""
    cols = []
    for c in HISTORY_COLUMNS:
        kind = "bigint" if c == USER else STORAGE_TYPES[c]
        cols.append(F.col(c).cast(kind).alias(c) if c in df.columns else F.lit(None).cast(kind).alias(c))
    return df.select(*cols)


def normalize_for_merge(df: DataFrame, time_mode: str = "round") -> DataFrame:
    """quoteLength -1 becomes null and the time is rounded (or truncated) to the second."""
    to_second = TIME_MODES[time_mode]
    return df.withColumns(
        {
            SENTINEL_COLUMN: sentinel_to_null(F.col(SENTINEL_COLUMN)),
            TIME: to_second(F.col(TIME)),
        }
    )


def merge_by_key(df: DataFrame, key: str = KEY, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key; every other column takes its own maximum."""
    cols = [c for c in (columns or df.columns) if c != key]
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in cols]).select(key, *cols)


def merge_inputs(inputs: Sequence[DataFrame | None], time_mode: str = "round") -> DataFrame:
    """The normalized union of the inputs in history columns, before the per-id max."""
    parts = [to_history_columns(d) for d in inputs if d is not None]
    union = parts[0]
    for d in parts[1:]:
        union = union.unionByName(d)
    return normalize_for_merge(union, time_mode)


def merge_history(
    archive: DataFrame | None,
    export_rows: DataFrame | None,
    time_mode: str = "round",
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """Merge the archive and the export rows into one row per test id, with the id and the named columns."""
    return merge_by_key(merge_inputs([archive, export_rows], time_mode), KEY, columns)


def _beside_arrived(saved: DataFrame, export_rows: DataFrame, time_mode: str) -> DataFrame:
    """An archive that was merged before (one row per id) next to the merged export rows: its columns, and theirs as ``_new_<column>``.

    Only the few export rows are grouped; every archive row is shuffled and sorted once.
    """
    old = to_history_columns(saved).withColumn("_known", F.lit(True))
    arrived = merge_history(None, export_rows, time_mode)
    new = arrived.select(*[F.col(c).alias(f"_new_{c}") for c in HISTORY_COLUMNS], F.lit(True).alias("_arrived"))
    return old.join(new, old[KEY].eqNullSafe(new[f"_new_{KEY}"]), "full")


def _greater_values() -> list[Column]:
    return [F.greatest(F.col(c), F.col(f"_new_{c}")).alias(c) for c in HISTORY_COLUMNS]


def merge_into_merged(saved: DataFrame, export_rows: DataFrame, time_mode: str = "round") -> DataFrame:
    """What ``merge_history`` gives for an archive that was merged before, without grouping its rows again."""
    return _beside_arrived(saved, export_rows, time_mode).select(*_greater_values())


def merge_counting_changes(saved: DataFrame, export_rows: DataFrame, changes: Observation, time_mode: str = "round") -> DataFrame:
    """Merge export rows into an archive that was merged before, and count in the same pass what that does to it.

    Once the result was written, ``changes`` has new_tests, changed_tests (in any
    column) and total_tests.
    """
    raised = [F.col(f"_new_{c}").isNotNull() & (F.col(c).isNull() | (F.col(f"_new_{c}") > F.col(c))) for c in HISTORY_COLUMNS if c != KEY]
    is_new = F.col("_known").isNull()
    merged = _beside_arrived(saved, export_rows, time_mode).select(
        *_greater_values(), is_new.alias("_is_new"), (~is_new & F.col("_arrived").isNotNull() & reduce(or_, raised)).alias("_is_changed")
    )
    return merged.observe(
        changes,
        F.count_if("_is_new").alias("new_tests"),
        F.count_if("_is_changed").alias("changed_tests"),
        F.count(F.lit(1)).alias("total_tests"),
    ).select(*HISTORY_COLUMNS)


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a run did to the archive, in one row: new_tests, changed_tests (in any column, nulls equal) and total_tests."""
    others = F.struct(*[c for c in HISTORY_COLUMNS if c != KEY])
    known = before.select(KEY, others.alias("_old"), F.lit(True).alias("_known"))
    both = after.select(KEY, others.alias("_new")).join(known, KEY, "left")
    return both.agg(
        F.count_if(F.col("_known").isNull()).alias("new_tests"),
        F.count_if(F.col("_known") & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed_tests"),
        F.count(F.lit(1)).alias("total_tests"),
    )


def trial_merges(archive: DataFrame, export_rows: DataFrame) -> DataFrame:
    """What merging each export file alone would do to the merged ``archive``: path, tests, missing_tests, changed_tests.

    Each file's rows are merged by id; a column would change where the file's
    value is greater than the archive's or the archive has none.  All files are
    tried in one pass.
    """
    others = [c for c in HISTORY_COLUMNS if c != KEY]
    tried = normalize_for_merge(export_rows).groupBy("path", KEY).agg(*[F.max(c).alias(c) for c in others])
    known = archive.select(KEY, F.struct(*others).alias("_old"))
    kept = [F.greatest(F.col(c), F.col(f"_old.{c}")).eqNullSafe(F.col(f"_old.{c}")) for c in others]
    changes = ~reduce(and_, kept)
    return tried.join(known, KEY, "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("_old").isNull()).alias("missing_tests"),
        F.count_if(F.col("_old").isNotNull() & changes).alias("changed_tests"),
    )


def merge_conflicts(
    archive: DataFrame | None, export_rows: DataFrame | None, time_mode: str = "round"
) -> DataFrame:
    """Ids whose normalized inputs disagree: how many versions, and whether the merged row mixes them.

    A version is a distinct row of the 25 history columns.  The distinct
    versions are grouped by id once more; a hot id is handled by the partial
    aggregates of both steps.  ``mixed`` is true when the merged row (the
    column-wise max) equals none of the versions, nulls equal to nulls.
    """
    # the versions feed two branches (their max and the comparison with it): computed once
    checkpoint_dir(archive.sparkSession)
    versions = merge_inputs([archive, export_rows], time_mode).distinct().checkpoint(eager=True)
    others = [c for c in HISTORY_COLUMNS if c != KEY]
    merged = versions.groupBy(KEY).agg(
        F.count("*").alias("versions"),
        *[F.max(c).alias(f"_m_{c}") for c in others],
    )
    merged = merged.where(F.col("versions") >= 2)
    flagged = versions.join(merged, KEY)
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"_m_{c}"))
    return flagged.groupBy(KEY).agg(
        F.max(F.col(f"_m_{USER}")).alias(USER),
        F.max("versions").alias("versions"),
        (~F.max(same)).alias("mixed"),
    ).select(KEY, USER, F.col("versions").cast("bigint"), "mixed")
