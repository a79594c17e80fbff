"""Recent-window summaries, lifetime statistics and speed histograms.

A summary combines the whole history (its row count) with the recent window
(mean, best, worst, restart rate).  Both are folded into one grouped
aggregate over a union of the tagged rows, instead of joining two aggregates:
one shuffle, with map-side partial aggregation that absorbs a hot user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typestats.functions.stats import exact_mean
from typestats.operators.ranking import newest_first, top_n_per_group
from typestats.schema import METRIC, RESTARTS, TIME, USER

RECENT = 1000


def recent_window(history: DataFrame, by: Sequence[str] = (USER,), n: int = RECENT) -> DataFrame:
    """Each group's newest min(N, n) rows with ``index`` 0 at the newest.

    Most groups hold few more than n rows, so they are shuffled once.  Spark's own limit
    before the shuffle leaves n rows at most of a huge group from each input partition.
    """
    return top_n_per_group(history, list(by), newest_first(), n, rank_col="index", slices=1)


def _window_aggs(metric: str = METRIC) -> list:
    m = F.col(metric)
    ranked = F.when(m.isNotNull(), F.struct(m.alias("v"), F.col("index").alias("i")))
    # on equal speed the older row (greater index) wins, for best and for worst alike
    ranked_worst = F.when(m.isNotNull(), F.struct(m.alias("v"), (-F.col("index")).alias("i")))
    w = F.col("_w")
    return [
        exact_mean(F.when(w, m)).alias("mean_wpm"),
        F.max(F.when(w, ranked)).alias("_best"),
        F.min(F.when(w, ranked_worst)).alias("_worst"),
        F.sum(F.when(w, F.coalesce(F.col(RESTARTS), F.lit(0)))).alias("_restarts"),
        F.count_if(w).alias("_window_rows"),
        F.count_if(~w).alias("total_rows"),
    ]


def _summary_columns() -> list:
    return [
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("mean_wpm").cast("double").alias("mean_wpm"),
        F.col("_best.v").alias("best_wpm"),
        F.col("_best.i").cast("bigint").alias("best_index"),
        F.col("_worst.v").alias("worst_wpm"),
        (-F.col("_worst.i")).cast("bigint").alias("worst_index"),
    ]


def _tagged(history: DataFrame, window: DataFrame, by: Sequence[str]) -> DataFrame:
    cols = [*by, METRIC, RESTARTS]
    hist = history.select(*by, F.lit(None).cast("double").alias(METRIC), F.lit(None).cast("bigint").alias(RESTARTS),
                          F.lit(None).cast("bigint").alias("index"), F.lit(False).alias("_w"))
    win = window.select(*cols, "index", F.lit(True).alias("_w"))
    return hist.unionByName(win)


def summarize(
    history: DataFrame, by: Sequence[str] = (USER,), n: int = RECENT, with_restarts: bool = False, window: DataFrame | None = None
) -> DataFrame:
    """Per group: total_rows, mean_wpm and best/worst speed with their index over the newest n rows.

    With ``by=()`` the result is exactly one row, also for an empty history.
    ``with_restarts`` adds restart_rate: restarts over the window (null as 0)
    divided by the window's row count.  ``window`` is the recent window, if it is known already.
    """
    by = list(by)
    window = recent_window(history, by, n) if window is None else window
    tagged = _tagged(history, window, by)
    agg = tagged.groupBy(*by).agg(*_window_aggs()) if by else tagged.agg(*_window_aggs())
    extra = []
    if with_restarts:
        extra = [F.try_divide(F.coalesce(F.col("_restarts"), F.lit(0)).cast("double"),
                              F.col("_window_rows").cast("double")).alias("restart_rate")]
    return agg.select(*[F.col(b) for b in by], *extra, *_summary_columns())


def lifetime_stats(history: DataFrame, by: Sequence[str] = (USER,)) -> DataFrame:
    """Per group, statistics of the whole history with no window."""
    m = F.col(METRIC)
    return history.groupBy(*by).agg(
        F.count("*").alias("tests"),
        exact_mean(m).alias("mean_wpm"),
        (F.coalesce(F.sum(F.col(RESTARTS)), F.lit(0)) / F.count("*")).cast("double").alias("restart_rate"),
        F.max(m).alias("best_wpm"),
        F.min(m).alias("worst_wpm"),
        F.min(F.col(TIME)).alias("first_time"),
        F.max(F.col(TIME)).alias("last_time"),
    )


def utc_month(epoch_ms: Column) -> Column:
    """First day of the UTC calendar month of an epoch-millisecond time, as a date.

    Computed from the day number, so the result does not depend on the
    session time zone.
    """
    day = F.floor(epoch_ms / F.lit(86_400_000)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")


def monthly_trend(history: DataFrame, by: Sequence[str] = (USER,)) -> DataFrame:
    """Per group and UTC calendar month: tests, restarts per test and mean speed.

    Restarts per test counts a null restart count as 0 and keeps the row in
    the denominator.  One grouped aggregate with map-side partial
    aggregation, so a user with a very long history is pre-reduced per month
    before the shuffle.
    """
    by = list(by)
    return history.groupBy(*by, utc_month(F.col(TIME)).alias("month")).agg(
        F.count("*").alias("tests"),
        (F.coalesce(F.sum(F.col(RESTARTS)), F.lit(0)) / F.count("*")).cast("double").alias("restarts_per_test"),
        exact_mean(F.col(METRIC)).alias("mean_wpm"),
    )


def speed_histogram(history: DataFrame, by: Sequence[str] = (USER,), bins: int = 40, metric: str = METRIC) -> DataFrame:
    """Per group, test counts in ``bins`` equal-width speed bins between its slowest and fastest test.

    Tests are counted per group and distinct speed first, so a long history
    joins its bounds as a few thousand rows.  Empty bins are filled from a
    bins-wide sequence exploded per group, never from the data.
    """
    by = list(by)
    m = F.col(metric)
    rows = history.where(m.isNotNull()).groupBy(*by, m.alias("_x")).agg(F.count("*").alias("_n"))
    bounds = rows.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("_x") - F.col("_lo")) / width) + 1
    bin_of = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin)).cast("int")
    counted = rows.join(bounds, by).select(*by, bin_of.alias("bin"), "_n").groupBy(*by, "bin").agg(F.sum("_n").alias("tests"))
    grid = bounds.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * width)
    return grid.join(counted, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce(F.col("tests"), F.lit(0)).cast("bigint").alias("tests"),
    )
