"""Exact medians per user from counts of distinct values, and tests far from them.

A history is first reduced to one row per user and distinct speed.  Running
totals of the counts tell which speeds stand in the middle, so the longest
history is never gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typestats.operators.ranking import rising, running_before
from typestats.schema import KEY, METRIC, TIME, USER
from typestats.session import frozen


def medians(counts: DataFrame, value: str, name: str) -> DataFrame:
    """Each user's exact median of ``value``, where each row of ``counts`` stands for ``n`` equal values: user_id, tests and ``name``.

    The median of an even number of values is the mean of the middle two.
    """
    placed = running_before(counts, [USER], [F.col(value).asc()], rising(value), F.col("n"), "_before")
    tests = counts.groupBy(USER).agg(F.sum("n").alias("tests"))
    before = F.coalesce("_before", F.lit(0))
    covers = [(before <= place) & (place < before + F.col("n")) for place in (F.floor((F.col("tests") - 1) / 2), F.floor(F.col("tests") / 2))]
    low, high = (F.max(F.when(c, F.col(value))) for c in covers)
    return placed.join(tests, USER).groupBy(USER, "tests").agg(((low + high) / 2).alias(name))


def suspect_results(history: DataFrame, times_spread: float = 6.0, least_tests: int = 30) -> DataFrame:
    """Tests whose speed is further from the user's median than ``times_spread`` times the median distance.

    ``score`` is the distance in such units, negative for tests slower than the
    median.  Users with fewer than ``least_tests`` rated tests, or whose median
    distance is 0, have no suspect tests.
    """
    rated = frozen(history.where(F.col(METRIC).isNotNull()).select(KEY, USER, TIME, METRIC))
    counts = frozen(rated.groupBy(USER, METRIC).agg(F.count(F.lit(1)).alias("n")))
    middle = medians(counts, METRIC, "median_wpm").where(F.col("tests") >= least_tests).drop("tests")
    apart = frozen(counts.join(middle, USER).withColumn("distance", F.abs(F.col(METRIC) - F.col("median_wpm"))))
    spread = medians(apart.groupBy(USER, "distance").agg(F.sum("n").alias("n")), "distance", "spread")
    far = apart.join(spread.where("spread > 0"), USER).where(F.col("distance") > times_spread * F.col("spread"))
    score = F.col("distance") / F.col("spread")
    values = far.select(USER, METRIC, "median_wpm", F.when(F.col(METRIC) < F.col("median_wpm"), -score).otherwise(score).alias("score"))
    # joined on the speed as well, so that a long history spreads over many tasks
    return rated.join(values, [USER, METRIC]).select(KEY, USER, TIME, METRIC, "median_wpm", "score")
