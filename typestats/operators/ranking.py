"""Orderings, per-group top-n and gap-free indexes that survive a skewed group.

Two ranking primitives carry every recency and leaderboard job:

* ``top_n_per_group`` keeps the first ``n`` rows of each group.  It ranks in
  two levels: first per (group, slice of input partitions), then per group.
  Spark inserts a partial WindowGroupLimit before each shuffle, so a group that
  holds a third of all rows never sends more than ``n`` rows per input
  partition to one task, and the final task of a group sees at most
  ``n * slices`` rows.

* ``running_before`` folds, for every row, all earlier rows of its group: their
  number, their sum or their largest value.  The order is cut into slices, so a
  huge group spreads over many tasks.  What lies in earlier slices is folded
  per (group, slice) from narrow columns, and joins the slice as one row at its
  head.  Full rows are shuffled once.  ``index_within`` numbers the rows of
  each group 0..N-1 that way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typestats.schema import KEY, TIME
from typestats.session import frozen, shuffle_partitions

# The order of a group is cut into this many slices for each shuffle partition.
SLICES_PER_PARTITION = 4


def newest_first(time: str = TIME, key: str = KEY) -> list[Column]:
    """Newest first: time descending (null time ranks oldest), then the greater id."""
    return [F.col(time).desc_nulls_last(), F.col(key).desc()]


def oldest_first(time: str = TIME, key: str = KEY) -> list[Column]:
    """Oldest first: the exact reverse of newest_first."""
    return [F.col(time).asc_nulls_first(), F.col(key).asc()]


def _slices(df: DataFrame) -> int:
    return max(1, int(math.ceil(math.sqrt(shuffle_partitions(df.sparkSession)))))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "_rank",
    slices: int | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 0-based rank.

    ``order`` must be a total order inside a group for the result to be
    deterministic.  With ``by=()`` this is a global top-n (TakeOrderedAndProject).
    """
    if not by:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    s = slices if slices is not None else _slices(df)
    pre = df
    if s > 1:
        w1 = Window.partitionBy(*by, "_slice").orderBy(*order)
        pre = (
            df.withColumn("_slice", F.spark_partition_id() % F.lit(s))
            .withColumn("_r1", F.row_number().over(w1))
            .where(F.col("_r1") <= n)
            .drop("_r1", "_slice")
        )
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (
        pre.withColumn("_r2", F.row_number().over(w2))
        .where(F.col("_r2") <= n)
        .withColumn(rank_col, (F.col("_r2") - 1).cast("bigint"))
        .drop("_r2")
    )


def rising(column: str) -> Column:
    """A number that never falls along ``column`` ascending with nulls first."""
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(math.inf)), F.lit(-math.inf))


def falling(column: str) -> Column:
    """A number that never falls along ``column`` descending with nulls last."""
    return -rising(column)


def _sliced(df: DataFrame, along: Column, slices: int) -> DataFrame:
    """``df`` with ``_slice``: equal stretches between the least and the greatest finite value of ``along``."""
    finite = F.when(F.abs(along) < math.inf, along)
    low, high = df.agg(F.min(finite), F.max(finite)).first()
    width = (high - low) / slices if low is not None and high > low else 1.0
    place = F.floor((along - F.lit(low or 0.0)) / F.lit(width))
    return df.withColumn("_slice", F.greatest(F.lit(0), F.least(F.lit(slices - 1), place)).cast("int"))


def running_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    along: Column,
    value: Column,
    name: str,
    fold: Callable[[Column], Column] = F.sum,
    slices: int | None = None,
) -> DataFrame:
    """For every row, ``value`` folded over the earlier rows of its group in ``order`` (null if there are none).

    ``along`` is a number that never falls along ``order``, see ``rising`` and
    ``falling``; its range is cut into ``slices``.  ``fold`` is an aggregate of
    which parts can be folded again, as F.sum and F.max.
    """
    rows = _sliced(frozen(df), along, slices or SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession))
    rows = rows.withColumn("_value", value)
    parts = rows.groupBy(*by, "_slice").agg(fold("_value").alias("_value"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    heads = parts.select(*by, "_slice", fold("_value").over(earlier).alias("_value"), F.lit(True).alias("_head"))
    both = rows.withColumn("_head", F.lit(False)).unionByName(heads, allowMissingColumns=True)
    inside = Window.partitionBy(*by, "_slice").orderBy(F.desc("_head"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn(name, fold("_value").over(inside)).where(~F.col("_head")).select(*df.columns, name)


def index_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    along: Column,
    name: str = "index",
    slices: int | None = None,
) -> DataFrame:
    """Number the rows of each group 0..N-1 in ``order``, gap-free under any partitioning.

    ``along`` is as in ``running_before``.  Rows equal in every order key take
    consecutive numbers in an arbitrary order.
    """
    counted = running_before(df, by, order, along, F.lit(1).cast("bigint"), name, slices=slices)
    return counted.withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
