"""The table's shapes: storage (epoch time, no index) and analysis (timestamp and a position index).

Every transform takes the DataFrame first, so they chain with
``DataFrame.transform``: ``df.transform(to_analysis_shape).transform(to_storage_shape)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typestats.functions.timefn import epoch_ms_to_timestamp, timestamp_to_epoch_ms
from typestats.operators.ranking import falling, index_within, newest_first
from typestats.schema import STORAGE_COLUMNS, TIME, USER


def to_analysis_shape(
    df: DataFrame,
    by: Sequence[str] = (USER,),
    order: Sequence[Column] | None = None,
    along: Column | None = None,
    index: str = "index",
) -> DataFrame:
    """Storage rows with a gap-free ``index`` per group (default: 0 at the newest) and time as a timestamp.

    An ``order`` of your own needs ``along``, a number that never falls along it.
    Row order is not kept by Spark, so the index is defined by ``order``, not by
    the position a row happened to have.  The output order of rows is left to
    the consumer.
    """
    indexed = index_within(df, list(by), list(order or newest_first()), falling(TIME) if along is None else along, name=index)
    return indexed.withColumn(TIME, epoch_ms_to_timestamp(F.col(TIME)))


def to_storage_shape(df: DataFrame, index: str = "index") -> DataFrame:
    """Analysis rows back in storage shape: epoch-millisecond time and no index column."""
    out = df.drop(index) if index in df.columns else df
    if TIME in out.columns and dict(out.dtypes)[TIME].startswith("timestamp"):
        out = out.withColumn(TIME, timestamp_to_epoch_ms(F.col(TIME)))
    keep = [c for c in STORAGE_COLUMNS if c in out.columns] + [c for c in out.columns if c not in STORAGE_COLUMNS]
    return out.select(*keep)
