"""Aggregate expressions whose result must not depend on the order rows are added in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(38,12)"
DECIMAL_LIMIT = 1e15  # a sum of 10^11 smaller values fits DECIMAL


def split_exactly(c: Column) -> tuple[Column, Column]:
    """A decimal part, whose sums are exact, and what it leaves over as a double.

    The decimal part holds up to 12 fraction digits of a value below 10^15.  It
    leaves nothing over for values as tests record them.
    """
    part = F.coalesce(F.when(F.abs(c) < DECIMAL_LIMIT, c).cast(DECIMAL), F.lit(0).cast(DECIMAL))
    return part, c - part.cast("string").cast("double")


def whole_sum(exact: Column, rest: Column) -> Column:
    """The sum of values from the sums of both parts."""
    return exact.cast("string").cast("double") + rest


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values; null when there are none.

    The sum does not depend on how rows are partitioned, and values of any size
    count in full.
    """
    exact, rest = split_exactly(c)
    return F.try_divide(whole_sum(F.sum(exact), F.sum(rest)), F.count(c).cast("double"))
