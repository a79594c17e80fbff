"""Time conversions between epoch milliseconds and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds to a timestamp (read in the session zone, UTC for these jobs)."""
    return F.timestamp_millis(c)


def timestamp_to_epoch_ms(c: Column) -> Column:
    """A timestamp back to epoch milliseconds."""
    return F.unix_millis(c.cast("timestamp"))


def _second_below(c: Column) -> Column:
    return F.try_subtract(c, F.pmod(c, F.lit(1000)))


def _second_above(c: Column) -> Column:
    return F.try_add(c, F.lit(1000) - F.pmod(c, F.lit(1000)))


def round_to_second(c: Column) -> Column:
    """Round epoch milliseconds to the nearest second, halves up.

    Done in integer arithmetic so that no precision is lost for any long.  At the
    ends of the BIGINT range, where that second does not fit, the one on the
    other side is taken.
    """
    up = F.pmod(c, F.lit(1000)) >= 500
    return F.when(up, F.coalesce(_second_above(c), _second_below(c))).otherwise(F.coalesce(_second_below(c), _second_above(c)))


def truncate_to_second(c: Column) -> Column:
    """Drop the milliseconds: floor(t / 1000) * 1000, or the second above where that does not fit a BIGINT."""
    return F.coalesce(_second_below(c), _second_above(c))


TIME_MODES = {"round": round_to_second, "truncate": truncate_to_second}
