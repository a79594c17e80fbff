"""Finding archive rows that break the archive's own rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typestats.schema import KEY, SENTINEL_COLUMN, TIME, USER


def archive_problems(archive: DataFrame) -> DataFrame:
    """One row per test id and problem, with the number of the id's rows that have it.

    ``repeated_id`` and ``two_owners`` concern all rows of an id; ``bad_id``,
    ``raw_time`` (not a whole second), ``sentinel`` (-1 where null is meant) and
    ``bad_counters`` single rows.  Counts are summed before the one shuffle.
    """
    rows = F.count(F.lit(1))
    counts = {
        "repeated_id": F.when(rows > 1, rows),
        "two_owners": F.when(F.min(USER) != F.max(USER), rows),
        "bad_id": F.count_if(~F.col(KEY).rlike(r"^[0-9a-fA-F]{24}\z")),
        "raw_time": F.count_if(F.pmod(F.col(TIME), F.lit(1000)) != 0),
        "sentinel": F.count_if(F.col(SENTINEL_COLUMN) == -1),
        "bad_counters": F.count_if(~F.col("charStats").rlike(r"^[0-9]+(,[0-9]+){3}\z")),
    }
    found = archive.groupBy(KEY).agg(*[n.alias(problem) for problem, n in counts.items()])
    return found.unpivot([KEY], list(counts), "problem", "bad_rows").where("bad_rows > 0")
