"""Column profiles: distinct counts, constant columns and cardinality estimates.

Profiles return one row per column of a table; only column names ever reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(df: DataFrame, name: str) -> Column:
    """The column with -0.0 and 0.0 made one value, so equal doubles count once."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def _unpivot(row_df: DataFrame, names: list[str], value: str, kind: str) -> DataFrame:
    cols = [F.col(f"`{n}`").cast(kind).alias(n) for n in names]
    return row_df.select(*cols).unpivot([], names, "column", value)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct values per column, null counting as one more value when present.

    Every row becomes one narrow row per column, (column, value as text), and
    repeats are dropped before anything is shuffled.
    """
    values = F.array(*[F.struct(F.lit(n).alias("column"), _canonical(df, n).cast("string").alias("value")) for n in df.columns])
    counts = df.select(F.inline(values)).distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(n,) for n in df.columns], "column string")
    return names.join(counts, "column", "left").select("column", F.coalesce("n", F.lit(0)).alias("distinct_values"))


def constant_column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null count and whether it holds one value in every row (null counts as a value).

    Uses min and max instead of distinct counts: one pass, no Expand.
    """
    names = df.columns
    aggs = [F.count("*").alias("__rows")]
    for i, n in enumerate(names):
        c = _canonical(df, n)
        aggs += [F.count(c).alias(f"nn{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = []
    rows = F.col("__rows")
    for i, n in enumerate(names):
        nn = F.col(f"nn{i}")
        constant = (rows > 0) & ((nn == 0) | ((nn == rows) & (F.col(f"lo{i}") == F.col(f"hi{i}"))))
        entries.append(F.struct(F.lit(n).alias("column"), nn.cast("bigint").alias("non_null"), constant.alias("is_constant")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def constant_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold a single value in every row (a one-row metadata collect)."""
    return [r["column"] for r in constant_column_profile(df).where("is_constant").collect()]


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """The table without its constant columns; an empty table keeps every column."""
    drop = set(constant_columns(df))
    return df.select(*[F.col(f"`{n}`") for n in df.columns if n not in drop])


def approx_column_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++), exact for 0 and 1.

    ``rsd=0.01`` keeps the estimate well inside 5% of the exact count.  A
    min/max pair per column makes the 0 and 1 cases exact.
    """
    names = df.columns
    aggs = []
    for i, n in enumerate(names):
        c = _canonical(df, n)
        aggs += [F.approx_count_distinct(c, rsd).alias(f"a{i}"), F.count(c).alias(f"n{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = []
    for i, n in enumerate(names):
        est = (
            F.when(F.col(f"n{i}") == 0, F.lit(0))
            .when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(1))
            .otherwise(F.greatest(F.col(f"a{i}"), F.lit(2)))
        )
        entries.append(F.struct(F.lit(n).alias("column"), est.cast("bigint").alias("approx_distinct")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
