"""Small helpers shared by the corpus operators: reading tables and picking columns."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.session import scratch_path

# Words are runs of characters other than space, tab, newline, vertical tab,
# form feed and carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that most operators read; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def keep_rows(docs: DataFrame, kept_ids: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose doc_id is among those that `kept_ids` finds in a table of texts.

    If some rows repeat or lack a doc_id, every row is judged under a number of
    its own instead.  The numbers rise with doc_id, from null on.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if unclear.isEmpty():
        ids = kept_ids(docs).select(F.col("doc_id").alias("__kept_id"))
        return docs.join(ids, docs["doc_id"] == ids["__kept_id"], "left_semi")
    order = ["doc_id", F.xxhash64("text"), F.rand(1)]  # rows of one doc_id spread over many tasks
    sorted_rows = docs.repartitionByRange(*order).sortWithinPartitions("doc_id")
    numbered = written(
        sorted_rows.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("source_row")), "numbered-rows"
    )
    return numbered.join(kept_ids(numbered).select("doc_id"), "doc_id", "left_semi").select("source_row.*")


def source_key(source: Column) -> Column:
    """A 64-bit number for each source."""
    return F.xxhash64(source)


def weights_by_source(weights: DataFrame) -> dict[int, Fraction]:
    """Each source's exact weight by its key, from rows of (source, weight)."""
    rows = weights.groupBy(source_key(F.col("source")).alias("key")).agg(F.sum("weight").alias("weight")).collect()
    return {r["key"]: Fraction(r["weight"] or 0) for r in rows}


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the shared checkpoint folder.

    Later steps reread it instead of repeating the work, also after executors
    were lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, which removes each when nothing reads it any more."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """`df` as a Parquet table in the shared checkpoint folder, split in folders `by` a column."""
        self.made[name] = path = scratch_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path, partitionBy=by)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this object wrote."""
        made = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
        made.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
