"""Exact duplicates among documents, found by combinable fingerprints and confirmed byte by byte.

One scan gives each text its length and fingerprint.  Only texts that share
both are read again; they are compared chunk by chunk as they stream past in
sorted order, so a task holds one text for each distinct content.  A large group
is first split into slices, and then the first texts of the slices are compared.

Defined results: a null text equals the empty text.  Rows that repeat a doc_id
count as members of their own.  A null doc_id is smaller than any number.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.fingerprint import fingerprint
from typestats.llm.tables import documents, id_and_text, keep_rows, written

SLICE_ROWS = 5000
COMPARE_BYTES = 1 << 20
KEY = ["fp", "n_bytes"]


def fingerprint_column(text: Column) -> Column:
    """Both 31-bit hashes of a text's UTF-8 bytes in one long."""

    @F.arrow_udf("long")
    def hashes(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.cast(pa.large_binary()):
            high, low = fingerprint(value.as_buffer())
            out.append(high << 31 | low)
        return pa.array(out, pa.int64())

    return hashes(text)


def same_bytes(a: bytes, b: bytes) -> bool:
    """Compare chunk by chunk and stop at the first difference."""
    return len(a) == len(b) and all(
        a[i : i + COMPARE_BYTES] == b[i : i + COMPARE_BYTES] for i in range(0, len(a), COMPARE_BYTES)
    )


def _number_contents(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """Number the distinct texts of each key, for rows sorted by key; keep the text of each first row only."""
    current, heads = None, []
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in key), strict=True))
        texts = batch.column("text").cast(pa.large_binary())
        numbers, firsts = [], []
        for row, row_key in enumerate(keys):
            if row_key != current:
                current, heads = row_key, []
            text = texts[row].as_py()
            number = next((i for i, head in enumerate(heads) if same_bytes(head, text)), len(heads))
            firsts.append(text.decode() if number == len(heads) else None)
            if number == len(heads):
                heads.append(text)
            numbers.append(number)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(firsts, pa.string()), "content": pa.array(numbers, pa.int32())})


def _numbered(rows: DataFrame, key: list[str]) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return (
        rows.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(lambda batches: _number_contents(batches, key), f"{schema}, text string, content int")
    )


def exact_groups(docs: DataFrame, fingerprints=fingerprint_column, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per document: the document that stays of its group, the group's size and the text's SHA-256."""
    texts = id_and_text(docs).select(
        "doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), fingerprints(F.col("text")).alias("fp")
    )
    groups = written(
        texts.select("doc_id", *KEY, F.sha2("text", 256).alias("text_sha256"))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("doc_id"), F.max("text_sha256").alias("text_sha256")),
        "fingerprint-groups",
    )
    alone = groups.where("n = 1").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"), "text_sha256"
    )

    shared = groups.where("n > 1").select(*KEY, F.ceil(F.col("n") / slice_rows).alias("slices"))
    sliced = texts.join(shared, KEY).select(
        *KEY,
        F.pmod(F.xxhash64("doc_id"), F.col("slices")).alias("slice"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        "text",
    )
    local = [*KEY, "slice", "local"]
    members = written(_numbered(sliced, [*KEY, "slice"]).withColumnRenamed("content", "local"), "equal-fingerprints")
    heads = _numbered(members.where("text is not null").select(*local, "text"), KEY).drop("text")
    counted = members.groupBy(*local).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
    heads = written(heads.join(counted, local), "first-texts")
    kept = heads.groupBy(*KEY, "content").agg(F.sum("n").alias("group_size"), F.max("last").alias("keep_id"))
    slices = heads.select(*local, "content").join(kept, [*KEY, "content"]).drop("content")
    together = members.drop("text").join(slices, local).select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(together).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with only one row of the largest doc_id left of equal texts."""
    return keep_rows(docs, lambda texts: exact_groups(texts).where("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_groups(documents(spark, folder))
