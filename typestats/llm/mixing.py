"""Interleaving sources at target weights with proportionate-fair scheduling.

The documents of each source form blocks of equal size.  Block k of a source of
weight w may start at slot k/w and must be placed before slot (k+1)/w; each slot
goes to the released block with the earliest deadline.  Up to any slot, every
source is then less than one block away from its weight.

Weights are exact fractions, so no error adds up however long the input is.  One
task computes the slots of all blocks in turn; it sees a few numbers for each block
and no text.  Once a source has run out its slots stay empty, and the others go on
at their weights relative to each other.

Defined results: every row is kept.  A null source is a source of its own, a null
text has no bytes.  Rows that repeat a doc_id take neighbouring places.  Sources
without weight, or with less than one slot in 2^32, follow when all others have
ended.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typestats.llm.tables import documents, source_key, weights_by_source

BLOCK_BYTES = 1 << 15
BUCKET_BYTES = 64 << 20
LEAST_SHARE = Fraction(1, 1 << 32)


def _fair_slots(weights: dict[int, Fraction], blocks: dict[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
    scale = math.lcm(*(w.denominator for w in weights.values()))
    whole = {q: int(w * scale) for q, w in weights.items()}
    total = sum(whole.values())

    def block(queue: int, k: int) -> tuple[int, int, int, int]:
        return k * total // whole[queue], -(-(k + 1) * total // whole[queue]), queue, k

    unreleased = [block(q, 0) for q in weights]
    heapq.heapify(unreleased)
    ready: list[tuple[int, int, int, int]] = []
    slot = 0
    while unreleased or ready:
        if not ready:
            slot = max(slot, unreleased[0][0])
        while unreleased and unreleased[0][0] <= slot:
            release, deadline, queue, k = heapq.heappop(unreleased)
            heapq.heappush(ready, (deadline, queue, k, release))
        deadline, queue, k, release = heapq.heappop(ready)
        yield queue, k, release, deadline, slot
        if k + 1 < blocks[queue]:
            heapq.heappush(unreleased, block(queue, k + 1))
        slot += 1


def schedule(weights: dict[int, Fraction], blocks: dict[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(queue, k, release, deadline, slot) of every block, earliest deadline first; `blocks` counts those of each queue."""
    least = LEAST_SHARE * sum(weights.get(q, 0) for q in blocks)
    weighted = {q: weights[q] for q in blocks if weights.get(q, 0) > 0 and weights[q] >= least}
    others = {q: Fraction(n) for q, n in blocks.items() if q not in weighted}
    begin = end = 0
    for group in (weighted, others):
        for queue, k, release, deadline, slot in _fair_slots(group, blocks):
            end = begin + slot + 1
            yield queue, k, begin + release, begin + deadline, begin + slot
        begin = end


def mix(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row as `source_row` with its block, the block's release, deadline and slot, and the row's place there.

    `weights` has rows of (source, weight); by default a source weighs as much as
    its texts, and all sources end together.
    """
    own_bytes = F.octet_length(F.coalesce(docs["text"], F.lit(""))).cast("long")
    sized = docs.select(
        F.struct("*").alias("source_row"),
        docs["doc_id"],
        source_key(docs["source"]).alias("mix_queue"),
        own_bytes.alias("mix_bytes"),
    )
    held = {r["mix_queue"]: r["total"] for r in sized.groupBy("mix_queue").agg(F.sum("mix_bytes").alias("total")).collect()}
    exact = {q: Fraction(n) for q, n in held.items()} if weights is None else weights_by_source(weights)
    blocks = {q: n // block_bytes + 1 for q, n in sorted(held.items())}

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mix_queue", "mix_block", "mix_release", "mix_deadline", "mix_slot"]
        for batch in batches:
            for rows in batched(schedule(exact, blocks) if batch.num_rows else (), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    placed = docs.sparkSession.range(0, 1, 1, 1).mapInArrow(
        slots, "mix_queue long, mix_block long, mix_release long, mix_deadline long, mix_slot long"
    )

    # Running size in a queue: that of all earlier buckets, and that within the bucket.
    buckets = 1 + sum(held.values()) // BUCKET_BYTES
    bucketed = sized.withColumn("mix_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    bucket = ["mix_queue", "mix_bucket"]
    starts = bucketed.groupBy(*bucket).agg(F.sum("mix_bytes").alias("own"))
    before = F.sum("own").over(Window.partitionBy("mix_queue").orderBy("mix_bucket")) - F.col("own")
    within = Window.partitionBy(*bucket).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("mix_before") + F.sum("mix_bytes").over(within) - F.col("mix_bytes")
    return (
        bucketed.join(starts.select(*bucket, before.alias("mix_before")), bucket)
        .withColumn("mix_start", start)
        .withColumn("mix_block", F.floor(F.col("mix_start") / block_bytes))
        .join(placed, ["mix_queue", "mix_block"])
        .select(
            "source_row",
            "mix_block",
            "mix_release",
            "mix_deadline",
            "mix_slot",
            (F.col("mix_start") % block_bytes).alias("mix_place"),
        )
    )


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents, all columns, in the order of the schedule."""
    order = ["mix_slot", "mix_place", "source_row.doc_id"]
    return mix(docs, weights).repartitionByRange(*order).sortWithinPartitions(*order).select("source_row.*")


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every document when all sources are interleaved by their share of the corpus."""
    return mix(documents(spark, folder)).select(
        "source_row.doc_id",
        "source_row.source",
        F.col("mix_block").alias("block"),
        F.col("mix_release").alias("release"),
        F.col("mix_deadline").alias("deadline"),
        F.col("mix_slot").alias("slot"),
        F.col("mix_place").alias("place"),
    )
