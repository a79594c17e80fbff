"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash has
five zero bits.  Cuts depend on the last 16 bytes only, so a passage is cut alike
wherever it stands, whatever was inserted before it.  Chunks are compared by
digest; every occurrence but the first, by document and place, is a repeat.
Neighbouring repeats of at least 128 bytes together are removed, so that common
short phrases stay.

Each task looks for repeats among its own chunks first and sends every digest on
once, so a passage in a third of all documents does not gather in one task.

Defined results: a null text is empty.  Rows that repeat a doc_id with the same
text are one document; with different texts they are documents of their own.  A
null doc_id comes before any number.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from typestats.llm.bytehash import BYTE_CODES, hash_pieces, mixed, text_slices
from typestats.llm.tables import documents, id_and_text

WINDOW = 16
CUT_BITS = 5
MIN_REPEAT_BYTES = 128
PORTION_CHUNKS = 1_000_000  # that a task compares at a time
GEAR = (BYTE_CODES >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' codes, each shifted left by its distance."""
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of the texts that `offsets` separates; a text's end ends its last chunk."""
    cut = gear_hashes(data) >> np.uint16(16 - CUT_BITS) == 0
    cut[:-1] &= (data[1:] & 0xC0) != 0x80  # never inside a character
    begins = offsets[:-1]
    for i in range(WINDOW - 1):  # the window would reach into the text before
        near = begins + i
        cut[near[near < len(data)]] = False
    ends = offsets[1:][np.diff(offsets) > 0]
    cut[ends - 1] = True
    return np.flatnonzero(cut) + 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of a partition, in portions of bounded size."""
    parts, held = [], 0
    for batch in batches:
        ids, known = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        contents = batch.column("content").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            if not len(data):
                continue
            ends = chunk_ends(data, offsets)
            starts = np.concatenate([[0], ends[:-1]])
            text = np.searchsorted(offsets, starts, "right") - 1
            digests, of = hash_pieces(data, starts, ends).view(np.int64), row + text
            parts.append((digests, known[of], ids[of], contents[of], starts - offsets[text], ends - starts))
            held += len(starts)
            if held >= PORTION_CHUNKS:
                yield from _marked(parts)
                parts, held = [], 0
    if parts:
        yield from _marked(parts)


def _marked(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Chunks of a portion; a digest's first one carries it, the others are marked as repeats at once."""
    digest, known, doc_id, content, start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, content, doc_id, known, digest))
    digest, known, doc_id, content, start, length = (x[order] for x in (digest, known, doc_id, content, start, length))
    same = np.zeros(len(digest), bool)
    same[1:] = digest[1:] == digest[:-1]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(digest))))
    repeat = np.any([x != x[first] for x in (doc_id, content, start, known)], axis=0)
    # A repeat needs no comparison any more; a key of its own spreads these rows evenly.
    key = np.where(repeat, mixed((doc_id * 1_000_003 + start).view(np.uint64)).view(np.int64), digest)
    for at in range(0, len(key), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_pydict(
            {
                "key": key[part],
                "repeat": pa.array(repeat[part]),
                "doc_id": pa.array(doc_id[part], mask=~known[part]),
                "content": content[part],
                "start": start[part],
                "length": length[part],
            }
        )


def _texts(docs: DataFrame) -> DataFrame:
    """Id and text of every document, with a hash that tells texts of one doc_id apart."""
    return id_and_text(docs).withColumn("content", F.xxhash64("text"))


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Byte spans of repeated passages, for every text (doc_id, content) that has any."""
    chunks = _texts(docs).mapInArrow(_chunks, "key long, repeat boolean, doc_id long, content long, start long, length long")
    rank = F.rank().over(Window.partitionBy("key", "repeat").orderBy("doc_id", "content", "start"))
    repeats = chunks.withColumn("rank", rank).where("repeat or rank > 1")
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def join(spans, chunk):
        end = chunk["start"] + chunk["length"]
        last = F.get(spans, F.size(spans) - 1)
        grown = F.array(F.struct(last["start"].alias("start"), end.alias("end")))
        return F.when(last["end"] == chunk["start"], F.concat(F.slice(spans, 1, F.size(spans) - 1), grown)).otherwise(
            F.concat(spans, F.array(F.struct(chunk["start"].alias("start"), end.alias("end"))))
        )

    return (
        repeats.groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("chunks"))
        .select("doc_id", "content", F.aggregate("chunks", empty, join).alias("spans"))
        .select("doc_id", "content", F.filter("spans", lambda s: s["end"] - s["start"] >= min_bytes).alias("spans"))
        .where(F.size("spans") > 0)
    )


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the bytes in their spans, which are sorted and do not overlap."""
    out = []
    for text, cuts in zip(texts, spans, strict=True):
        raw, at, kept = text.as_py().encode(), 0, []
        for cut in cuts.as_py() or []:
            kept.append(raw[at : cut["start"]])
            at = cut["end"]
        out.append((b"".join(kept) + raw[at:]).decode(errors="ignore"))
    return pa.array(out, pa.string())


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """One row per document: its text without repeated passages, and the spans taken out."""
    texts = _texts(docs)
    spans = repeated_spans(docs, min_bytes).withColumnsRenamed({"doc_id": "of", "content": "of_content"})
    joined = texts.join(spans, texts["doc_id"].eqNullSafe(spans["of"]) & (texts["content"] == spans["of_content"]), "left")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans("text", "spans")).alias("text"),
    )


def chunk_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return drop_repeated_passages(documents(spark, folder))
