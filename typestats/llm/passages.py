"""Removing passages that an earlier document holds as well, exact to the byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a
smaller doc_id.  Every 50-byte window has an anchor: of the 28-byte strings in it,
the one with the least hash.  Equal windows have equal anchors at equal places, and
neighbouring windows mostly share theirs, so a text falls into blocks of windows
with one anchor, about one for every 12 bytes.

* A block that stands whole in an earlier document is a repeat.
* Where different blocks share an anchor, their windows are compared one by one.
* All others hold nothing that is found elsewhere.

Each task compares its own blocks first and sends on at most two different blocks
of an anchor, and each block once, so that a passage in a third of all documents
does not gather in one task.  What tasks send is grouped into buckets by the first
bits of the anchor.  A row holds all blocks of a bucket, each number in as few bytes
as it needs, which takes less than half the space of a row for each block.

Defined results: a null text is empty.  A row without doc_id keeps all its bytes and
takes none from others.  Rows that repeat a doc_id are one document.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.bytehash import RollingHash, mixed, text_slices
from typestats.llm.tables import documents, id_and_text, written

LENGTH = 50
AT_ONCE = 4096  # rows of packed numbers that a task sends or unpacks together
PORTION_BYTES = 64 << 20  # of text that a task compares before it sends anything on
OPEN, REPEAT, CONTESTED = 0, 1, 2
# An anchor's first 14 bits are its bucket, and tasks compare 24 more.  Anchors that agree in all of
# these only cause more windows to be compared.
BELOW_BUCKET, BELOW_ANCHOR = np.uint64(50), np.uint64(26)
BUCKETS = "bucket int, state byte, n long, least_id long, anchors binary, digests binary, doc_ids binary"


class Blocks(NamedTuple):
    """Runs of windows with one anchor: text number, first and last window, hashes of anchor and whole block.

    A block's hash has the bucket of its anchor in front of 48 bits of its own.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def _bucket_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes >> BELOW_BUCKET << BELOW_BUCKET


def anchor_length(length: int) -> int:
    """Longer anchors make more blocks, but fewer of them share an anchor and have all their windows compared."""
    return length * 9 // 16


def find_blocks(rolling: RollingHash, offsets: np.ndarray, length: int) -> Blocks:
    """Blocks of the texts that `offsets` separates; texts shorter than a window have none."""
    n = int(offsets[-1])
    if n < length:
        return Blocks(*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)))
    size = anchor_length(length)
    least = rolling.all_of(size) >> np.uint64(32) << np.uint64(32) | np.arange(n - size + 1, dtype=np.uint64)
    reach, wanted = 1, length - size + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = least.astype(np.uint32)
    inside = np.ones(n - length + 1, bool)
    for end in offsets[1:-1].tolist():
        inside[max(0, end - length + 1) : end] = False  # these windows would run on into the next text
    changes = place[1:] != place[:-1]
    first = np.flatnonzero(inside & np.append(True, changes | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append(changes | ~inside[1:], True))
    at = place[first].astype(np.int64)
    text = np.searchsorted(offsets, first, "right") - 1
    anchor = rolling.of(at, at + size)
    return Blocks(text, first, last, anchor, _bucket_bits(anchor) | rolling.of(first, last + length) >> np.uint64(16))


def windows_of(blocks: Blocks, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the chosen blocks, and the block it belongs to."""
    sizes = (blocks.last - blocks.first + 1)[chosen]
    block = np.repeat(chosen, sizes)
    return blocks.first[block] + np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes), block


def compare_sorted(anchor: np.ndarray, digest: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, ...]:
    """For rows sorted by all three: is it new, does a smaller doc_id have the digest, and which digest of its anchor it is, of how many."""
    index = np.arange(len(anchor))
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
    new_digest = new_anchor | np.append(True, digest[1:] != digest[:-1])[: len(anchor)]
    new_row = new_digest | np.append(True, doc_id[1:] != doc_id[:-1])[: len(anchor)]
    repeat = doc_id != doc_id[np.maximum.accumulate(np.where(new_digest, index, 0))]
    count = np.cumsum(new_digest)
    starts = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    number = count - count[starts][group]
    return new_row, repeat, number, np.maximum.reduceat(number, starts)[group] if len(starts) else number


def pack_numbers(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary value for each run of numbers that begins at `starts`, with as many bytes a number as the largest needs."""
    width = (int(numbers.max()).bit_length() + 7) // 8
    data = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    ends = (np.append(starts, len(numbers)) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpack_numbers(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The numbers of all runs, one after the other; `counts` says how many each has."""
    widths = pc.binary_length(packed).to_numpy() // counts
    numbers = np.zeros((int(counts.sum()), 8), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = widths == width
        data = b"".join(packed.filter(pa.array(chosen)).to_pylist())
        numbers[np.repeat(chosen, counts), :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return numbers.view("<u8").ravel()


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), AT_ONCE):
        yield batch.slice(at, AT_ONCE)


def _packed(state: int, anchor: np.ndarray, digest: np.ndarray, doc_id: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket; what needs no other task goes to buckets that spread it evenly."""
    if state != OPEN:
        anchor = _bucket_bits(mixed(digest + doc_id.view(np.uint64)))
    bucket = (anchor >> BELOW_BUCKET).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    bucket, anchor, digest, doc_id = bucket[order], anchor[order], digest[order], doc_id[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    counts = np.diff(np.append(starts, len(bucket)))
    least, high = np.minimum.reduceat(doc_id, starts), _bucket_bits(anchor)
    return pa.RecordBatch.from_pydict(
        {
            "bucket": bucket[starts].astype(np.int32),
            "state": np.full(len(starts), state, np.int8),
            "n": counts,
            "least_id": least,
            "anchors": pack_numbers((anchor ^ high) >> BELOW_ANCHOR, starts),
            "digests": pack_numbers(digest ^ high, starts),
            "doc_ids": pack_numbers((doc_id - np.repeat(least, counts)).view(np.uint64), starts),
        }
    )


def _portion(parts: list[tuple[np.ndarray, ...]], pass_on: int | None) -> Iterator[pa.RecordBatch]:
    """Compare the rows of a portion; other tasks compare at most `pass_on` digests of an anchor, or all of them."""
    anchor, digest, doc_id = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((doc_id, digest, anchor))
    anchor, digest, doc_id = anchor[order], digest[order], doc_id[order]
    new, repeat, number, _ = compare_sorted(anchor, digest, doc_id)
    contested = number >= pass_on if pass_on else np.zeros(len(number), bool)
    state = np.where(repeat, REPEAT, np.where(contested, CONTESTED, OPEN))
    for kind in (OPEN, REPEAT, CONTESTED):
        chosen = new & (state == kind)
        if chosen.any():
            packed = _packed(kind, anchor[chosen], digest[chosen], doc_id[chosen])
            yield from _cut(packed)


def _in_portions(rows: Iterator[tuple[int, tuple[np.ndarray, ...]]], pass_on: int | None) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for n_bytes, part in rows:
        parts.append(part)
        size += n_bytes
        if size >= PORTION_BYTES:
            yield from _portion(parts, pass_on)
            parts, size = [], 0
    if parts:
        yield from _portion(parts, pass_on)


def _across_tasks(rows: DataFrame, contests: bool) -> DataFrame:
    """(doc_id, digest, contested) of all repeats and, if asked for, of the first holders of digests whose anchor has others."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in chain(chain.from_iterable(map(_cut, batches)), [None]):
            known = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int8)]
            rows = held
            if batch is not None:
                bucket, state, n, least = (c.to_numpy() for c in batch.columns[:4])
                low, digest, doc_id = (unpack_numbers(c, n) for c in batch.columns[4:])
                high = np.repeat(bucket.astype(np.uint64) << BELOW_BUCKET, n)
                digest ^= high
                doc_id = doc_id.view(np.int64) + np.repeat(least, n)
                state = np.repeat(state, n)
                is_open = state == OPEN
                known = [digest[~is_open], doc_id[~is_open], state[~is_open]]
                found = (high | low << BELOW_ANCHOR, digest, doc_id)
                rows = [np.append(h, c[is_open]) for h, c in zip(held, found, strict=True)]
                whole = rows[0] >> BELOW_BUCKET != np.uint64(bucket[-1])  # the last bucket may go on
                held, rows = [c[~whole] for c in rows], [c[whole] for c in rows]
            order = np.lexsort(rows[::-1])
            anchor, digest, doc_id = (c[order] for c in rows)
            new, repeat, _, others = compare_sorted(anchor, digest, doc_id)
            told = new & (repeat | (others > 0) if contests else repeat)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": np.append(known[1], doc_id[told]),
                    "digest": np.append(known[0], digest[told]).view(np.int64),
                    "contested": np.append(known[2] == CONTESTED, ~repeat[told]),
                }
            )

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "doc_id long, digest long, contested boolean")


def _own(digest: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Digests made different for each row, so that the sets of many rows can be searched at once."""
    return digest.view(np.uint64) ^ mixed(row.astype(np.uint64) + np.uint64(1))


def _listed(rows: pa.RecordBatch, name: str) -> np.ndarray:
    """The digests in a column of lists, each with its row."""
    lists = rows.column(name)
    return _own(lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()))


def _repeated_blocks(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                blocks = find_blocks(RollingHash(data), offsets, length)
                yield len(data), (blocks.anchor, blocks.digest, ids[row + blocks.text])

    return _across_tasks(docs.where("doc_id is not null").mapInArrow(lambda batches: _in_portions(rows(batches), 2), BUCKETS), True)


def _repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Repeats among the windows of contested blocks, whose digests are in the column of that name."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for batch in batches:
            batch = batch.filter(batch.column("contested").is_valid())
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                contested = _listed(batch.slice(row, len(offsets) - 1), "contested")
                rolling = RollingHash(data)
                blocks = find_blocks(rolling, offsets, length)
                start, block = windows_of(blocks, np.flatnonzero(np.isin(_own(blocks.digest, blocks.text), contested)))
                digest = rolling.of(start, start + length)
                yield 32 * len(start), (_bucket_bits(digest), digest, ids[row + blocks.text[block]])

    return _across_tasks(docs.mapInArrow(lambda batches: _in_portions(rows(batches), None), BUCKETS), False)


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_bytes", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("kept_bytes", pa.binary()),
        ]
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                marks = batch.slice(row, len(offsets) - 1)
                repeated, contested, windows = (_listed(marks, name) for name in ("repeated", "contested", "windows"))
                rolling = RollingHash(data)
                blocks = find_blocks(rolling, offsets, length)
                own = _own(blocks.digest, blocks.text)
                whole = np.isin(own, repeated)
                start, block = windows_of(blocks, np.flatnonzero(np.isin(own, contested) & ~whole))
                start = start[np.isin(_own(rolling.of(start, start + length), blocks.text[block]), windows)]
                begins, ends = np.append(blocks.first[whole], start), np.append(blocks.last[whole], start) + length
                depth = np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
                covered = np.cumsum(depth) > 0
                spans, kept = [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    cut = covered[a:b]
                    edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).reshape(-1, 2) if cut.any() else ()
                    spans.append([{"start": s, "end": e} for s, e in edges])
                    kept.append((data[a:b][~cut] if len(edges) else data[a:b]).tobytes())
                columns = [batch.column("doc_id").slice(row, len(kept)), np.diff(offsets), spans, kept]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept_bytes binary")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: its size, the byte spans taken out, and the bytes that are left.

    `length` is that of the shortest repeat, at least 20 bytes.
    """
    texts = id_and_text(docs)
    found = written(_repeated_blocks(texts, length), "repeated-blocks")

    def listed(kind: str) -> Column:
        digests = F.collect_set(F.when(F.expr(kind), F.col("digest")))
        return F.when(F.size(digests) > 0, digests)

    # Texts move by shuffle whatever the size of the other side, which grows with them.  Both uses of
    # this table read all its columns, so that Spark shuffles the texts once for both.
    marks = found.groupBy("doc_id").agg(listed("not contested").alias("repeated"), listed("contested").alias("contested"))
    marked = texts.join(marks.hint("merge"), "doc_id", "left")
    windows = _repeated_windows(marked, length).groupBy("doc_id").agg(F.collect_set("digest").alias("windows"))
    return _without_repeats(marked.join(windows.hint("merge"), "doc_id", "left"), length)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are taken out."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
