"""Packing documents into training sequences whose tokens keep the mixture of sources.

Documents wait in one queue per source.  Rounds of deficit round-robin hand every
queue credit for its share of a window and let it send tokens while its credit
lasts; unspent credit stays with the queue, so a source that falls short in one
window makes up for it in the next.  The stream of tokens is cut into windows.

Each input partition packs what it can keep on target.  What is left once a
source runs dry goes, together with each source's unspent credit, to a second
pass over evenly mixed remains, which packs everything.  Only the last window of
a task of this pass is padded.

Defined results: a null text is an empty document, which still has its end token.
A null source is a source of its own.  Rows that repeat a doc_id are packed as
documents of their own.  An empty table gives no sequences.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.tables import documents, source_key, weights_by_source, written
from typestats.llm.tokens import load_encoding, token_ids

WINDOW = 2048
END_ID = 1
PACKET = 256  # a queue saves up credit for a piece of this size, unless a document ends before
SLACK = 4 * WINDOW  # credit that an empty queue may gather before its partition waits for more input
REMAINS_PER_TASK = 8_000_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("queue", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, queue long, sequence_id long, offset long, token_ids binary"


class WindowPacker:
    """Deficit round-robin over queues of documents, cut into windows."""

    def __init__(self, shares: dict[int, float], credit: dict[int, float], first_sequence: int) -> None:
        self.quanta = {q: WINDOW * share for q, share in shares.items() if share > 0}
        self.credit = {q: credit.get(q, 0.0) for q in self.quanta}
        self.waiting: dict[int, deque] = {q: deque() for q in self.quanta}
        self.sequence, self.offset = first_sequence, 0
        self.out: list[tuple] = []

    def add(self, queue: int, doc_id: int | None, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        if queue not in self.waiting:  # a source without weight goes out as the others leave room
            self.quanta[queue], self.credit[queue], self.waiting[queue] = 1.0, 0.0, deque()
        self.waiting[queue].append((doc_id, start, doc_tokens, ids))

    def _send(self, queue: int, size: int) -> None:
        """Move tokens of the queue's first document into the current window and those after it."""
        doc_id, start, doc_tokens, ids = self.waiting[queue].popleft()
        if size < len(ids):
            self.waiting[queue].appendleft((doc_id, start + size, doc_tokens, ids[size:]))
        at = 0
        while at < size:
            n = min(size - at, WINDOW - self.offset)
            self.out.append((doc_id, start + at, n, doc_tokens, queue, self.sequence, self.offset, ids[at : at + n].tobytes()))
            at, self.offset = at + n, self.offset + n
            if self.offset == WINDOW:
                self.sequence, self.offset = self.sequence + 1, 0

    def run(self, drain: bool) -> None:
        """Play rounds until a source has run dry or, to drain, until all queues are empty."""
        while any(self.waiting.values()) and (drain or self._on_target()):
            rounds = self._idle_rounds() if drain else 1
            for queue, quantum in self.quanta.items():
                self.credit[queue] += quantum * rounds
                waiting = self.waiting[queue]
                while waiting and self.credit[queue] >= (size := min(PACKET, len(waiting[0][3]))):
                    size = max(size, min(int(self.credit[queue]), len(waiting[0][3])))
                    self.credit[queue] -= size
                    self._send(queue, size)

    def _idle_rounds(self) -> int:
        """Rounds until some queue can send again, so that those in between need not be played one by one."""
        missing = ((min(PACKET, len(w[0][3])) - self.credit[q]) / self.quanta[q] for q, w in self.waiting.items() if w)
        return max(1, math.ceil(min(missing)))

    def _on_target(self) -> bool:
        return all(waiting or self.credit[q] <= SLACK for q, waiting in self.waiting.items())

    def rest(self) -> None:
        """Report what still waits, and the unfinished window, as pieces without a sequence."""
        while self.offset and self.out and self.out[-1][5] == self.sequence:
            doc_id, start, n, doc_tokens, queue, _, _, ids = self.out.pop()
            self.waiting[queue].appendleft((doc_id, start, doc_tokens, np.frombuffer(ids, np.uint32)))
        for queue, waiting in self.waiting.items():
            for doc_id, start, doc_tokens, ids in waiting:
                self.out.append((doc_id, start, len(ids), doc_tokens, queue, None, None, ids.tobytes()))
            waiting.clear()

    def take(self, finished_only: bool = True) -> pa.RecordBatch:
        """Rows so far; those of the unfinished window stay for `rest`."""
        keep = len(self.out)
        while finished_only and keep and self.out[keep - 1][5] == self.sequence:
            keep -= 1
        rows, self.out = self.out[:keep], self.out[keep:]
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in PIECES]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def pack(docs: DataFrame, tokenizer: str, weights: DataFrame | None = None) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences.

    `weights` has rows of (source, weight); by default every source weighs as
    much as its texts, so all windows look like the whole corpus.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"), source_key(docs["source"]).alias("queue")
    )
    exact = weights_by_source(docs.select("source", F.octet_length("text").alias("weight")) if weights is None else weights)
    total = sum(exact.values()) or 1
    shares = {q: float(weight / total) for q, weight in sorted(exact.items())}

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        packer = WindowPacker(shares, {}, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text, queue in zip(*batch.columns, strict=True):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(END_ID))
                packer.add(queue.as_py(), doc_id.as_py(), 0, len(ids), ids)
            packer.run(drain=False)
            yield packer.take()
        packer.rest()
        yield packer.take(finished_only=False)

    first = written(texts.mapInArrow(pack_partition, PIECES_DDL), "packed-windows")
    sent = first.groupBy("queue").agg(
        F.sum(F.when(F.col("sequence_id").isNotNull(), F.col("length"))).alias("sent"),
        F.sum(F.when(F.col("sequence_id").isNull(), F.col("length"))).alias("left"),
    )
    totals = {r["queue"]: (r["sent"] or 0, r["left"] or 0) for r in sent.collect()}
    all_sent, left = (sum(t[i] for t in totals.values()) for i in (0, 1))
    tasks = max(1, -(-left // REMAINS_PER_TASK))
    owed = {q: (share * all_sent - totals.get(q, (0, 0))[0]) / tasks for q, share in shares.items()}

    def pack_remains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(shares, owed, TaskContext.get().partitionId() << 33 | 1 << 32)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["queue"], row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["token_ids"], np.uint32))
        packer.run(drain=True)
        yield packer.take(finished_only=False)

    remains = (
        first.where("sequence_id is null")
        .repartition(tasks, F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(F.xxhash64("start", "doc_id"), "doc_id", "start", "token_ids")
    )
    return first.where("sequence_id is not null").unionByName(remains.mapInArrow(pack_remains, PIECES_DDL)).drop("queue")


def padded_length(tokens: int) -> int:
    """Length that a sequence of so many tokens is padded to: none at a power of two, else the full window."""
    return tokens if tokens & (tokens - 1) == 0 else WINDOW


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents with the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(documents(spark, folder), tokenizer).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
