"""Collocations of each language, from phrases found by dynamic itemset counting.

The texts are dealt into shards, which are scanned in a cycle.  Words are counted from
the first scan on.  As soon as both shorter phrases inside a phrase (without its last
word, without its first) have reached the threshold, the phrase joins the count, in
the middle of a cycle if need be, and leaves it after every shard was seen once.  So
phrases of different lengths are counted side by side, and phrases that cannot be
frequent are never counted.

Tasks learn what to count from a table of fixed size: one byte for each slot of phrase
hashes, with the scan at which a phrase of that slot reached the threshold.  Phrases
that share a slot are counted without need; nothing is missed, and the results do not
depend on the size of the table.  Phrases are counted by 64-bit hashes.  Each count
carries the id of one text with the phrase, from which it is spelled out in the end.

Defined results: a null text counts as empty, a null language as `und`.  Repeated rows
count each time.  Long texts are read in overlapping portions of a megabyte.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typestats.llm.bytehash import SLICE_BYTES, hash_pieces, mixed, text_slices
from typestats.llm.shingles import LOWER
from typestats.llm.tables import Scratch, documents

MOST_WORDS = 4
SLOT_BITS = 24
NEVER = 255
BUFFERED = 4_000_000  # phrases that a task holds before it hands on their counts
WITHIN, BETWEEN = 1, 2
BREAKS = np.zeros(256, np.uint8)
BREAKS[list(b" \t")] = WITHIN  # between the words of a piece
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = BETWEEN  # between pieces; no phrase crosses one
STEP = np.uint64(0xD6E8FEB86659FD93)


class Portion(NamedTuple):
    """Lower-cased bytes with the bounds of their words, each word's piece and text, and how many words were seen before."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    rows: np.ndarray
    seen: int


def portions(texts: pa.Array) -> Iterator[Portion]:
    """All words of the texts; a portion repeats the last words of the one before if a text runs on."""
    for row, data, offsets in text_slices(texts):
        data = LOWER[data]
        at = new = 0
        while new < len(data):
            end = min(new + SLICE_BYTES, len(data))
            while end < len(data) and not BREAKS[data[end]]:
                end += 1
            part, first = data[at:end], np.zeros(end - at + 1, bool)
            first[offsets[(offsets >= at) & (offsets <= end)] - at] = True
            kind = BREAKS[part]
            inside = np.concatenate([[False], kind == 0, [False]])
            starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
            pieces = np.cumsum((kind == BETWEEN) | first[:-1])[starts]
            rows = row + np.searchsorted(offsets, starts + at, "right") - 1
            yield Portion(part, starts, ends, pieces, rows, int(np.searchsorted(starts, new - at)))
            at += int(starts[-MOST_WORDS + 1 :][0]) if len(starts) else end - at
            new = end


def phrase_keys(part: Portion, languages: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words: the hash of the phrase that starts at each word, and whether it is a new one within a piece."""
    words = mixed(hash_pieces(part.data, part.starts, part.ends) + languages[part.rows])
    keys = words
    for size in range(1, MOST_WORDS + 1):
        if size > 1:
            keys = keys[:-1] * STEP + words[size - 1 :]
        whole = part.pieces[size - 1 :] == part.pieces[: len(keys)]
        whole[: max(0, part.seen - size + 1)] = False
        yield size, keys, whole


def language_codes(languages: pa.Array) -> np.ndarray:
    """A 64-bit number for the language of each row."""
    coded = languages.dictionary_encode()
    names = [name.encode() + b"\0" for name in coded.dictionary.to_pylist()]
    ends = np.cumsum([len(name) for name in names])
    hashes = hash_pieces(np.frombuffer(b"".join(names), np.uint8), ends - [len(name) for name in names], ends)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def slots_of(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - SLOT_BITS)


def _scan(shard: DataFrame, since: Broadcast, step: int, shards: int) -> DataFrame:
    """Counts of the phrases in their cycle: (key, tag, n, source).

    The tag holds the number of words and the scan they began with; the source is
    a text that has the phrase.  Under tag 0 stand the words of a whole language.
    """

    def counts(keys: np.ndarray, tags: np.ndarray, sources: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "tag": tags.astype(np.int32), "n": n.astype(np.int64), "source": sources})

    def combined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, tags, sources = map(np.concatenate, zip(*found, strict=True))
        keys, places, n = np.unique(keys, return_index=True, return_counts=True)
        return counts(keys, tags[places], sources[places], n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = since.value
        found, held = [], 0
        for batch in batches:
            languages, ids = language_codes(batch.column("lang")), batch.column("text_id").to_numpy()
            words = np.zeros(len(ids), np.int64)
            for part in portions(batch.column("text")):
                words += np.bincount(part.rows[part.seen :], minlength=len(ids))
                starts = np.zeros(len(part.starts) + 1, np.uint8)
                for size, phrases, whole in phrase_keys(part, languages):
                    starts = np.maximum(starts[:-1], starts[1:]) if size > 1 else starts[1:]
                    live = np.flatnonzero(whole & (starts <= step) & (step < starts.astype(np.int16) + shards))
                    found.append((phrases[live], starts[live].astype(np.int32) * 8 + size, ids[part.rows[live]]))
                    held += len(live)
                    if size < MOST_WORDS:
                        starts = table[slots_of(phrases)]
            if step < shards and len(ids):
                codes, places, inverse = np.unique(languages, return_index=True, return_inverse=True)
                yield counts(codes, np.zeros(len(codes)), ids[places], np.bincount(inverse, words))
            if held > BUFFERED:
                yield combined(found)
                found, held = [], 0
        if held:
            yield combined(found)

    return shard.select("text_id", "lang", "text").mapInArrow(count, "key long, tag int, n long, source long")


def _marked(phrases: DataFrame) -> np.ndarray:
    """Which slots hold one of the phrases, built in tasks as bitmaps of 4 KB."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1
    maps = phrases.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros((1 << SLOT_BITS) // 32768 * 4096, np.uint8)
    for row in maps.collect():  # 2 MB at most
        found[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(found, bitorder="little").view(bool)


def _find_frequent(texts: DataFrame, scratch: Scratch, least: int, shards: int) -> DataFrame:
    """(key, tag, n, source) of all phrases that occur `least` times or more, and of every language."""
    context = texts.sparkSession.sparkContext
    since = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    counted, step, latest = None, 0, 0
    while step < latest + shards:  # what became countable last still has its cycle to complete
        table = context.broadcast(since)
        new = _scan(texts.where(F.col("shard") == step % shards), table, step, shards)
        both = new if counted is None else new.unionByName(counted)
        sums = both.groupBy("key", "tag").agg(F.sum("n").alias("n"), F.min("source").alias("source"))
        open_cycle = F.shiftright("tag", 3) + shards > step + 1
        counted = scratch.write(sums.where((F.col("n") >= least) | (F.col("tag") == 0) | open_cycle), f"phrase-counts-{step}")
        if step:
            scratch.remove(f"phrase-counts-{step - 1}")
        table.destroy()
        growing = counted.where((F.col("n") >= least) & (F.col("tag") > 0) & (F.col("tag") % 8 < MOST_WORDS))
        fresh = _marked(growing) & (since == NEVER)
        step += 1
        if fresh.any():
            since[fresh] = latest = step
    return counted


def _spelled(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """(key, lang, phrase): each phrase read from its source text, and an empty phrase for each language."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, languages = language_codes(batch.column("lang")), batch.column("lang")
            wanted = batch.column("keys").flatten().to_numpy().view(np.uint64)
            names = {int(code): (row, "") for row, code in enumerate(codes)}
            for part in portions(batch.column("text")):
                for size, phrases, whole in phrase_keys(part, codes):
                    at = np.flatnonzero(whole)
                    keys, places = np.unique(phrases[at], return_index=True)
                    asked = np.isin(keys, wanted)
                    for key, i in zip(keys[asked].tolist(), at[places[asked]].tolist(), strict=True):
                        if key not in names:
                            text = b" ".join(part.data[part.starts[j] : part.ends[j]].tobytes() for j in range(i, i + size))
                            names[key] = (int(part.rows[i]), text.decode())
            rows, phrases = zip(*map(names.__getitem__, wanted.tolist()), strict=True) if len(wanted) else ((), ())
            yield pa.RecordBatch.from_pydict(
                {"key": wanted.view(np.int64), "lang": languages.take(pa.array(rows, pa.int64())), "phrase": pa.array(phrases, pa.string())}
            )

    asked = frequent.groupBy(F.col("source").alias("text_id")).agg(F.collect_list("key").alias("keys"))
    return texts.join(asked, "text_id").select("lang", "text", "keys").mapInArrow(spell, "key long, lang string, phrase string")


def phrase_counts(docs: DataFrame, least: int = 30, shards: int = 4) -> DataFrame:
    """(lang, phrase, n) for every phrase of up to four words that occurs `least` times or more.

    The row with an empty phrase has the number of all words of the language.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("text_id"),
    ).withColumn("shard", (F.col("text_id") % shards).cast("int"))
    scratch = Scratch(docs.sparkSession)
    texts = scratch.write(texts, "phrase-shards", by="shard")
    frequent = _find_frequent(texts, scratch, least, shards)
    named = frequent.select("key", "n").join(_spelled(texts, frequent), "key").select("lang", "phrase", "n")
    counts = scratch.write(named, "phrases")
    scratch.remove("phrase-shards")
    return counts


def _exact(column: Column) -> Column:
    return column.cast("decimal(19,0)")


def _inner(words: Column, start: int, size: int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: score, l and r."""
    words = F.split("phrase", " ")
    cuts = range(1, MOST_WORDS)
    sides = F.array(
        *[F.when(F.size(words) > k, F.struct(F.lit(k).alias("cut"), F.lit("l").alias("side"), _inner(words, 1, k).alias("part"))) for k in cuts],
        *[F.when(F.size(words) > k, F.struct(F.lit(k).alias("cut"), F.lit("r").alias("side"), _inner(words, k + 1, MOST_WORDS).alias("part"))) for k in cuts],
    )
    parts = phrases.select("lang", "phrase", "a", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("s")).select("lang", "phrase", "a", "s.*")
    known = counts.select("lang", F.col("phrase").alias("part"), "n")
    side = {(k, s): F.max(F.when((F.col("cut") == k) & (F.col("side") == s), F.col("n"))).alias(f"{s}{k}") for k in cuts for s in "lr"}
    sums = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a").agg(*side.values())
    sums = sums.withColumns({f"sum{k}": _exact(F.col(f"l{k}")) + _exact(F.col(f"r{k}")) for k in cuts})
    scores = [
        F.when(F.col(f"l{k}").isNotNull(), F.struct(F.expr(f"(cast(a as decimal(19,0)) * 2000000) div sum{k}").alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in cuts
    ]
    return sums.select("lang", "phrase", "a", F.array_min(F.filter(F.array(*scores), lambda x: x.isNotNull())).alias("s")).select("lang", "phrase", "a", "s.l", "s.r", "s.score")


def _largest_around(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, around): the count of the most frequent longer phrase that holds the phrase."""
    words = F.split("phrase", " ")
    spans = [(start, size) for size in range(2, MOST_WORDS) for start in range(1, MOST_WORDS - size + 2)]
    inner = F.array(*[F.when((F.size(words) > size) & (F.size(words) >= start + size - 1), _inner(words, start, size)) for start, size in spans])
    held = phrases.select("lang", "a", F.explode(F.filter(inner, lambda x: x.isNotNull())).alias("phrase"))
    return held.groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, shards: int = 4) -> DataFrame:
    """The `top` phrases of two to four words of each language whose words belong together most.

    A phrase found `a` times is cut in two parts, found `l` and `r` times; its score is
    2,000,000 a / (l + r) at the cut where that is lowest.  A phrase goes if a longer
    one around it makes up 80 % of it or more.  `n` is the number of the language's words.
    """
    counts = phrase_counts(docs, least, shards)
    phrases = counts.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a")
    scored = _scored(phrases, counts).join(_largest_around(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.col("around").isNull() | (_exact(F.col("around")) * 100 < _exact(F.col("a")) * 80))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents table."""
    return collocations(documents(spark, folder))
