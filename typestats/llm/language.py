"""Log-likelihood of whole documents under a class-factored recurrent language model.

A word's probability is that of its class times that of the word within its class.
Classes are the most frequent two-byte beginnings of words, so also an unseen word has
one.  A recurrent network gives the chances of the classes, and of the most frequent
words in each, from all words before.  What it leaves to the rare words
of a class is shared by their frequency in all training documents.  The network starts
from one task's pass over a bounded number of documents, then every partition trains
it further on all its training documents, and the mean of the results is the model.

The most frequent words travel with the tasks in a table of fixed size; other
words are looked up with a join, each partition's and not each document's words
being counted first.

Defined results: a null text is empty and consists of its end.  A null doc_id
counts as an empty string where documents are divided.  Rows that repeat a doc_id
are scored one by one.  Without any training document all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm import recurrent
from typestats.llm.bytehash import hash_pieces, text_slices
from typestats.llm.shingles import LOWER, words
from typestats.llm.tables import documents, written

BEGINNINGS = 63  # classes of their own; one more for other words, and the end of a text
END_CLASS = BEGINNINGS + 1
REST = recurrent.PLACES - 1  # the place that all rare words of a class share
NO_WORD = -1e9  # logarithm of the share of a place that no word has
END_WORD = 1
END_BEGINNING = -1
FIRST_TEXTS = 1000
TABLE_BITS = 18


@dataclass
class Vocabulary:
    """What the tasks need to know of the corpus; its size does not depend on the corpus."""

    tokens: int
    words: int
    class_of: np.ndarray  # by the first two bytes
    log_shares: np.ndarray  # natural logarithms of the classes' shares, and of the places' in each class
    log_place_shares: np.ndarray
    log_mass: np.ndarray  # by code: log10 of the sum of its words' counts, each plus one
    table_words: np.ndarray  # the most frequent word of each slot
    table_counts: np.ndarray
    table_places: np.ndarray  # its place within its class


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of texts side by side: the first row, word hashes, two-byte beginnings and each text's first word."""
    for row, data, offsets in text_slices(batch.column("text")):
        data = LOWER[data]
        starts, ends, firsts = words(data, offsets)
        letters = np.append(data, np.uint8(0)).astype(np.int64)
        beginning = letters[starts] * 256 + np.where(ends - starts > 1, letters[starts + 1], 0)
        yield row, hash_pieces(data, starts, ends).view(np.int64), beginning, firsts


def count_words(texts: DataFrame) -> DataFrame:
    """(word, beginning, n) over the training documents; every text adds one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            found, begun = [np.full(learn.sum(), END_WORD)], [np.full(learn.sum(), END_BEGINNING)]
            for row, hashes, beginning, firsts in _texts(batch):
                used = np.repeat(learn[row : row + len(firsts) - 1], np.diff(firsts))
                found.append(hashes[used])
                begun.append(beginning[used])
            word, at, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "beginning": np.concatenate(begun)[at], "n": n})

    counts = texts.mapInArrow(count, "word long, beginning long, n long")
    return counts.groupBy("word").agg(F.first("beginning").alias("beginning"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather at most 65,537 beginnings and 2^18 frequent words of the counts."""
    by_beginning = counts.groupBy("beginning").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    beginning, n, distinct = (by_beginning.column(c).to_numpy().astype(np.int64) for c in ("beginning", "n", "words"))
    class_of = np.full(65536, BEGINNINGS)
    real = beginning >= 0
    class_of[beginning[real][np.lexsort((beginning[real], -n[real]))][:BEGINNINGS]] = np.arange(min(BEGINNINGS, real.sum()))
    mass = np.ones(END_CLASS + 1)  # an unseen word counts as one
    np.add.at(mass, np.where(real, class_of[beginning], END_CLASS), n + distinct)

    slot = F.shiftrightunsigned("word", 64 - TABLE_BITS)
    top = (
        counts.groupBy(slot.alias("slot"))
        .agg(F.max(F.struct("n", "word", "beginning")).alias("top"))
        .select("slot", "top.*")
        .toArrow()
    )
    slots, word, count, begun = (top.column(c).to_numpy() for c in ("slot", "word", "n", "beginning"))
    table_words, table_counts = np.zeros(2**TABLE_BITS, np.int64), np.full(2**TABLE_BITS, -1)
    table_words[slots], table_counts[slots] = word, count

    # The most frequent words of each class take its first places, the others share the last one.
    classes = np.where(begun >= 0, class_of[begun], END_CLASS)
    order = np.lexsort((word, -count, classes))
    ranks = np.arange(len(order)) - np.searchsorted(classes[order], classes[order])
    chosen = order[ranks < REST]
    table_places = np.full(2**TABLE_BITS, REST)
    table_places[slots[chosen]] = ranks[ranks < REST]
    place_mass = np.zeros((END_CLASS + 1, recurrent.PLACES))
    place_mass[classes[chosen], ranks[ranks < REST]] = count[chosen] + 1
    place_mass[:, REST] = mass - place_mass.sum(axis=1)
    place_mass[END_CLASS] = np.eye(recurrent.PLACES)[0] * (n[~real].sum() + 1)
    return Vocabulary(
        int(n.sum()),
        int(distinct.sum()),
        class_of,
        np.log(mass / mass.sum()),
        np.where(place_mass > 0, np.log(np.maximum(place_mass, 1) / mass[:, None]), NO_WORD),
        np.log10(np.maximum(place_mass, 1)).ravel(),
        table_words,
        table_counts,
        table_places,
    )


def _codes(batch: pa.RecordBatch, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Class and place of all words of each text, and of its end."""
    out = []
    for _, hashes, beginning, firsts in _texts(batch):
        slots = hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
        places = np.where(vocabulary.table_words[slots] == hashes, vocabulary.table_places[slots], REST)
        codes = vocabulary.class_of[beginning] * recurrent.PLACES + places
        out += [np.append(codes[a:b], END_CLASS * recurrent.PLACES) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return out


def fit(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the network after one pass over all training documents."""
    classes = END_CLASS + 1

    def trainer(start: np.ndarray):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, tokens = recurrent.unflat(start, classes), 0
            for batch in batches:
                if batch.num_rows:
                    sample = _codes(batch, vocabulary)
                    weights, tokens = recurrent.train(weights, sample), tokens + sum(map(len, sample))
            if tokens:
                vector = recurrent.flat(weights).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(vector)), "value": vector * tokens, "tokens": np.full(len(vector), tokens)})

        return train

    weights = recurrent.flat(recurrent.first_weights(vocabulary.log_shares, vocabulary.log_place_shares))
    learn = texts.where("not held_out")
    for part in (learn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_TEXTS).coalesce(1), learn):
        trained = part.select("text").mapInArrow(trainer(weights), "place long, value double, tokens long")
        mean = trained.groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow()
        if mean.num_rows:
            weights = mean.sort_by("place").column("value").to_numpy()
    return weights


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Counts, the score by word frequency alone and the model's score, both as log10, for every document."""
    text = F.coalesce(docs["text"], F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(count_words(texts), "word-counts")
    vocabulary = build_vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, fit(texts, vocabulary)))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, vector = shared.value
        weights, row_id = recurrent.unflat(vector, END_CLASS + 1), TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = _codes(batch, vocabulary)
            history = recurrent.log_likelihood(weights, texts) / np.log(10)
            history -= [vocabulary.log_mass[t].sum() for t in texts]
            known, frequent, others = [], [], []
            for _, hashes, _, firsts in _texts(batch):
                ended = np.insert(hashes, firsts[1:], END_WORD)
                text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts) + 1)
                slots = ended.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
                in_table = (vocabulary.table_words[slots] == ended) & (vocabulary.table_counts[slots] > 0)
                gain = np.log10(vocabulary.table_counts[slots[in_table]] + 1)
                known.append(np.bincount(text[in_table], minlength=len(firsts) - 1))
                frequent.append(np.bincount(text[in_table], gain, len(firsts) - 1))
                rest = np.concatenate([[0], np.cumsum(np.bincount(text[~in_table], minlength=len(firsts) - 1))])
                others += np.split(ended[~in_table], rest[1:-1])
            yield pa.RecordBatch.from_pydict(
                {
                    "row_id": row_id + np.arange(batch.num_rows),
                    "doc_id": batch.column("doc_id"),
                    "held_out": batch.column("held_out"),
                    "n_tokens": np.array([len(t) for t in texts]),
                    "known": np.concatenate(known),
                    "frequent": np.concatenate(frequent),
                    "history": history,
                    "others": pa.array(others, pa.list_(pa.int64())),
                }
            )
            row_id += batch.num_rows

    schema = "row_id long, doc_id long, held_out boolean, n_tokens long, known long, frequent double, history double, others array<long>"
    scored = written(texts.mapInArrow(evaluate, schema), "scored-texts")
    rare = (
        scored.select("row_id", F.explode("others").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    gain = F.col("frequent") + F.coalesce("gain", F.lit(0.0))
    return scored.drop("others").join(rare, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.words + 1))).alias("base_score"),
        (gain + F.col("history")).alias("score"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; about a seventh of them, by a checksum of doc_id, is held out from training."""
    docs = documents(spark, folder)
    checksum = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary"))
    return score(docs, checksum % 7 == 2)
