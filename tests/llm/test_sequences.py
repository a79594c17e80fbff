"""Packing, mixing, language model and quality rules on small rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from typestats.llm import recurrent
from typestats.llm.language import score
from typestats.llm.mixing import in_mixed_order, mix, schedule
from typestats.llm.packing import END_ID, WINDOW, WindowPacker, pack
from typestats.llm.quality import drop_low_quality, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_token_once(docs, no_docs, odd_rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    pieces = pack(docs, tokenizer_file).collect()
    sent = Counter()
    for r in pieces:
        ids = np.frombuffer(r["token_ids"], np.uint32).tolist()
        assert len(ids) == r["length"]
        sent.update((r["doc_id"], r["start"] + i, token) for i, token in enumerate(ids))
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        expected.update((doc_id, i, token) for i, token in enumerate(ids))
    assert sent == expected
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= WINDOW
    assert pack(no_docs, tokenizer_file).count() == 0


def test_a_source_of_hardly_any_weight_is_packed_at_once():
    packer = WindowPacker({1: 1 - 1e-10, 2: 1e-10}, {}, 0)
    packer.add(1, 10, 0, 3000, np.zeros(3000, np.uint32))
    packer.add(2, 20, 0, 1000, np.zeros(1000, np.uint32))
    packer.run(drain=True)
    assert packer.take(finished_only=False).to_pandas().groupby("doc_id")["length"].sum().to_dict() == {10: 3000, 20: 1000}


def test_packing_keeps_the_weights_of_sources_apart(spark, no_docs, tokenizer_file):
    # Hashed into 1024 queues, some of these sources would share one.
    names = [f"source {i}" for i in range(200)]
    pairs = defaultdict(list)
    for name, queue in spark.createDataFrame([(n,) for n in names], "n string").select("n", F.pmod(F.xxhash64("n"), F.lit(1024))).collect():
        pairs[queue].append(name)
    one, other = next(p for p in pairs.values() if len(p) > 1)[:2]
    rows = [(i, "word " * 500, "en", one if i < 60 else other, 1) for i in range(120)]
    weights = spark.createDataFrame([(one, 3.0), (other, 1.0)], "source string, weight double")
    pieces = pack(spark.createDataFrame(rows, no_docs.schema).coalesce(1), tokenizer_file, weights).collect()
    first = sorted({r["sequence_id"] for r in pieces})[:8]
    sent = Counter()
    for r in pieces:
        if r["sequence_id"] in first:
            sent[r["doc_id"] < 60] += r["length"]
    assert 0.7 < sent[True] / sent.total() < 0.8


def test_schedule_stays_within_a_block_of_every_weight():
    parts = {0: 500_003, 1: 300_007, 2: 150_001, 3: 49_979, 4: 10}
    total = sum(parts.values())
    placed = Counter()
    for queue, k, release, deadline, slot in schedule({q: Fraction(n, 7) for q, n in parts.items()}, dict.fromkeys(parts, 10**9)):
        if slot == 200_000:
            break
        assert release <= slot < deadline and placed[queue] == k
        placed[queue] += 1
        assert all(abs(placed[q] * total - (slot + 1) * n) < total for q, n in parts.items())
    assert sum(placed.values()) == 200_000


def test_schedule_places_every_block_of_sources_that_end_early_or_have_no_weight():
    blocks = {0: 3, 1: 50, 2: 4}
    rows = list(schedule({0: Fraction(9), 1: Fraction(1)}, blocks))
    assert Counter(r[0] for r in rows) == blocks and len({r[4] for r in rows}) == 57
    assert all(release <= slot < deadline for _, _, release, deadline, slot in rows)
    assert [r[0] for r in rows[-4:]] == [2] * 4


def test_many_sources_are_mixed_each_at_its_own_weight(spark, no_docs):
    rows = [(i, "x" * 100, "en", f"source {i % 1500}", 1) for i in range(6000)]
    found = mix(spark.createDataFrame(rows, no_docs.schema), block_bytes=100).select("source_row.source", "mix_slot").collect()
    assert len({r["mix_slot"] for r in found}) == 6000
    for quarter in range(4):
        assert len({r["source"] for r in found if r["mix_slot"] // 1500 == quarter}) == 1500


def test_mixing_keeps_every_row(docs, no_docs, odd_rows):
    rows = mix(docs, block_bytes=500).collect()
    assert Counter(r["source_row"]["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows)
    mixed = in_mixed_order(docs)
    assert mixed.schema == docs.schema and mixed.count() == len(odd_rows)
    assert in_mixed_order(no_docs).count() == 0


def test_one_table_of_weights_sets_the_order_and_the_sequences(spark, no_docs, tokenizer_file, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SOURCE_WEIGHTS", [("a", 3.0), ("b", 1.0)])
    rows = [(i, "word " * 6000, "en", "ab"[i % 2], 1) for i in range(80)]
    docs = corpus_pipeline.source_mixing(spark, spark.createDataFrame(rows, no_docs.schema), "").coalesce(1)
    order = [r["source"] for r in docs.collect()]
    assert 28 <= order[:40].count("a") <= 32
    pieces = corpus_pipeline.packing(spark, docs, "").collect()
    first = sorted({r["sequence_id"] for r in pieces})[:40]
    sent = Counter()
    for r in pieces:
        if r["sequence_id"] in first:
            sent[r["doc_id"] % 2] += r["length"]
    assert 0.7 < sent[0] / sent.total() < 0.8


def test_language_model_counts_and_learns(spark, no_docs, odd_rows):
    order = ["red", "green", "blue", "yellow", "Black", "white"]
    texts = [(i, " ".join(order[(i + k) % 6] for k in range(1000 + i % 7)), None, "s", 1) for i in range(300)]
    rows = spark.createDataFrame(texts + odd_rows[7:11], no_docs.schema)
    found = score(rows, F.col("doc_id") % 4 == 1).collect()
    words = {(r[0], r[1]): [*WORD.findall((r[1] or "").lower()), None] for r in texts + odd_rows[7:11]}
    known = Counter(w for (i, _), ws in words.items() if i % 4 != 1 for w in ws)
    total = sum(known.values())
    expected = Counter(
        (i, len(ws), round(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in ws), 3)) for (i, _), ws in words.items()
    )
    assert Counter((r["doc_id"], r["n_tokens"], round(r["base_score"], 3)) for r in found) == expected
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)  # both are negative
    assert score(no_docs, F.lit(True)).count() == 0


def test_scores_depend_on_the_order_of_words_with_one_beginning(spark, no_docs):
    cycle = ["that", "the", "this", "those"]  # made-up texts whose words all belong to one class
    ordered = [(i, " ".join(cycle[(i + k) % 4] for k in range(400)), None, "s", 1) for i in range(600)]
    mixed = [(1000 + i, " ".join(random.Random(i).sample(cycle * 100, 400)), None, "s", 1) for i in range(5)]
    found = score(spark.createDataFrame(ordered + mixed, no_docs.schema), F.col("doc_id") >= 590).where("held_out").collect()
    per_text = {r["doc_id"]: r["score"] for r in found}
    assert min(s for i, s in per_text.items() if i < 1000) > 0.8 * max(s for i, s in per_text.items() if i >= 1000)


def test_gradients_of_the_network():
    random_state = np.random.default_rng(3)
    weights = recurrent.first_weights(np.zeros(3), np.zeros((3, recurrent.PLACES)))
    weights = {name: value.astype(np.float64) for name, value in weights.items()}
    text = random_state.integers(0, 3 * recurrent.PLACES, 12)
    gradients, _ = recurrent._gradients(weights, np.zeros((1, recurrent.UNITS)), [text[i : i + 1] for i in range(12)])
    for name, value in weights.items():
        for place in random_state.integers(0, value.size, 6):
            sides = []
            for step in (1e-2, -1e-2):
                moved = weights | {name: value.copy()}
                moved[name].flat[place] += step
                sides.append(recurrent.log_likelihood(moved, [text])[0])
            assert abs(gradients[name].flat[place] + (sides[0] - sides[1]) / 2e-2 / 12) < 1e-4


def _counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(docs, no_docs, odd_rows):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge(docs).select("source_row.doc_id", *columns, "base_failed", "kept").collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r[0], *_counts(r[1])) for r in odd_rows)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert drop_low_quality(docs).schema == docs.schema
    assert drop_low_quality(no_docs).count() == 0
