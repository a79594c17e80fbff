"""Collocations against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from typestats.llm.phrases import collocations


def _expected(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * seen[p[i:j]]
        }
        rated = []
        for p, a in frequent.items():
            cuts = [(2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in covered:
                rated.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        n = sum(a for p, a in seen.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def _texts():
    """Texts of few words, so that many phrases repeat, made up for this test."""
    pick = random.Random(5)
    words = ["new", "York", "of", "the", "é漢", "a", "in-so", "x1", "city", "A"]
    rows = [(pick.choice(["en", "fr", None, ""]), "".join(
        pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for _ in range(pick.randint(0, 60)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", " \t"), (None, "..."), rows[0], rows[0]]


@pytest.mark.parametrize(("shards", "least", "top"), [(1, 5, 2000), (3, 12, 2000), (4, 30, 7)])
def test_collocations(spark, shards, least, top):
    rows = _texts()
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    assert {tuple(r) for r in collocations(docs, least, top, shards).collect()} == _expected(rows, least, top)


def test_long_text_and_no_text(spark):
    pick = random.Random(8)
    text = " ".join(pick.choice(["one", "two", "three", "four", "fifty-five"]) + pick.choice(["", "", "", ";"]) for _ in range(500_000))
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    assert len(text) > 2_500_000
    assert {tuple(r) for r in collocations(docs).collect()} == _expected([("en", text)], 30, 2000)
    assert collocations(docs.where("false")).count() == 0
