"""Spelling variants against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

from typestats.llm.variants import one_edit_pairs, spelling_variants, word_list


def _one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def _expected(words, min_length, min_count, dominance):
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= min_count}
    letters = set("".join(n))
    near = {w: _one_edit(w, letters) & set(n) for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= dominance * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_word_list(spark):
    texts = ["Straße, NAÏVE x2y\nÉa×b", None, "", "漢字😀 ab", "a" * 70_000 + " " + "Word é" * 40_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter(map(tuple, word_list(docs).collect()))
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    assert found == Counter((i, w) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))


def test_spelling_variants(spark):
    pick = random.Random(3)
    bases = ["".join(pick.choice("abé") for _ in range(pick.randint(5, 11))) for _ in range(60)]
    words = []
    for base in bases:
        words += [base] * pick.choice([1, 5, 30, 200, 1500])
        for other in pick.sample(sorted(_one_edit(base, "abé")), 8):
            words += [other] * pick.choice([1, 4, 5, 6, 40])
    words += ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["aaaaaaaa"] * 125 + ["aaaaaaaaa"] * 625 + ["y" * 3000] * 9 + ["y" * 3001] * 60
    table = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int")
    for limits in ((6, 5, 5), (5, 1, 2)):
        found = [tuple(r) for r in spelling_variants(table, *limits).collect()]
        assert len(found) == len(set(found))
        assert set(found) == _expected(words, *limits)
    assert spelling_variants(table.where("false")).count() == 0


def test_common_endings(spark):
    """Thousands of words that share their second half."""
    pick = random.Random(4)
    words = sorted({"".join(pick.choice("abcdefghij") for _ in range(8)) + "amente" + "amente"[:2] for _ in range(2000)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert one_edit_pairs(table).count() == sum(len(_one_edit(w, "abcdefghij") & set(words)) for w in words) // 2
