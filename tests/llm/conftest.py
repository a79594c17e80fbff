"""Small documents with odd rows, invented for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that a user's table may have beside the standard ones.
EXTRA = ", words string, digest string, family long, component long, mix_slot long, kept string"


def made_up_text(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghié") for _ in range(pick.randint(2, 9))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, shared passages, ties, empty and missing values."""
    passage = made_up_text(99, 40)
    long_text = made_up_text(1, 300)
    texts = {
        1: long_text,
        2: long_text + " one more end",
        3: long_text,
        4: made_up_text(4, 60) + passage + made_up_text(5, 30),
        5: "A short start. " + passage + "\n" + passage,
        6: "again " * 400,
        7: "again " * 300 + "x",
        8: "",
        9: None,
        10: "one two",
        11: "One TWO",
        12: made_up_text(12, 20_000),
        13: " \t\n",
        14: "<|endoftext|> é漢字" + passage[:49],
    }
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None) for i, t in texts.items()]
    return rows + [rows[0], rows[3], (None, long_text, None, None, 0), (10, made_up_text(10, 80), "en", "s1", 5)]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    return spark.createDataFrame([(*r, "w", "d", 1, 2, 3, "k") for r in odd_rows], SCHEMA + EXTRA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
