"""Speeds made comparable, tags and moving reports against plain versions on small histories."""

from __future__ import annotations

import random

import numpy as np

from typestats.operators.comparison import comparable_speed, tag_effect
from typestats.operators.timeline import report_over_time

KINDS = "mode string, mode2 string, language string"


def test_tag_effect(spark):
    time, words = ("time", "15", None), ("words", "10", "english")
    rows = [
        (1, *time, "new#old", 90.0), (1, *time, "new##new", 80.0), (1, *time, "old", 60.0), (1, *time, None, 50.0), (1, *time, "", None),
        (1, *words, "new", 100.0), (1, *words, "old#new", 20.0),  # never typed without the tag "new"
        (2, *time, "new", 10.0), (2, *words, None, 30.0),
    ]
    found = tag_effect(spark.createDataFrame(rows, f"user_id long, {KINDS}, tags string, wpm double"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "new", 4, 2, 85.0, 55.0),
        (1, "old", 3, 3, 170 / 3, (65 + 65 + 100) / 3),
        (2, "new", 1, 0, None, None),
    }


def _least_squares(rows):
    """User's part plus the average part of kinds in the group, from all rows at once."""
    group = {u: u for u, *_ in rows}
    for _ in group:
        for u, a, *_ in rows:
            group[u] = min(group[v] for v, b, *_ in rows if a == b or u == v)
    users, kinds = sorted(group), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(kinds)))
    for i, (u, kind, _) in enumerate(rows):
        design[i, users.index(u)] = design[i, len(users) + kinds.index(kind)] = 1
    parts = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0]
    out = {}
    for at, u in enumerate(users):
        own = [w for v, _, w in rows if v == u]
        usual = np.mean([parts[len(users) + kinds.index(k)] for v, k, _ in rows if group[v] == group[u]])
        out[u] = group[u], len(own), np.mean(own), parts[at] + usual
    return out


def test_comparable_speed(spark):
    pick = random.Random(5)
    rows = [(u, f"k{pick.choice((u, u + 1, u % 3))}", pick.uniform(30, 150)) for u in range(3, 12) for _ in range(pick.randint(1, 9))]
    rows += [(u, f"chain {u + i}", pick.uniform(30, 150)) for u in range(40, 20, -1) for i in (0, 1)]  # linked only through neighbours
    rows += [(50, "alone", 70.0), (50, "alone", 80.0)]
    table = [(u, "time", k, None, w) for u, k, w in rows] + [(60, "time", "k3", None, None)]
    schema = f"user_id long, {KINDS}, wpm double"
    found = {r[0]: tuple(r)[1:] for r in comparable_speed(spark.createDataFrame(table, schema)).collect()}
    expected = _least_squares(rows)
    assert found.keys() == expected.keys()
    for user, (group, tests, mean, fair) in expected.items():
        assert found[user][:2] == (group, tests)
        assert np.allclose(found[user][2:], (mean, fair), rtol=1e-6)
    assert comparable_speed(spark.createDataFrame([], schema)).count() == 0


def test_report_over_time(spark):
    pick = random.Random(8)
    rows = [(f"{i:03}", i % 7 // 6, pick.choice((None, *range(30))), pick.choice((None, 10.0, 20.0, 30.5, 40.0)), pick.choice((None, 0, 3))) for i in range(150)]
    expected = set()
    for user in (0, 1):
        own = sorted((r for r in rows if r[1] == user), key=lambda r: (-1 if r[2] is None else r[2], r[0]))
        for at, row in enumerate(own):
            seen = own[max(0, at - 9) : at + 1]
            rated = [(r[3], back) for back, r in zip(range(len(seen) - 1, -1, -1), seen, strict=True) if r[3] is not None]
            best, worst = max(rated, default=(None, None)), min(rated, key=lambda x: (x[0], -x[1]), default=(None, None))
            mean = sum(w for w, _ in rated) / len(rated) if rated else None
            expected.add((*row[:3], at + 1, mean, *best, *worst, sum(r[4] or 0 for r in seen) / len(seen)))
    table = spark.createDataFrame(rows, "_id string, user_id long, timestamp long, wpm double, restartCount long")
    assert {tuple(r) for r in report_over_time(table, window=10).collect()} == expected
