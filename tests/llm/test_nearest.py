"""Highest inner products against a brute-force version."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from typestats.llm.nearest import needed_radius, top_inner_products

SCHEMA = "id long, vector array<double>, rank int, cell int"


def _expected(queries, vectors, k):
    found = Counter()
    usable = [(i, v) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, q in queries:
        if i is None or q is None or not all(x is not None and math.isfinite(x) for x in q):
            continue
        scores = sorted((-float(sum(a * b for a, b in zip(q, v))), j) for j, v in usable if j != i)
        found.update((i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1))
    return found


def _vectors(seed, n, dims):
    """Clusters of whole numbers with ties, copies and odd rows, made up for this test."""
    pick = random.Random(seed)
    centers = [[pick.randint(-40, 40) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [float(x + pick.randint(-3, 3)) for x in pick.choice(centers)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(40)]
    return rows + [(n + 50, None), (n + 51, [1.0, None]), (n + 52, [math.nan] * dims), (n + 53, [math.inf] + [0.0] * (dims - 1)),
                   (None, rows[1][1]), (n + 54, []), (n + 55, [9.0]), (n + 56, [0.0] * dims), rows[3], rows[3]]


@pytest.mark.parametrize(("dims", "k", "pivots", "block"), [(3, 5, 16, 4096), (8, 20, 64, 50), (2, 700, 4, 4096), (5, 1, 1, 7)])
def test_top_inner_products(spark, dims, k, pivots, block):
    rows = _vectors(dims, 500, dims)
    queries = rows[::7] + rows[-10:]
    tables = [spark.createDataFrame([(*r, 1, 2) for r in part], SCHEMA).repartition(3) for part in (queries, rows)]
    found = top_inner_products(*tables, k=k, most_pivots=pivots, block=block)
    assert Counter(map(tuple, found.collect())) == _expected(queries, rows, k)


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, 2)], SCHEMA)
    none = rows.where("false")
    for queries, vectors in ((rows, none), (none, rows), (none, none), (rows, rows)):
        assert top_inner_products(queries, vectors).count() == 0


def test_far_cells_are_not_needed():
    """Queries of one cluster need no vectors near the pivots of another."""
    pivots = np.array([[100.0, 0.0], [99.0, 1.0], [-100.0, 0.0]])
    need = needed_radius(np.array([[50.0, 1.0]]), np.array([7]), pivots, np.array([1, 2, 3]), k=2)
    assert need[0] < 5 < 150 < need[2]
