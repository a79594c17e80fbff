"""Rankings against brute-force Python on small tables with one hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from typestats.operators.ranking import falling, index_within, newest_first, oldest_first, rising, running_before, top_n_per_group


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    n = 0
    # user 1 is hot: it holds about half of all rows; time ties and null times included
    for user, count in [(1, 600), (2, 200), (3, 1), (4, 90), (5, 300)]:
        for _ in range(count):
            n += 1
            t = None if rnd.random() < 0.02 else rnd.randrange(0, 400) * 1000
            rows.append((user, f"{n:024x}", t, rnd.choice([None, 50.0, 60.5, rnd.uniform(20, 200)])))
    return rows


def _newest_key(r):
    # newest first: time descending with null last, then id descending
    return (r[2] is None, -(r[2] or 0), tuple(-ord(c) for c in r[1]))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_index_within_is_gap_free_and_ordered(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double").repartition(5)
    got = {r["_id"]: r["index"] for r in index_within(df, ["user_id"], newest_first(), falling("timestamp"), slices=parts).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == u], key=_newest_key)
        want.update({r[1]: i for i, r in enumerate(mine)})
    assert got == want


def test_global_index(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double")
    got = {r["_id"]: r["index"] for r in index_within(df, [], oldest_first(), rising("timestamp"), slices=7).collect()}
    order = sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[1]))
    assert got == {r[1]: i for i, r in enumerate(order)}


@pytest.mark.parametrize("slices", [1, 4])
def test_top_n_per_group(spark, slices):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double").repartition(6)
    got = {(r["user_id"], r["_rank"]): r["_id"] for r in top_n_per_group(df, ["user_id"], newest_first(), 25, slices=slices).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == u], key=_newest_key)[:25]
        want.update({(u, i): r[1] for i, r in enumerate(mine)})
    assert got == want


def test_global_top_n(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double")
    got = [r["_id"] for r in top_n_per_group(df, [], newest_first(), 10).orderBy("_rank").collect()]
    assert got == [r[1] for r in sorted(rows, key=_newest_key)[:10]]


def test_shapes_round_trip(spark):
    from typestats.operators.shapes import to_analysis_shape, to_storage_shape

    rows = [r for r in _rows(2) if r[2] is not None]
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double")
    analysis = df.transform(to_analysis_shape)
    assert dict(analysis.dtypes)["timestamp"] == "timestamp"
    back = analysis.transform(to_storage_shape)
    assert sorted(back.select("_id", "timestamp", "wpm", "user_id").collect()) == sorted(df.select("_id", "timestamp", "wpm", "user_id").collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_running_max_of_earlier_rows(spark, parts):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "user_id bigint, _id string, timestamp bigint, wpm double").repartition(3)
    got = {r["_id"]: r["prev"] for r in running_before(df, ["user_id"], oldest_first(), rising("timestamp"), F.col("wpm"), "prev", F.max, slices=parts).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        best = None
        for r in sorted([r for r in rows if r[0] == u], key=lambda r: (r[2] is not None, r[2] or 0, r[1])):
            want[r[1]] = best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
    assert got == want


def test_full_rows_move_once(spark):
    """Numbering shuffles the rows once; the other exchanges carry counts per slice."""
    df = spark.createDataFrame(_rows(4), "user_id bigint, _id string, timestamp bigint, wpm double")
    plan = index_within(df, ["user_id"], newest_first(), falling("timestamp"))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("_slice" in line for line in moved) == 2 and len(moved) == 3
    assert plan.count("_id#") > 0 and "rangepartitioning" not in plan
