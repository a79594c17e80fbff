"""Sessions, gaps, suspect tests and standings on small histories with values worked out by hand."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from typestats.operators.merge import compare_versions, merge_counting_changes, merge_history, merge_into_merged, to_history_columns, trial_merges
from typestats.operators.outliers import suspect_results
from typestats.operators.standings import user_standings
from typestats.operators.timeline import practice_sessions, uncovered_time
from typestats.schema import HISTORY_COLUMNS, STORAGE_TYPES, USER

MINUTE = 60_000


def test_practice_sessions(spark):
    rows = [  # (id, user, minute, speed, restarts)
        ("a", 1, 0, 50.0, 1), ("b", 1, 0, 70.0, None), ("c", 1, 30, None, 2),  # exactly 30 minutes go on
        ("d", 1, 61, 90.0, 0),  # 31 minutes begin a new session
        ("e", 1, None, 99.0, 9), ("f", 2, 5, None, None),
    ]
    table = [(i, u, None if m is None else m * MINUTE, w, r) for i, u, m, w, r in rows]
    found = practice_sessions(spark.createDataFrame(table, "_id string, user_id long, timestamp long, wpm double, restartCount long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 61 * MINUTE, 61 * MINUTE, 1, 90.0, 90.0, 0.0),
        (1, 1, 0, 30 * MINUTE, 3, 60.0, 70.0, 1.0),
        (2, 0, 5 * MINUTE, 5 * MINUTE, 1, None, None, 0.0),
    ]


def test_uncovered_time(spark):
    spans = [(1, 0, 10), (1, 2, 4), (1, 10, 12), (1, 13, 20), (1, 25, 25), (1, 13, 14), (2, 5, 6), (3, None, None)]
    found = uncovered_time(spark.createDataFrame(spans, "user_id long, start long, end long"))
    assert sorted(map(tuple, found.collect())) == [(1, 12, 13), (1, 20, 25)]


def test_suspect_results(spark):
    # user 1: speeds 1 to 29 and 100; median 15.5, distances 0.5, 0.5, 1.5, .. 13.5, 14.5 and 84.5, their median 7.5
    rows = [(f"{i:02}", 1, i, float(i)) for i in range(1, 30)] + [("99", 1, None, 100.0), ("98", 1, 5, None)]
    rows += [(f"b{i}", 2, i, 50.0) for i in range(40)] + [("b99", 2, 1, 500.0)]  # spread 0
    rows += [(f"c{i}", 3, i, float(i)) for i in range(28)] + [("c99", 3, 1, 5000.0)]  # one test short of 30
    found = suspect_results(spark.createDataFrame(rows, "_id string, user_id long, timestamp long, wpm double"))
    assert [tuple(r) for r in found.collect()] == [("99", 1, None, 100.0, 15.5, 84.5 / 7.5)]


def test_user_standings(spark):
    rows = [(1, 90.0), (1, 80.0), (2, 90.0), (3, 70.0), (4, 95.0), (5, None)]
    table = [("time", None, "english", u, w) for u, w in rows] + [("time", "15", "english", 3, 10.0)]
    found = user_standings(spark.createDataFrame(table, "mode string, mode2 string, language string, user_id long, wpm double"))
    assert {tuple(r) for r in found.collect()} == {
        ("time", None, "english", 4, 95.0, 1, 4, 1.0),
        ("time", None, "english", 1, 90.0, 2, 4, 1 / 3),
        ("time", None, "english", 2, 90.0, 2, 4, 1 / 3),
        ("time", None, "english", 3, 70.0, 4, 4, 0.0),
        ("time", "15", "english", 3, 10.0, 1, 1, None),
    }


def test_compare_versions(spark):
    schema = "_id string, wpm double, tags string"
    before = to_history_columns(spark.createDataFrame([("a", 1.0, None), ("b", 2.0, None), ("c", None, "x")], schema))
    after = to_history_columns(spark.createDataFrame([("a", 1.0, None), ("b", 2.5, None), ("c", None, "y"), ("d", None, None)], schema))
    assert tuple(compare_versions(before, after).first()) == (1, 2, 4)
    assert tuple(compare_versions(after, after).first()) == (0, 0, 4)


def test_trial_merges(spark):
    schema = "path string, _id string, wpm double, tags string, timestamp long, quoteLength long"
    archive = to_history_columns(spark.createDataFrame([("", "a", 5.0, "x", 1000, None), ("", "b", 5.0, None, 1000, 7)], schema))
    rows = [
        ("same", "a", 5.0, "x", 1499, -1), ("same", "a", 4.0, None, None, None),  # smaller values and nulls change nothing
        ("faster", "a", 5.5, "x", 1000, None), ("faster", "b", 1.0, None, 1000, 7),
        ("tagged", "b", None, "y", None, None),
        ("new", "c", None, None, None, None), ("new", "c", 1.0, None, None, None), ("new", None, 1.0, None, None, None),
    ]
    missing = [F.lit(None).cast("bigint" if c == USER else STORAGE_TYPES[c]).alias(c) for c in HISTORY_COLUMNS if c not in schema]
    found = trial_merges(archive, spark.createDataFrame(rows, schema).select("*", *missing))
    assert {tuple(r) for r in found.collect()} == {("same", 1, 0, 0), ("faster", 2, 0, 1), ("tagged", 1, 0, 1), ("new", 2, 2, 0)}


def test_merge_counts_its_changes_in_the_same_pass(spark):
    row = "_id string, wpm double, acc double, quoteLength long, timestamp long, user_id long"
    old = [("a", 80.0, None, None, 1000, 1), ("b", 70.0, 9.0, None, 2000, 1), ("c", 60.0, 9.0, None, 3000, 1)]
    new = [("a", 80.0, 9.0, -1, 1000, 1), ("b", 10.0, None, -1, 2000, 1), ("d", 50.0, 9.0, 5, 4000, 1), ("d", 50.0, 9.0, 5, 4000, 1)]
    saved, arrived = merge_history(spark.createDataFrame(old, row), None), spark.createDataFrame(new, row)
    changes = Observation()
    got = merge_counting_changes(saved, arrived, changes)
    want = merge_history(saved, arrived)
    assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())
    assert changes.get == {"new_tests": 1, "changed_tests": 1, "total_tests": 4}


def test_a_merged_archive_is_shuffled_once_and_not_grouped_again(spark):
    row = "_id string, wpm double, tags string, timestamp long, user_id long"
    saved = merge_history(spark.createDataFrame([("a", 80.0, None, 1000, 1), (None, 70.0, "x", 2000, 1), ("c", float("nan"), "y", None, 1)], row), None)
    arrived = spark.createDataFrame([(None, 75.0, "b", 2400, 2), ("c", 1.0, "z", 3000, 1), ("d", None, None, None, 1), ("d", 5.0, None, None, 1)], row)
    got = merge_into_merged(saved, arrived)
    assert sorted(map(str, got.collect())) == sorted(map(str, merge_history(saved, arrived).collect()))
    kept = saved.select("*").localCheckpoint()
    plan = merge_into_merged(kept, arrived)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1  # the export rows alone
