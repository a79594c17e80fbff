"""The merge and the reports on a small hand-made history (all rows are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from typestats.operators import summary
from typestats.operators.merge import merge_conflicts, merge_history, to_history_columns
from typestats.schema import STORAGE_COLUMNS
from typestats.sources.exports import export_manifest, latest_export, parse_export_lines, read_exports_validated

COLS = ["_id", "isPb", "wpm", "mode2", "quoteLength", "restartCount", "timestamp"]
ARCHIVE = [
    ("a1", None, 100.0, "60", None, 0, 1700000000000),
    ("a2", "true", 150.5, "15", None, 2, 1700000061000),
]
EXPORTS = {
    "/x/u7/results.csv": [("a2", None, "150.5", "15", "-1", "2", "1700000060500"), ("a3", None, "120.0", "60", "-1", None, "1700000120499")],
    "/x/u7/results (2).csv": [("a3", None, "120.0", "60", "-1", None, "1700000120499"), ("a4", "false", "90.25", "60", "2", "3", "1700000180500")],
    "/x/u7/results(10).csv": [("a4", "true", "89.0", "120", "-1", "300", "1700000180000"), ("a5", None, "150.5", "15", "0", "1", "1700000240999")],
}


def _line(values: dict) -> str:
    return "|".join("" if values.get(c) is None else str(values[c]) for c in STORAGE_COLUMNS)


@pytest.fixture(scope="module")
def inputs(spark):
    archive = spark.createDataFrame(
        [dict(zip(COLS, r), user_id=7) for r in ARCHIVE],
        "_id string, isPb string, wpm double, mode2 string, quoteLength bigint, restartCount bigint, timestamp bigint, user_id bigint",
    )
    lines = []
    for path, rows in EXPORTS.items():
        lines.append((path, 0, "|".join(STORAGE_COLUMNS)))
        for i, r in enumerate(rows, start=1):
            lines.append((path, i, _line(dict(zip(COLS, r)))))
    lines_df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    files = spark.createDataFrame([(p, 7) for p in EXPORTS], "path string, user_id bigint")
    return to_history_columns(archive), lines_df, files


def test_merge(spark, inputs):
    archive, lines, files = inputs
    merged = merge_history(archive, read_exports_validated(lines, files))
    got = {r["_id"]: (r["isPb"], r["wpm"], r["mode2"], r["quoteLength"], r["restartCount"], r["timestamp"]) for r in merged.collect()}
    assert got == {
        "a1": (None, 100.0, "60", None, 0, 1700000000000),
        "a2": ("true", 150.5, "15", None, 2, 1700000061000),
        "a3": (None, 120.0, "60", None, None, 1700000120000),
        "a4": ("true", 90.25, "60", 2, 300, 1700000181000),
        "a5": (None, 150.5, "15", 0, 1, 1700000241000),
    }
    truncated = {r["_id"]: r["timestamp"] for r in merge_history(archive, read_exports_validated(lines, files), "truncate").collect()}
    assert truncated == {"a1": 1700000000000, "a2": 1700000061000, "a3": 1700000120000, "a4": 1700000180000, "a5": 1700000240000}


def test_merge_is_idempotent_and_order_free(spark, inputs):
    archive, lines, files = inputs
    rows = read_exports_validated(lines, files)
    once = merge_history(archive, rows)
    twice = merge_history(once, rows.unionByName(rows))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_empty_global_summary(spark, inputs):
    archive, _, _ = inputs
    empty = archive.where(F.lit(False))
    rows = summary.summarize(empty, []).collect()
    assert len(rows) == 1 and rows[0]["total_rows"] == 0 and rows[0]["best_wpm"] is None
    assert summary.summarize(empty, ["user_id"]).count() == 0


def test_latest_and_manifest(spark, inputs):
    _, lines, files = inputs
    latest = latest_export(files).collect()
    assert [(r["path"], r["seq"]) for r in latest] == [("/x/u7/results(10).csv", 10)]
    seqs = {r["path"]: r["seq"] for r in export_manifest(lines, files).collect()}
    assert seqs == {"/x/u7/results.csv": 0, "/x/u7/results (2).csv": 2, "/x/u7/results(10).csv": 10}


def test_conflicts(spark, inputs):
    archive, lines, files = inputs
    got = {r["_id"]: (r["versions"], r["mixed"]) for r in merge_conflicts(archive, read_exports_validated(lines, files)).collect()}
    # a2 differs only in isPb; a4's merged row takes isPb and restarts from different files
    assert got == {"a2": (2, False), "a4": (2, True)}


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_parse_rules(spark, broadcast_limit):
    # a limit of 0 takes the shuffle join, a large one the broadcast of the headers
    header = "|".join(STORAGE_COLUMNS)
    swapped = "|".join(["wpm", "_id"] + [c for c in STORAGE_COLUMNS if c not in ("wpm", "_id")])
    good = {c: None for c in STORAGE_COLUMNS} | {"_id": "b1", "wpm": "88.5", "punctuation": "True", "timestamp": "5"}
    rows = [
        ("/f/a.csv", 0, header + "\r"),
        ("/f/a.csv", 1, _line(good) + "\r"),
        ("/f/a.csv", 2, ""),
        ("/f/a.csv", 3, _line(good | {"wpm": "88,5"})),
        ("/f/a.csv", 4, _line(good | {"timestamp": "5.5", "acc": "x"})),
        ("/f/a.csv", 5, "b9|1.0"),
        ("/f/b.csv", 0, swapped),
        ("/f/b.csv", 1, "|".join(["70.25", "b2"] + [""] * 22)),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    parsed = {(r["path"], r["line_no"]): r for r in parse_export_lines(lines, None, broadcast_limit).collect()}
    assert parsed[("/f/a.csv", 1)]["reason"] is None and parsed[("/f/a.csv", 1)]["punctuation"] is True
    assert parsed[("/f/a.csv", 3)]["column"] == "wpm"
    assert parsed[("/f/a.csv", 4)]["column"] == "acc"
    assert (parsed[("/f/a.csv", 5)]["reason"], parsed[("/f/a.csv", 5)]["column"]) == ("field_count", None)
    assert ("/f/a.csv", 2) not in parsed
    b = parsed[("/f/b.csv", 1)]
    assert (b["_id"], b["wpm"], b["reason"]) == ("b2", 70.25, None)
