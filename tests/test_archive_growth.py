"""The archive across several runs, and parsing at its limits (all rows are made up for the test)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from typestats.functions.stats import exact_mean
from typestats.plans import jobs
from typestats.schema import HISTORY_COLUMNS, STORAGE_COLUMNS
from typestats.operators.merge import to_history_columns
from typestats.sources.exports import parse_export_lines

HEADER = "|".join(STORAGE_COLUMNS)


def _line(**values) -> str:
    return "|".join(str(values.get(c.lstrip("_"), "")) for c in STORAGE_COLUMNS)


def _tables(spark, folder, exports: dict[str, list[str]]) -> str:
    archive = spark.createDataFrame([("a0", 80.0, 1700000000000, 7)], "_id string, wpm double, timestamp long, user_id long")
    to_history_columns(archive).write.parquet(f"{folder}/result_archive.parquet")
    lines = [(path, i, line) for path, body in exports.items() for i, line in enumerate([HEADER, *body])]
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(f"{folder}/export_lines.parquet")
    spark.createDataFrame([(p, 7) for p in exports], "path string, user_id long").write.parquet(f"{folder}/export_files.parquet")
    return folder


def test_tests_of_a_deleted_export_stay(spark, out_dir):
    first = _tables(spark, f"{out_dir}/first", {"/x/results.csv": [_line(id="a1", wpm=90, timestamp=1700000060000)]})
    second = _tables(spark, f"{out_dir}/second", {"/x/results (2).csv": [_line(id="a2", wpm=95, timestamp=1700000120000)]})
    jobs.append_run(spark, first, out_dir=f"{out_dir}/runs")
    os.makedirs(f"{out_dir}/runs/archive/version=00000002")  # a run that broke off leaves no _SUCCESS
    jobs.append_run(spark, second, out_dir=f"{out_dir}/runs")
    saved = spark.read.parquet(f"{out_dir}/runs/archive/version=00000003")
    assert {r["_id"] for r in saved.collect()} == {"a0", "a1", "a2"}


def test_merge_of_files_on_disk(spark, out_dir):
    os.makedirs(f"{out_dir}/in/u7")
    with open(f"{out_dir}/in/u7/results (1).csv", "w") as file:
        file.write(f"{HEADER}\n{_line(id='a1', wpm=90, timestamp=1700000060000)}\r\nbroken\n")
    merged = jobs.merge_export_files(spark, f"{out_dir}/in/*/*.csv", f"{out_dir}/out")
    assert [(r["_id"], r["wpm"]) for r in merged.collect()] == [("a1", 90.0)]
    assert merged.columns == HISTORY_COLUMNS


@pytest.mark.parametrize("limit", [0, 1 << 25])
def test_parse_compiles_and_keeps_every_line(spark, limit):
    shuffled = [*reversed(STORAGE_COLUMNS)]
    rows = [
        ("/a", 0, HEADER),
        ("/a", 1, _line(id="ok", wpm="+1.5e2", restartCount="-3", numbers="True", timestamp="17")),
        ("/a", 2, _line(id="nan", wpm="NaN", timestamp="17")),
        ("/a", 3, _line(id="long", timestamp="9223372036854775808")),
        ("/a", 4, _line(id="yes", numbers="yes", timestamp=" 17")),
        ("/a", 5, "cut|short"),
        ("/b", 0, "|".join(shuffled)),
        ("/b", 1, "|".join(reversed(_line(id="turned", acc="9,5", wpm="x", timestamp="1").split("|")))),
        ("/headless", 1, _line(id="lost", timestamp="1")),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    before = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")  # fail where generated code does not compile
    try:
        got = parse_export_lines(lines, None, broadcast_limit=limit).orderBy("path", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.codegen.fallback", before)
    assert [(r["path"], r["line_no"], r["reason"], r["column"]) for r in got] == [
        ("/a", 1, None, None),
        ("/a", 2, "bad_value", "wpm"),
        ("/a", 3, "bad_value", "timestamp"),
        ("/a", 4, "bad_value", "numbers"),
        ("/a", 5, "field_count", None),
        ("/b", 1, "bad_value", "acc"),
        ("/headless", 1, "field_count", None),
    ]
    assert (got[0]["wpm"], got[0]["restartCount"], got[0]["numbers"], got[0]["acc"]) == (150.0, -3, True, None)


@pytest.mark.parametrize(
    "values, mean", [([1e27, 3e27], 2e27), ([1e-13, 3e-13], 2e-13), ([147.7, None, 150.1], 148.9), ([None], None)]
)
def test_mean_of_values_of_any_size(spark, values, mean):
    got = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_mean(F.col("x"))).first()[0]
    assert got == (mean if mean is None else pytest.approx(mean, rel=1e-15))


def test_reports_store_only_the_columns_they_read(spark, out_dir):
    folder = _tables(spark, f"{out_dir}/t", {"/x/results.csv": [_line(id="a1", wpm=90, timestamp=1700000060000)]})
    assert set(jobs._merged_history(jobs.Tables(spark, folder)).columns) == {"_id", "user_id", "timestamp", "wpm", "restartCount"}
