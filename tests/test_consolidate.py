"""Consolidated exports: every valid row once, numbered per user newest first, written as readable exports."""

from __future__ import annotations

import os

import pytest

from compare import diff
from typestats.plans import jobs
from typestats.plans.tables import Tables
from typestats.sources.exports import read_exports_validated


def test_the_saved_parse_keeps_the_text_of_unreadable_lines_only(spark, out_dir):
    lines = spark.createDataFrame([("a", 0, "_id|wpm"), ("a", 1, "61800a|50"), ("a", 2, "61800b|fast")], "path string, line_no long, line string")  # made up for the test
    parsed = jobs._parsed_once(lines, None, out_dir)
    assert {(r["_id"], r["line"]) for r in parsed.collect()} == {("61800a", None), ("61800b", "61800b|fast")}
    assert [r["line"] for r in spark.read.parquet(f"{out_dir}/quarantine/*").collect()] == ["61800b|fast"]
