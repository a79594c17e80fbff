"""Column profiles on tiny tables with nulls, repeats, an empty table and a single row."""

from __future__ import annotations

from typestats.operators.profile import (
    approx_column_cardinality,
    column_cardinality,
    constant_column_profile,
    drop_constant_columns,
)

SCHEMA = "same bigint, all_null bigint, some_null bigint, varied bigint, d double"


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 1, 1, 0.0), (1, None, None, 2, -0.0)], SCHEMA)
    prof = {r["column"]: (r["non_null"], r["is_constant"]) for r in constant_column_profile(df).collect()}
    assert prof == {"same": (2, True), "all_null": (0, True), "some_null": (1, False), "varied": (2, False), "d": (2, True)}
    assert drop_constant_columns(df).columns == ["some_null", "varied"]


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_constant_columns(empty).columns == empty.columns
    one = spark.createDataFrame([(1, None, 1, 1, 1.5)], SCHEMA)
    assert drop_constant_columns(one).columns == []
    assert {r["column"]: r["distinct_values"] for r in column_cardinality(empty).collect()} == {c: 0 for c in empty.columns}


def test_cardinality_counts_null_once(spark):
    df = spark.createDataFrame([(1, None, 1, 1, 1.0), (1, None, None, 2, 1.0), (1, None, None, 3, None)], SCHEMA)
    got = {r["column"]: r["distinct_values"] for r in column_cardinality(df).collect()}
    assert got == {"same": 1, "all_null": 1, "some_null": 2, "varied": 3, "d": 2}
    approx = {r["column"]: r["approx_distinct"] for r in approx_column_cardinality(df).collect()}
    assert approx == {"same": 1, "all_null": 0, "some_null": 1, "varied": 3, "d": 1}


def test_approx_within_five_percent(spark):
    df = spark.range(0, 20000).selectExpr("id % 5000 as a", "cast(id as string) as b")
    got = {r["column"]: r["approx_distinct"] for r in approx_column_cardinality(df).collect()}
    assert abs(got["a"] - 5000) <= 250 and abs(got["b"] - 20000) <= 1000
