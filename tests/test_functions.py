"""Column functions against plain Python statements of the same rules."""

from __future__ import annotations


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from typestats.functions.encoding import (
    counters_columns,
    counters_struct,
    flag_to_boolean,
    join_counters,
    pack_hex_id,
    packed_id_status,
    unpack_hex_id,
)
from typestats.functions.timefn import round_to_second, truncate_to_second


def _plain_repr(x: float) -> str:
    """Python's shortest round-trip digits, written without an exponent."""
    r = repr(x)
    if "e" not in r and "E" not in r:
        return r
    from decimal import Decimal

    d = format(Decimal(r), "f")
    return d if "." in d else d + ".0"


def test_time_to_second(spark):
    df = spark.createDataFrame([(1700000060500,), (1700000120499,), (1700000240999,), (1700000000000,), (None,)], "t bigint")
    rows = df.select(round_to_second(F.col("t")), truncate_to_second(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (1700000061000, 1700000060000),
        (1700000120000, 1700000120000),
        (1700000241000, 1700000240000),
        (1700000000000, 1700000000000),
        (None, None),
    ]


def test_flag_to_boolean(spark):
    df = spark.createDataFrame([("true",), ("True",), ("false",), (None,)], "f string")
    assert [r[0] for r in df.select(flag_to_boolean(F.col("f"))).collect()] == [True, False, False, False]


def test_counters_split_and_join(spark):
    df = spark.createDataFrame([("188,2,1,0",), ("40000,1",), (None,)], "c string")
    cols = [r for r in df.select(*counters_columns(F.col("c"), ["a", "b", "x", "y"])).collect()]
    assert [tuple(r) for r in cols] == [(188, 2, 1, 0), (40000, 1, None, None), (None, None, None, None)]
    back = df.select(join_counters(counters_struct(F.col("c"))).alias("j")).collect()
    assert [r[0] for r in back] == ["188,2,1,0", "40000,1", None]


HEX_CASES = [
    ("6553f100a1b2ffffffffffff", 111411200041394, 281474976710655),
    ("6553f13ca1b20000000000ff", 111411203973554, 255),
    ("000000000000000000000000", 0, 0),
    ("6553F13CA1B20000000000FF", 111411203973554, 255),
]


def test_hex_ids_pack_and_restore(spark):
    df = spark.createDataFrame([(h,) for h, _, _ in HEX_CASES], "id string")
    packed = df.select(pack_hex_id(F.col("id")).alias("p"))
    rows = packed.select("p.high", "p.low", unpack_hex_id(F.col("p")), packed_id_status(F.col("p"))).collect()
    for (h, hi, lo), r in zip(HEX_CASES, rows):
        assert (r[0], r[1], r[2], r[3]) == (hi, lo, h.lower(), "ok")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=16**24 - 1), min_size=1, max_size=30))
def test_hex_round_trip(spark, ids):
    texts = [format(i, "024x") for i in ids]
    df = spark.createDataFrame([(t,) for t in texts], "id string")
    back = [r[0] for r in df.select(unpack_hex_id(pack_hex_id(F.col("id")))).collect()]
    assert back == texts


def test_bad_hex_id_fails(spark):
    df = spark.createDataFrame([("6553f100a1b2zzzzzzzzzzzz",)], "id string")
    with pytest.raises(PySparkException):
        df.select(pack_hex_id(F.col("id")).alias("p")).collect()


def test_packed_status(spark):
    rows = [((1, 2),), ((-1, 2),), ((16**12, 0),), ((None, 3),), (None,)]
    df = spark.createDataFrame(rows, "p struct<high: bigint, low: bigint>")
    got = df.select(packed_id_status(F.col("p")), unpack_hex_id(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [
        ("ok", "000000000001000000000002"),
        ("out_of_range", None),
        ("out_of_range", None),
        ("null", None),
        ("null", None),
    ]


def test_utc_month_edges(spark):
    import datetime as dt

    from typestats.operators.summary import utc_month

    times = [-1, 0, 1709251199999, 1709251200000, 1735689599999, None]
    df = spark.createDataFrame([(t,) for t in times], "t bigint")
    got = [r[0] for r in df.select(utc_month(F.col("t"))).collect()]
    assert got == [dt.date(1969, 12, 1), dt.date(1970, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1),
                   dt.date(2024, 12, 1), None]


def test_rounding_at_the_ends_of_the_range(spark):
    top, low = 2**63 - 1, -(2**63)
    df = spark.createDataFrame([(top,), (top - 1000,), (low,), (-500,), (-501,)], "t bigint")
    rounded = [r[0] for r in df.select(round_to_second(F.col("t"))).collect()]
    assert rounded == [top // 1000 * 1000, top // 1000 * 1000, -(-low // 1000 * 1000), 0, -1000]
