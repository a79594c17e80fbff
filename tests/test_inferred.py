"""Export reading with inferred column types, on small files built here."""

from __future__ import annotations

from typestats.schema import FIXED_INFERENCE_TYPES, STORAGE_COLUMNS
from typestats.sources.exports import read_exports_inferred

BASE = {
    "_id": "a" * 23 + "1", "isPb": "true", "wpm": "100.5", "acc": "98", "rawWpm": "101", "consistency": "80.1",
    "charStats": "1,2,3,4", "mode": "time", "mode2": "15", "quoteLength": "-1", "restartCount": "0",
    "testDuration": "15.0", "afkDuration": "0", "incompleteTestSeconds": "0", "punctuation": "false",
    "numbers": "False", "language": "english", "funbox": "none", "difficulty": "normal", "lazyMode": "false",
    "blindMode": "false", "bailedOut": "false", "tags": "", "timestamp": "1700000000000",
}


def _line(header: list[str], **changes) -> str:
    row = {**BASE, **changes}
    return "|".join(row[c] for c in header)


def test_inferred_types_and_fixed_overrides(spark):
    swapped = list(STORAGE_COLUMNS)
    a, b = swapped.index("wpm"), swapped.index("acc")
    swapped[a], swapped[b] = swapped[b], swapped[a]
    plain = list(STORAGE_COLUMNS)
    lines = [
        ("f/1.csv", 0, "|".join(plain)),
        ("f/1.csv", 1, _line(plain)),
        ("f/1.csv", 2, _line(plain, _id="a" * 23 + "2", wpm="90", acc="97", numbers="true", restartCount="x")),
        ("f/1.csv", 3, ""),
        ("f/1.csv", 4, "short|line"),
        # a file whose header names wpm and acc in the other order
        ("f/2.csv", 0, "|".join(swapped)),
        ("f/2.csv", 1, _line(swapped, _id="a" * 23 + "3", wpm="120.25", acc="99", mode2="60")),
    ]
    df_lines = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    files = spark.createDataFrame([("f/1.csv", 7), ("f/2.csv", 7)], "path string, user_id bigint")
    got = read_exports_inferred(df_lines, files, FIXED_INFERENCE_TYPES)
    types = dict(got.dtypes)

    assert types["wpm"] == "double"
    assert types["acc"] == "bigint"
    assert types["timestamp"] == "bigint"
    assert types["numbers"] == "boolean"
    assert types["tags"] == "string"
    for c, t in FIXED_INFERENCE_TYPES.items():
        assert types[c] == t

    rows = {r["_id"][-1]: r for r in got.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["1"]["wpm"] == 100.5 and rows["2"]["wpm"] == 90.0 and rows["3"]["wpm"] == 120.25
    assert rows["3"]["acc"] == 99
    assert rows["1"]["numbers"] is False and rows["2"]["numbers"] is True
    assert rows["2"]["restartCount"] is None and rows["1"]["restartCount"] == 0
    assert rows["1"]["mode2"] == "15" and rows["3"]["mode2"] == "60"
    assert rows["1"]["tags"] is None
    assert all(r["user_id"] == 7 for r in rows.values())
