"""Column layout of the result log in its storage shape."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 storage columns of a result log, in storage order, with their types.
STORAGE_FIELDS: list[tuple[str, str]] = [
    ("_id", "string"),
    ("isPb", "string"),
    ("wpm", "double"),
    ("acc", "double"),
    ("rawWpm", "double"),
    ("consistency", "double"),
    ("charStats", "string"),
    ("mode", "string"),
    ("mode2", "string"),
    ("quoteLength", "bigint"),
    ("restartCount", "bigint"),
    ("testDuration", "double"),
    ("afkDuration", "bigint"),
    ("incompleteTestSeconds", "double"),
    ("punctuation", "boolean"),
    ("numbers", "boolean"),
    ("language", "string"),
    ("funbox", "string"),
    ("difficulty", "string"),
    ("lazyMode", "boolean"),
    ("blindMode", "boolean"),
    ("bailedOut", "boolean"),
    ("tags", "string"),
    ("timestamp", "bigint"),
]

STORAGE_COLUMNS: list[str] = [name for name, _ in STORAGE_FIELDS]
STORAGE_TYPES: dict[str, str] = dict(STORAGE_FIELDS)

# The owner column every table carries next to the storage columns.
USER = "user_id"
HISTORY_COLUMNS: list[str] = STORAGE_COLUMNS + [USER]

KEY = "_id"
TIME = "timestamp"
METRIC = "wpm"
RESTARTS = "restartCount"
SENTINEL_COLUMN = "quoteLength"

# Names of the four counters packed into charStats, in order.
COUNTER_NAMES = ["correct", "incorrect", "extra", "missed"]

# Columns whose text type is fixed when export types are otherwise inferred.
FIXED_INFERENCE_TYPES: dict[str, str] = {
    "mode": "string",
    "mode2": "string",
    "isPb": "string",
    "restartCount": "bigint",
    "afkDuration": "bigint",
    "quoteLength": "bigint",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def storage_schema(with_user: bool = False) -> T.StructType:
    fields = [T.StructField(n, _SPARK_TYPES[t], True) for n, t in STORAGE_FIELDS]
    if with_user:
        fields.append(T.StructField(USER, T.LongType(), True))
    return T.StructType(fields)


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]
