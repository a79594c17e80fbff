"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["result_archive", "export_lines", "export_files", "packed_results"]


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def table_folders() -> list[str]:
    """The sf0.01 tables and, where they exist, the small tables with odd rows."""
    root = data_root().rstrip("/")
    odd = [f for f in (os.path.join(os.path.dirname(root), "odd"), os.path.join(root, "odd")) if os.path.isdir(f)]
    return [os.path.join(root, "sf0.01"), *odd[:1]]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(expected: list[tuple], actual: list[tuple]) -> str | None:
    """None when the two row multisets match (doubles within 1e-9), else a short report."""
    if len(expected) != len(actual):
        return f"row count {len(actual)} != expected {len(expected)}"
    es, as_ = sorted(expected, key=_key), sorted(actual, key=_key)
    for i, (e, a) in enumerate(zip(es, as_)):
        if not _same(e, a):
            return f"row {i}: got {a!r}\n expected {e!r}"
    return None
