"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables.

Both sides are compared as multisets of rows of plain Python values; doubles
compare with a tight relative tolerance, because the engines may add in a
different order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ratings", "movies", "tags", "rating_feed")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duck_connect(folder)
    try:
        return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def _plain(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((2, str(v)))
        elif isinstance(v, (int, float)):
            key.append((1, f"{round(float(v), 6):+030.6f}"))
        else:
            key.append((3, str(v)))
    return key


def _same(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(got) == len(expected), f"{label}: {len(got)} rows, expected {len(expected)}"
    a = sorted(got, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: row width {len(x)}, expected {len(y)}"
        assert all(_same(u, v) for u, v in zip(x, y)), f"{label}: row {i}: {x} != {y}"
