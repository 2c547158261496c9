"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLE_NAMES = ["case_records", "case_revisions", "image_files", "metadata_exports", "view_lookup"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _coarse(v):
    """A sort key that puts nearly equal floats next to each other."""
    if isinstance(v, float):
        return (1, round(v, 3))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0, repr(v)) if v is None else (3, repr(type(v)), v)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (any order; floats equal to ~1e-9 relative)."""
    a, b = norm_rows(spark_rows), norm_rows(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    left = sorted(only_a.elements(), key=lambda r: tuple(_coarse(v) for v in r))
    right = sorted(only_b.elements(), key=lambda r: tuple(_coarse(v) for v in r))
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return ""
    return f"spark-only {len(left)}: {left[:limit]}\nsql-only {len(right)}: {right[:limit]}"
