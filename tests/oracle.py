"""Compare a Spark result with the reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("season_lines", "order_lines", "shoppers", "stores", "products",
          "market_records", "pos_feed", "past_receipts")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_part(v):
    if v is None:
        return (1, 0, "")
    if isinstance(v, bool):
        return (0, 1, str(v))
    if isinstance(v, (int, float, Decimal)):
        return (0, 0, float(v))
    return (0, 1, str(v))


def _key(row):
    return tuple(_sort_part(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-9):
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, ""


def check_against_sql(df, sql: str, base: str, rel: float = 1e-9):
    con = duck(base)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected, rel)
    assert ok, why
