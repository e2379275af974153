"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB over views app_users, app_events and payments of ``tables_dir``."""
    con = duckdb.connect()
    for name in ("app_users", "app_events", "payments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return ("raw", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("raw", v.replace(tzinfo=None))
    return ("raw", v)


def _sort_key(row):
    return tuple((v is None, str(v[1]) if v is not None else "") for v in row)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, spark_columns, ref_columns, ref_rows) -> None:
    """Equal column names and equal rows as multisets (numbers to 1e-9)."""
    assert list(spark_columns) == list(ref_columns), (spark_columns, ref_columns)
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in ref_rows), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
