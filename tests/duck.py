"""DuckDB helpers for comparing a query with its reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet") and f[:-8] in sql:
            # A table, not a view: over a Parquet view, isnan() can miss NaN.
            con.execute(f"CREATE TABLE {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-6) -> None:
    """The Spark result equals the DuckDB result as a multiset (doubles to 1e-6 relative)."""
    cols, ref = duck_rows(tables_dir, sql)
    assert spark_df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref), key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for name, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x)), (name, a, b)
            else:
                assert x == y, (name, a, b)
