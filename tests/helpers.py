"""Test helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

SOURCE_TABLES = ("airports", "annual_traffic", "screened_monthly", "airline_monthly")


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    cols, rows = run_sql(folder, sql)
    assert list(df.columns) == list(cols)
    got, want = as_multiset(df.collect()), as_multiset(rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, f"only in Spark: {list(extra)[:3]}; only in SQL: {list(missing)[:3]}"
