"""Comparison of Spark results with DuckDB statements over the same feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "loan_daily", "clickstream_monthly", "attribute_history", "financial_history",
    "web_sessions", "profile_history", "balance_history",
]


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(landing_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    return names, rows


def assert_matches_sql(df, landing_dir: str, sql: str, columns: list[str] | None = None) -> None:
    names, expected = sql_rows(landing_dir, sql)
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatches, mismatches[:5]
