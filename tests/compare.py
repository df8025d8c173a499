"""Helpers that run reference SQL in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("game_events_raw", "event_store", "file_deliveries", "cleaning_rules")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the folder's tables registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_report(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing from result: {missing}\nunexpected in result: {extra}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """The DataFrame holds the same columns and the same multiset of rows as the SQL."""
    cols, expected_rows = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    expected = multiset(expected_rows)
    actual = multiset(tuple(r) for r in df.collect())
    assert sum(actual.values()) == sum(expected.values()), (
        f"row count {sum(actual.values())} != {sum(expected.values())}\n"
        + diff_report(expected, actual))
    assert actual == expected, diff_report(expected, actual)
