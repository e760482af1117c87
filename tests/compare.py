"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("case_apply", "case_accept", "case_transact", "case_rating", "days_off", "accounts", "posts",
          "comments", "interactions", "login_log", "web_log", "feed_raw", "platform_log", "platform_items",
          "settings", "post_edits")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows_of(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(rec[i]) for i in idx) for rec in rows), key=_key)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    recs = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(recs, key=_key)


def assert_same(df, base: str, sql: str) -> None:
    columns = df.columns
    names, rows = duckdb_rows(base, sql)
    expected = rows_of(names, rows, columns)
    actual = spark_rows(df, columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
