"""Comparing query results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = (
    "user_changes", "view_events", "history_records", "person_directory",
    "detail_requests", "registry_schemas", "committed_offsets",
)


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    """``(equal, message)`` comparing a DataFrame and SQL as multisets of rows."""
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a = Counter(tuple(norm(x) for x in r) for r in got)
    b = Counter(tuple(norm(x) for x in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return False, f"got {len(got)} expected {len(expected)}; extra {extra}; missing {missing}"
