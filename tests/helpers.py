"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("silver_posts", "gold_counts", "bronze_lines", "feed_lines", "track_lists", "events")


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def assert_same_rows(expected: collections.Counter, got: collections.Counter, label: str = "") -> None:
    if expected != got:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{label}: expected {sum(expected.values())} rows, got {sum(got.values())}\n"
            f"missing: {missing}\nextra: {extra}"
        )
