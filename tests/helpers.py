"""Helpers for comparing Spark results with oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from moodflow.plans import feed, model, quality, scores, streams, topic, watchlist
from moodflow.sources.tables import TABLE_SCHEMAS

JOB_MODULES = (feed, topic, scores, watchlist, model, streams, quality)


def find_job(name: str):
    """The job function of that name in the plans package."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__:
            return job
    raise KeyError(name)


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def diff_summary(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing from Spark: {missing}\nonly in Spark: {extra}"
