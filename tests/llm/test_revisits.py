"""Revisit resolution against a search through all records; the crawl here is made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.llm.revisits import FIXED_HEADERS, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>, body string"


@pytest.mark.parametrize("url, page", [
    ("HTTP://www.Example.com:80/a/?utm_source=x&b=2&a=1#top", "example.com/a?a=1&b=2"),
    ("https://example.com", "example.com"), ("https://example.com/?ref=x", "example.com"), ("", ""), (None, None),
])
def test_canonical_urls(spark, url, page):
    assert spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u"))).first()[0] == page


def test_revisits_match_a_search_through_all_records(spark):
    rng = np.random.default_rng(8)
    start = dt.datetime(2031, 5, 5)
    rows = []
    for i in range(400):
        full, tag = rng.random() < 0.4, rng.choice(["a", "b", None])
        headers = {"content-length": str(i), "age": str(i)} | ({"etag": f'"{tag}"'} if tag else {"last-modified": "x"})
        url = None if i == 5 else f"http://e.com/{min(int(rng.integers(8)), 3)}"
        at = None if i == 6 else start + dt.timedelta(hours=int(rng.integers(60)))
        rows.append((i, url, at, "response" if full else "revisit", None if i == 7 else headers, f"body {i}" if full else None))
    found = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == "revisit"}
    for number, url, at, kind, headers, _ in rows:
        if kind == "response":
            continue
        got = found[number]
        earlier = [r for r in rows if r[3] == "response" and url and at and r[1] == url and r[2] and r[2] < at]
        if not earlier:
            assert (got["outcome"], got["response_id"], got["body"]) == ("missing", None, None)
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        stored, own = best[4] or {}, headers or {}
        mark = "etag" if "etag" in stored and "etag" in own else "last-modified"
        known = mark in stored and mark in own
        want = ("resolved" if stored[mark] == own[mark] else "changed") if known else "unvalidated"
        assert (got["outcome"], got["response_id"]) == (want, best[0])
        if want == "resolved":
            assert got["body"] == best[5]
            assert got["headers"] == stored | {k: v for k, v in own.items() if k not in FIXED_HEADERS}


def test_no_records(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
