"""A hot author and a burst hour: results stay exact and hot keys are reduced
before any shuffle.  All lines here are made up for the tests."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodflow.operators import feed as feed_ops
from moodflow.operators import watchlist as watch_ops
from moodflow.operators.windows import daily_counts

HOT = 4242
T0 = dt.datetime(2031, 5, 5, 0, 0, 0)


def _lines(n=3000):
    rows = []
    for i in range(n):
        author = HOT if i % 3 == 0 else 1000 + i % 97
        burst = i % 5 != 0
        at = T0 + (dt.timedelta(seconds=i % 3600) if burst else dt.timedelta(hours=1 + i % 48))
        created = at.strftime("%a %b %d %H:%M:%S +0000 %Y")
        lang = "en" if i % 4 else "de"
        raw = json.dumps({"created_at": created, "id": 10**18 + i, "lang": lang, "user": {"id": author},
                          "text": f"rally crash word{i % 13}"})
        rows.append((at, raw, author, lang, at.replace(minute=0, second=0)))
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    rows = _lines()
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "received_at TIMESTAMP, raw STRING").repartition(16)
    return feed_ops.annotate_feed_lines(df), rows


def test_coverage_of_a_hot_author_is_exact_and_reduced_map_side(spark, lines):
    annotated, rows = lines
    watchlist = spark.createDataFrame([(0, "hot", HOT), (1, "other", 1005)], "position BIGINT, name STRING, id BIGINT")
    accounts = spark.createDataFrame([(HOT,)], "account_id BIGINT")
    result = watch_ops.watchlist_coverage(watchlist, feed_ops.feed_posts(annotated), accounts)
    got = {r.id: (r.posts, r.en_posts, r.in_directory) for r in result.collect()}
    posts = Counter(r[2] for r in rows)
    en = Counter(r[2] for r in rows if r[3] == "en")
    assert got == {HOT: (posts[HOT], en[HOT], True), 1005: (posts[1005], en[1005], False)}
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "partial_count" in plan


def test_daily_distinct_authors_with_a_hot_author(spark, lines):
    annotated, rows = lines
    got = {(r.date, r.lang): (r.posts, r.authors) for r in daily_counts(feed_ops.feed_posts(annotated)).collect()}
    posts = Counter((r[0].date(), r[3]) for r in rows)
    authors = defaultdict(set)
    for r in rows:
        authors[(r[0].date(), r[3])].add(r[2])
    assert got == {k: (posts[k], len(authors[k])) for k in posts}


def test_followed_posts_with_a_hot_author_without_a_broadcast_hint(spark, lines):
    annotated, rows = lines
    watchlist = spark.createDataFrame([(i, f"n{i}", 1000 + i) for i in range(97)] + [(97, "hot", HOT)],
                                      "position BIGINT, name STRING, id BIGINT")
    kept = watch_ops.filter_followed(feed_ops.feed_posts(annotated), watchlist)
    assert kept.count() == len(rows)
    by_author = {r.author_id: r["count"] for r in kept.groupBy("author_id").count().collect()}
    assert by_author[HOT] == sum(1 for r in rows if r[2] == HOT)
    assert kept.where(F.col("author_id").isNull()).count() == 0
