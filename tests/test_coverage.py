"""Keyword day counts and followed-account coverage, against brute force on hand-built posts.

All posts here are made up for the tests.
"""

import datetime as dt
import re
from collections import defaultdict

from moodflow.operators import feed as feed_ops
from moodflow.operators import watchlist as watch_ops

T0 = dt.datetime(2031, 5, 5, 23, 59, 30)

POSTS = [
    # (post_id, author_id, created_ts, text)
    (1, 10, T0, "Markets RALLY, then crash!"),
    (2, 10, T0 + dt.timedelta(seconds=20), "crash crash crash"),
    (3, 11, T0 + dt.timedelta(seconds=31), "rallying is not a rally_ word"),
    (4, 12, T0 + dt.timedelta(seconds=31), None),
    (5, None, T0 + dt.timedelta(minutes=1), "a rally"),
    (6, 13, T0 + dt.timedelta(days=1), "rally"),
    (6, 13, T0 + dt.timedelta(days=1), "rally"),
    (7, 14, T0 + dt.timedelta(seconds=59), ""),
    (8, 15, T0 + dt.timedelta(seconds=30), "CRASH-rally"),
]


def _posts(spark):
    return spark.createDataFrame(
        POSTS, "post_id BIGINT, author_id BIGINT, created_ts TIMESTAMP, text STRING"
    ).repartition(3)


def _brute_keyword_counts(terms):
    posts, authors = defaultdict(int), defaultdict(set)
    for _, author, ts, text in POSTS:
        words = set(re.findall(r"[a-z0-9_]+", (text or "").lower()))
        for term in terms:
            if term in words:
                posts[(term, ts.date())] += 1
                if author is not None:
                    authors[(term, ts.date())].add(author)
    return {key: (count, len(authors[key])) for key, count in posts.items()}


def test_keyword_daily_counts_match_brute_force(spark):
    got = {
        (r.keyword, r.date): (r.posts, r.authors)
        for r in feed_ops.keyword_daily_counts(_posts(spark), ["Rally", "crash"]).collect()
    }
    assert got == _brute_keyword_counts(["rally", "crash"])
    # Post 8 falls exactly on the next day's midnight.
    assert got[("crash", T0.date())] == (2, 1)
    assert got[("crash", T0.date() + dt.timedelta(days=1))] == (1, 1)


def test_keyword_daily_counts_without_terms_is_empty(spark):
    result = feed_ops.keyword_daily_counts(_posts(spark), [])
    assert result.columns == ["keyword", "date", "posts", "authors"]
    assert result.count() == 0


def _brute_coverage(followed):
    windows = defaultdict(lambda: [0, 0])
    for _, author, ts, _ in POSTS:
        start = ts.replace(second=0, microsecond=0)
        windows[start][0] += 1
        windows[start][1] += author in followed
    return {start: (n, k, k / n) for start, (n, k) in windows.items()}


def test_followed_share_per_window_match_brute_force(spark):
    # Account 10 is listed twice: its posts must still count once.
    watchlist = spark.createDataFrame(
        [(0, "a", 10), (1, "a-again", 10), (2, "c", 13), (3, "d", 15), (4, "e", None)],
        "position BIGINT, name STRING, id BIGINT",
    )
    for n, followed in ((2, {10}), (3, {10, 13}), (None, {10, 13, 15})):
        got = {
            r.window_start: (r.posts, r.followed_posts, r.followed_share)
            for r in watch_ops.followed_share_per_window(_posts(spark), watchlist, n).collect()
        }
        assert got == _brute_coverage(followed), n


def test_top_author_share_ties_and_hot_author(spark):
    from moodflow.operators.windows import top_author_share

    rows = [(7, T0 + dt.timedelta(seconds=s % 30)) for s in range(3000)]  # one author floods the minute
    rows += [(3, T0), (3, T0), (5, T0)]
    rows += [(9, T0 + dt.timedelta(minutes=5)), (4, T0 + dt.timedelta(minutes=5))]  # a tie: 4 wins
    posts = spark.createDataFrame(rows, "author_id BIGINT, created_ts TIMESTAMP").repartition(8)
    got = {r.window_start: tuple(r)[2:] for r in top_author_share(posts).collect()}
    start = T0.replace(second=0)
    assert got[start] == (3003, 7, 3000, 3000 / 3003)
    assert got[start + dt.timedelta(minutes=5)] == (2, 4, 1, 0.5)
    assert len(got) == 2
