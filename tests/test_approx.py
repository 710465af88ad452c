"""Approximate reports checked against brute-force answers computed in Python,
and the hold-out evaluation law on the largest table set."""

import os
from collections import Counter, defaultdict

import pytest

from moodflow.plans import feed, model, topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_authors_within_error(spark, tables):
    posts = feed.parse_feed_posts(spark, tables).select("created_ts", "author_id").collect()
    exact = defaultdict(set)
    lines = Counter()
    for row in posts:
        hour = row.created_ts.replace(minute=0, second=0, microsecond=0)
        lines[hour] += 1
        if row.author_id is not None:
            exact[hour].add(row.author_id)
    got = {r.hour_start: r for r in feed.approx_distinct_authors_per_hour(spark, tables).collect()}
    assert set(got) == set(lines)
    for hour, row in got.items():
        truth = len(exact[hour])
        assert row.posts == lines[hour]
        if truth < 10:
            assert row.authors_est == truth
        else:
            assert abs(row.authors_est - truth) <= 0.05 * truth


def test_quantiles_within_rank_error(spark, tables):
    scores = topic.score_posts_fixed_weights(spark, tables).select("created_ts", "probability").collect()
    per_hour = defaultdict(list)
    for row in scores:
        per_hour[row.created_ts.replace(minute=0, second=0, microsecond=0)].append(row.probability)
    got = {r.hour_start: r for r in topic.approx_sentiment_quantiles_per_hour(spark, tables).collect()}
    assert set(got) == set(per_hour)
    for hour, values in per_hour.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row.messages == n
        for q, estimate in ((0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            lowest = sum(1 for v in values if v < estimate) + 1
            highest = sum(1 for v in values if v <= estimate)
            target = q * n
            assert lowest - (0.01 * n + 1) <= target <= highest + (0.01 * n + 1)


def test_heavy_hitters_within_error(spark, tables):
    words = topic.tokenize_posts(spark, tables).select("filtered_words").collect()
    counts = Counter(w for row in words for w in row.filtered_words)
    total = sum(counts.values())
    got = {r.word: r.est_count for r in topic.approx_word_frequencies(spark, tables).collect()}
    for word, count in counts.items():
        if count >= 0.005 * total:
            assert word in got
        if count < 0.004 * total:
            assert word not in got
    for word, estimate in got.items():
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_hourly_mean_is_weighted_mean_of_minutes(spark, tables):
    minutes = topic.score_posts_fixed_weights(spark, tables).collect()
    sums = defaultdict(float)
    counts = Counter()
    for row in minutes:
        hour = row.created_ts.replace(minute=0, second=0, microsecond=0)
        sums[hour] += row.probability
        counts[hour] += 1
    for row in topic.hourly_sentiment_fixed_weights(spark, tables).collect():
        assert row.messages == counts[row.hour_start]
        assert row.sentiment == pytest.approx(sums[row.hour_start] / counts[row.hour_start], rel=1e-12)


def test_holdout_discriminates_on_the_large_set(spark, data_root):
    row = model.evaluate_sentiment_holdout(spark, os.path.join(data_root, "sf0.1")).first()
    assert row.train_rows >= 1000
    assert row.auc >= 0.7
