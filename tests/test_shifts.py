"""Words explain the change of sentiment exactly, on real messages and on made-up ones."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodflow.operators.windows import word_contributions
from moodflow.plans import topic


def test_contributions_sum_to_the_change_in_log_odds(spark, data_root):
    tables = f"{data_root}/odd"
    odds = F.ln(F.col("probability") / (1 - F.col("probability")))
    hours = {
        r["hour"]: r["odds"]
        for r in topic.score_posts(spark, tables).groupBy(F.date_trunc("hour", "created_ts").alias("hour")).agg(F.avg(odds).alias("odds")).collect()
    }
    changes = defaultdict(float)
    rows = topic.explain_sentiment_shifts(spark, tables).collect()
    for r in rows:
        changes[r["hour_start"]] += r["contribution"]
        assert r["share"] > 0 or r["previous_share"] > 0
    assert len({(r["hour_start"], r["word"]) for r in rows}) == len(rows)
    ordered = sorted(hours)
    assert len(ordered) > 20 and ordered[0] not in changes
    for before, hour in zip(ordered, ordered[1:]):
        assert changes[hour] == pytest.approx(hours[hour] - hours[before], abs=1e-9)


def test_shares_of_made_up_messages(spark):
    at = lambda hour: dt.datetime(2031, 5, 5, hour, 30)
    messages = [(at(1), ["good", "day"]), (at(1), []), (at(4), ["good", "good", "bad", "odd"]), (at(5), [])]
    weights = spark.createDataFrame([("good", 2.0), ("bad", -1.0), ("day", 0.5), ("never", 1.0)], "word string, weight double")
    found = word_contributions(spark.createDataFrame(messages, "created_ts timestamp, words array<string>"), weights)
    assert sorted((r["window_start"].hour, *r[1:]) for r in found.collect()) == [
        (4, "bad", 0.25, 0.0, -1.0, -0.25), (4, "day", 0.0, 0.25, 0.5, -0.125), (4, "good", 0.5, 0.25, 2.0, 0.5),
        (5, "bad", 0.0, 0.25, -1.0, 0.25), (5, "good", 0.0, 0.5, 2.0, -1.0),
    ]
