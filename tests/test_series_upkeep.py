"""Alerts, repairs and refreshes that keep the published series and the watchlist right.

All posts, scores and handles are made up for the tests.
"""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from moodflow.operators import scores as score_ops
from moodflow.operators import watchlist as watch_ops
from moodflow.plans import scores as score_plans
from moodflow.plans import watchlist as watch_plans
from moodflow.sources.tables import read_table

START = dt.datetime(2031, 5, 5)


def _points(spark, values):
    rows = [(0, i, START, f"[{i:04d}]", START + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "partition INT, offset BIGINT, published_at TIMESTAMP, id STRING, window_end TIMESTAMP, sentiment_score DOUBLE"
    )


def test_alerts_are_the_same_however_the_series_is_cut(spark):
    values = [0.5 + 0.01 * (i * 7 % 5) for i in range(120)]
    values[60], values[5] = 0.9, 0.9
    for stretch in (7, 50, 10_000):
        rows = sorted(score_ops.shift_alerts(_points(spark, values), stretch=stretch).collect())
        assert len(rows) == len(values)
        assert [int(r.id[1:-1]) for r in rows if r.alert] == [60]
        for i, row in enumerate(rows):
            before = values[max(0, i - 30):i]
            if len(before) < 10:
                assert row.baseline_mean is None and row.baseline_sd is None
            else:
                assert row.baseline_mean == pytest.approx(statistics.mean(before))
                assert row.baseline_sd == pytest.approx(statistics.stdev(before))


def test_a_steady_series_raises_no_alert(spark):
    assert score_ops.shift_alerts(_points(spark, [0.1] * 40)).where("alert").count() == 0
    assert score_ops.shift_alerts(_points(spark, [0.1] * 40 + [0.11])).where("alert").count() == 1


def test_published_repairs_leave_nothing_to_repair(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    first = score_plans.repair_published_series(spark, source, str(tmp_path / "first"))
    counts = {r.action: r["count"] for r in first.groupBy("action").count().collect()}
    assert counts.get("revise", 0) + counts.get("publish", 0) > 0
    (run,) = (tmp_path / "first").iterdir()
    repairs = spark.read.schema(read_table(spark, source, "score_topic").schema).parquet(str(run / "score_topic"))
    assert repairs.count() == counts.get("revise", 0) + counts.get("publish", 0)
    # The tables' broker times lie in the future, so the repairs are dated after them.
    later = repairs.drop("batch_id").withColumn("timestamp", F.lit(dt.datetime(2040, 1, 1)))
    tables = tmp_path / "tables"
    read_table(spark, source, "score_topic").unionByName(later).write.parquet(str(tables / "score_topic.parquet"))
    for name in ("post_topic", "training_posts"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tables / f"{name}.parquet")
    second = score_plans.repair_published_series(spark, str(tables), str(tmp_path / "second"))
    assert {r.action for r in second.select("action").distinct().collect()} <= {"keep", "orphan"}


def _write_lists(spark, folder, watchlist, handles, accounts):
    for name, rows, schema in (
        ("watchlist", watchlist, "position BIGINT, name STRING, id BIGINT"),
        ("handles", handles, "line_no BIGINT, handle STRING"),
        ("accounts", accounts, "account_id BIGINT, screen_name STRING"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_refresh_keeps_order_and_settles(spark, tmp_path):
    accounts = [(1, "Ann"), (2, "robert"), (4, "dora"), (5, "Eve")]
    watchlist = [(3, "ann", 1), (5, "bob", 2), (6, "carl", 3), (9, "other", 1)]
    handles = [(0, "EVE"), (1, None), (2, "dora"), (3, "eve"), (4, "ann"), (5, "nobody")]
    _write_lists(spark, tmp_path / "a", watchlist, handles, accounts)
    expected = [(0, "Ann", 1, "kept"), (1, "robert", 2, "renamed"), (2, "Eve", 5, "added"), (3, "dora", 4, "added")]
    target = tmp_path / "out"
    assert sorted(map(tuple, watch_plans.refresh_watchlist(spark, str(tmp_path / "a"), str(target)).collect())) == expected
    current = target / (target / "_current").read_text()
    assert "carl" in "".join(p.read_text() for p in (current / "removed").glob("*.csv"))
    _write_lists(spark, tmp_path / "b", [row[:3] for row in expected], handles, accounts)
    again = watch_plans.refresh_watchlist(spark, str(tmp_path / "b"), str(tmp_path / "out b")).collect()
    assert sorted(map(tuple, again)) == [(*row[:3], "kept") for row in expected]
    _write_lists(spark, tmp_path / "c", watchlist, handles, [(77, "stranger")])
    with pytest.raises(watch_plans.EmptyWatchlist):
        watch_plans.refresh_watchlist(spark, str(tmp_path / "c"), str(target))
    assert target / (target / "_current").read_text() == current


def test_suggestions_count_lines_once_and_ignore_case(spark):
    line = '{"entities": {"user_mentions": [%s]}}'
    named = lambda *names: line % ", ".join('{"screen_name": %s}' % n for n in names)
    posts = spark.createDataFrame([
        (1, named('"New"', '"NEW"', '"listed"')), (1, named('"new"')), (2, named('"neW"', '""', "7", "null")),
        (9, named('"new"')), (1, '{"entities": null}'), (1, '{"text": "x"}'), (2, named('"Zoe"')), (1, named('"Me"')),
    ], "author_id BIGINT, raw STRING")
    watchlist = spark.createDataFrame([(0, "one", 1), (1, "two", 2), (2, "one again", 1)], "position BIGINT, name STRING, id BIGINT")
    handles = spark.createDataFrame([(0, "LISTED"), (1, None)], "line_no BIGINT, handle STRING")
    accounts = spark.createDataFrame([(1, "me"), (5, "ZOE")], "account_id BIGINT, screen_name STRING")
    found = watch_ops.suggested_handles(posts, watchlist, handles, accounts)
    assert sorted(map(tuple, found.collect())) == [("new", 3, 2, False), ("zoe", 1, 1, True)]
