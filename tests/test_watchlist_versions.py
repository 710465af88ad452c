"""A running ingest job follows new versions of the watchlist.

All posts and accounts are made up for the tests.
"""

import datetime as dt
import json

from moodflow.operators.feed import annotate_feed_lines
from moodflow.plans.watchlist import refresh_watchlist
from moodflow.sinks.versions import publish_version, read_versions
from moodflow.sources.streams import table_stream
from moodflow.streaming import ingest

UTC = dt.timezone.utc


def _line(author, hour, text):
    body = {"created_at": f"Mon May 05 {hour:02}:00:00 +0000 2031", "id": 1, "text": text, "lang": "en", "user": {"id": author}}
    return dt.datetime(2031, 5, 5, 20, tzinfo=UTC), json.dumps(body)


def _list(spark, *ids):
    return spark.createDataFrame([(i, f"a{n}", n) for i, n in enumerate(ids)], "position long, name string, id long")


def test_a_running_job_picks_up_new_versions(spark, tmp_path):
    versions, landing = str(tmp_path / "versions"), tmp_path / "in"
    publish_version(_list(spark, 1, 2, 2), versions)
    targets = ingest.IngestTargets.under(str(tmp_path / "state"))
    early = [_line(1, 9, "one early"), _line(2, 9, "two early"), _line(3, 9, "three early"), _line(2, 12, "two, noon")]
    late = [_line(1, 11, "one late"), _line(1, 12, "one noon"), _line(3, 13, "three noon"), _line(2, 14, "two then"), _line(3, 14, "three")]
    write = lambda rows, name: spark.createDataFrame(rows, "received_at timestamp, raw string").write.parquet(str(landing / name))
    write(early, "feed_posts1.parquet")
    query = ingest.start_ingest(
        table_stream(spark, str(landing), "feed_posts"), None, targets, {"processingTime": "0 seconds"}, versions=versions
    )
    try:
        query.processAllAvailable()
        found = lambda: sorted(tuple(r)[::3] for r in ingest.read_judged(spark, targets).collect())
        before = [(1, "one early"), (1, "two early"), (1, "two noon")]
        assert found() == before
        assert publish_version(_list(spark, 3, 2), versions, dt.datetime(2031, 5, 5, 12, tzinfo=UTC)) == 2
        assert publish_version(_list(spark, 3), versions, dt.datetime(2031, 5, 5, 14, tzinfo=UTC)) == 3
        write(late, "feed_posts2.parquet")
        query.processAllAvailable()
        # Late posts are judged by the version of their own time.
        assert found() == sorted([*before, (1, "one late"), (2, "three noon"), (3, "three")])
    finally:
        query.stop()
    messages = ingest.read_published(spark, targets.topic)
    assert sorted(r["tweet"] for r in messages.collect()) == sorted(t for _, t in found())
    # A replay from the start judges the post of noon by the version that was published after it.
    lines = annotate_feed_lines(spark.createDataFrame(early + late, "received_at timestamp, raw string"))
    _, _, replayed = ingest.ingest_lines(lines, None, versions=read_versions(spark, versions))
    assert sorted(tuple(r)[::3] for r in replayed.collect()) == sorted(
        [*before[:2], (2, "two noon"), (1, "one late"), (2, "three noon"), (3, "three")]
    )


def test_only_the_head_of_each_version_counts(spark, tmp_path):
    versions = str(tmp_path / "versions")
    publish_version(_list(spark, 5, 6, 7), versions)
    publish_version(_list(spark, 7, 6), versions, dt.datetime(2031, 5, 5, 12, tzinfo=UTC))
    publish_version(_list(spark, 6, 7), versions, dt.datetime(2031, 5, 5, 12, tzinfo=UTC))
    lines = annotate_feed_lines(spark.createDataFrame([_line(a, h, f"{a} {h}") for a in (5, 6, 7) for h in (3, 12)],
                                                      "received_at timestamp, raw string"))
    _, _, published = ingest.ingest_lines(lines, None, 1, versions=read_versions(spark, versions))
    assert sorted((r["version"], r["tweet"]) for r in published.collect()) == [(1, "5 3"), (3, "6 12")]


def test_a_refresh_becomes_a_version(spark, data_root, tmp_path):
    versions = str(tmp_path / "versions")
    changes = refresh_watchlist(spark, f"{data_root}/sf0.001", str(tmp_path / "lists"), versions=versions,
                                valid_from="2031-05-06T00:00:00+00:00")
    found = read_versions(spark, versions)
    assert found.count() == changes.count()
    assert found.select("version", "valid_from").distinct().collect() == [(1, dt.datetime(2031, 5, 6))]
