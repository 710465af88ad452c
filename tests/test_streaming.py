"""Streaming jobs: restarts, late data, replays and stream-equals-batch."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodflow.functions.dates import window_key
from moodflow.operators import feed as feed_ops
from moodflow.operators import scores as score_ops
from moodflow.operators.windows import mean_per_window
from moodflow.sinks.keyed import read_snapshot, upsert_keyed
from moodflow.sinks.tables import publish_to_folder
from moodflow.sources.streams import table_stream
from moodflow.sources.tables import read_table, table_path
from moodflow.streaming import analyze, end_to_end, index, ingest
from moodflow.streaming.runner import DRAIN, drain, start
from tests.helpers import as_multiset, diff_summary


def _split(src: str, folder: str, name: str, column: str, cut) -> None:
    """Write a table as two Parquet files, rows before and after ``cut`` in ``column``."""
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(src)
    first = data.filter(pc.less(data[column], cut))
    second = data.filter(pc.greater_equal(data[column], cut))
    pq.write_table(first, os.path.join(folder, f"{name}_1.parquet"))
    return second


def test_late_post_revises_its_window_after_restart(spark, tmp_path):
    folder = tmp_path / "scored"
    os.makedirs(folder)
    base = dt.datetime(2024, 1, 1)
    import pyarrow as pa

    def write(rows, name):
        table = pa.table({
            "created_ts": pa.array([base + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us", "UTC")),
            "probability": pa.array([p for _, p in rows], pa.float64()),
        })
        pq.write_table(table, str(folder / name))

    published = str(tmp_path / "score_topic")
    windows_dir = str(tmp_path / "windows")
    checkpoint = str(tmp_path / "checkpoint")

    def each_batch(windows, batch_id):
        current = windows.select(window_key("window_start", "window_end").alias("key"), "window_end",
                                 "n_posts", "sentiment")
        publish_to_folder(score_ops.encode_score_records(windows), published, batch_id, key="key")
        upsert_keyed(current, windows_dir, batch_id)

    def run():
        stream = spark.readStream.schema("created_ts TIMESTAMP, probability DOUBLE").parquet(str(folder))
        query = start(mean_per_window(stream).writeStream.outputMode("complete").foreachBatch(each_batch),
                      checkpoint, DRAIN)
        drain(query)

    write([(0, 0.25), (59, 0.75), (60, 0.5), (600, 1.0)], "batch0.parquet")
    run()
    write([(30, 0.125)], "batch1.parquet")
    run()
    final = read_snapshot(spark, windows_dir, "key STRING, window_end TIMESTAMP, n_posts BIGINT, sentiment DOUBLE")
    got = sorted((r.window_end.strftime("%H:%M"), r.sentiment) for r in final.collect())
    assert got == [("00:01", 0.375), ("00:02", 0.5), ("00:11", 1.0)]
    records = spark.read.parquet(published)
    assert records.count() == 6
    series = score_ops.series_points(score_ops.decode_score_records(records)).collect()
    assert sorted((r.timestamp, r.sentiment_score) for r in series) == [
        ("2024-01-01T00:01:00.000000", 0.375), ("2024-01-01T00:02:00.000000", 0.5),
        ("2024-01-01T00:11:00.000000", 1.0),
    ]


def test_analyze_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    from moodflow.plans.inputs import sentiment_model

    model = sentiment_model(spark, tables)
    folder = str(tmp_path / "topic")
    cut = dt.datetime(2031, 5, 6, 12, tzinfo=dt.timezone.utc)
    rest = _split(table_path(tables, "post_topic"), folder, "post_topic", "timestamp", cut)
    targets = analyze.AnalyzeTargets.under(str(tmp_path / "analyze"))
    drain(*analyze.start_analyze(table_stream(spark, folder, "post_topic"), model, targets, DRAIN))
    pq.write_table(rest, os.path.join(folder, "post_topic_2.parquet"))
    drain(*analyze.start_analyze(table_stream(spark, folder, "post_topic"), model, targets, DRAIN))
    streamed = analyze.read_windows(spark, targets).select("window_start", "n_posts", "sentiment")
    batch = analyze.minute_sentiment(read_table(spark, tables, "post_topic"), model).select(
        "window_start", "n_posts", "sentiment")
    expected, actual = as_multiset(batch.collect()), as_multiset(streamed.collect())
    assert actual == expected, diff_summary(expected, actual)
    quarantined = spark.read.parquet(targets.quarantine).count()
    from moodflow.operators.messages import quarantine_post_messages

    assert quarantined == quarantine_post_messages(read_table(spark, tables, "post_topic")).count()


def test_index_replays_and_compaction_change_nothing(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    records = read_table(spark, tables, "score_topic")
    expected = as_multiset(score_ops.series_points(score_ops.decode_score_records(records)).collect())
    targets = index.IndexTargets.under(str(tmp_path / "index"))
    early = records.where(F.col("offset") % 2 == 0)
    late = records.where(F.col("offset") % 2 == 1)
    index.index_records(late, targets, 0)
    index.index_records(early, targets, 1)
    index.index_records(late, targets, 0)
    assert as_multiset(index.series(spark, targets).collect()) == expected
    index.compact_series(spark, targets)
    assert as_multiset(index.series(spark, targets).collect()) == expected
    index.compact_series(spark, targets)
    index.index_records(early, targets, 1)
    assert as_multiset(index.series(spark, targets).collect()) == expected
    newer = spark.createDataFrame(
        [(9, 1, dt.datetime(2040, 1, 1), b"[2031-05-05 00:14:00, 2031-05-05 00:15:00]", b"0.125")],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY",
    )
    index.index_records(newer, targets, 2)
    current = {r.id: r.sentiment_score for r in index.series(spark, targets).collect()}
    assert current["[2031-05-05 00:14:00, 2031-05-05 00:15:00]"] == 0.125


def test_index_stream_resumes_where_it_left_off(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    folder = str(tmp_path / "scores")
    cut = dt.datetime(2031, 5, 6, 12, tzinfo=dt.timezone.utc)
    rest = _split(table_path(tables, "score_topic"), folder, "score_topic", "timestamp", cut)
    targets = index.IndexTargets.under(str(tmp_path / "index"))
    drain(index.start_index(table_stream(spark, folder, "score_topic"), targets, DRAIN))
    pq.write_table(rest, os.path.join(folder, "score_topic_2.parquet"))
    drain(index.start_index(table_stream(spark, folder, "score_topic"), targets, DRAIN))
    records = read_table(spark, tables, "score_topic")
    expected = as_multiset(score_ops.series_points(score_ops.decode_score_records(records)).collect())
    assert as_multiset(index.series(spark, targets).collect()) == expected


def test_ingest_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    folder = str(tmp_path / "feed")
    cut = dt.datetime(2031, 5, 6, 12, tzinfo=dt.timezone.utc)
    rest = _split(table_path(tables, "feed_posts"), folder, "feed_posts", "received_at", cut)
    watchlist = read_table(spark, tables, "watchlist")
    targets = ingest.IngestTargets.under(str(tmp_path / "ingest"))
    drain(ingest.start_ingest(table_stream(spark, folder, "feed_posts"), watchlist, targets, DRAIN))
    pq.write_table(rest, os.path.join(folder, "feed_posts_2.parquet"))
    drain(ingest.start_ingest(table_stream(spark, folder, "feed_posts"), watchlist, targets, DRAIN))

    lines = feed_ops.annotate_feed_lines(read_table(spark, tables, "feed_posts"))
    archive, quarantine, published = ingest.ingest_lines(lines, watchlist)
    pairs = [
        (published, ingest.read_published(spark, targets.topic)),
        (archive.select("raw", "timestamp", "date"),
         spark.read.parquet(targets.archive).select("raw", "timestamp", "date")),
        (quarantine, spark.read.parquet(targets.quarantine).select("received_at", "payload", "reason")),
    ]
    for batch, streamed in pairs:
        expected, actual = as_multiset(batch.collect()), as_multiset(streamed.collect())
        assert actual == expected, diff_summary(expected, actual)


def test_keyword_ingest_publishes_what_a_batch_filter_keeps(spark, data_root, tmp_path):
    tables, terms = os.path.join(data_root, "odd"), ["rally", "crash"]
    folder = str(tmp_path / "feed")
    cut = dt.datetime(2031, 5, 6, 12, tzinfo=dt.timezone.utc)
    rest = _split(table_path(tables, "feed_posts"), folder, "feed_posts", "received_at", cut)
    targets = ingest.IngestTargets.under(str(tmp_path / "ingest"))
    drain(ingest.start_ingest(table_stream(spark, folder, "feed_posts"), None, targets, DRAIN, terms=terms))
    pq.write_table(rest, os.path.join(folder, "feed_posts_2.parquet"))
    drain(ingest.start_ingest(table_stream(spark, folder, "feed_posts"), None, targets, DRAIN, terms=terms))
    posts = feed_ops.publishable_text(feed_ops.annotate_feed_lines(read_table(spark, tables, "feed_posts")))
    batch = feed_ops.filter_keywords(feed_ops.filter_language(posts), terms).select("created_at", "tweet")
    expected = as_multiset(batch.collect())
    actual = as_multiset(ingest.read_published(spark, targets.topic).collect())
    assert expected and actual == expected, diff_summary(expected, actual)


@pytest.mark.parametrize("table_set", ["odd"])
def test_end_to_end_stream_equals_batch(spark, data_root, tmp_path, table_set):
    tables = os.path.join(data_root, table_set)
    from moodflow.plans.inputs import sentiment_model

    model = sentiment_model(spark, tables)
    watchlist = read_table(spark, tables, "watchlist")
    targets = end_to_end.SeriesTargets.under(str(tmp_path / "series"))
    folder = str(tmp_path / "feed")
    cut = dt.datetime(2031, 5, 6, 12, tzinfo=dt.timezone.utc)
    rest = _split(table_path(tables, "feed_posts"), folder, "feed_posts", "received_at", cut)
    drain(*end_to_end.start_series(table_stream(spark, folder, "feed_posts"), watchlist, model, targets, DRAIN))
    pq.write_table(rest, os.path.join(folder, "feed_posts_2.parquet"))
    drain(*end_to_end.start_series(table_stream(spark, folder, "feed_posts"), watchlist, model, targets, DRAIN))
    streamed = end_to_end.read_series_points(spark, targets)
    batch = end_to_end.series_batch(read_table(spark, tables, "feed_posts"), watchlist, model)
    expected, actual = as_multiset(batch.collect()), as_multiset(streamed.collect())
    assert actual == expected, diff_summary(expected, actual)
    for row in streamed.collect():
        assert 0.0 <= row.sentiment_score <= 1.0


def test_backfill_equals_streamed_analyzer(spark, data_root):
    from moodflow.plans import streams, topic

    tables = os.path.join(data_root, "sf0.01")
    batch = topic.minute_sentiment_backfill(spark, tables)
    streamed = streams.analyze_post_stream(spark, tables)
    expected, actual = as_multiset(batch.collect()), as_multiset(streamed.collect())
    assert actual == expected, diff_summary(expected, actual)


def test_cleaned_stream_equals_cleaned_batch_scores(spark, data_root):
    from moodflow.plans import streams, topic

    tables = os.path.join(data_root, "odd")
    batch = mean_per_window(topic.score_cleaned_posts(spark, tables)).select(
        "window_start", "window_end", "n_posts", "sentiment")
    streamed = streams.analyze_cleaned_post_stream(spark, tables)
    expected, actual = as_multiset(batch.collect()), as_multiset(streamed.collect())
    assert expected and actual == expected, diff_summary(expected, actual)


def test_landed_json_lines_feed_the_ingest_job(spark, tmp_path):
    from moodflow.sources.streams import landed_lines_stream, read_landed_lines

    # Made-up feed lines, landed as two text files.
    folder = tmp_path / "landing"
    os.makedirs(folder)
    date = "Mon May 05 00:00:07 +0000 2031"
    (folder / "a.json").write_text(
        '{"created_at": "%s", "id": 1, "lang": "en", "user": {"id": 7}, "text": "up, up"}\n'
        '{"delete": {"status": {"id": 1}}}\n' % date
    )
    (folder / "b.json").write_text('{"created_at": "%s", "id": 2, "lang": "en", "user": {"id": 7}, "text": ""}\r\n' % date)
    batch = read_landed_lines(spark, str(folder))
    assert sorted(r.raw for r in batch.collect())[0].startswith('{"created_at"')
    assert batch.where(F.col("received_at").isNull()).count() == 0
    watchlist = spark.createDataFrame([(0, "someone", 7)], "position BIGINT, name STRING, id BIGINT")
    targets = ingest.IngestTargets.under(str(tmp_path / "ingest"))
    drain(ingest.start_ingest(landed_lines_stream(spark, str(folder)), watchlist, targets, DRAIN))
    published = [(r.created_at, r.tweet) for r in ingest.read_published(spark, targets.topic).collect()]
    assert published == [(date, "up up")]
    assert spark.read.parquet(targets.archive).count() == 2
    reasons = [r.reason for r in spark.read.parquet(targets.quarantine).collect()]
    assert reasons == ["no_created_at"]


def test_keyed_upserts_compact_without_changing_rows(spark, tmp_path):
    from moodflow.sinks.keyed import compact_keyed, read_keyed

    schema = "k STRING, v DOUBLE"
    table = str(tmp_path / "keyed")
    batches = [[("a", 1.0), ("b", 2.0)], [("a", 3.0)], [("c", 4.0), ("b", 5.0)]]
    for batch_id, rows in enumerate(batches):
        upsert_keyed(spark.createDataFrame(rows, schema), table, batch_id)
    expected = {"a": 3.0, "b": 5.0, "c": 4.0}
    assert {r.k: r.v for r in read_keyed(spark, table, ["k"], schema).collect()} == expected
    compact_keyed(spark, table, ["k"], schema)
    assert {r.k: r.v for r in read_keyed(spark, table, ["k"], schema).collect()} == expected
    upsert_keyed(spark.createDataFrame([("a", 9.0)], schema), table, 3)
    upsert_keyed(spark.createDataFrame([("a", 3.0), ("b", 2.0)], schema), table, 1)
    compact_keyed(spark, table, ["k"], schema)
    assert {r.k: r.v for r in read_keyed(spark, table, ["k"], schema).collect()} == {"a": 9.0, "b": 5.0, "c": 4.0}


def test_watermark_drops_posts_later_than_the_delay_only(spark, data_root, tmp_path):
    import json

    from moodflow.plans.inputs import sentiment_model
    from moodflow.streaming import watermarked

    folder = tmp_path / "topic"
    schema = read_table(spark, os.path.join(data_root, "odd"), "post_topic").schema
    targets = watermarked.WatermarkTargets.under(str(tmp_path / "state"))
    model = sentiment_model(spark, os.path.join(data_root, "odd"))

    def deliver(name, *times):
        # Made-up messages, and one that is no JSON.
        values = [json.dumps({"tweet": "up", "created_at": f"Mon May 05 {t} +0000 2031"}) for t in times] + ["broken"]
        rows = [(0, i, dt.datetime(2031, 5, 5), None, v.encode()) for i, v in enumerate(values)]
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"post_topic_{name}.parquet"))
        records = table_stream(spark, str(folder), "post_topic")
        drain(*watermarked.start_watermarked(records, model, targets, "10 minutes", DRAIN))

    deliver("first", "12:00:05", "12:55:05", "13:00:00")
    deliver("second", "12:00:30", "12:55:30")
    counts = {r.window_start.strftime("%H:%M"): r.n_posts for r in watermarked.read_windows(spark, targets).collect()}
    assert counts == {"12:00": 1, "12:55": 2, "13:00": 1}
    assert [r.reason for r in spark.read.parquet(targets.quarantine).collect()] == ["not_json"] * 2
