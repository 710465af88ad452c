"""Inputs that look right to a lenient reader, tables of several files, and work cut short.

All posts, messages and scores here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from moodflow.operators import feed, messages, scores
from moodflow.operators.windows import duplicate_deliveries

AT = "Mon May 05 13:04:07 +0000 2031"
POST = json.dumps({"created_at": AT, "id": 1, "text": "good day", "lang": "en"})


def _lines(spark, *raws):
    now = dt.datetime(2031, 5, 5, 14)
    return spark.createDataFrame([(now, r) for r in raws], "received_at timestamp, raw string")


@pytest.mark.parametrize("raw", [
    POST + " junk", POST + POST, POST + "}", POST + "] junk", POST.replace('"', "'"), "[" + POST + "]",
    POST + ',"b":2', POST + ',"document":' + POST, POST + ',"after it":0} junk', POST + ",7", POST + ",7]", "[" + POST + ",7", "", "null", "7",
])
def test_lines_that_are_not_one_json_object_are_no_posts(spark, raw):
    row = feed.annotate_feed_lines(_lines(spark, raw)).first()
    assert (row["is_post"], row["reason"]) == (False, "not_json")
    assert feed.export_archive_documents(_lines(spark, raw)).count() == 0


def test_numbers_are_not_texts(spark):
    extended = json.dumps({"created_at": AT, "text": "a", "extended_tweet": {"full_text": 7}})
    plain = json.dumps({"created_at": AT, "text": 5})
    dated = json.dumps({"created_at": 5, "text": "a"})
    rows = feed.annotate_feed_lines(_lines(spark, extended, plain, dated))
    assert feed.publishable_text(rows).count() == 0
    assert feed.parse_event_times(rows).count() == 2
    message = spark.createDataFrame(
        [(0, 0, dt.datetime(2031, 5, 5), bytearray(json.dumps({"tweet": 5, "created_at": AT}).encode()))],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert messages.annotate_messages(message).first()["reason"] == "no_tweet"


def test_posts_with_repeated_keys_are_exported(spark):
    repeated = POST[:-1] + ', "lang": "de"}'
    nested = POST[:-1] + ', "user": {"id": 1, "id": 2}}'
    docs = [json.loads(r["doc"]) for r in feed.export_archive_documents(_lines(spark, repeated, nested)).collect()]
    assert sorted(d["lang"] for d in docs) == ["de", "en"]


def test_score_records_must_not_end_in_a_line_break(spark):
    key = "[2031-05-05 13:04:00, 2031-05-05 13:05:00]"
    rows = [(0, i, dt.datetime(2031, 5, 5), bytearray(k.encode()), bytearray(v.encode()))
            for i, (k, v) in enumerate([(key, "0.5"), (key + "\n", "0.5"), (key, "0.5\n")])]
    table = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key binary, value binary")
    found = {r["offset"]: r["reason"] for r in scores.annotate_score_records(table).collect()}
    assert found == {0: None, 1: "bad_key", 2: "bad_value"}


def test_posts_without_id_are_no_duplicates(spark):
    rows = spark.createDataFrame([(None, "a", None), (None, "b", None)], "post_id long, raw string, received_at timestamp")
    assert duplicate_deliveries(rows).count() == 0


def test_backfill_without_posts_gives_no_rows(spark, tmp_path):
    from moodflow.plans.feed import archive_feed_backfill

    _lines(spark, "[]", "").write.parquet(f"{tmp_path}/feed_posts.parquet")
    assert archive_feed_backfill(spark, str(tmp_path)).count() == 0


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    from moodflow.plans.streams import index_score_stream

    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/score_topic.parquet").repartition(3).write.parquet(f"{tmp_path}/score_topic.parquet")
    want = index_score_stream(spark, source).collect()
    assert want and sorted(index_score_stream(spark, str(tmp_path)).collect()) == sorted(want)


def test_compaction_leaves_half_written_batches_to_later(spark, tmp_path):
    from moodflow.sinks.series import POINT_SCHEMA, compact, read_series, upsert_batch

    def points(*ids):
        at = dt.datetime(2031, 5, 5)
        return spark.createDataFrame([(i, at, 0, 0, "t", 0.5) for i in ids], POINT_SCHEMA)

    table = str(tmp_path / "series")
    upsert_batch(points("a"), table, 0)
    points("b").write.parquet(f"{table}/batches/batch_id=1")  # as a batch that is still being written
    compact(spark, table)
    upsert_batch(points("b", "c"), table, 1)
    assert {r["id"] for r in read_series(spark, table).collect()} == {"a", "b", "c"}


def test_a_grown_training_table_gets_a_new_model_and_running_streams_keep_theirs(spark, tmp_path):
    from moodflow.plans.inputs import sentiment_model, stream_model
    from moodflow.plans.model import fit_word_vectors, word_vocabulary

    def write(words, mode):
        rows = [(i, i % 2, f"{w} {words[0]}") for i, w in enumerate(words * 6)]
        spark.createDataFrame(rows, "id long, label int, tweet string").repartition(2).write.mode(mode).parquet(
            f"{tmp_path}/training_posts.parquet")

    write(["sun", "rain"], "overwrite")
    first = stream_model(spark, str(tmp_path), str(tmp_path / "state"))
    again = sentiment_model(spark, str(tmp_path))
    write(["snow", "wind", "hail"], "append")
    assert {r["word"] for r in fit_word_vectors(spark, str(tmp_path)).collect()} == {
        r["word"] for r in word_vocabulary(spark, str(tmp_path)).collect()} == {"sun", "rain", "snow", "wind", "hail"}
    kept = stream_model(spark, str(tmp_path), str(tmp_path / "state"))
    assert kept.stages[2].getVectors().count() == first.stages[2].getVectors().count() == again.stages[2].getVectors().count() == 2
