"""Feed lines, post-topic records and score records: parsing and quarantine reasons.

All lines and records here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from moodflow.operators import feed as feed_ops
from moodflow.operators import messages as msg_ops
from moodflow.operators import scores as score_ops

T0 = dt.datetime(2031, 5, 5, 0, 0, 0)
DATE = "Mon May 05 00:00:07 +0000 2031"
BIG_ID = 2713172225531314176


def _line(**fields):
    return json.dumps(fields)


FEED_CASES = [
    # (raw, archived, published tweet or None, quarantine reason or None)
    (_line(created_at=DATE, id=1, text="a,b", lang="en", user={"id": 7}), True, "ab", None),
    (_line(created_at=DATE, id=2, text="short", extended_tweet={"full_text": "the, full text"}),
     True, "the full text", None),
    (_line(created_at=DATE, id=3, text=",,,"), True, "", None),
    (_line(created_at=DATE, id=4, text=""), True, None, None),
    (_line(created_at=DATE, id=5, text=None), True, None, None),
    (_line(created_at=DATE, id=6, lang="en"), True, None, "no_text_field"),
    (_line(created_at=DATE, id=7, text="x", extended_tweet=None), True, None, "bad_extended"),
    (_line(created_at=DATE, id=8, text="x", extended_tweet={}), True, None, "bad_extended"),
    (_line(id=9, text="x"), False, None, "no_created_at"),
    (_line(created_at="Fri Feb 30 00:00:07 +0000 2024", id=10, text="x"), False, None, "bad_created_at"),
    (_line(created_at=None, id=11, text="x"), False, None, "bad_created_at"),
    ('{"created_at": "Mon May 05', False, None, "not_json"),
    ("[]", False, None, "not_json"),
    ("null", False, None, "not_json"),
    ("", False, None, "not_json"),
    (_line(limit={"track": 5}), False, None, "no_created_at"),
    ('{"created_at": "%s", "id": %d, "text": "big", "user": {"id": 9007199254740993}}' % (DATE, BIG_ID),
     True, "big", None),
]


def _feed(spark):
    rows = [(T0, raw) for raw, *_ in FEED_CASES]
    return feed_ops.annotate_feed_lines(spark.createDataFrame(rows, "received_at TIMESTAMP, raw STRING"))


def test_feed_quarantine_reasons(spark):
    got = {r.payload: r.reason for r in feed_ops.quarantine_feed_lines(_feed(spark)).collect()}
    for raw, _, _, reason in FEED_CASES:
        assert got.get(raw) == reason, raw


def test_feed_archive_and_published_text(spark):
    annotated = _feed(spark)
    archived = {r.raw for r in feed_ops.archive_rows(annotated).collect()}
    published = {r.post_id: r.tweet for r in feed_ops.publishable_text(annotated).select("post_id", "tweet").collect()}
    for raw, is_archived, tweet, _ in FEED_CASES:
        assert (raw in archived) == is_archived, raw
    expected = {}
    for raw, _, tweet, _ in FEED_CASES:
        if tweet is not None:
            expected[json.loads(raw)["id"]] = tweet
    assert published == expected


def test_ids_keep_all_digits(spark):
    posts = feed_ops.feed_posts(_feed(spark)).where(F.col("post_id") == BIG_ID).first()
    assert posts.post_id == BIG_ID
    assert posts.author_id == 9007199254740993


def test_archive_stamp_and_documents(spark):
    annotated = _feed(spark)
    row = feed_ops.archive_rows(annotated).where(F.col("raw").contains('"id": 2,')).first()
    assert row.timestamp == "2031-05-05T00:00:07.000000+0000"
    assert row.date == dt.date(2031, 5, 5)
    raw = '{"created_at": "%s", "id": %d, "timestamp": "old", "n": {"x": [1, 2.5, null, true]}, "s": "caf\\u00e9"}' % (
        DATE, BIG_ID)
    one = spark.createDataFrame([(T0, raw)], "received_at TIMESTAMP, raw STRING")
    doc = json.loads(feed_ops.export_archive_documents(one).first().doc)
    original = json.loads(raw)
    original["timestamp"] = "2031-05-05T00:00:07.000000+0000"
    assert doc == original


def test_documents_are_exported_for_posts_only(spark):
    lines = spark.createDataFrame([(T0, raw) for raw, *_ in FEED_CASES], "received_at TIMESTAMP, raw STRING")
    docs = [json.loads(r.doc) for r in feed_ops.export_archive_documents(lines).collect()]
    expected = []
    for raw, archived, _, _ in FEED_CASES:
        if archived:
            obj = json.loads(raw)
            obj["timestamp"] = "2031-05-05T00:00:07.000000+0000"
            expected.append(obj)
    assert sorted(docs, key=lambda d: json.dumps(d, sort_keys=True)) == sorted(
        expected, key=lambda d: json.dumps(d, sort_keys=True)
    )


def test_message_values_round_trip(spark):
    annotated = _feed(spark)
    messages = feed_ops.encode_post_messages(annotated).collect()
    selected = {r.post_id: r.tweet for r in feed_ops.publishable_text(annotated).collect()}
    for row in messages:
        decoded = json.loads(bytes(row.value).decode("utf-8"))
        assert set(decoded) == {"tweet", "created_at"}
        assert decoded["tweet"] == selected[row.post_id]
        assert decoded["created_at"] == DATE


def _topic(spark, values):
    rows = [(0, i, T0, None, v if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
    )


MESSAGE_CASES = [
    (json.dumps({"tweet": "hi there", "created_at": DATE}), None),
    (json.dumps({"tweet": "", "created_at": DATE, "extra": 1}), None),
    (json.dumps({"tweet": "emoji 🚀", "created_at": "Mon May 5 00:00:07 +0000 2031"}), None),
    (None, "null_value"),
    ("not json", "not_json"),
    ("[]", "not_json"),
    ('{"tweet": "x", "created_at"', "not_json"),
    (json.dumps({"tweet": "x"}), "no_created_at"),
    (json.dumps({"tweet": "x", "created_at": None}), "no_created_at"),
    (json.dumps({"tweet": "x", "created_at": "2031-05-05 00:00:07"}), "bad_created_at"),
    (json.dumps({"created_at": DATE}), "no_tweet"),
    (json.dumps({"tweet": None, "created_at": DATE}), "no_tweet"),
]


def test_message_reasons(spark):
    records = _topic(spark, [v for v, _ in MESSAGE_CASES])
    bad = {r.offset: r.reason for r in msg_ops.quarantine_post_messages(records).collect()}
    good = {r.offset: r for r in msg_ops.decode_post_messages(records).collect()}
    for i, (_, reason) in enumerate(MESSAGE_CASES):
        assert bad.get(i) == reason
        assert (i in good) == (reason is None)
    assert good[2].tweet == "emoji \U0001F680"
    assert good[1].tweet == ""


def _scores(spark, pairs):
    rows = [
        (0, i, T0 + dt.timedelta(seconds=i), None if k is None else k.encode(), None if v is None else v.encode())
        for i, (k, v) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")


SCORE_CASES = [
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "0.25", None),
    ("{2031-05-05 13:04:00, 2031-05-05 13:05:00}", "1.0E-4", None),
    ("[2031-05-05 13:05:00, 2031-05-05 13:06:00]", "-1.5e+2", None),
    (None, "0.5", "null_key"),
    ("2031-05-05 13:04:00", "0.5", "bad_key"),
    ("[2031-13-05 13:04:00, 2031-13-05 13:05:00]", "0.5", "bad_key"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00}", "0.5", "bad_key"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", None, "null_value"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "", "bad_value"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "abc", "bad_value"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "null", "bad_value"),
    ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "0,5", "bad_value"),
]


def test_score_record_reasons_and_decoding(spark):
    records = _scores(spark, [(k, v) for k, v, _ in SCORE_CASES])
    bad = {r.offset: r.reason for r in score_ops.quarantine_score_records(records).collect()}
    good = {r.offset: r for r in score_ops.decode_score_records(records).collect()}
    for i, (_, _, reason) in enumerate(SCORE_CASES):
        assert bad.get(i) == reason
    assert good[1].id == "[2031-05-05 13:04:00, 2031-05-05 13:05:00]"
    assert good[1].sentiment_score == 0.0001
    assert good[1].timestamp == "2031-05-05T13:05:00.000000"
    assert good[2].sentiment_score == -150.0


def test_latest_record_wins_in_both_bracket_forms(spark):
    records = _scores(spark, [
        ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "0.1"),
        ("{2031-05-05 13:04:00, 2031-05-05 13:05:00}", "0.2"),
        ("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", "bad"),
    ])
    series = score_ops.series_points(score_ops.decode_score_records(records)).collect()
    assert [(r.id, r.sentiment_score) for r in series] == [("[2031-05-05 13:04:00, 2031-05-05 13:05:00]", 0.2)]


def test_encoded_score_values_read_back_as_same_double(spark):
    values = [0.0001, 0.5, 1e-20, 0.1 + 0.2, 1.0]
    df = spark.createDataFrame(
        [(T0, T0 + dt.timedelta(minutes=1), v) for v in values],
        "window_start TIMESTAMP, window_end TIMESTAMP, sentiment DOUBLE",
    )
    rows = score_ops.encode_score_records(df).collect()
    assert [float(r.value) for r in rows] == values
    assert rows[0].key == "[2031-05-05 00:00:00, 2031-05-05 00:01:00]"


def test_revision_history_brute_force_across_buckets(spark):
    # Made-up records: two windows, values revised back and forth across minutes.
    key_a = "[2031-05-05 13:04:00, 2031-05-05 13:05:00]"
    key_b = "{2031-05-05 13:05:00, 2031-05-05 13:06:00}"
    values = ["0.1", "0.1", "0.2", "0.2", "0.1", "0.3", "0.3", "bad", "0.3", "0.4"]
    rows = []
    for i, v in enumerate(values):
        for j, key in enumerate((key_a, key_b)):
            ts = T0 + dt.timedelta(seconds=37 * i + 5 * j)
            rows.append((j, i, ts, key.encode(), (v if j == 0 else values[-1 - i]).encode()))
    records = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")
    got = {r.id: r for r in score_ops.revision_history(score_ops.decode_score_records(records)).collect()}
    for j in (0, 1):
        seq = [(r[2], float(r[4].decode())) for r in sorted(rows, key=lambda r: (r[2], r[0], r[1]))
               if r[0] == j and r[4] != b"bad"]
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a[1] != b[1])
        row = got["[2031-05-05 13:04:00, 2031-05-05 13:05:00]" if j == 0 else "[2031-05-05 13:05:00, 2031-05-05 13:06:00]"]
        assert row.records == len(seq)
        assert row.versions == 1 + changes
        assert (row.first_score, row.first_at) == (seq[0][1], seq[0][0])
        assert (row.final_score, row.final_at) == (seq[-1][1], seq[-1][0])


def test_publication_lag_spans_first_to_final_valid_record(spark):
    # Made-up records: one window published before it closed, re-sent in the
    # other bracket form, then once more with a bad value that must not count.
    key = "[2031-05-05 00:00:00, 2031-05-05 00:01:00]"
    rows = [
        (0, 0, T0 + dt.timedelta(seconds=45), key.encode(), b"0.5"),
        (1, 0, T0 + dt.timedelta(seconds=125, microseconds=250), b"{2031-05-05 00:00:00, 2031-05-05 00:01:00}", b"0.6"),
        (0, 1, T0 + dt.timedelta(seconds=900), key.encode(), b"bad"),
        (0, 2, T0 + dt.timedelta(seconds=61), b"[2031-05-05 00:01:00, 2031-05-05 00:02:00]", b"0.1"),
    ]
    records = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")
    got = {r.id: r for r in score_ops.publication_lag(score_ops.decode_score_records(records)).collect()}
    assert set(got) == {key, "[2031-05-05 00:01:00, 2031-05-05 00:02:00]"}
    first = got[key]
    assert first.window_end == T0 + dt.timedelta(minutes=1)
    assert first.first_at == T0 + dt.timedelta(seconds=45)
    assert first.final_at == T0 + dt.timedelta(seconds=125, microseconds=250)
    assert first.first_lag_s == -15.0
    assert first.final_lag_s == 65.00025
    second = got["[2031-05-05 00:01:00, 2031-05-05 00:02:00]"]
    assert second.first_lag_s == second.final_lag_s == -59.0


def test_archive_backfill_rerun_changes_nothing(spark, data_root, tmp_path):
    import os

    from moodflow.plans import feed as feed_plans
    from tests.helpers import as_multiset

    tables = os.path.join(data_root, "odd")
    target = str(tmp_path / "archive")
    first = as_multiset(feed_plans.archive_feed_backfill(spark, tables, target).collect())
    second = as_multiset(feed_plans.archive_feed_backfill(spark, tables, target).collect())
    assert first == second
    lines = feed_ops.annotate_feed_lines(spark.read.parquet(os.path.join(tables, "feed_posts.parquet")))
    assert sum(first.values()) == lines.where("is_post").count()
    quarantined = spark.read.parquet(target + "/quarantine")
    assert quarantined.count() == lines.where("NOT is_post").count()
