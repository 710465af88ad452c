"""The table of current posts: deletions, re-deliveries, replays and what stays on disk.

All posts are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest

from moodflow.operators.feed import annotate_feed_lines
from moodflow.sinks import mirrored
from moodflow.streaming import current
from moodflow.streaming.runner import DRAIN, drain
from moodflow.plans.streams import maintain_current_posts

AT = "Mon May 05 13:04:07 +0000 2031"
LINES = "received_at timestamp, raw string"


def _post(number, text, second):
    body = {"created_at": AT, "id": number, "text": text, "lang": "en", "user": {"id": 7}}
    return dt.datetime(2031, 5, 5, 14, 0, second), json.dumps(body)


def _notice(number, second):
    return dt.datetime(2031, 5, 5, 14, 0, second), json.dumps({"delete": {"status": {"id": number, "user_id": 7}}})


BIG = 2713205024506249216
FEED = [
    _post(1, "first", 1), _post(1, "first again", 9), _post(1, "first once more", 5), _post(2, "secret two", 2), _notice(2, 3),
    _post(2, "secret two back", 8), _notice(BIG + 1, 1), _post(BIG + 1, "secret three", 4), _post(BIG, "big", 4), _notice(77, 4),
    _post(None, "no id", 1), (dt.datetime(2031, 5, 5), '{"limit": {"track": 5}}'), (dt.datetime(2031, 5, 5), "broken {"),
    _post(5, "tie a", 6), _post(5, "tie b", 6), (dt.datetime(2031, 5, 5), json.dumps({"created_at": AT, "id": 6})),
]
WANT = {1: "first again", BIG: "big", 5: "tie b", 6: None}


def _texts(rows):
    return {r["post_id"]: json.loads(r["raw"]).get("text") for r in rows.collect()}


def _files(folder):
    return b"".join(p.read_bytes() for p in sorted(folder.rglob("*.parquet")))


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_any_batches_give_the_same_posts(spark, tmp_path, monkeypatch, seed):
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    feed = FEED * 2
    random.Random(seed).shuffle(feed)
    targets = current.CurrentTargets.under(str(tmp_path / "state"))
    for turn in range(3):  # each start of the job finds new files and goes on
        spark.createDataFrame(feed[turn::3], LINES).coalesce(1).write.parquet(str(tmp_path / "in" / f"part{turn}"))
        stream = spark.readStream.schema(LINES).parquet(str(tmp_path / "in" / "*"))
        drain(current.start_current_posts(stream, targets, DRAIN, ids_per_range=3))
    spark.conf.unset("spark.sql.parquet.compression.codec")
    found = current.read_current_posts(spark, targets)
    assert _texts(found) == WANT
    assert found.where("post_id = 5").first()["author_id"] == 7
    batch = current.current_posts(annotate_feed_lines(spark.createDataFrame(feed, LINES)))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, found.collect()))
    stored = _files(tmp_path / "state" / "posts")
    assert b"first again" in stored and b"secret" not in stored
    reasons = sorted(r["reason"] for r in spark.read.parquet(targets.quarantine).collect())
    assert reasons == ["no_created_at"] * 2 + ["no_id"] * 2 + ["not_json"] * 2


def test_a_merge_cut_short_is_done_again(spark, tmp_path, monkeypatch):
    table, schema = str(tmp_path / "t"), "post_id BIGINT, received_at TIMESTAMP"
    latest = lambda rows: rows.groupBy("post_id", mirrored.RANGE).agg({"received_at": "max"}).select(
        "post_id", "`max(received_at)`", mirrored.RANGE
    ).toDF("post_id", "received_at", mirrored.RANGE)
    rows = lambda *pairs: spark.createDataFrame([(k, dt.datetime(2031, 5, day)) for k, day in pairs], schema)
    merge = lambda *pairs: mirrored.merge_rows(rows(*pairs), table, schema, "post_id", 10, latest)
    found = lambda: {r["post_id"]: r["received_at"].day for r in mirrored.read_copy(spark, table, schema).collect()}
    assert merge((1, 1), (2, 1), (-5, 1), (31, 1)) == [-1, 0, 3]
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("key_range=3/*.parquet")}
    write, done = mirrored._write_ranges, []
    for allowed in (0, 1):  # stops before the first copy is written, then before the second
        def failing(*args):
            if len(done) == allowed:
                raise OSError("lost")
            done.append(write(*args))
        done.clear()
        monkeypatch.setattr(mirrored, "_write_ranges", failing)
        with pytest.raises(OSError):
            merge((2, 3 + allowed), (4, 3 + allowed))
        assert found() == ({1: 1, 2: 4, 4: 4, -5: 1, 31: 1} if allowed else {1: 1, 2: 1, -5: 1, 31: 1})
    monkeypatch.setattr(mirrored, "_write_ranges", write)
    for _ in range(2):  # both copies are whole afterwards
        assert merge((2, 4), (4, 4)) == [0]
        assert found() == {1: 1, 2: 4, 4: 4, -5: 1, 31: 1}
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("key_range=3/*.parquet")} == untouched


def test_a_second_run_reads_nothing_and_returns_the_same(spark, data_root):
    first = maintain_current_posts(spark, f"{data_root}/odd")
    assert first.count() == first.select("post_id").distinct().count() > 0
    assert maintain_current_posts(spark, f"{data_root}/odd").count() == first.count()
