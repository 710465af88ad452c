"""Long runs: bounded batches, snapshots that expire, and compaction of what is new.

All lines and points are made up for the tests.
"""

import datetime as dt
import json

from moodflow.sinks import series
from moodflow.sinks.keyed import Snapshots, read_snapshot
from moodflow.streaming import ingest, services
from moodflow.streaming.runner import DRAIN, drain


def test_a_backlog_is_worked_off_in_parts(spark, data_root, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (watched,) = spark.read.parquet(f"{data_root}/sf0.001/watchlist.parquet").orderBy("position").select("id").limit(1).collect()
    for i in range(7):
        body = {"created_at": "Mon May 05 13:04:07 +0000 2031", "id": i, "text": f"post {i}", "lang": "en", "user": {"id": watched["id"]}}
        (landing / f"{i}.json").write_text(json.dumps(body) + "\n")
    found = {}
    for files in (3, 100):
        state = str(tmp_path / f"state{files}")
        (query,) = services.serve_ingest(spark, f"{data_root}/sf0.001", state, str(landing), DRAIN, files=files)
        drain(query)
        targets = ingest.IngestTargets.under(f"{state}/ingest")
        found[files] = sorted(r["tweet"] for r in ingest.read_published(spark, targets.topic).collect())
        batches = spark.read.parquet(targets.topic).select("batch_id").distinct().count()
        assert batches == (3 if files == 3 else 1)
    assert found[3] == found[100] == [f"post {i}" for i in range(7)]


def test_superseded_snapshots_expire_while_readers_finish(spark, tmp_path):
    table = str(tmp_path / "windows")
    snapshots, readers = Snapshots(table, keep=2), []
    for batch in range(6):
        snapshots.write(spark.createDataFrame([(batch, 1)], "a int, b int"), batch)
        snapshots.write(spark.createDataFrame([(batch, 2)], "a int, b int"), batch)  # a replay
        readers.append(read_snapshot(spark, table, "a int, b int"))
        if batch >= 2:  # opened two batches ago
            assert [tuple(r) for r in readers[batch - 2].collect()] == [(batch - 2, 2)]
    assert sorted(p.name for p in (tmp_path / "windows" / "batches").glob("batch_id=*")) == ["batch_id=3", "batch_id=4", "batch_id=5"]


def test_compaction_rewrites_only_days_with_new_points(spark, tmp_path):
    table = str(tmp_path / "series")

    def upsert(batch, *points):
        rows = [
            (f"[{day} 00:00:00, {day} 00:01:00]", dt.datetime(2031, 6, 1, 0, batch), 0, batch, f"{day}T00:01:00.000000", score)
            for day, score in points
        ]
        series.upsert_batch(spark.createDataFrame(rows, series.POINT_SCHEMA), table, batch)

    found = lambda: {r["timestamp"][:10]: r["sentiment_score"] for r in series.read_series(spark, table).collect()}
    assert series.compact(spark, table) == []
    upsert(0, ("2031-05-05", 0.1), ("2031-05-06", 0.2), ("2031-05-07", 0.3))
    assert series.compact(spark, table) == ["2031-05-05", "2031-05-06", "2031-05-07"]
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "series" / "compacted").rglob("*.parquet")}
    open_reader = series.read_series(spark, table)
    upsert(1, ("2031-05-06", 0.5), ("2031-05-08", 0.6))
    want = {"2031-05-05": 0.1, "2031-05-06": 0.5, "2031-05-07": 0.3, "2031-05-08": 0.6}
    assert found() == want
    assert series.compact(spark, table) == ["2031-05-06", "2031-05-08"]
    assert found() == want and open_reader.count() == 3
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "series" / "compacted").rglob("*.parquet")}
    assert before.items() <= after.items() and {p.parent.name for p in after.keys() - before.keys()} == {"day=2031-05-06", "day=2031-05-08"}
    assert series.compact(spark, table) == []
    upsert(0, ("2031-05-05", 0.1))  # a replay
    assert found() == want
