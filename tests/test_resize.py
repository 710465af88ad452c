"""An analyzer moved to other numbers of state partitions gives the windows of one run."""

import pytest
from pyspark.sql import functions as F

from moodflow.operators.model import load_or_fit_model, valid_training_rows
from moodflow.sources.streams import table_stream
from moodflow.sources.tables import read_table
from moodflow.streaming import analyze, resize
from moodflow.streaming.runner import DRAIN, drain


def test_moved_state_equals_one_run(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    model = load_or_fit_model(spark, valid_training_rows(read_table(spark, tables, "training_posts")), str(tmp_path / "model"))
    records = read_table(spark, tables, "post_topic")
    land = lambda part: records.where(F.col("offset") % 3 == part).write.parquet(str(tmp_path / "in" / f"post_topic{part}.parquet"))
    stream = lambda: table_stream(spark, str(tmp_path / "in"), "post_topic")
    old = analyze.AnalyzeTargets.under(str(tmp_path / "old"))
    new = resize.moved_targets(old, str(tmp_path / "new"))
    land(0)
    drain(*analyze.start_analyze(stream(), model, old, DRAIN))
    for part in (1, 2):  # the moved analyzer restarts from its own checkpoint, too
        land(part)
        drain(*resize.start_resized(stream(), model, old, new, 5, DRAIN))
    state = spark.read.format("statestore").load(new.checkpoint)
    assert state.select(F.max("partition_id")).first()[0] >= 3  # the session has eight, the moved state five
    assert state.where("partition_id > 4").count() == 0
    found = {r["key"]: r for r in analyze.read_windows(spark, new).collect()}
    want = analyze.minute_sentiment(records, model).collect()
    assert len(found) == len(want) > 10
    by_start = {r["window_start"]: r for r in found.values()}
    for row in want:
        moved = by_start[row["window_start"]]
        assert moved["n_posts"] == row["n_posts"] and moved["sentiment"] == pytest.approx(row["sentiment"])
    bad = spark.read.parquet(new.quarantine)
    assert bad.count() == bad.distinct().count() == analyze.quarantine_post_messages(records).count()
