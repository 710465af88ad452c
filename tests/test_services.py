"""The three services chained through topic folders give the fused job's series."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from moodflow.operators.model import load_or_fit_model, valid_training_rows
from moodflow.sources.streams import read_landed_lines
from moodflow.sources.tables import read_table, table_path
from moodflow.streaming import end_to_end, index, services
from moodflow.streaming.runner import DRAIN, drain
from tests.helpers import as_multiset, diff_summary


def test_chained_services_equal_the_fused_job(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    landing = tmp_path / "landing"
    os.makedirs(landing)
    raw = pq.read_table(table_path(tables, "feed_posts")).column("raw").to_pylist()
    # Lines land in two files; a feed line never holds a raw newline.
    half = len(raw) // 2
    (landing / "part1.json").write_text("\n".join(raw[:half]) + "\n")
    (landing / "part2.json").write_text("\n".join(raw[half:]) + "\n")
    state = str(tmp_path / "state")

    drain(*services.serve_ingest(spark, tables, state, str(landing), DRAIN))
    drain(*services.serve_analyze(spark, tables, state, DRAIN))
    drain(*services.serve_index(spark, state, DRAIN))
    series = index.series(spark, index.IndexTargets.under(os.path.join(state, "index")))

    model = load_or_fit_model(
        spark, valid_training_rows(read_table(spark, tables, "training_posts")), os.path.join(state, "model")
    )
    fused = end_to_end.series_batch(read_landed_lines(spark, str(landing)), read_table(spark, tables, "watchlist"),
                                    model).select("id", "timestamp", "sentiment_score")
    expected, actual = as_multiset(fused.collect()), as_multiset(series.collect())
    assert actual == expected, diff_summary(expected, actual)
    assert series.where(F.col("sentiment_score").isNull()).count() == 0
