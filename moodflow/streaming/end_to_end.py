"""One fused job from raw feed to sentiment series.

Raw lines are parsed, restricted to English posts of the first watchlist
accounts with a non-empty text, stripped of commas, scored with the saved
model and averaged per minute of post time.  Series points
(``id, timestamp, n_posts, sentiment_score``) are upserted by window id.
The same plan runs as a batch backfill (``series_batch``) or as a stream
(``start_series``); both give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.dates import series_time, window_key
from moodflow.functions.text import strip_commas
from moodflow.operators.feed import annotate_feed_lines, quarantine_feed_lines
from moodflow.operators.model import score_with_model
from moodflow.operators.watchlist import FOLLOW_LIMIT, filter_followed, with_followed
from moodflow.operators.windows import mean_per_window
from moodflow.session import join_path
from moodflow.sinks.keyed import Snapshots, read_snapshot
from moodflow.streaming.runner import start

SERIES_SCHEMA = "id STRING, timestamp STRING, n_posts BIGINT, sentiment_score DOUBLE"


@dataclass(frozen=True)
class SeriesTargets:
    series: str
    quarantine: str
    checkpoint: str
    quarantine_checkpoint: str

    @classmethod
    def under(cls, base: str) -> "SeriesTargets":
        return cls(
            series=join_path(base, "series"),
            quarantine=join_path(base, "quarantine"),
            checkpoint=join_path(base, "_checkpoint"),
            quarantine_checkpoint=join_path(base, "_checkpoint_quarantine"),
        )


def series_points(lines: DataFrame, watchlist: DataFrame, model: PipelineModel,
                  follow: int = FOLLOW_LIMIT) -> DataFrame:
    """Series points of a batch or stream of raw lines."""
    english = annotate_feed_lines(lines).where(F.col("is_post") & (F.col("lang") == "en"))
    kept = filter_followed(english, watchlist, follow)
    text = F.col("text")
    posts = kept.where(text.isNotNull() & (F.length(text) > 0)).select(
        "created_ts", strip_commas(text).alias("tweet")
    )
    windows = mean_per_window(score_with_model(model, posts))
    return windows.select(
        window_key("window_start", "window_end").alias("id"),
        series_time("window_end").alias("timestamp"),
        "n_posts",
        F.col("sentiment").alias("sentiment_score"),
    )


def quarantined_lines(lines: DataFrame, watchlist: DataFrame, follow: int = FOLLOW_LIMIT) -> DataFrame:
    """Lines that are not posts, and counted posts whose text cannot be selected."""
    flagged = with_followed(annotate_feed_lines(lines), watchlist, follow)
    counted = F.col("followed") & (F.col("lang") == "en")
    no_text = F.col("reason").isin("bad_extended", "no_text_field")
    return quarantine_feed_lines(flagged.where(~F.col("is_post") | (counted & no_text)))


def series_batch(lines: DataFrame, watchlist: DataFrame, model: PipelineModel,
                 follow: int = FOLLOW_LIMIT) -> DataFrame:
    """The batch form of the job, over a static frame of lines."""
    return series_points(lines, watchlist, model, follow)


def start_series(lines_stream: DataFrame, watchlist: DataFrame, model: PipelineModel,
                 targets: SeriesTargets, trigger: dict | None = None,
                 follow: int = FOLLOW_LIMIT) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the fused stream (complete mode, upserted by id) and its quarantine query."""

    snapshots = Snapshots(targets.series)

    def each_batch(points: DataFrame, batch_id: int) -> None:
        snapshots.write(points, batch_id)

    points = series_points(lines_stream, watchlist, model, follow)
    scoring = start(
        points.writeStream.outputMode("complete").foreachBatch(each_batch),
        targets.checkpoint,
        trigger,
        "series",
    )
    bad = quarantined_lines(lines_stream, watchlist, follow)
    quarantine = start(
        bad.writeStream.format("parquet").option("path", targets.quarantine),
        targets.quarantine_checkpoint,
        trigger,
        "series_quarantine",
    )
    return scoring, quarantine


def read_series_points(spark: SparkSession, targets: SeriesTargets) -> DataFrame:
    return read_snapshot(spark, targets.series, SERIES_SCHEMA)
