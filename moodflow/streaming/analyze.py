"""Analyze job: score the post topic and keep the per-minute mean sentiment.

Messages are decoded, scored with the saved model and averaged per
epoch-aligned minute of post time.  The aggregate runs in complete mode, as
the series it feeds expects: window state is kept for every minute, a late
message still revises its minute, and every trigger re-emits all windows as
score records (key ``[start, end]``, value the mean as number text).  The
same micro-batch also replaces the current snapshot of all windows.

Unreadable records are written to a quarantine by a second query over the
same source, so one bad message never stops scoring.  Both queries keep
their offsets (and the aggregate its state) in checkpoints and resume after
a stop.  For bounded state, see ``watermarked``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.dates import window_key
from moodflow.functions.text import clean_text
from moodflow.operators.messages import annotate_messages, quarantine_post_messages
from moodflow.operators.model import score_with_model
from moodflow.operators.scores import encode_score_records
from moodflow.operators.windows import mean_per_window
from moodflow.session import join_path
from moodflow.sinks.keyed import Snapshots, read_snapshot
from moodflow.sinks.tables import publish_to_folder, publish_to_kafka
from moodflow.streaming.runner import start

WINDOW_SCHEMA = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, n_posts BIGINT, sentiment DOUBLE"


@dataclass(frozen=True)
class AnalyzeTargets:
    scores_topic: str
    windows: str
    quarantine: str
    checkpoint: str
    quarantine_checkpoint: str

    @classmethod
    def under(cls, base: str) -> "AnalyzeTargets":
        return cls(
            scores_topic=join_path(base, "score_topic"),
            windows=join_path(base, "windows"),
            quarantine=join_path(base, "quarantine"),
            checkpoint=join_path(base, "_checkpoint"),
            quarantine_checkpoint=join_path(base, "_checkpoint_quarantine"),
        )


def minute_sentiment(records: DataFrame, model: PipelineModel, cleaned: bool = False) -> DataFrame:
    """Per-minute ``window_start, window_end, n_posts, sentiment`` of topic records.

    Works on a batch or a streaming frame of topic records.  ``cleaned`` scores
    the cleaned text, for a model trained on cleaned text.
    """
    messages = annotate_messages(records).where(F.col("reason").isNull())
    tweet = clean_text("tweet") if cleaned else F.col("tweet")
    scored = score_with_model(model, messages.select("created_ts", tweet.alias("tweet")))
    return mean_per_window(scored)


def start_analyze(
    records_stream: DataFrame,
    model: PipelineModel,
    targets: AnalyzeTargets,
    trigger: dict | None = None,
    kafka: dict | None = None,
    cleaned: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scoring query and the quarantine query over a topic stream."""
    snapshots = Snapshots(targets.windows)

    def each_batch(windows: DataFrame, batch_id: int) -> None:
        current = windows.select(
            window_key("window_start", "window_end").alias("key"),
            "window_start",
            "window_end",
            "n_posts",
            "sentiment",
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = encode_score_records(current)
            if kafka:
                publish_to_kafka(records, kafka["bootstrap_servers"], kafka["topic"], key="key")
            else:
                publish_to_folder(records, targets.scores_topic, batch_id, key="key")
            snapshots.write(current, batch_id)
        finally:
            current.unpersist()

    scoring = start(
        minute_sentiment(records_stream, model, cleaned).writeStream.outputMode("complete").foreachBatch(each_batch),
        targets.checkpoint,
        trigger,
        "analyze",
    )
    return scoring, start_quarantine(records_stream, targets, trigger, "analyze_quarantine")


def start_quarantine(records_stream: DataFrame, targets, trigger: dict | None, name: str) -> StreamingQuery:
    """Start the query that keeps unreadable records, each with one reason."""
    bad = quarantine_post_messages(records_stream).writeStream.format("parquet").option("path", targets.quarantine)
    return start(bad, targets.quarantine_checkpoint, trigger, name)


def read_windows(spark: SparkSession, targets: AnalyzeTargets) -> DataFrame:
    """The current per-minute windows (the last complete snapshot)."""
    return read_snapshot(spark, targets.windows, WINDOW_SCHEMA)
