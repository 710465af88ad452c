"""Per-minute sentiment with bounded state: update mode and a watermark.

The complete-mode analyzer keeps every minute forever.  Here the stream
carries a watermark on post time: a minute's state is dropped once the
watermark passes its end, and a message arriving later than ``delay``
behind the newest post time seen is ignored.  Each trigger emits only the
minutes it changed, and they are upserted by window start into a keyed
table, so the table always holds the latest value of every minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators.messages import annotate_messages
from moodflow.operators.model import score_with_model
from moodflow.operators.windows import MINUTE
from moodflow.session import join_path
from moodflow.sinks.keyed import compact_keyed, read_keyed, upsert_keyed
from moodflow.streaming.analyze import start_quarantine
from moodflow.streaming.runner import start

# How far behind the newest post time a message may arrive and still count.
DEFAULT_DELAY = "10 minutes"

WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, n_posts BIGINT, sentiment DOUBLE"


@dataclass(frozen=True)
class WatermarkTargets:
    windows: str
    quarantine: str
    checkpoint: str
    quarantine_checkpoint: str

    @classmethod
    def under(cls, base: str) -> "WatermarkTargets":
        return cls(
            windows=join_path(base, "windows"),
            quarantine=join_path(base, "quarantine"),
            checkpoint=join_path(base, "_checkpoint"),
            quarantine_checkpoint=join_path(base, "_checkpoint_quarantine"),
        )


def watermarked_windows(records_stream: DataFrame, model: PipelineModel,
                        delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per-minute count and mean probability with state bounded by a watermark."""
    messages = annotate_messages(records_stream).where(F.col("reason").isNull())
    scored = score_with_model(model, messages.select("created_ts", "tweet"))
    return (
        scored.withWatermark("created_ts", delay)
        .groupBy(F.window("created_ts", MINUTE).alias("_w"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("probability").alias("sentiment"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "n_posts",
            "sentiment",
        )
    )


def start_watermarked(records_stream: DataFrame, model: PipelineModel, targets: WatermarkTargets,
                      delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the update-mode query, whose changed minutes are upserted by window start, and the quarantine query."""

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        upsert_keyed(changed, targets.windows, batch_id)

    windows = watermarked_windows(records_stream, model, delay)
    scoring = start(
        windows.writeStream.outputMode("update").foreachBatch(each_batch),
        targets.checkpoint,
        trigger,
        "watermarked",
    )
    return scoring, start_quarantine(records_stream, targets, trigger, "watermarked_quarantine")


def read_windows(spark: SparkSession, targets: WatermarkTargets) -> DataFrame:
    return read_keyed(spark, targets.windows, ["window_start"], WINDOW_SCHEMA)


def compact_windows(spark: SparkSession, targets: WatermarkTargets) -> str | None:
    """Compact the upserted minutes of a long run (readers see the same rows)."""
    return compact_keyed(spark, targets.windows, ["window_start"], WINDOW_SCHEMA)
