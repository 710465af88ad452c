"""Batch jobs over the score topic: series points, quarantine, revisions and gaps,
plus the score records the analyzer publishes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import scores as score_ops
from moodflow.plans.feed import minute_sentiment_windows
from moodflow.plans.inputs import sentiment_model, table
from moodflow.session import fingerprint, join_path, workspace
from moodflow.sinks.tables import publish_to_folder
from moodflow.sources.tables import table_path
from moodflow.streaming.analyze import minute_sentiment


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_ops.decode_score_records(table(spark, tables_dir, "score_topic"))


def decode_score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid score record as a series point."""
    return _points(spark, tables_dir).select(
        "partition", "offset", "id", "window_end", "timestamp", "sentiment_score"
    )


def quarantine_score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records that cannot become series points, each with one reason."""
    return score_ops.quarantine_score_records(table(spark, tables_dir, "score_topic"))


def score_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each window's published score changed over its valid records."""
    return score_ops.revision_history(_points(spark, tables_dir))


def score_publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each window's end its first and final scores were published.

    The analyzer must finish each micro-batch within its trigger; the final
    lag shows how far behind real time a window's last revision landed.
    """
    return score_ops.publication_lag(_points(spark, tables_dir))


def series_gap_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes inside the covered span with no series point."""
    return score_ops.gap_minutes(spark, _points(spark, tables_dir))


def series_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series a full batch over the score topic produces (latest valid record per window)."""
    return score_ops.series_points(_points(spark, tables_dir))


def encode_score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute stand-in sentiment of followed English posts, formatted as score records."""
    return score_ops.encode_score_records(minute_sentiment_windows(spark, tables_dir))


def sentiment_shift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose published sentiment departs sharply from the 30 points before."""
    return score_ops.shift_alerts(_points(spark, tables_dir))


def repair_published_series(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recompute every minute's score and republish those that were lost or scored by another model.

    Each run writes a folder of its own under ``target``: the comparison, which is
    returned, and the score records to publish, as a topic folder ``score_topic``.
    """
    if target is None:
        target = workspace(spark, "repairs", fingerprint(table_path(tables_dir, "score_topic")))
    run = join_path(target, uuid.uuid4().hex)
    windows = minute_sentiment(table(spark, tables_dir, "post_topic"), sentiment_model(spark, tables_dir))
    compared = score_ops.series_repairs(_points(spark, tables_dir), windows)
    compared.write.parquet(join_path(run, "comparison"))
    compared = spark.read.schema(compared.schema).parquet(join_path(run, "comparison"))
    repairs = compared.where(F.col("action").isin("publish", "revise")).select(
        F.col("id").alias("key"), F.col("recomputed_score").cast("string").alias("value")
    )
    publish_to_folder(repairs, join_path(run, "score_topic"), 0, key="key")
    return compared
