"""Inputs shared by the jobs: parsed tables and the saved sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from moodflow.functions.text import clean_text
from moodflow.operators.feed import annotate_feed_lines
from moodflow.operators.messages import decode_post_messages
from moodflow.operators.model import ModelSettings, load_or_fit_model, valid_training_rows
from moodflow.session import configure, fingerprint, join_path, workspace
from moodflow.sinks.files import file_versions, read_text, write_text_atomically
from moodflow.sources.tables import read_table, table_path


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with their parsed fields (see ``annotate_feed_lines``)."""
    configure(spark)
    return annotate_feed_lines(read_table(spark, tables_dir, "feed_posts"))


def post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages of the post topic."""
    configure(spark)
    return decode_post_messages(read_table(spark, tables_dir, "post_topic"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def training_rows(spark: SparkSession, tables_dir: str, cleaned: bool = False) -> DataFrame:
    """Labeled posts fit for training, with their text as written or cleaned."""
    rows = valid_training_rows(table(spark, tables_dir, "training_posts"))
    return rows.withColumn("tweet", clean_text("tweet")) if cleaned else rows


def model_dir(spark: SparkSession, tables_dir: str, variant: str = "all",
              settings: ModelSettings = ModelSettings()) -> str:
    """Where the model of these settings and this state of the training table is saved."""
    source = table_path(tables_dir, "training_posts")
    name = fingerprint(source, file_versions(spark, source), repr(settings))
    return workspace(spark, "models", f"{variant}-{name}")


def cleaned_text_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model of cleaned training texts, for scoring texts cleaned the same way."""
    rows = training_rows(spark, tables_dir, cleaned=True)
    return load_or_fit_model(spark, rows, model_dir(spark, tables_dir, "cleaned"))


def stream_model(spark: SparkSession, tables_dir: str, state_dir: str, cleaned: bool = False) -> PipelineModel:
    """The model that the stream with this state folder started with, or the current one at its first start."""
    note = join_path(state_dir, "_model")
    started_with = read_text(spark, note)
    if started_with is None:
        started_with = model_dir(spark, tables_dir, "cleaned" if cleaned else "all")
        write_text_atomically(spark, note, started_with)
    return load_or_fit_model(spark, training_rows(spark, tables_dir, cleaned), started_with)


def sentiment_model(spark: SparkSession, tables_dir: str,
                    settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """The saved model for this training table, fitted (once, seeded) when missing."""
    return load_or_fit_model(spark, training_rows(spark, tables_dir), model_dir(spark, tables_dir, settings=settings), settings)
