"""Streaming sources.

Two transports carry the same envelope (``partition, offset, timestamp, key,
value``): a Kafka topic, or a folder of Parquet files that a producer keeps
appending to.  Raw feed lines land as text files of JSON lines, or as
Parquet files with ``received_at, raw`` columns.  The file sources
read every file already present on first start; Kafka starts where the
caller says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import join_path
from moodflow.sources.tables import TABLE_SCHEMAS


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``folder``.

    The table is every file, or folder of part files, that matches the glob
    ``<name>*.parquet``, so one folder can hold several tables, and a table can
    grow by new files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(join_path(folder, f"{name}*.parquet"))


def landed_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw feed lines landed as text files (one JSON document per line).

    ``received_at`` is the landing time of the line's file.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("raw")
    )


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of landed feed lines, for backfills (same columns as the stream)."""
    return spark.read.format("text").load(folder).select(
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("raw")
    )


def folder_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file written into ``folder`` (a file-transport topic)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and expose the envelope columns.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("partition", "offset", "timestamp", "key", "value")
