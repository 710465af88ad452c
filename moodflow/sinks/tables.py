"""Batch and per-micro-batch writers: archive, quarantine, topics and CSV tables.

Every writer is idempotent for its unit of work.  A micro-batch writes into
its own ``batch_id=N`` partition with overwrite, so replaying the batch after
a failure replaces what it wrote instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.session import join_path
from moodflow.sources.tables import CSV_OPTIONS

# Bits of a file-topic offset given to the row number inside one partition of
# one batch; the batch id takes the bits above.
_ROW_BITS = 33


def write_archive(rows: DataFrame, target: str, batch_id: int | None = None) -> None:
    """Write archive rows partitioned by post date.

    Overwrite is per partition (dynamic), so a rerun replaces the dates (and,
    in a stream, the batch) it covers and leaves every other date alone.
    """
    writer_rows = rows if batch_id is None else rows.withColumn("batch_id", F.lit(batch_id))
    parts = ["date"] if batch_id is None else ["date", "batch_id"]
    (
        writer_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(target)
    )


def write_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``target/batch_id=N`` (replaced on replay)."""
    rows.write.mode("overwrite").parquet(join_path(target, f"batch_id={batch_id}"))


def topic_envelope(rows: DataFrame, batch_id: int, value: str = "value", key: str | None = None) -> DataFrame:
    """Topic records ``partition, offset, timestamp, key, value`` for a file-transport topic.

    ``partition`` is the writing task's partition and ``offset`` grows with
    the batch id and the row's place in its partition, so (partition, offset)
    is unique across batches and ordered like a log.
    """
    partition = F.spark_partition_id()
    row_in_partition = F.monotonically_increasing_id() - partition.cast("long") * F.lit(1 << _ROW_BITS)
    return rows.select(
        partition.alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(1 << _ROW_BITS) + row_in_partition).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col(value).cast("binary").alias("value"),
    )


def publish_to_folder(rows: DataFrame, folder: str, batch_id: int, value: str = "value",
                      key: str | None = None) -> None:
    """Publish rows as topic records into a folder (the file transport)."""
    write_batch(topic_envelope(rows, batch_id, value, key), folder, batch_id)


def publish_to_kafka(rows: DataFrame, bootstrap_servers: str, topic: str, value: str = "value",
                     key: str | None = None) -> None:
    """Publish rows to a Kafka topic (needs the Spark Kafka connector)."""
    columns = [F.col(value).alias("value")]
    if key:
        columns.append(F.col(key).alias("key"))
    (
        rows.select(*columns)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_csv_table(rows: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write a headed CSV table whose text reads back exactly (see CSV_OPTIONS)."""
    rows.write.mode(mode).options(**CSV_OPTIONS).csv(target)


def write_watchlist_csv(rows: DataFrame, target: str) -> None:
    """Write a watchlist (``position, name, id``) as a headed CSV in position order.

    Ids are written as plain 64-bit integers, so 19-digit ids keep every digit.
    """
    write_csv_table(rows.select("position", "name", "id").orderBy("position"), target)
