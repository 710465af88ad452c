"""The sentiment series table: keyed upserts on plain Parquet, and compaction.

Layout under the table folder::

    batches/batch_id=N/           latest point per window among one micro-batch's records
    compacted/v=<name>/day=<day>/ one latest point per window that ends on that day
    _current                      the compacted folder of each day, and the last batch they cover

A point keeps its record order (published_at, partition, offset), so the
series is *the latest point per window over the base and all newer batches*,
whatever order batches were written or replayed in.  Rewriting a batch (a
replay) replaces it and changes nothing.  Compaction rewrites only the days that
new batches have points of, and then switches ``_current`` with an atomic rename,
so a reader sees the old or the new table, never a mix; later upserts land in new
batches on top.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.scores import latest_points
from moodflow.session import join_path
from moodflow.sinks.files import path_exists, read_text, write_text_atomically

POINT_SCHEMA = (
    "id STRING, published_at TIMESTAMP, partition INT, offset BIGINT, "
    "timestamp STRING, sentiment_score DOUBLE"
)


def upsert_batch(points: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert one micro-batch of decoded points (reduced to the latest per window first)."""
    (
        latest_points(points)
        .select("id", "published_at", "partition", "offset", "timestamp", "sentiment_score")
        .write.mode("overwrite")
        .parquet(join_path(table_dir, "batches", f"batch_id={batch_id}"))
    )
    spark = points.sparkSession
    if _committed(spark, table_dir) < batch_id:
        write_text_atomically(spark, join_path(table_dir, "_committed"), str(batch_id))


def _committed(spark: SparkSession, table_dir: str) -> int:
    """The last batch that was written whole; later files may still be arriving."""
    return int(read_text(spark, join_path(table_dir, "_committed")) or -1)


def _current(spark: SparkSession, table_dir: str) -> tuple[dict[str, str], int]:
    """The compacted folder of each day, and the last batch that they cover."""
    text = read_text(spark, join_path(table_dir, "_current"))
    if not text:
        return {}, -1
    current = json.loads(text)
    return current["days"], current["through"]


def _compacted(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], POINT_SCHEMA)
    return spark.read.schema(POINT_SCHEMA).parquet(*[join_path(table_dir, "compacted", f) for f in folders])


def _batches(spark: SparkSession, table_dir: str, after: int, last: int) -> DataFrame:
    folder = join_path(table_dir, "batches")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], POINT_SCHEMA)
    batches = spark.read.schema(POINT_SCHEMA + ", batch_id BIGINT").parquet(folder)
    return batches.where((F.col("batch_id") > after) & (F.col("batch_id") <= last)).drop("batch_id")


def read_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """All live points: the compacted base plus every batch committed after it."""
    days, through = _current(spark, table_dir)
    newer = _batches(spark, table_dir, through, _committed(spark, table_dir))
    return _compacted(spark, table_dir, sorted(days.values())).unionByName(newer)


def read_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """What readers see: one row per window, ``id, timestamp, sentiment_score``."""
    return latest_points(read_points(spark, table_dir)).select("id", "timestamp", "sentiment_score")


def compact(spark: SparkSession, table_dir: str) -> list[str]:
    """Fold new batches into the compacted days that they touch, and switch readers to the result.

    Returns the days that were rewritten; days without new points keep their files.
    Nothing is deleted: superseded batches and days stay until an operator removes them.
    """
    days, old_through = _current(spark, table_dir)
    through = max(_committed(spark, table_dir), old_through)
    day = F.substring("timestamp", 1, 10)
    newer = _batches(spark, table_dir, old_through, through)
    # One row for each day that the new batches touch.
    touched = sorted(r["day"] for r in newer.select(day.alias("day")).distinct().collect())
    if not touched:
        return []
    name = f"v={uuid.uuid4().hex}"
    stored = _compacted(spark, table_dir, [days[d] for d in touched if d in days])
    merged = latest_points(stored.unionByName(newer)).select(
        "id", "published_at", "partition", "offset", "timestamp", "sentiment_score", day.alias("day")
    )
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(join_path(table_dir, "compacted", name))
    now = {"through": through, "days": days | {d: f"{name}/day={d}" for d in touched}}
    write_text_atomically(spark, join_path(table_dir, "_current"), json.dumps(now))
    return touched
