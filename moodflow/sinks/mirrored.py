"""A keyed table on plain Parquet that rewrites only the ranges of keys it touches.

Rows are stored by ranges of an integer key.  Keys that grow with time, as post ids
do, put new rows into the newest ranges; a late change rewrites only its own range.

The table has two copies.  A merge writes the touched ranges of the copy that nobody
reads, switches readers to it with an atomic rename, and then brings the other copy
up to date.  So one copy is whole at any moment, a merge that was cut short is simply
done again, and what a merge removes is gone from both copies when it ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import join_path
from moodflow.sinks.files import path_exists, read_text, write_text_atomically

RANGE = "key_range"


def key_range(key: str, width: int) -> Column:
    """The number of the key's range; each holds ``width`` keys."""
    return F.floor(F.col(key) / F.lit(width).cast("bigint")).cast("bigint")


def read_copy(spark: SparkSession, table_dir: str, schema: str, copy: str | None = None) -> DataFrame:
    """All rows of the copy that readers use, with their range."""
    copy = copy or read_text(spark, join_path(table_dir, "_current"))
    folder = join_path(table_dir, f"copy_{copy}")
    if copy is None or not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, {RANGE} BIGINT")
    return spark.read.schema(f"{schema}, {RANGE} BIGINT").parquet(folder)


def merge_rows(changes: DataFrame, table_dir: str, schema: str, key: str, width: int,
               combine: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Merge ``changes`` into the table and return the ranges that were rewritten.

    ``combine`` reduces stored and new rows, given together, to one row for each key,
    whatever their order.  It keeps the columns of ``schema`` and the range.
    """
    spark = changes.sparkSession
    placed = changes.withColumn(RANGE, key_range(key, width)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row for each range that the changes touch.
        touched = sorted(r[0] for r in placed.select(RANGE).distinct().collect())
        if not touched:
            return []
        current = read_text(spark, join_path(table_dir, "_current")) or "b"
        other = "a" if current == "b" else "b"
        stored = read_copy(spark, table_dir, schema, current).where(F.col(RANGE).isin(touched))
        _write_ranges(combine(stored.unionByName(placed)), table_dir, other)
    finally:
        placed.unpersist()
    write_text_atomically(spark, join_path(table_dir, "_current"), other)
    merged = read_copy(spark, table_dir, schema, other).where(F.col(RANGE).isin(touched))
    _write_ranges(merged, table_dir, current)
    return touched


def _write_ranges(rows: DataFrame, table_dir: str, copy: str) -> None:
    """Replace the ranges that ``rows`` has in one copy; a large range becomes several files."""
    (
        rows.hint("rebalance", RANGE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RANGE)
        .parquet(join_path(table_dir, f"copy_{copy}"))
    )
