"""Consecutive row numbers in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order columns, each
partition counts its rows, and a tiny table of per-partition starting
offsets (one row per partition, so its size is bounded by the partition
count) is broadcast back.  A row's number is its partition's offset plus its
place inside the partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_consecutive_index(df: DataFrame, order_cols: list[str], name: str = "position",
                           start: int = 0) -> DataFrame:
    """Add ``name`` numbering rows ``start, start + 1, ...`` in ``order_cols`` order.

    The order columns should be unique together, so the numbering is
    deterministic.  The sorted rows are persisted so the counts and the
    numbering read the same partitioning.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (
            F.lit(start)
            + F.col("_offset")
            + (F.col("_mid") - F.col("_pid").cast("long") * F.lit(1 << _ROW_BITS))
        ).alias(name),
    )
    return numbered
