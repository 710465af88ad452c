"""Keyed upserts of streaming aggregates on plain Parquet.

A micro-batch of a complete- or update-mode aggregate holds the current
value of some keys.  Each batch is written to its own ``batch_id=N`` folder
(replaced on replay), and readers take, per key, the row of the greatest
batch id.  This is an upsert by key where the later batch wins, with no
rewrite of earlier batches.  A pointer file records the newest committed
batch, so a reader never sees a batch that is still being written.

For long runs, ``compact_keyed`` folds every committed batch into one
version (keeping each row's batch id) and switches readers to it with an
atomic rename; readers then combine that version with newer batches only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import join_path
from moodflow.sinks.files import path_exists, read_text, remove_own_folder, write_text_atomically


def upsert_keyed(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch of keyed rows and then mark it committed."""
    rows.write.mode("overwrite").parquet(join_path(table_dir, "batches", f"batch_id={batch_id}"))
    spark = rows.sparkSession
    committed = read_text(spark, join_path(table_dir, "_committed"))
    if committed is None or int(committed) < batch_id:
        write_text_atomically(spark, join_path(table_dir, "_committed"), str(batch_id))


def _versioned_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame | None:
    """Rows of the compacted version and of newer committed batches, with their batch ids."""
    committed = read_text(spark, join_path(table_dir, "_committed"))
    if committed is None:
        return None
    parts = []
    through = -1
    current = read_text(spark, join_path(table_dir, "_current"))
    if current:
        name, through_text = current.split()
        through = int(through_text)
        parts.append(spark.read.schema(schema + ", batch_id BIGINT").parquet(join_path(table_dir, "compacted", name)))
    batches = join_path(table_dir, "batches")
    if path_exists(spark, batches):
        newer = spark.read.schema(schema + ", batch_id BIGINT").parquet(batches).where(
            (F.col("batch_id") > through) & (F.col("batch_id") <= int(committed))
        )
        parts.append(newer)
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols, "batch_id"), F.col("batch_id")).alias("_row")
    )
    return latest.select(*keys, "_row.*")


def read_keyed(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows: per key, the row from the newest committed batch."""
    rows = _versioned_rows(spark, table_dir, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest_by_key(rows, keys).drop("batch_id")


def compact_keyed(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> str | None:
    """Fold all committed batches into one version and switch readers to it.

    Returns the version's name, or None when nothing is committed yet.
    Nothing is deleted; superseded batches stay until an operator removes them.
    """
    committed = read_text(spark, join_path(table_dir, "_committed"))
    rows = _versioned_rows(spark, table_dir, schema)
    if committed is None or rows is None:
        return None
    name = f"v={uuid.uuid4().hex}"
    _latest_by_key(rows, keys).write.parquet(join_path(table_dir, "compacted", name))
    write_text_atomically(spark, join_path(table_dir, "_current"), f"{name} {int(committed)}")
    return name


class Snapshots:
    """Writes complete results one after the other and removes those that are long superseded.

    A reader that began with a snapshot has ``keep`` more batches of time to finish.
    Only snapshots of this run are removed, so each restart leaves at most ``keep``.
    """

    def __init__(self, table_dir: str, keep: int = 10):
        self.table_dir, self.keep = table_dir, keep
        self.written: list[int] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        upsert_keyed(rows, self.table_dir, batch_id)
        self.written = [*(b for b in self.written if b != batch_id), batch_id]
        while len(self.written) > self.keep + 1:
            folder = join_path(self.table_dir, "batches", f"batch_id={self.written.pop(0)}")
            remove_own_folder(rows.sparkSession, folder)


def read_snapshot(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest committed batch alone: the whole result of a complete-mode aggregate."""
    committed = read_text(spark, join_path(table_dir, "_committed"))
    if committed is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        join_path(table_dir, "batches", f"batch_id={int(committed)}")
    )
