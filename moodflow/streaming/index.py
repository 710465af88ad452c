"""Index job: score records in, one series point per window out.

Each micro-batch is validated; invalid records go to a quarantine with a
reason and never replace a valid point.  Valid records are reduced to the
latest per window inside the batch and upserted into the series table,
where the latest record of a window wins by (broker time, partition,
offset), whatever order batches arrive or are replayed in.  The checkpoint
lives inside the table folder, pairing the table with the one query whose
batch ids it holds; a restart resumes from the last committed offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators.scores import decode_score_records, quarantine_score_records
from moodflow.session import join_path
from moodflow.sinks.series import compact, read_series, upsert_batch
from moodflow.sinks.tables import write_batch
from moodflow.streaming.runner import start


@dataclass(frozen=True)
class IndexTargets:
    table: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "IndexTargets":
        return cls(
            table=join_path(base, "series"),
            quarantine=join_path(base, "quarantine"),
            checkpoint=join_path(base, "series", "_checkpoint"),
        )


def index_records(records: DataFrame, targets: IndexTargets, batch_id: int) -> None:
    """Validate, quarantine and upsert one batch of score records."""
    cached = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(quarantine_score_records(cached), targets.quarantine, batch_id)
        upsert_batch(decode_score_records(cached), targets.table, batch_id)
    finally:
        cached.unpersist()


def start_index(records_stream: DataFrame, targets: IndexTargets,
                trigger: dict | None = None) -> StreamingQuery:
    """Start the index query over a stream of score-topic records."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        index_records(batch, targets, batch_id)

    return start(records_stream.writeStream.foreachBatch(each_batch), targets.checkpoint, trigger, "index")


def series(spark: SparkSession, targets: IndexTargets) -> DataFrame:
    """The series as readers see it: ``id, timestamp, sentiment_score``."""
    return read_series(spark, targets.table)


def compact_series(spark: SparkSession, targets: IndexTargets) -> list[str]:
    """Compact the series table (see ``moodflow.sinks.series.compact``)."""
    return compact(spark, targets.table)
