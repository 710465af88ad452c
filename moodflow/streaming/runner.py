"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The processing-time cadence of the long-running jobs.
DEFAULT_TRIGGER = {"processingTime": "1 minute"}

# Trigger for backfills and tests: process everything available, then stop.
DRAIN = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint (offsets and state) and trigger."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with the ``DRAIN`` trigger; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
