"""Readers: the deployment's tables, CSV files, and streaming sources."""

from moodflow.sources.streams import (
    folder_stream,
    kafka_topic_stream,
    landed_lines_stream,
    read_landed_lines,
    table_stream,
)
from moodflow.sources.tables import (
    CSV_OPTIONS,
    TABLE_SCHEMAS,
    read_handles_csv,
    read_table,
    read_training_csv,
    read_watchlist_csv,
    table_path,
)

__all__ = [
    "CSV_OPTIONS",
    "TABLE_SCHEMAS",
    "folder_stream",
    "kafka_topic_stream",
    "landed_lines_stream",
    "read_landed_lines",
    "read_handles_csv",
    "read_table",
    "read_training_csv",
    "read_watchlist_csv",
    "table_path",
    "table_stream",
]
