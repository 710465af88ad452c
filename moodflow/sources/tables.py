"""Readers for the project's tables and CSV files.

Tables live as ``<tables_dir>/<name>.parquet``.  Parquet scans are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import join_path

# The tables a deployment provides, with the columns the jobs rely on.
TABLE_SCHEMAS = {
    "feed_posts": "received_at TIMESTAMP, raw STRING",
    "post_topic": "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY",
    "score_topic": "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY",
    "training_posts": "id BIGINT, label INT, tweet STRING",
    "accounts": (
        "account_id BIGINT, screen_name STRING, display_name STRING, followers_count BIGINT, "
        "created_at TIMESTAMP, verified BOOLEAN, protected BOOLEAN"
    ),
    "handles": "line_no BIGINT, handle STRING",
    "watchlist": "position BIGINT, name STRING, id BIGINT",
}

# Options that make a headed CSV file round-trip any text exactly: RFC 4180
# quoting (a quote inside a field is doubled), quoted newlines, and no
# trimming of leading or trailing white space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the deployment as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed training CSV (``id, label, tweet``) with a fixed schema.

    Malformed ids or labels read as null rather than failing the scan; the
    training step quarantines such rows.
    """
    return (
        spark.read.schema("id BIGINT, label INT, tweet STRING")
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved watchlist CSV: position, name, id (header names are not checked)."""
    return spark.read.schema("position BIGINT, name STRING, id BIGINT").options(**CSV_OPTIONS).csv(path)


def read_handles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-column handle file as ``line_no, handle``; the header line is skipped and not counted."""
    lines = spark.read.schema("handle STRING").options(**CSV_OPTIONS).csv(path)
    # A file with quoted newlines is read by one task, so its lines are numbered from 0 in order.
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "handle")
