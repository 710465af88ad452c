"""Writers: archive, quarantine, topic publishing, CSV tables and the series table."""

from moodflow.sinks.series import compact, read_points, read_series, upsert_batch
from moodflow.sinks.tables import (
    publish_to_folder,
    publish_to_kafka,
    topic_envelope,
    write_archive,
    write_batch,
    write_csv_table,
    write_watchlist_csv,
)

__all__ = [
    "compact",
    "publish_to_folder",
    "publish_to_kafka",
    "read_points",
    "read_series",
    "topic_envelope",
    "upsert_batch",
    "write_archive",
    "write_batch",
    "write_csv_table",
    "write_watchlist_csv",
]
