"""Current posts: one row for each post of the feed, and none for deleted ones.

The feed delivers posts more than once and names deleted posts in notices, which can
arrive before or after what they delete.  A post's latest line wins.  A notice stays
in the table as a row without content, so that no later delivery restores the post.
Merging is the same in any order and when repeated, so replays change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators.feed import annotate_feed_lines
from moodflow.session import join_path
from moodflow.sinks.mirrored import RANGE, merge_rows, read_copy
from moodflow.sinks.tables import write_batch
from moodflow.streaming.runner import start

POST_SCHEMA = "post_id BIGINT, author_id BIGINT, lang STRING, created_ts TIMESTAMP, received_at TIMESTAMP, raw STRING"
_SCHEMA = POST_SCHEMA + ", deleted BOOLEAN"
_CONTENT = ("received_at", "raw", "author_id", "lang", "created_ts")

# Post ids hold their time in steps of 2^22 to a millisecond, so a range covers four to five hours.
# Choose smaller ranges for a feed whose posts of that time are too many to rewrite with each batch.
IDS_PER_RANGE = 1 << 46


@dataclass(frozen=True)
class CurrentTargets:
    table: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "CurrentTargets":
        return cls(
            table=join_path(base, "posts"), quarantine=join_path(base, "quarantine"), checkpoint=join_path(base, "_checkpoint")
        )


def post_changes(lines: DataFrame) -> DataFrame:
    """What annotated feed lines say about posts: their content, or that they are deleted."""
    posts = lines.where(F.col("is_post") & F.col("post_id").isNotNull()).select(
        "post_id", "author_id", "lang", "created_ts", "received_at", "raw", F.lit(False).alias("deleted")
    )
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in POST_SCHEMA.split(", ")[1:])]
    notices = lines.where("deleted_id is not null").select(F.col("deleted_id").alias("post_id"), *none, F.lit(True).alias("deleted"))
    return posts.union(notices)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither a post with an id nor a deletion notice, with the reason."""
    reason = F.when(~F.col("is_post"), F.col("reason")).when(F.col("post_id").isNull(), F.lit("no_id"))
    return lines.where(F.col("deleted_id").isNull() & reason.isNotNull()).select(
        "received_at", F.col("raw").alias("payload"), reason.alias("reason")
    )


def latest_or_deleted(rows: DataFrame) -> DataFrame:
    """One row for each post: its latest line, or a row without content once a notice names it."""
    latest = F.max(F.when(~F.col("deleted"), F.struct(*_CONTENT)))
    reduced = rows.groupBy(RANGE, "post_id").agg(F.bool_or("deleted").alias("deleted"), latest.alias("latest"))
    content = {name: F.when(~F.col("deleted"), F.col("latest")[name]).alias(name) for name in _CONTENT}
    return reduced.select(
        "post_id", *[content[n] for n in ("author_id", "lang", "created_ts", "received_at", "raw")], "deleted", RANGE
    )


def start_current_posts(lines_stream: DataFrame, targets: CurrentTargets, trigger: dict | None = None,
                        ids_per_range: int = IDS_PER_RANGE) -> StreamingQuery:
    """Keep the table of current posts from a stream of ``received_at, raw`` lines."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = annotate_feed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(unusable_lines(lines), targets.quarantine, batch_id)
            merge_rows(post_changes(lines), targets.table, _SCHEMA, "post_id", ids_per_range, latest_or_deleted)
        finally:
            lines.unpersist()

    return start(lines_stream.writeStream.foreachBatch(each_batch), targets.checkpoint, trigger, "current_posts")


def read_current_posts(spark: SparkSession, targets: CurrentTargets) -> DataFrame:
    """The posts that were delivered and not deleted, as of the last finished batch."""
    return read_copy(spark, targets.table, _SCHEMA).where("NOT deleted").drop("deleted", RANGE)


def current_posts(lines: DataFrame) -> DataFrame:
    """The same table from a batch of annotated feed lines."""
    rows = latest_or_deleted(post_changes(lines).withColumn(RANGE, F.lit(0)))
    return rows.where("NOT deleted").drop("deleted", RANGE)
