"""Ingest job: raw feed lines in; archive, quarantine and post messages out.

Each micro-batch of landed lines is parsed once (and cached for the batch)
and then written three ways:

* every post to the archive, partitioned by post date;
* every line that cannot be processed to the quarantine, with a reason;
* posts of followed accounts in English with a non-empty text to the post
  topic as ``{"tweet", "created_at"}`` messages, commas deleted.

Only the first ``follow`` entries of the watchlist count, so it is broadcast.  A
job that is to notice changes of the list gets a folder of versions instead, which
it reads anew for each batch; a post is judged by the version of its own time.

Writes are per
batch id and replace themselves on replay, and the checkpoint records which
files were read, so a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.text import has_any_word, strip_commas
from moodflow.operators.feed import (
    annotate_feed_lines,
    archive_rows,
    post_message_value,
    quarantine_feed_lines,
)
from moodflow.operators.messages import MESSAGE_FIELDS
from moodflow.operators.watchlist import FOLLOW_LIMIT, filter_followed, filter_followed_then, follow_periods
from moodflow.session import join_path
from moodflow.sinks.tables import publish_to_folder, publish_to_kafka, write_archive, write_batch
from moodflow.sinks.versions import read_versions
from moodflow.streaming.runner import start


@dataclass(frozen=True)
class IngestTargets:
    archive: str
    quarantine: str
    topic: str
    checkpoint: str
    published: str  # with versions of the list: what was published, by whom and under which version

    @classmethod
    def under(cls, base: str) -> "IngestTargets":
        return cls(
            archive=join_path(base, "archive"),
            quarantine=join_path(base, "quarantine"),
            topic=join_path(base, "post_topic"),
            checkpoint=join_path(base, "_checkpoint"),
            published=join_path(base, "published"),
        )


def ingest_lines(lines: DataFrame, watchlist: DataFrame | None, follow: int = FOLLOW_LIMIT,
                 terms: Sequence[str] | None = None, versions: DataFrame | None = None):
    """Split parsed lines into (archive rows, quarantine rows, messages to publish).

    With ``versions`` of the watchlist posts are judged by the one of their time, and
    the messages also have ``version`` and ``author_id``.  With ``terms`` the English
    posts that name one of them are published, by any account.  A post without a readable text may have named one, so it is
    quarantined.
    """
    archive = archive_rows(lines)
    english = lines.where(F.col("is_post") & (F.col("lang") == "en"))
    text = F.col("text")
    if terms:
        kept = english.where(has_any_word(text, terms) | F.col("reason").isNotNull())
    elif versions is not None:
        kept = filter_followed_then(english, follow_periods(versions, follow))
    else:
        kept = filter_followed(english, watchlist, follow)
    more = [] if versions is None else ["version", "author_id"]
    published = kept.where(text.isNotNull() & (F.length(text) > 0)).select(
        *more, "created_at", strip_commas(text).alias("tweet")
    )
    bad_lines = lines.where(~F.col("is_post"))
    bad_kept = kept.where(F.col("reason").isin("bad_extended", "no_text_field"))
    quarantine = quarantine_feed_lines(bad_lines).unionByName(quarantine_feed_lines(bad_kept))
    return archive, quarantine, published


def start_ingest(
    lines_stream: DataFrame,
    watchlist: DataFrame | None,
    targets: IngestTargets,
    trigger: dict | None = None,
    follow: int = FOLLOW_LIMIT,
    kafka: dict | None = None,
    terms: Sequence[str] | None = None,
    versions: str | None = None,
) -> StreamingQuery:
    """Start the ingest query over a stream of ``received_at, raw`` lines.

    The feed follows the first ``follow`` accounts of the watchlist, or, with
    ``terms``, everyone who names one of these words.  ``versions`` is a folder of
    watchlist versions (see ``sinks.versions``) that takes the watchlist's place; the
    running job picks up each new version with its next batch.

    ``kafka`` (``{"bootstrap_servers": ..., "topic": ...}``) publishes to
    Kafka instead of the topic folder.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = annotate_feed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lists = read_versions(batch.sparkSession, versions) if versions else None
            archive, quarantine, published = ingest_lines(lines, watchlist, follow, terms, lists)
            write_archive(archive, targets.archive, batch_id)
            write_batch(quarantine, targets.quarantine, batch_id)
            if versions:
                write_batch(published, targets.published, batch_id)
                published = batch.sparkSession.read.schema(published.schema).parquet(join_path(targets.published, f"batch_id={batch_id}"))
            messages = published.select(post_message_value().alias("value"))
            if kafka:
                publish_to_kafka(messages, kafka["bootstrap_servers"], kafka["topic"])
            else:
                publish_to_folder(messages, targets.topic, batch_id)
        finally:
            lines.unpersist()

    return start(lines_stream.writeStream.foreachBatch(each_batch), targets.checkpoint, trigger, "ingest")


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """Messages published to a topic folder, decoded to ``created_at, tweet``."""
    records = spark.read.schema("value BINARY").parquet(topic)
    message = F.from_json(F.col("value").cast("string"), MESSAGE_FIELDS)
    return records.select(message["created_at"].alias("created_at"), message["tweet"].alias("tweet"))


def read_judged(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Messages published under versions of the watchlist: ``version, author_id, created_at, tweet``."""
    rows = spark.read.schema("version INT, author_id BIGINT, created_at STRING, tweet STRING").parquet(targets.published)
    return rows.drop("batch_id")
