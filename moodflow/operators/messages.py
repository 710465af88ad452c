"""Post-topic messages: decoding, quarantine, cleaning and tokens.

A post-topic record carries ``{"tweet": ..., "created_at": ...}`` as UTF-8
JSON in its value.  A record is a *message* when that value is a JSON object
with a string tweet and a created_at that parses under the post-time layout.
Anything else is quarantined with one reason, so a bad record never stops a
stream.  Empty tweets are messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.dates import parse_post_time
from moodflow.functions.json import json_fields, json_value, sealed_json
from moodflow.functions.text import clean_text, filtered_words, tokens
from moodflow.functions.util import evaluate_once

MESSAGE_FIELDS = "tweet STRING, created_at STRING"

# Quarantine reasons for post-topic records, in the order they are tested.
MESSAGE_REASONS = ("null_value", "not_json", "no_created_at", "bad_created_at", "no_tweet")


def annotate_messages(records: DataFrame) -> DataFrame:
    """Add ``payload`` (value as text), ``created_at``, ``created_ts``, ``tweet`` and ``reason``.

    The broker time column ``timestamp`` is kept; ``reason`` is null for a
    message.
    """
    payload = F.col("value").cast("string")
    with_payload = records.select("*", payload.alias("payload"))
    payload = F.col("payload")
    parsed = evaluate_once(with_payload, sealed_json(payload).alias("_json"))
    parsed = evaluate_once(parsed, json_fields(F.col("_json"), payload, "tweet", "created_at").alias("_fields"))
    fields = F.col("_fields")
    parsed = evaluate_once(
        parsed,
        F.struct(
            json_value(fields["tweet"], "string").alias("tweet"),
            json_value(fields["created_at"], "string").alias("created_at"),
        ).alias("_msg"),
    )
    msg = F.col("_msg")
    created_ts = parse_post_time(msg["created_at"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(fields.isNull(), F.lit("not_json"))
        .when(msg["created_at"].isNull(), F.lit("no_created_at"))
        .when(created_ts.isNull(), F.lit("bad_created_at"))
        .when(msg["tweet"].isNull(), F.lit("no_tweet"))
    )
    return parsed.select(
        *[F.col(c) for c in with_payload.columns],
        msg["created_at"].alias("created_at"),
        created_ts.alias("created_ts"),
        msg["tweet"].alias("tweet"),
        reason.alias("reason"),
    )


def decode_post_messages(records: DataFrame) -> DataFrame:
    """Prepared posts: ``partition, offset, timestamp, created_ts, tweet`` for every message."""
    return (
        annotate_messages(records)
        .where(F.col("reason").isNull())
        .select("partition", "offset", "timestamp", "created_ts", "tweet")
    )


def quarantine_post_messages(records: DataFrame) -> DataFrame:
    """Records that are not messages: ``partition, offset, payload, reason``."""
    return (
        annotate_messages(records)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "payload", "reason")
    )


def clean_messages(messages: DataFrame) -> DataFrame:
    """Cleaned text of each message: ``partition, offset, cleaned``."""
    return messages.select("partition", "offset", clean_text("tweet").alias("cleaned"))


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Word tokens of each message, and the same tokens without stop words."""
    return messages.select(
        "partition",
        "offset",
        tokens("tweet").alias("tokens"),
        filtered_words("tweet").alias("filtered_words"),
    )
