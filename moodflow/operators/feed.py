"""Raw feed lines: parsing, quarantine, publishable text, messages and archive rows.

A feed line is one JSON document as sent by the feed.  A line is a *post*
when it is a JSON object whose ``created_at`` parses under the post-time
layout.  Everything else (rate-limit and deletion notices, broken JSON,
arrays, ``null``, bad dates) is quarantined with a reason instead of being
lost.

Each line is parsed once, strictly.  A missing field and a ``null`` value differ
there, texts must be strings, and ids stay 64-bit integers, so 19-digit ids keep
every digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.dates import archive_stamp, parse_post_time
from moodflow.functions.json import json_fields, json_value, sealed_json, whole_document
from moodflow.functions.text import has_any_word, strip_commas, tokens
from moodflow.functions.util import evaluate_once

# Top-level fields of a post that the jobs read.
POST_FIELDS = ("id", "created_at", "lang", "text", "extended_tweet", "user", "delete")

# Quarantine reasons for feed lines, in the order they are tested.
FEED_REASONS = ("not_json", "no_created_at", "bad_created_at", "bad_extended", "no_text_field")


def annotate_feed_lines(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed fields of each feed line, keeping every input column.

    Added columns: ``post_id``, ``author_id``, ``lang``, ``created_at`` (text
    as written), ``created_ts`` (UTC instant), ``is_object``, ``is_post``, ``text`` (the
    selected text: ``extended_tweet.full_text`` when that key exists, else
    ``text``; null when it cannot be selected), ``selectable``,
    ``deleted_id`` (the post that a deletion notice names) and ``reason`` (null for a clean post).
    """
    parsed = evaluate_once(lines, sealed_json(F.col(raw)).alias("_json"))
    parsed = evaluate_once(parsed, json_fields(F.col("_json"), F.col(raw), *POST_FIELDS).alias("_post"))
    post = F.col("_post")
    values = evaluate_once(
        parsed,
        json_value(post["created_at"], "string").alias("_created_at"),
        json_value(post["text"], "string").alias("_text"),
        json_value(post["extended_tweet"], "string", "$.full_text").alias("_full_text"),
    )
    created_ts = parse_post_time(F.col("_created_at"))
    is_object = post.isNotNull()
    has_extended = post["extended_tweet"].isNotNull()
    full_text = F.col("_full_text")
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(post["created_at"].isNull(), F.lit("no_created_at"))
        .when(created_ts.isNull(), F.lit("bad_created_at"))
        .when(has_extended & full_text.isNull(), F.lit("bad_extended"))
        .when(~has_extended & post["text"].isNull(), F.lit("no_text_field"))
    )
    selectable = F.when(has_extended, full_text.isNotNull()).otherwise(post["text"].isNotNull())
    text = F.when(has_extended, full_text).otherwise(F.col("_text"))
    annotated = values.select(
        *[F.col(c) for c in lines.columns],
        json_value(post["id"], "bigint").alias("post_id"),
        json_value(post["user"], "bigint", "$.id").alias("author_id"),
        json_value(post["lang"], "string").alias("lang"),
        json_value(post["delete"], "bigint", "$.status.id").alias("deleted_id"),
        F.col("_created_at").alias("created_at"),
        created_ts.alias("created_ts"),
        is_object.alias("is_object"),
        F.coalesce(is_object & created_ts.isNotNull(), F.lit(False)).alias("is_post"),
        F.when(selectable, text).alias("text"),
        F.coalesce(selectable & is_object, F.lit(False)).alias("selectable"),
        reason.alias("reason"),
    )
    return annotated


def feed_posts(annotated: DataFrame) -> DataFrame:
    """Typed post table: one row per post line (repeated lines repeat)."""
    return annotated.where(F.col("is_post")).select(
        "post_id", "author_id", "lang", "created_ts", "received_at", "text"
    )


def quarantine_feed_lines(annotated: DataFrame) -> DataFrame:
    """Every line that cannot be processed, with the first reason that applies."""
    return annotated.where(F.col("reason").isNotNull()).select(
        "received_at", F.col("raw").alias("payload"), "reason"
    )


def publishable_text(annotated: DataFrame) -> DataFrame:
    """Posts with a selectable, non-empty text, with ``tweet`` = the text without commas.

    Text of only commas gives an empty tweet, which is still published.
    """
    text = F.col("text")
    return annotated.where(F.col("is_post") & text.isNotNull() & (F.length(text) > 0)).withColumn(
        "tweet", strip_commas(text)
    )


def post_message_value(tweet="tweet", created_at="created_at") -> Column:
    """UTF-8 bytes of the topic message ``{"tweet": ..., "created_at": ...}``."""
    message = F.to_json(F.struct(F.col(tweet).alias("tweet"), F.col(created_at).alias("created_at")))
    return F.encode(message, "UTF-8")


def encode_post_messages(annotated: DataFrame) -> DataFrame:
    """One topic message per publishable post: ``post_id, value``."""
    return publishable_text(annotated).select("post_id", post_message_value().alias("value"))


def filter_language(posts: DataFrame, langs=("en",)) -> DataFrame:
    """Keep posts whose declared language is exactly one of ``langs``."""
    return posts.where(F.col("lang").isin(*list(langs)))


def filter_keywords(posts: DataFrame, terms, text: str = "text") -> DataFrame:
    """Keep posts whose text has a tracked term as a whole word, ignoring case."""
    return posts.where(has_any_word(F.col(text), terms))


def keyword_daily_counts(posts: DataFrame, terms, text: str = "text") -> DataFrame:
    """Posts and distinct authors per tracked term and UTC day of post time.

    A term counts when it is a whole word of the text, ignoring case (the
    rule of ``filter_keywords``); a post naming two terms counts once for
    each.  Returns ``keyword, date, posts, authors``.  Each post's tokens are
    intersected with the term list in one pass, and the counts combine on
    each partition before the shuffle, so a term that fills a third of the
    feed costs one partial row per (term, day, author) and partition.
    """
    wanted = sorted({term.lower() for term in terms})
    if not wanted:
        return posts.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("keyword"),
            F.lit(None).cast("date").alias("date"),
            F.lit(0).cast("bigint").alias("posts"),
            F.lit(0).cast("bigint").alias("authors"),
        )
    named = F.array_intersect(F.array(*[F.lit(term) for term in wanted]), tokens(F.col(text)))
    mentions = posts.select(
        F.explode(named).alias("keyword"), F.to_date("created_ts").alias("date"), "author_id"
    )
    return mentions.groupBy("keyword", "date").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors")
    )


def archive_rows(annotated: DataFrame) -> DataFrame:
    """Archive rows for every post: the raw line, its UTC stamp text and its UTC date."""
    return annotated.where(F.col("is_post")).select(
        "raw",
        archive_stamp("created_ts").alias("timestamp"),
        F.to_date("created_ts").alias("date"),
    )


def export_archive_documents(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """One JSON document per post line, ready for a document index.

    The document is the post object with its ``timestamp`` field set from
    the post time (``yyyy-MM-ddTHH:mm:ss.SSSSSS+0000``).  Each line is parsed
    once, as a map of variants: that parse is null exactly for lines
    that are not JSON objects, gives the created_at text, and carries nested
    values, numbers of any width and escapes through to the document
    unchanged.
    """
    parsed = evaluate_once(lines, sealed_json(F.col(raw)).alias("_json"))
    document = whole_document(F.col("_json"), F.col(raw), "map<string,variant>")
    parsed = evaluate_once(parsed, document.alias("_fields"))
    fields = F.col("_fields")
    created_ts = parse_post_time(json_value(fields["created_at"], "string"))
    kept = F.map_filter(fields, lambda key, _value: key != F.lit("timestamp"))
    stamp = F.create_map(F.lit("timestamp"), archive_stamp(created_ts).cast("variant"))
    return parsed.where(fields.isNotNull() & created_ts.isNotNull()).select(
        F.to_json(F.map_concat(kept, stamp)).alias("doc")
    )


def parse_event_times(annotated: DataFrame) -> DataFrame:
    """created_at text and its parsed instant for every object line with a created_at string.

    A broken line can still yield a partially parsed created_at, so the line
    must also be a whole JSON object.
    """
    return annotated.where(F.col("is_object") & F.col("created_at").isNotNull()).select(
        "created_at", "created_ts"
    )
