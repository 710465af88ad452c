"""Batch jobs over the raw feed: typed posts, quarantine, text, messages, archive
and the feed-side sentiment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import filtered_words, has_any_word, strip_commas
from moodflow.functions.weights import stand_in_probability
from moodflow.operators import feed as feed_ops
from moodflow.operators import watchlist as watch_ops
from moodflow.operators.model import score_with_model
from moodflow.operators.sketches import approx_distinct_authors_per_hour as hll_authors
from moodflow.operators.windows import (
    daily_counts,
    duplicate_deliveries,
    mean_per_window,
    top_author_share,
)
from moodflow.plans.inputs import feed_lines, sentiment_model, table
from moodflow.session import fingerprint, workspace
from moodflow.sinks.tables import write_archive
from moodflow.sources.tables import table_path

# Keywords tracked by the keyword-following alternative to the watchlist.
TRACKED_TERMS = ("rally", "crash")


def parse_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post table: post id, author, language, post time, arrival time, selected text."""
    return feed_ops.feed_posts(feed_lines(spark, tables_dir))


def quarantine_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that cannot be processed, kept with one reason."""
    return feed_ops.quarantine_feed_lines(feed_lines(spark, tables_dir))


def select_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable text of each post, commas deleted."""
    return feed_ops.publishable_text(feed_lines(spark, tables_dir)).select("post_id", "tweet")


def encode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic message bytes for every publishable post (no account or language filter)."""
    return feed_ops.encode_post_messages(feed_lines(spark, tables_dir))


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at strings of object lines and their UTC instants (null when unparsable)."""
    return feed_ops.parse_event_times(feed_lines(spark, tables_dir))


def filter_language(spark: SparkSession, tables_dir: str, langs=("en",)) -> DataFrame:
    """Posts whose declared language is in ``langs``."""
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir))
    return feed_ops.filter_language(posts, langs).select("post_id", "author_id", "lang", "created_ts")


def filter_keywords(spark: SparkSession, tables_dir: str, terms=TRACKED_TERMS) -> DataFrame:
    """Posts mentioning a tracked keyword as a whole word, ignoring case."""
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir))
    return feed_ops.filter_keywords(posts, terms).select("post_id", "created_ts", "text")


def filter_followed(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Posts by watchlist accounts (the ``n`` first entries, or all when n is None)."""
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir))
    watchlist = table(spark, tables_dir, "watchlist")
    return watch_ops.filter_followed(posts, watchlist, n).select("post_id", "author_id", "created_ts")


def _followed_english(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    lines = feed_lines(spark, tables_dir)
    english = lines.where(F.col("is_post") & (F.col("lang") == "en"))
    return watch_ops.filter_followed(english, table(spark, tables_dir, "watchlist"), n)


def followed_english_posts(spark: SparkSession, tables_dir: str,
                           n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """The feed as the ingest job receives it: English posts of the first ``n`` accounts.

    ``tweet`` is the selected text without commas, null when the text is
    null, empty or cannot be selected.
    """
    text = F.col("text")
    tweet = F.when(text.isNotNull() & (F.length(text) > 0), strip_commas(text))
    return _followed_english(spark, tables_dir, n).select(
        "post_id", "author_id", "created_ts", "received_at", tweet.alias("tweet")
    )


def _stand_in_scored(posts: DataFrame) -> DataFrame:
    return posts.withColumn("probability", stand_in_probability(filtered_words(F.col("tweet"))))


def minute_sentiment_windows(spark: SparkSession, tables_dir: str,
                             n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """Per-minute stand-in sentiment windows: start, end, post count and mean."""
    posts = _followed_english(spark, tables_dir, n)
    publishable = posts.where(F.col("text").isNotNull() & (F.length("text") > 0)).withColumn(
        "tweet", strip_commas(F.col("text"))
    )
    return mean_per_window(_stand_in_scored(publishable))


def minute_sentiment_fixed_weights(spark: SparkSession, tables_dir: str,
                                   n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """Per-minute mean stand-in sentiment of followed English posts, straight from the feed."""
    return minute_sentiment_windows(spark, tables_dir, n).select("window_end", "n_posts", "sentiment")


def minute_top_author_share(spark: SparkSession, tables_dir: str,
                            n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """Per minute of followed English posts: the busiest account and its share of the minute.

    Covers the posts the per-minute series averages, so a high share marks a
    minute whose sentiment is mostly one account's.
    """
    posts = _followed_english(spark, tables_dir, n)
    return top_author_share(posts.select("created_ts", "author_id"))


def keyword_minute_sentiment_fixed_weights(spark: SparkSession, tables_dir: str,
                                           terms=TRACKED_TERMS) -> DataFrame:
    """Per-minute stand-in sentiment of English posts that mention a tracked keyword."""
    posts = feed_ops.publishable_text(feed_lines(spark, tables_dir)).where(
        (F.col("lang") == "en") & has_any_word(F.col("text"), terms)
    )
    return mean_per_window(_stand_in_scored(posts)).select("window_end", "n_posts", "sentiment")


def keyword_minute_sentiment(spark: SparkSession, tables_dir: str, terms=TRACKED_TERMS) -> DataFrame:
    """Per-minute model sentiment of English posts that mention a tracked keyword.

    The keyword-following mode's series: the posts of
    ``keyword_minute_sentiment_fixed_weights``, scored by the fitted model
    instead of the stand-in.  The model is a broadcast vocabulary lookup and
    a linear classifier evaluated in the JVM, so scoring is a narrow
    per-row step before the one per-minute aggregate.
    """
    model = sentiment_model(spark, tables_dir)
    posts = feed_ops.publishable_text(feed_lines(spark, tables_dir)).where(
        (F.col("lang") == "en") & has_any_word(F.col("text"), terms)
    )
    scored = score_with_model(model, posts.select("created_ts", "tweet"))
    return mean_per_window(scored).select("window_end", "n_posts", "sentiment")


def account_daily_sentiment_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stand-in sentiment per watchlist account, from its English posts."""
    posts = feed_ops.publishable_text(feed_lines(spark, tables_dir)).where(F.col("lang") == "en")
    followed = watch_ops.filter_followed(posts, table(spark, tables_dir, "watchlist"), None)
    return (
        _stand_in_scored(followed)
        .groupBy("author_id", F.to_date("created_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("probability").alias("sentiment"))
    )


def account_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily model sentiment per watchlist account, from its English posts.

    The posts of ``account_daily_sentiment_fixed_weights``, scored by the
    fitted model.  Posts are reduced to (account, day) partial sums on each
    partition before the shuffle, so a prolific account costs one row per
    day and partition.
    """
    model = sentiment_model(spark, tables_dir)
    posts = feed_ops.publishable_text(feed_lines(spark, tables_dir)).where(F.col("lang") == "en")
    followed = watch_ops.filter_followed(posts, table(spark, tables_dir, "watchlist"), None)
    scored = score_with_model(model, followed.select("author_id", "created_ts", "tweet"))
    return scored.groupBy("author_id", F.to_date("created_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("probability").alias("sentiment")
    )


def keyword_daily_counts(spark: SparkSession, tables_dir: str, terms=TRACKED_TERMS) -> DataFrame:
    """Posts and distinct authors per tracked keyword and UTC day, among English posts.

    Shows how busy each candidate keyword is before it is tracked by the
    keyword-following mode.
    """
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir)).where(F.col("lang") == "en")
    return feed_ops.keyword_daily_counts(posts, terms)


def followed_minute_coverage(spark: SparkSession, tables_dir: str,
                             n: int = watch_ops.FOLLOW_LIMIT) -> DataFrame:
    """Per minute: English posts, those by the first ``n`` watchlist accounts, and their share.

    Shows how much of the English feed the followed accounts capture.
    """
    posts = feed_ops.feed_posts(feed_lines(spark, tables_dir)).where(F.col("lang") == "en")
    coverage = watch_ops.followed_share_per_window(posts, table(spark, tables_dir, "watchlist"), n)
    return coverage.withColumnRenamed("posts", "english_posts")


def archive_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct authors per UTC day and language."""
    return daily_counts(feed_ops.feed_posts(feed_lines(spark, tables_dir)))


def approx_distinct_authors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and a sketch estimate of distinct authors per hour of post time."""
    return hll_authors(feed_ops.feed_posts(feed_lines(spark, tables_dir)))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids delivered on more than one feed line."""
    posts = feed_lines(spark, tables_dir).where(F.col("is_post"))
    return duplicate_deliveries(posts.select("post_id", "raw", "received_at"))


def export_archive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts as JSON documents with a UTC ``timestamp`` field, for a document index."""
    return feed_ops.export_archive_documents(table(spark, tables_dir, "feed_posts"))


def archive_feed_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the raw-post archive, partitioned by post date; safe to rerun.

    Non-post lines go to a quarantine table beside the archive.  Returns the
    archive as written.
    """
    lines = feed_lines(spark, tables_dir)
    if target is None:
        target = workspace(spark, "archive", fingerprint(table_path(tables_dir, "feed_posts")))
    # Each date's posts meet in few tasks, so that a date does not get a file from every task.
    posts = feed_ops.archive_rows(lines).hint("rebalance", F.col("date"))
    write_archive(posts, target + "/posts")
    not_posts = lines.where(~F.col("is_post"))
    feed_ops.quarantine_feed_lines(not_posts).write.mode("overwrite").parquet(target + "/quarantine")
    archive = spark.read.schema("raw STRING, timestamp STRING, date DATE").parquet(target + "/posts")
    return archive.select("raw", "timestamp", "date")


def score_archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores for every post with publishable text, any author or language."""
    model = sentiment_model(spark, tables_dir)
    posts = feed_ops.publishable_text(feed_lines(spark, tables_dir)).select(
        "post_id", "author_id", "lang", "created_ts", "tweet"
    )
    return score_with_model(model, posts).select(
        "post_id", "author_id", "lang", "created_ts", "probability"
    )
