"""Event-time windows and the reports built on them.

Windows are epoch-aligned and half-open, ``[start, start + length)``, on post
time (never broker time).  ``window()`` is used for batch and stream alike:
for a tumbling window it compiles to a projection, and in a stream it is the
event-time key a watermark can evict state by.  Every aggregate here is
algebraic (count, sum, max, avg), so Spark combines rows on each partition
before the shuffle; a burst minute or a prolific author costs one partial row
per partition, not one row per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = "1 minute"
HOUR = "1 hour"


def with_window(df: DataFrame, length: str = MINUTE, ts: str = "created_ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    return df.withColumn("_w", F.window(F.col(ts), length)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def hour_start(ts: str = "created_ts"):
    """Start of the epoch-aligned hour holding ``ts``."""
    return F.window(F.col(ts), HOUR).start


def word_contributions(messages: DataFrame, weights: DataFrame, length: str = HOUR) -> DataFrame:
    """How much each word added to the change of mean log-odds from one window to the next.

    ``messages`` has ``created_ts`` and an array of ``words``; ``weights`` gives each known
    word's ``weight`` in the log-odds.  A word's share of a window is the mean, over the
    window's messages, of its part of the message's words.  Each window is compared with the
    latest earlier one that holds messages, and the first has no rows.  Returns
    ``window_start, word, share, previous_share, weight, contribution``.

    Shares are summed up by window and word before anything is joined.
    """
    start = F.window("created_ts", length)["start"].alias("window_start")
    placed = messages.select(start, "words")
    # One row for each window.
    order = Window.orderBy("window_start")
    windows = placed.groupBy("window_start").agg(F.count(F.lit(1)).alias("messages")).select(
        "*", F.lag("window_start").over(order).alias("before"), F.lead("window_start").over(order).alias("next")
    )
    parts = placed.select("window_start", F.explode("words").alias("word"), F.try_divide(F.lit(1.0), F.size("words")).alias("part"))
    shares = (
        parts.groupBy("window_start", "word").agg(F.sum("part").alias("sum"))
        .join(weights, "word").join(windows, "window_start")
        .withColumn("share", F.col("sum") / F.col("messages"))
    )
    none = F.lit(0.0)
    # Each share counts in its own window and, as the previous share, in the next one.
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("window_start")).alias("at"), F.col("share"), none.alias("previous_share")),
        F.struct(F.col("next").alias("at"), none.alias("share"), F.col("share").alias("previous_share")),
    )
    compared = shares.select("word", "weight", F.inline(sides)).where("at is not null")
    summed = compared.groupBy(F.col("at").alias("window_start"), "word", "weight").agg(
        F.sum("share").alias("share"), F.sum("previous_share").alias("previous_share")
    )
    change = F.col("weight") * (F.col("share") - F.col("previous_share"))
    return summed.select("window_start", "word", "share", "previous_share", "weight", change.alias("contribution"))


def mean_per_window(scored: DataFrame, length: str = MINUTE, ts: str = "created_ts",
                    score: str = "probability") -> DataFrame:
    """Unweighted mean score and post count per non-empty window.

    Returns ``window_start, window_end, n_posts, sentiment``.
    """
    return scored.groupBy(F.window(F.col(ts), length).alias("_w")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(F.col(score)).alias("sentiment"),
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "n_posts",
        "sentiment",
    )


def minute_post_counts(messages: DataFrame) -> DataFrame:
    """Messages, and empty-tweet messages, per one-minute window of post time."""
    return messages.groupBy(F.window("created_ts", MINUTE).alias("_w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.length("tweet") == 0, F.lit(1))).alias("empty"),
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "messages",
        "empty",
    )


def late_arrival_report(messages: DataFrame) -> DataFrame:
    """Per hour of post time: how late messages reached the broker.

    lag is broker time minus post time in seconds (negative when early).
    """
    lag = (F.unix_micros("timestamp") - F.unix_micros("created_ts")) / F.lit(1_000_000.0)
    with_lag = messages.select(hour_start().alias("hour_start"), lag.alias("lag"))
    return with_lag.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > 60, F.lit(1))).alias("late_1m"),
        F.count(F.when(F.col("lag") > 600, F.lit(1))).alias("late_10m"),
        F.count(F.when(F.col("lag") > 3600, F.lit(1))).alias("late_1h"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("early"),
        F.max("lag").alias("max_lag_s"),
    )


def duplicate_deliveries(posts_with_raw: DataFrame) -> DataFrame:
    """Post ids found on more than one post line, with copy and payload counts.

    Distinct payloads are counted by SHA-256 digest of the raw line, so the
    shuffle carries 32 bytes per line instead of the whole document.
    """
    return (
        posts_with_raw.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2(F.col("raw"), 256)).alias("payloads"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def daily_counts(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per UTC day and language (null language is its own group)."""
    return posts.groupBy(F.to_date("created_ts").alias("date"), "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author_id").alias("authors"),
    )


def top_author_share(posts: DataFrame, length: str = MINUTE, ts: str = "created_ts",
                     author: str = "author_id") -> DataFrame:
    """Per window: posts, the author with most of them, that author's posts and share.

    Ties go to the smallest author id.  Posts are first counted per (window,
    author), combining on each partition, so an author holding a third of
    the feed costs one partial row per window and partition; the second
    aggregate picks the top author per window with ``min_by`` over
    (-posts, author) rather than sorting each window's authors.
    """
    per_author = posts.groupBy(F.window(F.col(ts), length).alias("_w"), F.col(author).alias("_a")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_window = per_author.groupBy("_w").agg(
        F.sum("_n").alias("n_posts"),
        F.min_by(F.struct("_n", "_a"), F.struct(-F.col("_n"), F.col("_a"))).alias("_top"),
    )
    return per_window.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "n_posts",
        F.col("_top._a").alias("top_author_id"),
        F.col("_top._n").alias("top_author_posts"),
        (F.col("_top._n") / F.col("n_posts")).alias("top_author_share"),
    )
