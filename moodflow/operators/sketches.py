"""Word statistics and mergeable sketches.

Trending words, heavy hitters and per-hour approximate distinct counts and
quantiles.  Words come from ``explode`` of each message's filtered words and
are counted with partial aggregation, so the shuffle carries one row per
(partition, key) rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.text import filtered_words
from moodflow.operators.windows import hour_start

# HyperLogLog register count exponent: 2^14 registers give about 0.8%
# relative standard error; small sets are counted exactly (list mode).
HLL_LG_K = 14

# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def message_words(messages: DataFrame, text: str = "tweet") -> DataFrame:
    """One row per filtered word occurrence, with the message's post time."""
    return messages.select(
        "created_ts", F.explode(filtered_words(F.col(text))).alias("word")
    )


def top_words_per_hour(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent filtered words of each hour of post time.

    Ranked by occurrences, ties by word.  The rank filter is planned as a
    window group limit: each partition keeps its own top ``k`` per hour
    before the final shuffle, so an hour with a huge vocabulary never lands
    whole in one task.
    """
    counts = (
        message_words(messages)
        .groupBy(hour_start().alias("hour_start"), "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    by_hour = Window.partitionBy("hour_start").orderBy(F.col("occurrences").desc(), F.col("word"))
    return (
        counts.withColumn("rank", F.row_number().over(by_hour))
        .where(F.col("rank") <= k)
        .select("hour_start", F.col("rank").cast("int").alias("rank"), "word", "occurrences")
    )


def word_frequencies(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Words whose count is at least ``min_share`` of all word occurrences.

    Counts are exact (a distributed count per word with partial
    aggregation), which meets any stated error bound; the total is a
    scalar subquery over the same counts.
    """
    counts = message_words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(min_share) * total).select("word", "est_count")


def approx_distinct_authors_per_hour(posts: DataFrame) -> DataFrame:
    """Posts and an HLL estimate of distinct authors per hour of post time.

    The HLL sketches are mergeable, so hourly results can be rolled up to
    days without recounting.
    """
    return posts.groupBy(hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("author_id"), HLL_LG_K)), F.lit(0)
        ).alias("authors_est"),
    )


def approx_quantiles_per_hour(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Message count, approximate median and 90th percentile of scores per hour."""
    quantiles = F.percentile_approx(F.col(score), [0.5, 0.9], QUANTILE_ACCURACY)
    return scored.groupBy(hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), quantiles.alias("_q")
    ).select(
        "hour_start",
        "messages",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )
