"""Batch jobs over the post topic: decoding, quarantine, text features, stand-in
scores, model scores and the per-minute and per-hour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.dates import window_key
from moodflow.functions.text import clean_text, filtered_words
from moodflow.functions.weights import stand_in_probability
from moodflow.operators import messages as msg_ops
from moodflow.operators import sketches
from moodflow.operators import windows as win_ops
from moodflow.operators.model import embed_with_model, score_with_model, word_vocabulary, word_weights
from moodflow.plans.inputs import cleaned_text_model, post_messages, sentiment_model, table, training_rows
from moodflow.streaming.analyze import minute_sentiment


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared posts: broker time, UTC post time and text of every message."""
    return post_messages(spark, tables_dir)


def quarantine_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-topic records that cannot be scored, each with one reason."""
    return msg_ops.quarantine_post_messages(table(spark, tables_dir, "post_topic"))


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of each message (lower case, trimmed, links and symbols removed)."""
    return msg_ops.clean_messages(post_messages(spark, tables_dir))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of each message, with and without stop words."""
    return msg_ops.tokenize_messages(post_messages(spark, tables_dir))


def _stand_in(messages: DataFrame, text=None) -> DataFrame:
    source = F.col("tweet") if text is None else text
    return messages.withColumn("probability", stand_in_probability(filtered_words(source)))


def score_posts_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible stand-in probability of each message."""
    return _stand_in(post_messages(spark, tables_dir)).select(
        "partition", "offset", "created_ts", "probability"
    )


def score_cleaned_posts_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in probability of each message's cleaned text (the opt-in cleaning variant)."""
    messages = post_messages(spark, tables_dir)
    return _stand_in(messages, clean_text(F.col("tweet"))).select("partition", "offset", "probability")


def minute_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and empty messages per minute of post time."""
    return win_ops.minute_post_counts(post_messages(spark, tables_dir))


def hourly_sentiment_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean stand-in sentiment over all messages, with message counts."""
    scored = _stand_in(post_messages(spark, tables_dir))
    return win_ops.mean_per_window(scored, win_ops.HOUR).select(
        F.col("window_start").alias("hour_start"),
        F.col("n_posts").alias("messages"),
        "sentiment",
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of post time, how late messages reached the broker."""
    return win_ops.late_arrival_report(post_messages(spark, tables_dir))


def top_words_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Trending terms: the ``k`` most frequent filtered words per hour."""
    return sketches.top_words_per_hour(post_messages(spark, tables_dir), k)


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words (at least 0.5% of all words) with their counts."""
    return sketches.word_frequencies(post_messages(spark, tables_dir))


def approx_sentiment_quantiles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of stand-in scores per hour, from a quantile sketch."""
    return sketches.approx_quantiles_per_hour(_stand_in(post_messages(spark, tables_dir)))


def vocabulary_coverage_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: messages, filtered words, words the model knows, messages with none known.

    Each word occurrence is joined with the training vocabulary, whose size
    is bounded by the training table; Spark broadcasts it when it measures
    small and sort-merges otherwise.
    """
    messages = post_messages(spark, tables_dir)
    vocabulary = word_vocabulary(training_rows(spark, tables_dir)).select(
        F.col("word").alias("_known_word")
    )
    words = messages.select(
        "partition",
        "offset",
        win_ops.hour_start().alias("hour_start"),
        F.explode_outer(filtered_words(F.col("tweet"))).alias("word"),
    )
    marked = words.join(vocabulary, words["word"] == vocabulary["_known_word"], "left")
    per_message = marked.groupBy("partition", "offset", "hour_start").agg(
        F.count("word").alias("_words"), F.count("_known_word").alias("_known")
    )
    return per_message.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_words").cast("bigint").alias("words"),
        F.sum("_known").cast("bigint").alias("known"),
        F.count(F.when(F.col("_known") == 0, F.lit(1))).alias("no_known"),
    )


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted model's probability of the positive label for every message."""
    model = sentiment_model(spark, tables_dir)
    messages = post_messages(spark, tables_dir).select("partition", "offset", "created_ts", "tweet")
    return score_with_model(model, messages).select("partition", "offset", "created_ts", "probability")


def score_cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model probability of every message, with a model trained and applied on cleaned text."""
    model = cleaned_text_model(spark, tables_dir)
    messages = post_messages(spark, tables_dir).withColumn("tweet", clean_text("tweet"))
    return score_with_model(model, messages.select("partition", "offset", "created_ts", "tweet")).select(
        "partition", "offset", "created_ts", "probability"
    )


def hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean model sentiment over all messages, with message counts.

    The model-scored form of the fixed-weight hourly rollup: the same hours
    and counts, with each message's probability from the fitted model.  One
    partial and one final hash aggregate over the scored messages.
    """
    scored = score_posts(spark, tables_dir)
    return win_ops.mean_per_window(scored, win_ops.HOUR).select(
        F.col("window_start").alias("hour_start"),
        F.col("n_posts").alias("messages"),
        "sentiment",
    )


def embed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's embedding feature of every message (100 doubles)."""
    model = sentiment_model(spark, tables_dir)
    messages = post_messages(spark, tables_dir).select("partition", "offset", "tweet")
    return embed_with_model(model, messages).select("partition", "offset", "vector")


def minute_sentiment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute model sentiment of every post-topic message, computed in batch.

    The batch form of the streaming analyzer, for reprocessing history: its
    rows equal the analyzer's final windows over the same records.
    """
    model = sentiment_model(spark, tables_dir)
    windows = minute_sentiment(table(spark, tables_dir, "post_topic"), model)
    return windows.select(
        window_key("window_start", "window_end").alias("key"), "window_start", "window_end", "n_posts", "sentiment"
    )


def explain_sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word added to the change of sentiment from one hour to the next.

    The contributions of an hour sum to the change in the messages' mean log-odds.
    """
    messages = post_messages(spark, tables_dir).select("created_ts", filtered_words("tweet").alias("words"))
    found = win_ops.word_contributions(messages, word_weights(sentiment_model(spark, tables_dir)))
    return found.withColumnRenamed("window_start", "hour_start")
