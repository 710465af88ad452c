"""Input-quality report: how many records of each input were quarantined, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.feed import quarantine_feed_lines
from moodflow.operators.messages import annotate_messages
from moodflow.operators.scores import annotate_score_records
from moodflow.plans.inputs import feed_lines, table


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per input, UTC day of arrival and reason.

    Feed lines count by the day they landed; topic records by their broker
    day.  A rising count for one reason points at a producer to fix.
    """
    feed = quarantine_feed_lines(feed_lines(spark, tables_dir)).select(
        F.lit("feed_posts").alias("source"), F.to_date("received_at").alias("date"), "reason"
    )
    messages = annotate_messages(table(spark, tables_dir, "post_topic")).where(
        F.col("reason").isNotNull()
    ).select(F.lit("post_topic").alias("source"), F.to_date("timestamp").alias("date"), "reason")
    scores = annotate_score_records(table(spark, tables_dir, "score_topic")).where(
        F.col("reason").isNotNull()
    ).select(F.lit("score_topic").alias("source"), F.to_date("timestamp").alias("date"), "reason")
    return (
        feed.unionByName(messages)
        .unionByName(scores)
        .groupBy("source", "date", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
