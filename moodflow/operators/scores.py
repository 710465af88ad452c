"""Score records: per-minute scores as topic records, and series points from them.

A score record's key is the window as text, ``[S, E]`` (``{S, E}`` from some
producers), and its value is the mean score as number text.  Valid records
become series points keyed by ``[S, E]``; the latest record of a window wins,
latest meaning greatest broker timestamp, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.dates import WINDOW_TIME_LAYOUT, series_time, window_key
from moodflow.operators.indexing import with_consecutive_index

# Key text: an opening bracket, start time, comma and space, end time, closing
# bracket.  Square and curly brackets both occur; the pair must match.
KEY_PATTERN = (
    r"^([\[{])([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}), "
    r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})([\]}])\z"
)

# Value text: a decimal or scientific number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Quarantine reasons for score records, in the order they are tested.
SCORE_REASONS = ("null_key", "bad_key", "null_value", "bad_value")


def encode_score_records(windows: DataFrame, start="window_start", end="window_end",
                         score="sentiment") -> DataFrame:
    """Score-topic records ``key, value`` for per-window scores.

    The value is Spark's shortest round-trip text for a double (``1.0E-4``
    style for small numbers), which reads back as the same double.
    """
    return windows.select(
        window_key(F.col(start), F.col(end)).alias("key"),
        F.col(score).cast("string").alias("value"),
    )


def annotate_score_records(records: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text``, ``id``, ``window_start``, ``window_end``, ``score``, ``reason``."""
    base = records.select(
        "*",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )
    key = F.col("key_text")
    opening = F.regexp_extract(key, KEY_PATTERN, 1)
    closing = F.regexp_extract(key, KEY_PATTERN, 4)
    start = F.try_to_timestamp(F.regexp_extract(key, KEY_PATTERN, 2), F.lit(WINDOW_TIME_LAYOUT))
    end = F.try_to_timestamp(F.regexp_extract(key, KEY_PATTERN, 3), F.lit(WINDOW_TIME_LAYOUT))
    pair_ok = ((opening == "[") & (closing == "]")) | ((opening == "{") & (closing == "}"))
    key_ok = F.coalesce(pair_ok & start.isNotNull() & end.isNotNull(), F.lit(False))
    value_ok = F.coalesce(F.col("value_text").rlike(NUMBER_PATTERN), F.lit(False))
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~key_ok, F.lit("bad_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~value_ok, F.lit("bad_value"))
    )
    return base.select(
        "*",
        F.when(key_ok, window_key(start, end)).alias("id"),
        F.when(key_ok, start).alias("window_start"),
        F.when(key_ok, end).alias("window_end"),
        F.when(value_ok, F.col("value_text").cast("double")).alias("score"),
        reason.alias("reason"),
    )


def decode_score_records(records: DataFrame) -> DataFrame:
    """Series points of every valid record, with the record's position in its topic."""
    return (
        annotate_score_records(records)
        .where(F.col("reason").isNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("published_at"),
            "id",
            "window_end",
            series_time("window_end").alias("timestamp"),
            F.col("score").alias("sentiment_score"),
        )
    )


def quarantine_score_records(records: DataFrame) -> DataFrame:
    """Invalid records with their text and the first reason that applies."""
    return (
        annotate_score_records(records)
        .where(F.col("reason").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("key_text").alias("key"),
            F.col("value_text").alias("value"),
            "reason",
        )
    )


def _record_order():
    return F.struct(F.col("published_at"), F.col("partition"), F.col("offset"))


def latest_points(points: DataFrame) -> DataFrame:
    """Latest point per window id, keeping the ordering columns for later merges.

    One aggregate, planned as partial then final: each partition reduces its
    own rows per id before the shuffle, so a window re-sent many times costs
    one row per partition.
    """
    latest = points.groupBy("id").agg(
        F.max_by(
            F.struct("published_at", "partition", "offset", "timestamp", "sentiment_score"),
            _record_order(),
        ).alias("_latest")
    )
    return latest.select("id", "_latest.*")


def series_points(points: DataFrame) -> DataFrame:
    """Final series: ``id, timestamp, sentiment_score`` from the latest point of each window."""
    return latest_points(points).select("id", "timestamp", "sentiment_score")


def publication_lag(points: DataFrame) -> DataFrame:
    """Per window, when its first and final score records reached the broker.

    Lags are seconds from the window's end to the record's broker time; a
    window still open when a trigger fires is published early, so the first
    lag can be negative.  Only min and max per window: a partial aggregate
    on each partition, then one row per window crosses the shuffle.
    """
    lags = points.groupBy("id", "window_end").agg(
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("final_at"),
    )
    end_us = F.unix_micros("window_end")
    return lags.select(
        "id",
        "window_end",
        "first_at",
        "final_at",
        ((F.unix_micros("first_at") - end_us) / 1e6).alias("first_lag_s"),
        ((F.unix_micros("final_at") - end_us) / 1e6).alias("final_lag_s"),
    )


def revision_history(points: DataFrame, bucket: str = "1 day") -> DataFrame:
    """How each window's published score changed over its valid records.

    ``versions`` is 1 plus the number of records whose value differs from the
    previous record's, in record order (broker time, partition, offset).  A
    window re-published every trigger of a long run can own a large share of
    all records, so the work is split in two levels instead of sorting one
    window's records in one task:

    1. records are grouped by window id and a bucket of broker time (a
       contiguous stretch of record order); each bucket counts its own
       changes and keeps its first and last record;
    2. the buckets of a window, far fewer than its records, are ordered and
       a change is added wherever a bucket's first value differs from the
       previous bucket's last value.
    """
    order = [F.col("published_at"), F.col("partition"), F.col("offset")]
    ordering = _record_order()
    bucketed = points.withColumn("_bucket", F.window("published_at", bucket).start)
    within = Window.partitionBy("id", "_bucket").orderBy(*order)
    marked = bucketed.withColumn("_prev", F.lag("sentiment_score").over(within)).withColumn(
        "_changed",
        F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("sentiment_score")), 1).otherwise(0),
    )
    buckets = marked.groupBy("id", "_bucket").agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum("_changed").alias("_changes"),
        F.min_by(F.struct("sentiment_score", "published_at"), ordering).alias("_first"),
        F.max_by(F.struct("sentiment_score", "published_at"), ordering).alias("_last"),
    )
    across = Window.partitionBy("id").orderBy("_bucket")
    stitched = buckets.withColumn("_prev_last", F.lag(F.col("_last.sentiment_score")).over(across)).withColumn(
        "_boundary",
        F.when(
            F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first.sentiment_score")), 1
        ).otherwise(0),
    )
    return stitched.groupBy("id").agg(
        F.sum("_records").cast("bigint").alias("records"),
        (F.lit(1) + F.sum(F.col("_changes") + F.col("_boundary"))).cast("bigint").alias("versions"),
        F.min_by(F.col("_first"), F.col("_bucket")).alias("_first"),
        F.max_by(F.col("_last"), F.col("_bucket")).alias("_final"),
    ).select(
        "id",
        "records",
        "versions",
        F.col("_first.sentiment_score").alias("first_score"),
        F.col("_first.published_at").alias("first_at"),
        F.col("_final.sentiment_score").alias("final_score"),
        F.col("_final.published_at").alias("final_at"),
    )


def gap_minutes(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Minutes on the grid between the first and last window end that have no point.

    The span is two scalars from one aggregate.  The grid is then generated
    by ``spark.range`` across many partitions and anti-joined with the ends
    present, so no task ever holds the whole span.
    """
    ends = points.select(F.unix_seconds("window_end").alias("_end_s")).distinct()
    bounds = ends.agg(F.min("_end_s").alias("lo"), F.max("_end_s").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "missing_end TIMESTAMP")
    lo, hi = bounds["lo"], bounds["hi"]
    first_minute = -(-lo // 60)  # the first whole minute at or after the first end
    last_minute = hi // 60
    count = max(0, last_minute - first_minute + 1)
    grid = spark.range(first_minute, first_minute + count, 1, count // 100_000 + 1).select(
        (F.col("id") * 60).alias("_end_s")
    )
    return grid.join(ends, "_end_s", "left_anti").select(
        F.timestamp_seconds("_end_s").alias("missing_end")
    )


def shift_alerts(points: DataFrame, baseline: int = 30, least: int = 10, deviations: float = 3.0,
                 stretch: int = 10_000) -> DataFrame:
    """Compare each point of the series with the ``baseline`` points just before it.

    A point raises an alert when it differs from their mean by more than
    ``deviations`` sample standard deviations; with fewer than ``least`` earlier
    points there is no baseline and no alert.  A long series is not ordered in one
    task: points are numbered and cut into stretches, and the last ``baseline``
    points of a stretch also go to the next one, as earlier points only.
    """
    series = points.groupBy("id", "window_end").agg(F.max_by("sentiment_score", _record_order()).alias("sentiment_score"))
    numbered = with_consecutive_index(series, ["window_end", "id"], "place")
    stretch_of = lambda place: F.floor(place / stretch)
    home, reach = stretch_of(F.col("place")), stretch_of(F.col("place") + baseline)
    dealt = numbered.withColumn("stretch", F.explode(F.sequence(home, reach)))
    earlier = Window.partitionBy("stretch").orderBy("place").rowsBetween(-baseline, -1)
    enough = F.count("sentiment_score").over(earlier) >= least
    compared = dealt.withColumns({
        "baseline_mean": F.when(enough, F.avg("sentiment_score").over(earlier)),
        "baseline_sd": F.when(enough, F.stddev_samp("sentiment_score").over(earlier)),
    })
    shift = F.abs(F.col("sentiment_score") - F.col("baseline_mean"))
    # Equal scores can differ from their mean by a rounding error.
    alert = shift > F.greatest(deviations * F.col("baseline_sd"), F.lit(1e-9))
    return compared.where(F.col("stretch") == home).select(
        "id", "window_end", "sentiment_score", "baseline_mean", "baseline_sd",
        F.coalesce(alert, F.lit(False)).alias("alert"),
    )


def series_repairs(points: DataFrame, windows: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare published scores with recomputed ``windows`` and name what to do about each.

    ``action`` is ``orphan`` (published, but no message falls into the window),
    ``publish`` (never published), ``revise`` (another score) or ``keep``.
    """
    published = latest_points(points).select("id", F.col("sentiment_score").alias("published_score"))
    recomputed = windows.select(
        window_key("window_start", "window_end").alias("id"), "n_posts", F.col("sentiment").alias("recomputed_score")
    )
    action = (
        F.when(F.col("n_posts").isNull(), F.lit("orphan"))
        .when(F.col("published_score").isNull(), F.lit("publish"))
        .when(F.abs(F.col("published_score") - F.col("recomputed_score")) > tolerance, F.lit("revise"))
        .otherwise(F.lit("keep"))
    )
    return recomputed.join(published, "id", "full_outer").select(
        "id", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"), "published_score", "recomputed_score",
        action.alias("action"),
    )
