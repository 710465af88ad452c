"""The streaming jobs, run as backfills over a deployment's tables.

Each function streams the table's files through the long-running job with
an ``availableNow`` trigger, waits for it to drain, and returns what the job
produced.  State lives under the session's working folder, keyed by the
input; running a function again resumes from the checkpoint, reads no line
twice and returns the same result, as a restarted service would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodflow.plans.feed import TRACKED_TERMS
from moodflow.plans.inputs import stream_model, table
from moodflow.session import configure, fingerprint, join_path, workspace
from moodflow.sources.streams import table_stream
from moodflow.sources.tables import table_path
from moodflow.streaming import analyze, current, end_to_end, index, ingest, resize, watermarked
from moodflow.streaming.runner import DRAIN, drain


def _base(spark: SparkSession, job: str, tables_dir: str, table_name: str) -> str:
    return workspace(spark, job, fingerprint(table_path(tables_dir, table_name)))


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive, quarantine and publish the feed; returns the published messages."""
    configure(spark)
    targets = ingest.IngestTargets.under(_base(spark, "ingest", tables_dir, "feed_posts"))
    lines = table_stream(spark, tables_dir, "feed_posts")
    drain(ingest.start_ingest(lines, table(spark, tables_dir, "watchlist"), targets, DRAIN))
    return ingest.read_published(spark, targets.topic)


def ingest_with_versions(spark: SparkSession, tables_dir: str, versions: str) -> DataFrame:
    """Ingest the feed by a folder of watchlist versions, each post by that of its time; returns what was published."""
    configure(spark)
    base = _base(spark, f"ingest-{fingerprint(versions)}", tables_dir, "feed_posts")
    targets = ingest.IngestTargets.under(base)
    drain(ingest.start_ingest(table_stream(spark, tables_dir, "feed_posts"), None, targets, DRAIN, versions=versions))
    return ingest.read_judged(spark, targets)


def ingest_keyword_stream(spark: SparkSession, tables_dir: str, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Archive and quarantine the feed, and publish English posts that name a term; returns the messages."""
    configure(spark)
    base = _base(spark, f"ingest-{fingerprint(*sorted(terms))}", tables_dir, "feed_posts")
    targets = ingest.IngestTargets.under(base)
    drain(ingest.start_ingest(table_stream(spark, tables_dir, "feed_posts"), None, targets, DRAIN, terms=terms))
    return ingest.read_published(spark, targets.topic)


def analyze_post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the post topic as a stream; returns the current per-minute windows."""
    configure(spark)
    base = _base(spark, "analyze", tables_dir, "post_topic")
    model = stream_model(spark, tables_dir, base)
    targets = analyze.AnalyzeTargets.under(base)
    records = table_stream(spark, tables_dir, "post_topic")
    drain(*analyze.start_analyze(records, model, targets, DRAIN))
    return analyze.read_windows(spark, targets)


def analyze_cleaned_post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the post topic's cleaned text as a stream, with a model of cleaned text; returns the windows."""
    configure(spark)
    base = _base(spark, "analyze-cleaned", tables_dir, "post_topic")
    model = stream_model(spark, tables_dir, base, cleaned=True)
    targets = analyze.AnalyzeTargets.under(base)
    records = table_stream(spark, tables_dir, "post_topic")
    drain(*analyze.start_analyze(records, model, targets, DRAIN, cleaned=True))
    return analyze.read_windows(spark, targets).select("window_start", "window_end", "n_posts", "sentiment")


def resize_analyzer(spark: SparkSession, tables_dir: str, base: str, partitions: int) -> DataFrame:
    """Move the stopped analyzer under ``base`` to ``partitions`` state partitions and go on; returns the windows."""
    configure(spark)
    old = analyze.AnalyzeTargets.under(base)
    targets = resize.moved_targets(old, join_path(base, f"moved-{partitions}"))
    records = table_stream(spark, tables_dir, "post_topic")
    drain(*resize.start_resized(records, stream_model(spark, tables_dir, base), old, targets, partitions, DRAIN))
    return analyze.read_windows(spark, targets)


def _index(spark: SparkSession, tables_dir: str) -> index.IndexTargets:
    configure(spark)
    targets = index.IndexTargets.under(_base(spark, "index", tables_dir, "score_topic"))
    records = table_stream(spark, tables_dir, "score_topic")
    drain(index.start_index(records, targets, DRAIN))
    return targets


def index_score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert score records into the series table; returns the series."""
    return index.series(spark, _index(spark, tables_dir))


def compact_series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the series table up to date, compact it, and return what readers see."""
    targets = _index(spark, tables_dir)
    index.compact_series(spark, targets)
    return index.series(spark, targets)


def sentiment_series_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fused feed-to-series stream; returns the upserted series points."""
    configure(spark)
    base = _base(spark, "series", tables_dir, "feed_posts")
    model = stream_model(spark, tables_dir, base)
    targets = end_to_end.SeriesTargets.under(base)
    lines = table_stream(spark, tables_dir, "feed_posts")
    watchlist = table(spark, tables_dir, "watchlist")
    drain(*end_to_end.start_series(lines, watchlist, model, targets, DRAIN))
    return end_to_end.read_series_points(spark, targets)


def watermarked_minute_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute sentiment with a watermark (bounded state); returns the upserted minutes."""
    configure(spark)
    base = _base(spark, "watermarked", tables_dir, "post_topic")
    model = stream_model(spark, tables_dir, base)
    targets = watermarked.WatermarkTargets.under(base)
    records = table_stream(spark, tables_dir, "post_topic")
    drain(*watermarked.start_watermarked(records, model, targets, trigger=DRAIN))
    return watermarked.read_windows(spark, targets)


def maintain_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row for each post of the feed and none for deleted posts; returns the table."""
    configure(spark)
    targets = current.CurrentTargets.under(_base(spark, "current-posts", tables_dir, "feed_posts"))
    drain(current.start_current_posts(table_stream(spark, tables_dir, "feed_posts"), targets, DRAIN))
    return current.read_current_posts(spark, targets)
