"""The three long-running services, wired the way a deployment runs them.

    ingest  : landed feed lines  -> archive, quarantine, post topic
    analyze : post topic         -> per-minute windows, score topic
    index   : score topic        -> sentiment series table

Each service keeps its outputs and checkpoint under ``<state>/<service>``.
By default the services chain through topic folders (the file transport):
analyze reads ingest's post topic and index reads analyze's score topic.
Every source can be replaced by a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators.model import load_or_fit_model, valid_training_rows
from moodflow.session import configure, join_path
from moodflow.sinks.versions import publish_version, read_versions
from moodflow.sources.streams import folder_stream, kafka_topic_stream, landed_lines_stream
from moodflow.sources.tables import TABLE_SCHEMAS, read_table
from moodflow.streaming import analyze, index, ingest
from moodflow.streaming.runner import DEFAULT_TRIGGER

SERVICES = ("ingest", "analyze", "index")


# What one micro-batch reads at most, so that a backlog is worked off in parts of bounded size.
FILES_PER_TRIGGER = 1000
OFFSETS_PER_TRIGGER = 10_000_000


def _topic_source(spark: SparkSession, folder: str, kafka: dict | None, files: int):
    if kafka:
        offsets = kafka.get("starting_offsets", "earliest")
        return kafka_topic_stream(spark, kafka["bootstrap_servers"], kafka["topic"], offsets, OFFSETS_PER_TRIGGER)
    return folder_stream(spark, folder, TABLE_SCHEMAS["post_topic"], files)


def watchlist_versions(state: str) -> str:
    """The folder of watchlist versions that the ingest service follows."""
    return join_path(state, "watchlist_versions")


def serve_ingest(spark: SparkSession, tables_dir: str, state: str, landing: str,
                 trigger: dict | None = None, kafka_out: dict | None = None,
                 terms: list[str] | None = None, files: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Ingest landed JSON-lines files: posts of the deployment's watchlist, or posts that name one of ``terms``.

    The watchlist becomes the first version in ``watchlist_versions`` at the first start.
    Later versions are picked up while the service runs.
    """
    configure(spark)
    targets = ingest.IngestTargets.under(join_path(state, "ingest"))
    versions = None if terms else watchlist_versions(state)
    if versions and read_versions(spark, versions).isEmpty():
        publish_version(read_table(spark, tables_dir, "watchlist"), versions)
    lines = landed_lines_stream(spark, landing, files)
    return [
        ingest.start_ingest(lines, None, targets, trigger or DEFAULT_TRIGGER, kafka=kafka_out, terms=terms, versions=versions)
    ]


def serve_analyze(spark: SparkSession, tables_dir: str, state: str, trigger: dict | None = None,
                  kafka_in: dict | None = None, kafka_out: dict | None = None,
                  files: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Score the post topic with the saved model (fitted once when missing)."""
    configure(spark)
    rows = valid_training_rows(read_table(spark, tables_dir, "training_posts"))
    model = load_or_fit_model(spark, rows, join_path(state, "model"))
    targets = analyze.AnalyzeTargets.under(join_path(state, "analyze"))
    records = _topic_source(spark, ingest.IngestTargets.under(join_path(state, "ingest")).topic, kafka_in, files)
    return list(analyze.start_analyze(records, model, targets, trigger or DEFAULT_TRIGGER, kafka=kafka_out))


def serve_index(spark: SparkSession, state: str, trigger: dict | None = None,
                kafka_in: dict | None = None, files: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Upsert score records into the series table."""
    configure(spark)
    targets = index.IndexTargets.under(join_path(state, "index"))
    records = _topic_source(spark, analyze.AnalyzeTargets.under(join_path(state, "analyze")).scores_topic, kafka_in, files)
    return [index.start_index(records, targets, trigger or DEFAULT_TRIGGER)]
