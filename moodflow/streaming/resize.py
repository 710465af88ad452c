"""Moving the analyzer to another number of state partitions.

A checkpoint fixes the number of partitions of its window state for good.  To change
it, stop the analyzer and start a new one from the old one's checkpoint: the old
window state enters the new query as a second input, as the number of messages and
the sum of their scores in each window, and so becomes part of the new state.  Files
of the topic that the old query read are passed over.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.dates import window_key
from moodflow.operators.messages import annotate_messages
from moodflow.operators.model import score_with_model
from moodflow.operators.scores import encode_score_records
from moodflow.operators.windows import MINUTE
from moodflow.session import join_path
from moodflow.sinks.files import path_exists
from moodflow.sinks.keyed import Snapshots
from moodflow.sinks.tables import publish_to_folder
from moodflow.streaming.analyze import AnalyzeTargets, start_quarantine
from moodflow.streaming.runner import start

_CARRIED = "window_start TIMESTAMP, window_end TIMESTAMP, n_posts BIGINT, total DOUBLE"


def _plain_path(path: Column) -> Column:
    """A file's path with one slash after the scheme, as some parts of Spark write three."""
    return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")


def moved_targets(old: AnalyzeTargets, base: str) -> AnalyzeTargets:
    """Targets of the new analyzer under ``base``; unreadable records stay with the old query's quarantine."""
    return replace(AnalyzeTargets.under(base), quarantine=old.quarantine, quarantine_checkpoint=old.quarantine_checkpoint)


def carry_state(spark: SparkSession, checkpoint: str, folder: str) -> None:
    """Save the window state and the files read of a stopped analyzer; does nothing if that is done."""
    if path_exists(spark, join_path(folder, "windows", "_SUCCESS")):
        return
    log = spark.read.text(join_path(checkpoint, "sources", "0")).where("value like '{%'")
    files = log.select(_plain_path(F.get_json_object("value", "$.path")).alias("file")).distinct()
    files.write.mode("overwrite").parquet(join_path(folder, "files"))
    state = spark.read.format("statestore").load(checkpoint)
    # A window's mean is kept as a sum and a count, after the number of messages.
    value = F.col("value").cast("struct<n_posts:bigint,total:double,scored:bigint>")
    state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"), value["n_posts"], value["total"]
    ).toDF("window_start", "window_end", "n_posts", "total").write.mode("overwrite").parquet(join_path(folder, "windows"))


def start_resized(records_stream: DataFrame, model: PipelineModel, old: AnalyzeTargets, targets: AnalyzeTargets,
                  partitions: int, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Go on where the stopped analyzer with the targets ``old`` ended, with ``partitions`` state partitions.

    ``records_stream`` reads the same topic folder as before.  Pass the same model.  The
    number of partitions counts at the first start only, as always.
    """
    spark = records_stream.sparkSession
    carried = targets.checkpoint + "_carried"
    carry_state(spark, old.checkpoint, carried)
    read = [r["file"] for r in spark.read.parquet(join_path(carried, "files")).collect()]
    rest = records_stream.where(~_plain_path(F.col("_metadata.file_path")).isin(read))
    messages = annotate_messages(rest).where("reason is null")
    window = F.window("created_ts", MINUTE)
    scored = score_with_model(model, messages.select("created_ts", "tweet")).select(
        window["start"].alias("window_start"), window["end"].alias("window_end"), F.lit(1).cast("bigint").alias("n_posts"),
        F.col("probability").alias("total"),
    )
    before = spark.readStream.schema(_CARRIED).parquet(join_path(carried, "windows"))
    windows = scored.union(before).groupBy("window_start", "window_end").agg(
        F.sum("n_posts").alias("n_posts"), (F.sum("total") / F.sum("n_posts")).alias("sentiment")
    )
    snapshots = Snapshots(targets.windows)

    def each_batch(current: DataFrame, batch_id: int) -> None:
        current = current.select(window_key("window_start", "window_end").alias("key"), *current.columns).persist()
        try:
            publish_to_folder(encode_score_records(current), targets.scores_topic, batch_id, key="key")
            snapshots.write(current, batch_id)
        finally:
            current.unpersist()

    setting = "spark.sql.shuffle.partitions"
    session_partitions = spark.conf.get(setting)
    spark.conf.set(setting, str(partitions))
    try:
        writer = windows.writeStream.outputMode("complete").foreachBatch(each_batch)
        scoring = start(writer, targets.checkpoint, trigger, "analyze")
    finally:
        spark.conf.set(setting, session_partitions)
    return scoring, start_quarantine(records_stream, targets, trigger, "analyze_quarantine")
