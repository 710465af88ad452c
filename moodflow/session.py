"""Session settings and the shared working folder.

Jobs that keep state between runs (saved models, stream checkpoints, the
archive, the series table) put it under one working folder.  On a cluster
that folder is ``spark.checkpoint.dir``, which must be shared by every node.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_WORKSPACE_KEY = "spark.moodflow.workspace"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on, on a session built elsewhere.

    Post times are instants and every text format in the jobs is UTC, so the
    session zone must be UTC.  Dates are parsed strictly (an impossible date
    such as 30 February is null, never rolled over).  Adaptive execution
    re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join keys.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    # Feeds repeat keys within an object now and then; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(
    app_name: str = "moodflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.sql.session.timeZone", "UTC").config(
        "spark.ui.enabled", "false"
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def join_path(base: str, *parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes such as hdfs:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def workspace(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the session's shared working folder.

    Reads ``spark.checkpoint.dir`` from the session (or the folder given to
    ``setCheckpointDir``).  When neither is set and the session is local (as in
    tests), a private folder is made once per session and also used as the
    RDD checkpoint folder.  On a cluster an unset value is
    an error, because a machine-local folder would not survive executor loss.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get(_WORKSPACE_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every node of the cluster shares"
            )
        base = tempfile.mkdtemp(prefix="moodflow-")
        spark.conf.set(_WORKSPACE_KEY, base)
        spark.sparkContext.setCheckpointDir(join_path(base, "rdd-checkpoints"))
    return join_path(base, *parts)


def fingerprint(*values: str) -> str:
    """Short stable name for a folder that belongs to a given set of inputs."""
    digest = hashlib.sha1("\u0000".join(values).encode("utf-8")).hexdigest()
    return digest[:16]
