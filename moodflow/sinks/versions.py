"""Versions of the watchlist, for jobs that run while the list changes.

Each version is a folder with one file, so it appears at once and whole.  Nothing is
ever changed or removed: a post is judged by the version in force at its own time,
today and when the feed is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import join_path
from moodflow.sinks.files import path_exists

VERSION_SCHEMA = "position BIGINT, name STRING, id BIGINT, valid_from TIMESTAMP, version INT"


def read_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All published versions: the list's columns with ``valid_from`` and ``version``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(folder)


def publish_version(watchlist: DataFrame, folder: str, valid_from: dt.datetime | None = None) -> int:
    """Add a version of the list and return its number, counted from 1.

    ``valid_from`` is when it takes effect; null stands for the beginning of time, as
    suits a first version.  Publish a version before it takes effect: posts that were
    already judged are not judged again.  An empty list is no version.  One list is
    published at a time.
    """
    spark = watchlist.sparkSession
    number = (read_versions(spark, folder).agg(F.max("version")).first()[0] or 0) + 1
    rows = watchlist.select("position", "name", "id", F.lit(valid_from).cast("timestamp").alias("valid_from"))
    rows.coalesce(1).write.parquet(join_path(folder, f"version={number}"))
    return number
