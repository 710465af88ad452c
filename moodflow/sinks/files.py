"""File-system helpers for the sinks, through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because every
call goes through the path's own Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made itself; never call it with a path from outside."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def file_versions(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``: equal only while nothing changed."""
    fs, hadoop_path = _fs_and_path(spark, path)
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hadoop_path)]
    return repr(sorted(found))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: write a new file, then rename it over.

    Readers see either the old or the new content, never a partial file.
    """
    fs, hadoop_path = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(staging, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    options = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in options if o.toString() == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    rename_options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        hadoop_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    ).rename(staging, hadoop_path, rename_options)
