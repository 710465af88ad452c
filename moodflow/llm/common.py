"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import configure, workspace
from moodflow.sources.tables import read_table

# Texts can be very long, so Arrow batches are bounded by their bytes.
BATCH_BYTES = 8 * 1024 * 1024


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table for the corpus jobs, with Arrow batches of bounded size."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return read_table(spark, tables_dir, name)


# Folders that ``scratch_table`` made, for each open ``scratch_folders`` block.
_made: list[list[str]] = []


@contextmanager
def scratch_folders() -> Iterator[list[str]]:
    """Collect the folders that ``scratch_table`` makes inside the block, so that they can be removed."""
    _made.append([])
    try:
        yield _made[-1]
    finally:
        _made.pop()


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: what follows neither recomputes ``df`` nor depends on
    the executors that computed it.
    """
    spark = df.sparkSession
    path = workspace(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    for folders in _made:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def batches_of_texts(texts: pa.Array, characters: int = 1 << 20) -> Iterator[list[str | None]]:
    """Cut a batch into lists of bounded size; a longer text ends its list."""
    part, size = [], 0
    for text in texts.to_pylist():
        part.append(text)
        size += len(text or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def column(name: str) -> Column:
    """The column of exactly that name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """Fold all columns of ``df`` into one named ``row`` beside the given key columns.

    Working columns can then not clash with columns of the input.
    """
    row = F.struct(*[column(name) for name in df.columns])
    return df.select(row.alias("row"), *[value.alias(name) for name, value in keys.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """Undo ``packed`` and add result columns; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col("row").getField(name).alias(name) for name in columns if name.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Add result columns to ``df``; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [column(name) for name in df.columns if name.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])
