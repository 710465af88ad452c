"""The text that follows each document's own, without bringing all documents into one order."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next greater doc_id (after the last: the first).

    ``documents`` has a unique ``doc_id`` and a ``text``; a single document follows itself.

    Documents are dealt into ranges of doc_id, eight for each shuffle partition, and
    the first document of each range also goes to the range before.
    """
    ranges = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    number = documents.withColumn("place", F.col("doc_id").cast("double"))
    placed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(number).drop("place")
    # One row for each range.
    firsts = sorted((r["range"], r["first"]) for r in placed.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    again = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    edges = documents.sparkSession.createDataFrame(again, "doc_id long, earlier double")
    both = placed.join(F.broadcast(edges), "doc_id", "left").withColumn(
        "copy", F.explode(F.when(F.col("earlier").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    )
    rows = both.withColumn("range", F.when(F.col("copy"), F.col("earlier")).otherwise(F.col("range")))
    order = Window.partitionBy("range").orderBy("copy", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("NOT copy").drop("range", "earlier", "copy")
