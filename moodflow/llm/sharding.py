"""Assignment of records to weighted shards by rendezvous hashing.

Every shard bids for a record with a number that depends on the record's key,
the shard and its weight only; the highest bid wins.  A new shard therefore
takes records only into itself, and each shard's expected share is its weight's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.common import column, packed, unpacked


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number (from 0) of the shard that wins the key; ``weights`` has each shard's weight.

    Rows with a null key all go to the same shard.
    """

    def bid(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.ln(draw)).alias("bid"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[bid(shard, weight) for shard, weight in enumerate(weights)])).getField("shard")


def with_slots(df: DataFrame, shard: str = "shard", key: str = "doc_id", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard's rows are dealt by the hash of ``key`` into several runs, whose counts
    give each run its first number, so no task sorts a whole shard.  Rows of equal
    or null keys take neighbouring numbers.  A column named like the result is
    replaced.
    """
    runs = max(1, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 24)
    placed = packed(
        df, shard_no=column(shard), key=column(key), run=F.pmod(F.xxhash64(column(key), F.lit("slot")), F.lit(runs))
    )
    before = Window.partitionBy("shard_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and run: bounded by the number of shards, not by the rows.
    firsts = placed.groupBy("shard_no", "run").count().select(
        "shard_no", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard_no", "run").orderBy("key")))
    joined = numbered.join(
        F.broadcast(firsts),
        numbered["shard_no"].eqNullSafe(firsts["shard_no"]) & (numbered["run"] == firsts["run"]),
    )
    return unpacked(joined, df.columns, **{slot: F.col("first") + F.col("place") - 1})


def shard_assignment(df: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into equal shards: size, checksum, shard, slot, and the shard with one more shard."""
    text = F.coalesce("text", F.lit(""))
    placed = df.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
