"""Near duplicates among embedding vectors of equal label, by cosine.

Vectors are hashed by the signs of random projections in several tables; vectors
that agree in a whole table are candidates.  Only their signs travel to the tables'
buckets.  Where two meet for the first time and most of their signs agree, the
vectors follow and are compared exactly.  Equal vectors are handled as one with a
weight, and pairs are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, scratch_table
from moodflow.llm.components import (
    connected_components,
    dealt_in_blocks,
    joined,
    pairs_within,
    unit_starts,
    whole_units,
)

# Distinct vectors that a bucket of one table holds on average, at most.
BUCKET_ROWS = 1000
# The share of pairs just at the least cosine that meet in no table.
MISSED = 0.001


def differing(cosine: float) -> float:
    """The probability that a random plane parts two vectors of that cosine."""
    return math.acos(cosine) / math.pi


def hash_sizes(rows: int, cosine: float) -> tuple[int, int]:
    """Tables and signs in each: buckets stay small as the rows grow, and no more pairs are missed."""
    signs = max(12, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))
    meeting = min((1 - differing(cosine)) ** signs, 1 - MISSED / 2)
    return math.ceil(math.log(MISSED) / math.log1p(-meeting)), signs


def sign_hashes(tables: int, signs: int, seed: int = 7):
    """A column function from vectors to their ``buckets``, one for each table, and all ``signs`` as bits."""

    @F.arrow_udf("struct<buckets:array<int>,signs:binary>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes: dict[int, np.ndarray] = {}
        for vectors in batches:
            buckets, packed = [], []
            for vector in vectors.to_pylist():
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((tables * signs, size))
                above = planes[size] @ np.array(vector) > 0
                buckets.append(_buckets(above.reshape(1, tables, signs))[0])
                packed.append(np.packbits(above).tobytes())
            yield pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(packed, pa.binary())], ["buckets", "signs"])

    return hashes


def _buckets(above: np.ndarray) -> np.ndarray:
    """Read the last axis of an array of signs as binary numbers."""
    return above @ (1 << np.arange(above.shape[-1], dtype=np.int32))


def first_meetings(rows: pd.DataFrame, unit: list[str], tables: int, signs: int, most: float):
    """Yield positions (i, j) of the pairs that meet here first and differ in ``most`` signs at most."""
    starts = unit_starts([rows[k].to_numpy() for k in unit])
    if len(starts) == len(rows):
        return
    packed = np.frombuffer(b"".join(rows["signs"]), np.uint8).reshape(len(rows), -1)
    buckets = _buckets(np.unpackbits(packed, axis=1, count=tables * signs).reshape(-1, tables, signs))
    block, table = rows["block"].to_numpy(), rows["table"].to_numpy()
    own_block = rows["low"].to_numpy() == rows["high"].to_numpy()
    for i, j in pairs_within(starts, len(rows)):
        # Blocks of one bucket meet once, and a pair counts in its first common table only.
        new = own_block[i] | (block[i] != block[j])
        i, j = i[new], j[new]
        alike = np.bitwise_count(packed[i] ^ packed[j]).sum(1) <= most
        i, j = i[alike], j[alike]
        first = (buckets[i] == buckets[j]).argmax(1) == table[i]
        yield i[first], j[first]


def vector_links(classes: DataFrame, cosine: float, tables: int, signs: int) -> DataFrame:
    """For each distinct vector and unit of work: the weight of its links and a tie to a linked vector.

    ``classes`` has a unique ``node``, ``label``, ``vector`` and ``weight``.
    Returns ``node``, ``links`` and ``root``; the ties connect what the links connect.
    """
    hashed = classes.select("node", "label", F.size("vector").alias("length"), sign_hashes(tables, signs)("vector").alias("hashed"))
    entries = hashed.select("node", "label", "length", "hashed.signs", F.posexplode("hashed.buckets").alias("table", "bucket"))
    keys = ["label", "length", "table", "bucket"]
    unit = [*keys, "low", "high"]
    # Six standard deviations above the mean for pairs just at the cosine.
    bits, part = tables * signs, differing(cosine)
    most = bits * part + 6 * math.sqrt(bits * part * (1 - part))

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_units(batches, unit):
            found = np.zeros(len(rows), bool)
            for i, j in first_meetings(rows, unit, tables, signs, most):
                found[i] = found[j] = True
            yield rows[found]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_units(batches, unit):
            root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            weight, lengths = rows["weight"].to_numpy(), rows["length"].to_numpy()
            vectors = np.zeros((len(rows), lengths.max()))
            vectors[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(rows["vector"].to_numpy())
            vectors /= np.abs(vectors).max(1)[:, None]
            norms = np.sqrt((vectors**2).sum(1))
            for i, j in first_meetings(rows, unit, tables, signs, most):
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= cosine
                i, j = i[near], j[near]
                np.add.at(links, i, weight[j])
                np.add.at(links, j, weight[i])
                root = joined(root, i, j)
            found = np.flatnonzero(links)
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})

    dealt = dealt_in_blocks(entries, keys, "node")
    candidates = dealt.mapInPandas(promising, dealt.schema).join(classes.select("node", "vector", "weight"), "node")
    together = candidates.repartition(*unit).sortWithinPartitions(*unit)
    return together.mapInPandas(link, "node bigint, links bigint, root bigint")


def near_vectors(df: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Links among vectors of equal label with at least the given cosine, in double precision.

    Returns one row for each input row: ``key``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest key reachable by links) and ``kept``
    (the row names its component).  Rows with a null label, and vectors that are
    null, empty, zero or hold a null or non-finite component, are linked with
    nothing, as are vectors of different lengths.  Keys are unique integers.
    """
    x = column(vector).cast("array<double>")
    usable = (
        column(label).isNotNull()
        & F.coalesce(F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))), F.lit(False))
        & F.coalesce(F.exists(x, lambda v: v != 0), F.lit(False))
    )
    rows = df.select(column(key).alias("key"), column(label).alias("label"), x.alias("vector"), usable.alias("usable"))
    classes = rows.where("usable").groupBy("label", "vector").agg(
        F.min("key").alias("node"), F.count(F.lit(1)).alias("weight")
    )
    classes = scratch_table(classes, "vectors")
    found = scratch_table(vector_links(classes, cosine, *hash_sizes(classes.count(), cosine)), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    summed = classes.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = rows.where("usable").join(summed, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where("not usable").select("key", F.lit(0).cast("bigint"), "key")
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept")
    )
