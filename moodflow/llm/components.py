"""Linking inside buckets, and connected components of links across the cluster.

Candidate pairs meet in buckets.  A bucket can hold any share of the rows, so
large ones are dealt out as pairs of blocks of bounded size, and each unit of
work reports a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import scratch_table

# Rows of one bucket that a single block holds at most, on average.
BLOCK_ROWS = 1000


def dealt_in_blocks(rows: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Split large buckets into units that hold one or two blocks of rows.

    A bucket is all rows with equal ``keys``.  Rows of a bucket with more than
    ``BLOCK_ROWS`` rows fall into blocks by the hash of ``member``, and every two
    blocks meet in one unit.  Adds ``block`` (the row's own block) and ``low`` and
    ``high`` (the unit's blocks, equal in a block's own unit); rows come back
    together by unit and in order.
    """
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_ROWS)
    blocks = F.ceil(F.coalesce(F.col("size"), F.lit(1)) / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (
        rows.join(large, keys, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("size", "blocks", "other")
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high")
    )


def unit_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Positions at which a row differs from the one before in any of the columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_units(batches, keys: list[str]):
    """Regroup sorted pandas batches so that no unit of equal keys is cut in two."""
    import pandas as pd

    held = []
    for batch in batches:
        if not len(batch):
            continue
        start = unit_starts([batch[k].to_numpy() for k in keys])[-1]
        same = held and all(batch[k].iloc[0] == held[0][k].iloc[0] for k in keys)
        if start or not same:
            done = [*held, batch.iloc[:start]]
            held = []
            if sum(map(len, done)):
                yield pd.concat(done, ignore_index=True)
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_within(starts: np.ndarray, n: int):
    """Yield positions (i, j) of all pairs within runs of rows, one distance at a time."""
    ends = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    left = np.arange(n)
    distance = 1
    while len(left := left[left + distance < ends[left]]):
        yield left, left + distance
        distance += 1


def joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the trees of linked rows; ``root`` holds each row's root, the smallest row of its tree."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root = above
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` (integers); direction, repeats and
    links of a node with itself don't matter.  Returns ``node`` and ``component``
    for every node of a link between different nodes, the smallest included.

    Each round ties every node's larger neighbours to its smallest one, then ties
    what a node is tied to together, until all nodes of a component hang on its
    smallest.  The number of rounds grows with the logarithm of the longest path.
    """
    ties = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ties = scratch_table(ties, "ties")
    before = None
    while (state := _state(ties)) != before:
        before = state
        both = ties.union(ties.select("b", "a"))
        outward = _tied_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        inward = _tied_to_smallest(outward.distinct())
        ties = inward.select("b", "smallest").union(inward.select("a", "smallest")).toDF("a", "b")
        ties = scratch_table(ties.where("a <> b").distinct(), "ties")
    return ties.toDF("node", "component").union(ties.select("b", "b").distinct())


def _tied_to_smallest(ties: DataFrame) -> DataFrame:
    """Each tie with the smallest of ``a`` and all its neighbours."""
    smallest = ties.groupBy("a").agg(F.min("b").alias("smallest"))
    return ties.join(smallest, "a").select("a", "b", F.least("a", "smallest").alias("smallest"))


def _state(ties: DataFrame) -> tuple:
    total: Column = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(ties.agg(F.count(F.lit(1)), total).first())
