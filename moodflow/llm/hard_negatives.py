"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Each anchor's positives are its best rows of the same label.  Its hard negatives
for a positive are the best rows of other labels that score at most as high, but
not much lower.

Anchors are joined into a spanning tree of short edges.  A row's score changes
from an anchor to the next by no more than the distance between the two times the
row's length, so the score at an anchor bounds the scores at its children.  Only
rows whose bounds reach into the window that an anchor still needs are scored.
Where anchors lie far apart the bounds exclude little, and the result is the same.

Vectors are scaled to whole numbers, so scores are exact and ties are real.
Anchors are a stated set that meets all rows, a bounded block of them at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.common import column, scratch_table

BLOCK_ANCHORS = 4096  # anchors that meet the rows in one pass, on average
TILE_ROWS = 512


@dataclass(frozen=True)
class AnchorTree:
    """Anchors with vectors of one length, each after its parent; the first has none."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray  # distance to the parent


def spanning_tree(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """Join anchors by the shortest edges that connect all of them."""
    count = len(keys)
    order, parents, edges = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count)
    nearest, distance = np.zeros(count, np.int64), np.full(count, np.inf)  # to what is in the tree
    outside, added = np.ones(count, bool), 0
    for place in range(count):
        order[place], parents[place], edges[place] = added, nearest[added], distance[added]
        outside[added] = False
        apart = np.sqrt(((vectors - vectors[added]) ** 2).sum(1))
        closer = apart < distance
        nearest[closer], distance[closer] = place, apart[closer]
        added = int(np.where(outside, distance, np.inf).argmin())
    return AnchorTree(keys[order], labels[order], vectors[order], parents, edges)


@dataclass
class Search:
    """One list of best rows: of the anchor's own label or of others, with scores from ``low`` to ``high``."""

    anchor: int
    same_label: bool
    low: float
    high: float
    scores: np.ndarray
    keys: np.ndarray

    def add(self, scores: np.ndarray, keys: np.ndarray, most: int) -> None:
        """Take up rows that belong to the best, and then ask for no less than the last of them."""
        inside = (scores >= self.low) & (scores <= self.high)
        if inside.any():
            scores, keys = np.r_[self.scores, scores[inside]], np.r_[self.keys, keys[inside]]
            best = np.lexsort((keys, -scores))[:most]
            self.scores, self.keys = scores[best], keys[best]
            if len(best) == most:
                self.low = max(self.low, self.scores[-1])


def search_tile(tree: AnchorTree, searches: list[list[Search]], keys: np.ndarray, labels: np.ndarray,
                vectors: np.ndarray, most: int) -> int:
    """Offer some rows to all searches, listed by anchor; returns how many scores were computed."""
    lengths = np.sqrt((vectors**2).sum(1))
    low, high = np.empty((2, len(tree.keys), len(keys)))
    computed = 0
    for at, wanted in enumerate(searches):
        if at:
            reach = tree.edges[at] * lengths * (1 + 1e-9) + 1e-3  # allows for rounding
            low[at], high[at] = low[tree.parents[at]] - reach, high[tree.parents[at]] + reach
            needed = np.zeros(len(keys), bool)
            if wanted:
                # Searches of one anchor look for the same labels, in windows that lie close together.
                needed = (high[at] >= min(s.low for s in wanted)) & (low[at] <= max(s.high for s in wanted))
                needed &= (labels == tree.labels[at]) == wanted[0].same_label
            rows = np.flatnonzero(needed)
        else:
            rows = np.arange(len(keys))
        scores = vectors[rows] @ tree.vectors[at]
        low[at, rows] = high[at, rows] = scores
        computed += len(rows)
        for search in wanted:
            fits = (keys[rows] != tree.keys[at]) & ((labels[rows] == tree.labels[at]) == search.same_label)
            search.add(scores[fits], keys[rows][fits], most)
    return computed


def best_rows(rows: DataFrame, trees: dict[int, AnchorTree], windows: dict[int, list[list[tuple[float, float]]]],
              same_label: bool, most: int) -> DataFrame:
    """The best rows for each window of scores of each anchor: ``anchor``, ``place``, ``rank``, ``key``, ``score``.

    ``trees`` and ``windows`` are listed by the length of the vectors; ``place``
    numbers an anchor's windows.
    """
    shared = rows.sparkSession.sparkContext.broadcast((trees, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, windows = shared.value
        none = np.zeros(0)
        searches = {
            length: [[Search(i, same_label, *w, none, none.astype(np.int64)) for w in of_anchor] for i, of_anchor in enumerate(listed)]
            for length, listed in windows.items()
        }
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                sizes = pc.list_value_length(part.column(2)).to_numpy(zero_copy_only=False)
                for length in np.intersect1d(sizes, list(trees)).tolist():
                    alike = part.filter(pa.array(sizes == length))
                    vectors = alike.column(2).flatten().to_numpy().astype(float).reshape(alike.num_rows, length)
                    keys, labels = alike.column(0).to_numpy(), alike.column(1).to_numpy()
                    search_tile(trees[length], searches[length], keys, labels, vectors, most)
        found = [
            (trees[length].keys[s.anchor], place, key, score)
            for length, listed in searches.items()
            for of_anchor in listed
            for place, s in enumerate(of_anchor)
            for key, score in zip(s.keys.tolist(), s.scores.tolist(), strict=True)
        ]
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([int(f[3]) for f in found], pa.int64())], ["anchor", "place", "key", "score"]
        )

    found = rows.mapInArrow(search, "anchor bigint, place bigint, key bigint, score bigint")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def scaled_rows(df: DataFrame, scale: int, anchor: Column, key: str, vector: str, label: str) -> DataFrame:
    """Usable rows with whole-number vectors: ``key``, ``label``, ``vector`` and whether the row is an ``anchor``."""
    x = column(vector).cast("array<double>")
    # Below this size no score reaches 2^53, and sums in double precision are exact.
    most = F.sqrt(F.lit(2.0**53) / F.greatest(F.size(x), F.lit(1))) - 1
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) * scale < most, F.lit(False)))  # false for NaN and infinity
    return df.where(column(key).isNotNull() & column(label).isNotNull() & usable).select(
        column(key).cast("bigint").alias("key"),
        column(label).cast("bigint").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )


def hard_negatives(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``least`` percent of it or more.

    ``anchor`` marks the rows that are anchors.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; a negative scores no higher than the positive.  Scores are
    inner products of the vectors, each component times ``scale`` and rounded down;
    equal scores go by key.

    Rows take no part if their key, label or vector is null, or if a component is
    null, not finite or too large for exact scores.  Vectors of different lengths
    are not compared.  Keys and labels are integers; a repeated key is the same
    row.
    """
    rows = scratch_table(scaled_rows(df, scale, anchor, key, vector, label), "scaled-vectors")
    chosen = rows.where("anchor").dropDuplicates(["key"])
    blocks = max(math.ceil(chosen.count() / BLOCK_ANCHORS), 1)
    # Anchors of a block lie close together in one direction, which shortens the tree's edges.
    along = F.aggregate(F.slice("vector", 1, 8), F.lit(0).cast("bigint"), lambda total, v: total + v)
    chosen = chosen.withColumn("along", along + F.rand(5)).withColumn("length", F.size("vector"))
    chosen = scratch_table(chosen, "anchors")
    cuts = chosen.agg(
        F.percentile_approx("along", [i / blocks for i in range(1, blocks)] or [0.0], max(10000, 100 * blocks))
    ).first()[0]
    block_of = F.size(F.filter(F.lit(cuts or [0.0]), lambda cut: cut < F.col("along"))) if blocks > 1 else F.lit(0)
    results = []
    for block in range(blocks):
        of_length: dict[int, list] = {}
        for row in chosen.where(block_of == block).orderBy("key").collect():
            of_length.setdefault(row["length"], []).append(row)
        trees = {
            length: spanning_tree(*(np.array([r[name] for r in found], kind) for name, kind in
                                    (("key", np.int64), ("label", np.int64), ("vector", float))))
            for length, found in of_length.items()
        }
        everything = {length: [[(-np.inf, np.inf)]] * len(tree.keys) for length, tree in trees.items()}
        best = scratch_table(best_rows(rows, trees, everything, True, positives), "positives")
        scores: dict[int, list[int]] = {}
        for row in best.orderBy("anchor", "rank").collect():  # a few rows for each anchor of the block
            scores.setdefault(row["anchor"], []).append(row["score"])
        windows = {
            length: [[(-(-least * s // 100), s) for s in scores.get(k, [])] for k in tree.keys.tolist()]
            for length, tree in trees.items()
        }
        found = best_rows(rows, trees, windows, False, negatives).alias("n")
        matched = found.join(
            best.alias("p"), (F.col("n.anchor") == F.col("p.anchor")) & (F.col("n.place") == F.col("p.rank") - 1)
        )
        results.append(matched.select(
            F.col("n.anchor").alias("anchor_id"), F.col("p.key").alias("positive_id"), "n.rank",
            F.col("n.key").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"),
        ))
    return reduce(DataFrame.union, results)
