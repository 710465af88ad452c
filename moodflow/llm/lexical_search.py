"""Ranked lexical search: the best documents for each of many query texts, exactly.

A document's score is the sum, over the query's terms, of the term's rarity times
its impact in the document, a saturating function of its count and the document's
length.  Both are integers.  Queries and documents become dense tiles over the few
terms that the queries of a tile hold, and one matrix product scores a tile of
documents for a tile of queries.  The products run in double precision; partial
sums stay below 2^53, so every score is exact and ties are real.

Queries are a stated set that meets all documents, a bounded block of them at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodflow.llm.common import column, scratch_table

# Characters of query texts that one block holds, on average; each block is one pass over the documents.
BLOCK_CHARACTERS = 8_000_000
TILE_QUERIES = 64
TILE_TERMS = 4096
TILE_DOCUMENTS = 1024
MOST_IMPACT = 1_000_000  # every impact is below it
_WHOLE = 2**53 // MOST_IMPACT

# Terms are runs of digits, letters and anything outside ASCII; A-Z are lower-cased.
_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; null has none."""
    return (text or "").encode().translate(_TERMS).split()


@dataclass(frozen=True)
class QueryTile:
    """Some queries and a part of the terms they hold: ``weights`` has a row for each query."""

    first: int
    terms: np.ndarray
    weights: np.ndarray


def query_tiles(counts: list[dict[int, int]], weight: np.ndarray) -> list[list[QueryTile]]:
    """Cut queries into tiles over their own terms.

    ``counts`` has each query's number of occurrences by term and ``weight`` each
    term's rarity.  The tiles of one list belong to the same queries.  No row of a
    tile sums to more than the impacts can be multiplied with below 2^53.
    """
    tiles = []
    for first in range(0, len(counts), TILE_QUERIES):
        queries = counts[first : first + TILE_QUERIES]
        held = np.array(sorted(set().union(*queries)), np.int64)
        place = {int(t): i for i, t in enumerate(held)}
        of_queries = []
        for low in range(0, len(held), TILE_TERMS):
            part = held[low : low + TILE_TERMS]
            weights = np.zeros((len(queries), len(part)), np.int64)
            for row, query in enumerate(queries):
                for term, often in query.items():
                    if low <= (at := place[term]) < low + len(part):
                        weights[row, at - low] = often * weight[term]
            # Rows that sum to more are dealt out over several tiles.
            sums = np.cumsum(np.pad(weights, ((0, 0), (1, 0))), axis=1)
            for start in range(0, int(sums[:, -1].max(initial=0)), _WHOLE):
                inside = np.diff(np.clip(sums, start, start + _WHOLE), axis=1)
                of_queries.append(QueryTile(first, part, inside.astype(np.float64)))
        if of_queries:
            tiles.append(of_queries)
    return tiles


def impacts(occurrences: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """How much a term says about a document of ``length`` terms that holds it ``occurrences`` times."""
    relative = 75 + (25 * length * documents) // all_terms
    return (1_000_000_000 * occurrences) // (1000 * occurrences + 12 * relative)


class BestMatches:
    """The best documents seen so far for each query; equal scores go by key, missing keys last."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.least = np.ones(queries, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # query, score, whether the key is missing, key

    def add(self, first: int, scores: np.ndarray, missing: np.ndarray, keys: np.ndarray) -> None:
        """Add scores of documents (columns) for the queries from ``first`` on (rows)."""
        query, document = np.nonzero(scores >= self.least[first : first + len(scores), None])
        found = np.stack([query + first, scores[query, document], missing[document], keys[document]])
        rows = np.concatenate([self.rows, found], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        start = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - start
        last = place == self.most - 1
        self.least[rows[0][last]] = rows[1][last]
        self.rows = rows[:, place < self.most]


def indexed_documents(documents: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Each document's ``key``, ``length`` in terms, and the known ``terms`` it holds with their ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for value in batch.column(1):
                words = terms(value.as_py())
                known = np.array([i for i in map(number, words) if i is not None], np.int32)
                lengths.append(len(words))
                found.append(np.unique(known, return_counts=True))
            ends = np.cumsum([0, *(len(ids) for ids, _ in found)]).astype(np.int32)
            ids, counts = (np.concatenate([np.zeros(0, np.int32), *(f[i] for f in found)]).astype(np.int32) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, counts)],
                ["key", "length", "terms", "counts"],
            )

    rows = documents.select(column(key).cast("bigint").alias("key"), column(text).alias("text"))
    return rows.mapInArrow(index, "key bigint, length bigint, terms array<int>, counts array<int>")


def best_by_part(index: DataFrame, tiles: list[list[QueryTile]], queries: int, most: int,
                 documents: int, all_terms: int) -> DataFrame:
    """The best documents for each query within each part of the index: ``query``, ``score``, ``key``."""
    shared = index.sparkSession.sparkContext.broadcast(tiles)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(queries, most)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(at, TILE_DOCUMENTS)
                key, length, ids, counts = part.columns
                size = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
                document = np.repeat(np.arange(part.num_rows), size)
                term = ids.flatten().to_numpy().astype(np.int64)
                impact = impacts(counts.flatten().to_numpy().astype(np.int64), length.to_numpy()[document], documents, all_terms)
                missing, keys = key.is_null().to_numpy(zero_copy_only=False), key.fill_null(0).to_numpy()
                for of_queries in shared.value:
                    scores = np.zeros((len(of_queries[0].weights), part.num_rows), np.int64)
                    for tile in of_queries:
                        place = np.searchsorted(tile.terms, term)
                        held = np.flatnonzero(tile.terms[np.minimum(place, len(tile.terms) - 1)] == term)
                        dense = np.zeros((len(tile.terms), part.num_rows))
                        dense[place[held], document[held]] = impact[held]
                        scores += (tile.weights @ dense).astype(np.int64)
                    best.add(of_queries[0].first, scores, missing, keys)
        query, score, missing, key = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(score), pa.array(key, mask=missing.astype(bool))], ["query", "score", "key"]
        )

    return index.mapInArrow(search, "query bigint, score bigint, key bigint")


def search_documents(documents: DataFrame, queries: DataFrame, most: int = 20, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``queries``.

    Returns ``query_key``, ``rank`` (from 1), ``key`` and ``score``.  Only scores
    above 0 count; equal scores go by key, a missing key last.  Null texts have no
    terms.  Repeated rows are rows of their own.  Keys of documents are integers.
    """
    spark = documents.sparkSession
    asked = queries.select(column(query_key).alias("name"), column(query_text).alias("text")).where("text is not null")
    blocks = math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    if blocks > 1:
        asked = scratch_table(asked.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks))), "queries")
    named = StructType([StructField("query", LongType()), StructField("name", asked.schema["name"].dataType)])
    results = []
    for block in range(max(blocks, 1)):
        rows = (asked.where(F.col("block") == block) if blocks > 1 else asked).collect()
        vocabulary: dict[bytes, int] = {}
        counts: list[dict[int, int]] = []
        for row in rows:
            counts.append({})
            for term in terms(row["text"]):
                number = vocabulary.setdefault(term, len(vocabulary))
                counts[-1][number] = counts[-1].get(number, 0) + 1
        index = scratch_table(indexed_documents(documents, vocabulary, key, text), "index")
        held, total = index.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        weight = np.zeros(len(vocabulary), np.int64)
        # One row for each term of the block's queries.
        for term, often in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * held + 2) / (2 * often + 1)))
        found = best_by_part(index, query_tiles(counts, weight), len(rows), most, held, max(total, 1))
        names = spark.createDataFrame([(i, row["name"]) for i, row in enumerate(rows)], named)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        results.append(ranked.join(F.broadcast(names), "query").select(
            F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score"
        ))
    return reduce(DataFrame.union, results)
