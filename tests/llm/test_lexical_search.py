"""Ranked search against a brute-force version on small made-up texts."""

import math
import re
from collections import Counter

import numpy as np

from moodflow.llm import lexical_search as search

DOCUMENTS = "doc_id long, text string"
QUERIES = "item_id long, text string"


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute(documents, queries, most):
    held = {i: Counter(_terms(text)) for i, text in documents}
    held = {i: c for i, c in held.items() if c}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    rows = []
    for item, text in queries:
        scores = []
        for i, counts in held.items():
            m = 75 + 25 * sum(counts.values()) * n // total
            score = 0
            for term in _terms(text):
                df = sum(term in c for c in held.values())
                if tf := counts[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def _texts(rng, count, longest):
    words = ["sun", "Rain", "rain,", "été", "ÉTÉ", "x1-y2", "and", "_", "\n", "the", "İ", *(f"w{i}" for i in range(30))]
    return [" ".join(rng.choice(words, n)) for n in rng.integers(1, longest, count)]


def test_best_documents_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = _texts(rng, 60, 40)
    texts += texts[:9] * 3 + [None, "", "...", " ".join(_texts(rng, 200, 60))]
    documents = list(zip(rng.permutation(len(texts)).tolist(), texts))
    queries = list(enumerate([*_texts(rng, 12, 15), None, "", "?!", "unheard", "sun " * 50]))
    frames = spark.createDataFrame(documents, DOCUMENTS).repartition(4), spark.createDataFrame(queries, QUERIES)
    want = _brute(documents, queries, 5)
    assert sorted(map(tuple, search.search_documents(*frames, most=5).collect())) == want
    # Tiny tiles, sums that must be split, and several blocks of queries give the same.
    for name, value in {"TILE_QUERIES": 3, "TILE_TERMS": 4, "_WHOLE": 9000, "BLOCK_CHARACTERS": 300}.items():
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, search.search_documents(*frames, most=5).collect())) == want


def test_search_of_odd_tables(spark):
    documents = spark.createDataFrame([(2, "a b", 1), (None, "a b", 2), (2, "a b", 3), (9, "c", 4), (7, "d", 5)], DOCUMENTS + ", score int")
    queries = spark.createDataFrame([(5, "a"), (5, "a"), (None, "c")], QUERIES)
    found = search.search_documents(documents, queries).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 1, 2), (5, 2, 2), (5, 3, None)] * 2 + [(None, 1, 9)], key=str
    )
    assert search.search_documents(documents.limit(0), queries).count() == 0
    assert search.search_documents(documents, queries.limit(0)).count() == 0
