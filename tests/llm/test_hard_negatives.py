"""Hard negatives against a brute-force version on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute(rows, every, positives=5, negatives=5):
    scaled = {}
    for key, vector, label in rows:
        if key is not None and vector is not None and label is not None:
            if all(v is not None and math.isfinite(v) for v in vector):
                scaled[key] = ([math.floor(256 * float(np.float32(v))) for v in vector], label)
    found = set()
    for a, (x, label) in scaled.items():
        if a % every:
            continue
        score = {k: sum(p * q for p, q in zip(x, y)) for k, (y, _) in scaled.items() if k != a and len(y) == len(x)}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in ranked if scaled[k][1] == label][:positives]:
            fits = [n for n in ranked if scaled[n][1] != label and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            found |= {(a, p, i, n, score[p], score[n]) for i, n in enumerate(fits[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 8))
    vectors = [(centres[i % 6] + rng.standard_normal(8) * rng.choice([0.01, 0.3])).tolist() for i in range(400)]
    vectors += vectors[:40]  # equal vectors tie
    rows = [(i * 3, v, int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [], [1.0, 2.0], [1.5, 2.0], [1.0, 1.0]]
    return rows + [(6000 + 12 * i, v, i % 2) for i, v in enumerate(odd)] + [(9000, [1.0] * 8, None), (None, [1.0] * 8, 1)]


def test_negatives_match_brute_force(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = _brute(rows, 12)
    assert len(want) > 500
    found = mining.hard_negatives(frame, F.col("vec_id") % 12 == 0)
    assert set(map(tuple, found.collect())) == want
    assert found.count() == len(want)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 30)
    assert sorted(map(tuple, mining.hard_negatives(frame, F.col("vec_id") % 12 == 0).collect())) == sorted(want)


def test_bounds_spare_scores_of_close_anchors():
    rng = np.random.default_rng(9)
    centres = rng.integers(-200, 200, (5, 16)).astype(float)
    vectors = centres[np.arange(500) % 5] + rng.integers(-2, 3, (500, 16))
    keys, labels = np.arange(500), np.arange(500) % 2
    tree = mining.spanning_tree(keys[:100], labels[:100], vectors[:100])
    assert (tree.parents[1:] < np.arange(1, 100)).all() and np.sort(tree.edges[1:])[-5] < 20
    none = np.zeros(0)
    searches = [[mining.Search(i, True, -np.inf, np.inf, none, none.astype(int))] for i in range(100)]
    computed = sum(mining.search_tile(tree, searches, keys[i::5], labels[i::5], vectors[i::5], 5) for i in range(5))
    assert computed < 100 * 500 / 3
    for place, (search,) in enumerate(searches):
        score = vectors @ tree.vectors[place]
        fits = (labels == tree.labels[place]) & (keys != tree.keys[place])
        assert search.keys.tolist() == sorted(keys[fits], key=lambda k: (-score[k], k))[:5]


def test_empty_tables_and_other_columns(spark):
    rows = spark.createDataFrame([(0, [1.0], 0, 7), (1, [1.0], 0, 8), (2, [0.9], 1, 9)], SCHEMA + ", rank int")
    found = mining.hard_negatives(rows, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mining.hard_negatives(rows, F.lit(False)).count() == 0
    assert mining.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
