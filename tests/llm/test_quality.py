"""Document quality against brute-force measures and made-up good and poor texts."""

import re
from collections import Counter

import numpy as np
import pytest

from moodflow.llm import quality

SCHEMA = "doc_id long, text string"
ODD = [None, "", " \n\t", "a", "a b c", "a b c a b c", "a b a b a b a", "x\n\nx\n x\nx", "# | <a> #\n$%&*", "É é \x1c b\x0bc", "DON'T STOP!! 12 3"]


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = text.split("\n")
    repeated = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    vocabulary = np.array(["sun", "rain", "wind", "snow", "été", "and", "the", "river", *(f"w{i}" for i in range(400))])
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    good = [prose(n) for n in rng.integers(60, 300, 300)]
    poor = [" ".join(w + "##" for w in prose(80).split()) for _ in range(20)]
    poor += ["\n".join([prose(6)] * 5 + [prose(30)]) for _ in range(20)] + [prose(80).upper() for _ in range(20)]
    return good, poor


def test_measures_match_brute_force(texts):
    rng = np.random.default_rng(4)
    repetitive = [" ".join(rng.choice(["a", "b", "c\n"], n)) for n in rng.integers(0, 60, 200)]
    for text in ODD + repetitive + texts[1]:
        assert quality.text_measures(text)[:5] == _brute(text), text


def test_flawed_texts_go_and_good_ones_stay(spark, texts):
    good, poor = texts
    rows = list(enumerate(good + poor + ODD))
    found = {r["doc_id"]: r for r in quality.document_quality(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(rows)
    for number, text in rows:
        row = found[number]
        assert tuple(row[1:6]) == _brute(text)
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert row["kept"] == (number < len(good)), text


def test_accuracies_of_simulated_rules_are_found():
    """Rules that vote at random with known accuracies, on documents of known quality."""
    rng = np.random.default_rng(8)
    good = rng.random(60000) < 0.8
    right = np.array([[0.6, 0.99], [0.5, 0.985], [0.7, 0.99], [0.4, 0.995]])
    correct = rng.random((len(good), 4)) < right[:, 1 * good].T
    votes = np.where(correct == good[:, None], 1, -1) * (rng.random(correct.shape) < 0.9)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality.weigh_votes(patterns, counts)
    assert abs(found.good - 0.8) < 0.02
    assert np.abs(found.right - right).max() < 0.04


def test_quality_keeps_other_columns_and_odd_inputs(spark):
    rows = spark.createDataFrame([(1, "a b", "old", 5)] * 2 + [(None, None, None, None)],
                                 "doc_id long, text string, quality string, votes int")
    found = quality.with_quality(quality.with_measures(rows))
    assert found.columns == ["doc_id", "text", "votes", *quality.MEASURES, "quality"]
    assert sorted((r["votes"] or 0, 0 < r["quality"] < 1) for r in found.collect()) == [(0, True), (5, True), (5, True)]
    assert quality.document_quality(spark.createDataFrame([], SCHEMA)).count() == 0
