"""Toxicity of documents, learned from document labels and located in sentences.

A document is toxic if any of its sentences is, so sentence scores are combined
by noisy-or: the document is clean only if every sentence is.  The labels of
whole documents then teach a logistic model of sentences, which names the
offending ones.  A word's weight is the sum of the weights of the word itself and
of its beginnings, so that unseen words of a known stem count too.  No weight is
below zero: ordinary words around an offending one do not excuse it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, with_results

# Labelled documents that the model is fitted on at most, chosen by the hash of their key.
TRAINING_DOCUMENTS = 8000
STEMS = range(4, 8)  # lengths of word beginnings that are features
REMEMBERED_WORDS = 300_000
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The word itself (marked by its end) and its beginnings."""
    return [word + "$", *(word[:n] for n in STEMS if n <= len(word))]


def sentences(text: str) -> list[str]:
    """The stretches between full stops, exclamation and question marks and line ends."""
    return _SENTENCE.findall(text)


def fit(texts: list[str], labels: np.ndarray, rounds: int = 150, rate: float = 0.3, penalty: float = 1e-5,
        least_documents: int = 4) -> dict[str, float]:
    """Fit the sentence model to document labels (0 or 1) by full-batch gradient steps.

    Returns the weight of each feature seen in ``least_documents`` documents, and
    at the empty string the weight that every sentence has.
    """
    words: dict[str, int] = {}
    word, sentence, document = [], [], []
    for number, text in enumerate(texts):
        for part in sentences(text.lower()) or [""]:
            found = [words.setdefault(w, len(words)) for w in _WORD.findall(part)]
            word += found
            sentence += [len(document)] * len(found)
            document.append(number)
    word, sentence, document = (np.array(x, np.int64) for x in (word, sentence, document))
    names: dict[str, int] = {}
    pairs = np.array([(i, names.setdefault(f, len(names))) for w, i in words.items() for f in features(w)] or [(0, 0)])
    of_word, feature = pairs.T
    # How many documents have each feature.
    held = np.unique(document[sentence] * max(len(words), 1) + word)
    in_documents = np.bincount(held % max(len(words), 1), minlength=len(words))
    common = np.bincount(feature, in_documents[of_word] if len(words) else None, minlength=len(names)) >= least_documents
    of_word, feature = of_word[common[feature]], feature[common[feature]]
    weights, bias = np.zeros(len(names)), -4.0
    moments = np.zeros((2, len(names) + 1))
    toxic, n = np.asarray(labels) == 1, max(len(texts), 1)
    for turn in range(1, rounds + 1):
        scores = np.bincount(of_word, weights[feature], minlength=len(words))
        z = np.clip(bias + np.bincount(sentence, scores[word], minlength=len(document)), -30, 30)
        against = np.bincount(document, np.logaddexp(0, z), minlength=n)
        slope = np.where(toxic, -1 / np.expm1(np.clip(against, 1e-6, 50)), 1.0) / n
        by_sentence = slope[document] / (1 + np.exp(-z))
        by_word = np.bincount(word, by_sentence[sentence], minlength=len(words))
        gradient = np.r_[np.bincount(feature, by_word[of_word], minlength=len(names)) + penalty * weights / 10, by_sentence.sum()]
        moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.stack([gradient, gradient**2])
        step = rate * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-4)
        weights, bias = np.maximum(weights - step[:-1], 0), bias - step[-1]
    return {"": float(bias)} | {name: float(weights[i]) for name, i in names.items() if common[i] and weights[i]}


class ToxicityScorer:
    """Scores texts with fitted weights, remembering the weights of words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            get = self.weights.get
            score = self.known[word] = sum(get(f, 0.0) for f in features(word))
        return score

    def sentence_scores(self, text: str | None) -> np.ndarray:
        """The log-odds of each sentence; an empty text has one empty sentence."""
        word, bias = self.word, self.weights[""]
        parts = sentences((text or "").lower()) or [""]
        return np.array([bias + sum(map(word, _WORD.findall(part))) for part in parts])

    def document(self, text: str | None) -> tuple[float, list[str]]:
        """The document's score, and its sentences that are likelier toxic than not."""
        z = self.sentence_scores(text)
        worst = np.flatnonzero(z > 0)
        parts = sentences(text or "") if len(worst) else []
        return float(-np.expm1(-np.logaddexp(0, z).sum())), [parts[i].strip() for i in worst if i < len(parts)]


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> dict[str, float]:
    """Fit the model on labelled documents, ``limit`` of them at most, in one task.

    ``labels`` has ``key`` and ``label`` (0 or 1; rows with another or null label or
    a null key are ignored).  The sample is chosen by the hash of the key, so it is
    the same in every run.  Without labels every sentence scores low.
    """
    usable = labels.where(column(label).isin(0, 1) & column(key).isNotNull())
    chosen = usable.select(column(key).alias("key"), column(label).cast("int").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(limit)
    rows = documents.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([*batches, pd.DataFrame({"key": [], "text": [], "label": []})]).sort_values(["key", "text", "label"])
        weights = fit(sample["text"].tolist(), sample["label"].to_numpy(int))
        yield pd.DataFrame({"feature": list(weights), "weight": list(weights.values())})

    # The sample is bounded, so it may be broadcast and its texts may meet in one task.
    sample = rows.join(F.broadcast(chosen), "key").repartition(1)
    return {r["feature"]: r["weight"] for r in sample.mapInPandas(learn, "feature string, weight double").collect()}


def with_toxicity(df: DataFrame, weights: dict[str, float], text: str = "text", score: str = "toxicity",
                  sentences: str = "toxic_sentences") -> DataFrame:
    """Add the toxicity of whole texts, 0 to 1, and the sentences likelier toxic than not.

    A null or empty text has the score of one empty sentence, near 0.  Columns named
    like a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<score:double,sentences:array<string>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(shared.value)
        for texts in batches:
            found = [scorer.document(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.string()))],
                ["score", "sentences"],
            )

    judged = judge(column(text))
    return with_results(df, **{score: judged.getField("score"), sentences: judged.getField("sentences")})


def held_out(key: str, folds: int, fold: int):
    """Whether a row is in the held-out fold, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw the labels of a held-out fifth."""
    weights = fit_toxicity(documents, labels.where(~held_out("doc_id", 5, 0)))
    scored = with_toxicity(documents.select("doc_id", "text"), weights)
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"), "toxic_sentences",
    )
