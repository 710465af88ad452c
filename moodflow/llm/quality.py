"""Quality of documents by weak supervision: rules vote, and their votes are weighed.

Each rule looks at one trait of a text and calls it good, calls it poor or
abstains.  No rule decides alone.  Expectation-maximisation over all documents
estimates how often each rule is right, and from the votes and these accuracies
follows the probability that a document is good.

Documents with the same votes are alike to the model, so it is fitted on the
number of documents for each combination of votes, which the number of rules
bounds whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, scratch_table, with_results

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capital_words", "n_letter_words", "n_distinct_words", "n_marks",
)


def repeated_words(ids: np.ndarray, distinct: int, window: int = 3) -> int:
    """How many words lie in a window of words that the text holds twice or more."""
    if len(ids) <= window:
        return 0
    keys = ids
    for shift in range(1, window):
        # Numbering the windows anew at each step keeps the keys small.
        keys = np.unique(keys[: len(ids) - shift], return_inverse=True)[1] * distinct + ids[shift:]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(ids), bool)
    for shift in range(window):
        covered[starts + shift] = True
    return int(covered.sum())


def text_measures(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all zero for null.

    Words are runs without ASCII white space.  Lines end at line feeds and count
    if they hold a word; a repeated line equals an earlier one.
    """
    text = text or ""
    words = _WORD.findall(text)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    often = np.bincount(ids, minlength=len(numbers))
    capital = np.fromiter((len(w) > 1 and w.isupper() for w in numbers), bool, len(numbers))
    letters = np.fromiter((w[0].isalpha() or any(map(str.isalpha, w)) for w in numbers), bool, len(numbers))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids, len(numbers)),
        len(lines),
        int(often[capital].sum()),
        int(often[letters].sum()),
        len(numbers),
        sum(map(text.count, "!?")),
    )


def _measured():
    """A column function from texts to their measures."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([text_measures(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(x) for x in found.T], list(MEASURES))

    return measured


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of whole texts; columns named like one are replaced."""
    found = _measured()(column(text))
    return with_results(df, **{name: found.getField(name) for name in MEASURES})


@dataclass(frozen=True)
class Rule:
    """Calls a text poor where ``share`` is above ``poor``, and good where it is at most ``good``.

    Between the two, and where ``share`` is null, the rule abstains.  A rule with
    no ``good`` limit only ever speaks against a text.
    """

    name: str
    share: Column
    poor: float
    good: float | None = None

    def vote(self) -> Column:
        """1 for good, -1 for poor, 0 for none."""
        vote = F.when(self.share > self.poor, -1)
        if self.good is not None:
            vote = vote.when(self.share <= self.good, 1)
        return vote.otherwise(0)


def standard_rules() -> list[Rule]:
    """Rules on the measures of a text."""
    words, lines = F.nullif("n_words", F.lit(0)), F.nullif("n_lines", F.lit(0))
    word_length = F.col("word_chars") / words
    return [
        Rule("symbols", F.col("n_symbols") / words, 0.1, 0.02),
        Rule("marks", F.col("n_marks") / words, 0.3),
        Rule("repeated lines", F.when(F.col("n_lines") >= 8, F.col("n_dup_lines") / lines), 0.3),
        Rule("repeated words", F.col("n_repeat_words") / words, 0.3, 0.1),
        Rule("capital words", F.col("n_capital_words") / words, 0.3, 0.05),
        Rule("words without letters", 1 - F.col("n_letter_words") / words, 0.2),
        Rule("word length", F.abs(word_length - 6.5), 4.0),
        Rule("few different words", F.when(F.col("n_words") < 1000, 1 - F.col("n_distinct_words") / words), 0.8),
    ]


@dataclass(frozen=True)
class Votes:
    """What expectation-maximisation found out about the rules."""

    good: float  # share of good documents
    right: np.ndarray  # for each rule: how often its vote is right on poor and on good documents

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a document with these votes is good, for each row of votes."""
        poor, good = self.right.T
        says_good, says_poor = votes == 1, votes == -1
        odds = np.log(self.good / (1 - self.good))
        odds = odds + says_good @ np.log(good / (1 - poor)) + says_poor @ np.log((1 - good) / poor)
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def weigh_votes(votes: np.ndarray, counts: np.ndarray, trusted: float = 0.98, rounds: int = 200) -> Votes:
    """Estimate the rules' accuracies from votes alone.

    ``votes`` has a row for each combination of votes and ``counts`` its documents.
    A rule is right on a share of ``trusted`` or more of the good documents on which
    it votes.  Votes alone cannot tell good from poor, and this assumption does: any
    trait that more documents show is a flaw.  An abstention says nothing.  A poor
    document mostly shows one flaw, so at first a rule is expected to find three poor
    documents in ten.  Each estimate includes ten imagined votes like that, so that a
    rule that hardly votes stays near its start.
    """
    votes, counts = np.asarray(votes, int), np.asarray(counts, float)
    start = np.tile([0.3, 0.99], (votes.shape[1], 1))
    found = Votes(0.8, start)
    for _ in range(rounds):
        good = found.probability(votes)
        sure = np.stack([counts * (1 - good), counts * good], 1)
        right = np.stack([(votes == -1).T @ sure[:, 0], (votes == 1).T @ sure[:, 1]], 1)
        spoken = (votes != 0).T @ sure
        accuracy = np.clip((right + 10 * start) / (spoken + 10), [0.05, trusted], 0.999)
        share = (sure[:, 1].sum() + 8) / (counts.sum() + 10)
        after = Votes(float(np.clip(share, 0.01, 0.99)), accuracy)
        settled = np.abs(after.right - found.right).max(initial=0) < 1e-9
        found = after
        if settled:
            break
    return found


def with_quality(df: DataFrame, rules: list[Rule] | None = None, quality: str = "quality") -> DataFrame:
    """Add the probability that each row's text is good, from the measures in ``df``.

    ``df`` has the columns of ``with_measures`` and is read twice.  A text without
    words gets no votes, so its quality is the share of good documents.
    """
    rules = rules or standard_rules()
    cast = F.concat_ws(",", *[rule.vote() for rule in rules])
    counted = df.groupBy(cast.alias("votes")).count().collect()  # three votes to the power of the rules at most
    votes = np.array([[int(v) for v in r["votes"].split(",")] for r in counted]).reshape(-1, len(rules))
    found = weigh_votes(votes, np.array([r["count"] for r in counted]))
    by_votes = {r["votes"]: float(p) for r, p in zip(counted, found.probability(votes), strict=True)}
    table = df.sparkSession.createDataFrame(list(by_votes.items()), "votes string, probability double")
    columns = [column(name).alias(name) for name in df.columns if name.lower() != quality.lower()]
    voted = df.select(F.struct(*columns).alias("row"), cast.alias("votes")).join(F.broadcast(table), "votes")
    return voted.select("row.*", F.col("probability").alias(quality))


def document_quality(df: DataFrame, least: float = 0.5) -> DataFrame:
    """Measure all documents and keep those that are likely good.

    Too short and mostly repeated texts fail whatever the rules say.
    """
    measured = scratch_table(with_measures(df.select("doc_id", "text")).drop("text"), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"), "quality",
    )
