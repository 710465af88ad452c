"""Byte-pair encoding with word ends, and decoding, in numpy merge rounds.

A tokenizer file holds a vocabulary and a ranked list of merges.  A word starts
as one symbol per byte, the last one marked as the word's end; then the adjacent
pair of the lowest rank, leftmost first, is merged until no pair has a rank.
The symbols of many distinct words lie in one flat array, and each round merges
one pair in every word that still has one; ranks come from a binary search over
the sorted pair keys.  A very long word gets rounds of its own, each of which merges
all its pairs of the lowest rank.  What stands between white space is encoded once for
each Python worker and then remembered.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import batches_of_texts, column, with_results

# Distinct pieces between white space that a Python worker remembers before it starts anew.
REMEMBERED_PIECES = 400_000
# str.split() also splits at these separators, which are no white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Symbols from which on a word is merged on its own, in time that grows with its length only.
LONG_WORD = 256
_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts with the vocabulary, merges and rules of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = model["vocab"]
        self.end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        result = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.results = keys[order], order, result
        # By rank: the merged pair, and whether no pair with its result has a lower rank.
        self.by_rank = np.stack([left, right, result])
        first_use = np.full(max(vocabulary.values()) + 1, _NO_RANK)
        for side in (left, right):
            np.minimum.at(first_use, side, np.arange(len(side)))
        self.settled = first_use[result] > np.arange(len(result))
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + self.end] for s in symbols], np.int64)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.split_spaces = regex.compile(r"\P{White_Space}+").findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.forget()

    def forget(self) -> None:
        """Start an empty memory that holds the special tokens only."""
        self.known = {(content,): i for i, content in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special) + 1)

    def pieces(self, text: str) -> list:
        """The text between white space, in order; a special token is a tuple of its content."""
        if any(content in text for content in self.special):
            return [
                piece
                for i, part in enumerate(self.split(text))
                for piece in ([(part,)] if i % 2 else self.unspaced(part))
            ]
        return self.unspaced(text)

    def unspaced(self, text: str) -> list[str]:
        return self.split_spaces(text) if _SEPARATORS.search(text) else text.split()

    def plain_words(self, piece: str) -> list[str]:
        # Letters are lower-cased one by one, so a capital sigma has no form of its own at a word's end.
        return self.words(normalize("NFC", piece).replace("Σ", "σ").lower())

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], _NO_RANK)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one word, by rounds that merge all its pairs of the lowest rank.

        Symbols are linked to their neighbours, so a round only touches what it merges.
        """
        data = np.frombuffer(word, np.uint8)
        ids = np.r_[self.inner[data[:-1]], self.last[data[-1]], -1]  # the last place ends the word
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def add(at: np.ndarray) -> None:
            """Let the pairs that begin at these places wait for their rank's turn."""
            rank = self.pair_ranks(ids[at], ids[after[at]])
            at, rank = at[rank < _NO_RANK], rank[rank < _NO_RANK]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]]) if len(rank) else []
            for number, places in zip(rank[starts].tolist(), np.split(at, starts[1:]), strict=True) if len(rank) else ():
                if number not in waiting:
                    waiting[number] = []
                    heapq.heappush(ranks, number)
                waiting[number].append(places)

        add(np.arange(len(ids) - 2))
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            left, right, result = self.by_rank[:, rank]
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols every other pair is merged, from the left.
                starts = np.r_[True, after[at[:-1]] != at[1:]]
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
            if not len(at):
                continue
            if not self.settled[rank] and len(at) > 1:
                add(at[1:])  # the first merge may give a pair of a lower rank
                at = at[:1]
            gone = after[at]
            ids[at], ids[gone] = result, -1
            after[at] = after[gone]
            before[after[at]] = at
            add(np.unique(np.r_[before[at][before[at] >= 0], at]))
        return ids[ids >= 0]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and the number of ids of each word."""
        coded = [w.encode() for w in words]
        long = [i for i, w in enumerate(coded) if len(w) >= LONG_WORD]
        if not long:
            return self.merge_short(coded)
        parts, sizes, at = [], [], 0
        for i in [*long, len(coded)]:
            ids, counts = self.merge_short(coded[at:i])
            parts.append(ids)
            sizes.append(counts)
            if i < len(coded):
                parts.append(self.merge_long(coded[i]).astype(np.int32))
                sizes.append(np.array([len(parts[-1])]))
            at = i + 1
        return np.concatenate(parts), np.concatenate(sizes)

    def merge_short(self, coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in UTF-8, by rounds that merge one pair in each word."""
        if not coded:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        sizes = np.array([len(w) for w in coded], np.int64)
        data = np.frombuffer(b"".join(coded), np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(coded)), sizes)
        done_ids, done_words = [], []
        while len(ids):
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            found = (ranks < _NO_RANK) & (word[:-1] == word[1:])
            order = np.full(len(ids), _NO_RANK)
            order[:-1][found] = ranks[found] * len(ids) + np.flatnonzero(found)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(order, starts)
            going = np.repeat(best < _NO_RANK, np.diff(np.r_[starts, len(ids)]))
            done_ids.append(ids[~going])
            done_words.append(word[~going])
            best = best[best < _NO_RANK]
            ids[best % len(ids)] = self.results[best // len(ids)]
            going[best % len(ids) + 1] = False
            ids, word = ids[going], word[going]
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return ids[order].astype(np.int32), np.bincount(word, minlength=len(coded))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        pieces = [self.pieces(t) if t else [] for t in texts]
        known = self.known
        new = list({p for one in pieces for p in one if p not in known})
        if new:
            words = [self.plain_words(p) for p in new]
            ids, word_sizes = self.merge([w for one in words for w in one])
            ends = np.cumsum([len(one) for one in words])
            sizes = np.diff(np.r_[0, np.cumsum(word_sizes)][np.r_[0, ends]])
            first = len(known)
            known.update(zip(new, range(first, first + len(new)), strict=True))
            self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(sizes)]
            self.ids = np.r_[self.ids, ids]
        code = np.array([known[p] for one in pieces for p in one], np.int64)
        sizes = self.starts[code + 1] - self.starts[code]
        after = np.r_[0, np.cumsum(sizes)]
        flat = self.ids[np.repeat(self.starts[code] - after[:-1], sizes) + np.arange(after[-1])]
        offsets = after[np.r_[0, np.cumsum([len(one) for one in pieces])]]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def read_tokenizer(path: str) -> dict:
    """Read a tokenizer file (JSON) with byte-pair merges and an end-of-word suffix."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path} has no byte-pair merges with an end-of-word suffix")
    return spec


def encoded(encoder: WordEncoder, texts: pa.Array) -> pa.Array:
    """Token ids of a batch, worked out in parts of bounded size."""
    return pa.concat_arrays([encoder.encode(part) for part in batches_of_texts(texts)])


def token_names(spec: dict) -> pa.Array:
    """The token of each id."""
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    named = [""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        named[number] = token
    return pa.array(named, pa.string())


def decoded_texts(ids: pa.Array, names: pa.Array) -> pa.Array:
    """The tokens of each array of ids, joined by one space."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, names.take(ids.flatten())), " ")


def token_encoder(spark: SparkSession, spec: dict):
    """A column function from texts to arrays of token ids."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared.value)
        for texts in batches:
            yield encoded(encoder, texts)

    return encode


def token_decoder(spark: SparkSession, spec: dict):
    """A column function from arrays of token ids to texts."""
    shared = spark.sparkContext.broadcast(token_names(spec))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decoded_texts(ids, shared.value)

    return decode


def token_round_trip(spark: SparkSession, spec: dict):
    """A column function from texts to a struct of their token ids and what these decode to.

    One Python worker does both, which takes half the memory of two functions in a row.
    """
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, names = WordEncoder(shared.value), token_names(shared.value)
        for texts in batches:
            ids = encoded(encoder, texts)
            yield pa.StructArray.from_arrays([ids, decoded_texts(ids, names)], ["ids", "decoded"])

    return code


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text.

    ``tokenizer`` is the path of a tokenizer file.  Special tokens written out in
    a text become their ids; none are added.  A null or empty text gives an empty
    array.  ``decoded`` names a further column to add: the text that the ids
    decode to, as ``decode_tokens`` gives it.  An input column named like a result
    is replaced.
    """
    spec = read_tokenizer(tokenizer)
    if decoded is None:
        return with_results(df, **{ids: token_encoder(df.sparkSession, spec)(column(text))})
    coded = token_round_trip(df.sparkSession, spec)(column(text))
    return with_results(df, **{ids: coded.getField("ids"), decoded: coded.getField("decoded")})


def decode_tokens(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids: its tokens joined by one space.

    Null and empty arrays give an empty text.  An input column named like the
    result is replaced.
    """
    decode = token_decoder(df.sparkSession, read_tokenizer(tokenizer))
    return with_results(df, **{text: decode(column(ids))})


def digest(value: Column) -> Column:
    """SHA-256 of a text in UTF-8, or of an array's items joined by one space, in hex."""
    return F.sha2(value, 256)


def encoding_digests(df: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each document: its number of tokens and digests of its ids and its decoded text."""
    coded = encode_texts(df.select("doc_id", "text"), tokenizer, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )
