"""SimHash near-duplicates: 64-bit fingerprints of word shingles within a few bits.

Fingerprints are embedded as their bit counts over 32 segments of two bits.  The
Manhattan distance of two embeddings is never more than their number of
differing bits, so fingerprints within ``distance`` bits differ in at most as
many of the bands that the segments are grouped into.  They share a grid cell
made of all other bands, where a join on cells finds them.  Pairs whose Manhattan
distance is too large are left out, and the exact number of differing bits decides
about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, packed, scratch_table, unpacked
from moodflow.llm.components import (
    connected_components,
    dealt_in_blocks,
    joined,
    pairs_within,
    unit_starts,
    whole_units,
)

SEGMENTS = 32
_LOW_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer.

    A-Z are lower-cased; words are runs without ASCII white space.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42), repeats
    included.  A text with fewer words than a shingle is one shingle; one without
    words, or null, gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined_words = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[: max(0, len(words) - shingle_words)]].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined_words[a:b], 42) for a, b in zip(starts, ends, strict=True)], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int):
    """A column function from texts to fingerprints."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprint


def grid_masks(distance: int) -> list[int]:
    """Bit masks of the cells: all choices of bands without ``distance`` of them."""
    count = 2 * max(distance, 1)
    bands = [sum(3 << (2 * s) for s in range(b, SEGMENTS, count)) for b in range(count)]
    masks = [sum(chosen) for chosen in combinations(bands, count - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits, not every pair.

    ``nodes`` has a unique ``node`` and a unique ``fingerprint`` for each row.
    """
    low = F.lit(_LOW_BITS)
    bits = F.col("fingerprint")
    one, other = bits.bitwiseAND(low), F.shiftrightunsigned(bits, 1).bitwiseAND(low)
    counts = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    cells = [
        F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(grid_masks(distance))
    ]
    placed = nodes.select("node", "fingerprint", counts.alias("counts")).select(
        "node", "fingerprint", F.inline(F.array(*cells))
    )
    unit = ["grid", "cell", "low", "high"]
    low_bits = np.uint64(_LOW_BITS)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_units(batches, unit):
            bits = rows["fingerprint"].to_numpy().view(np.uint64)
            # A segment's count in unary: two embeddings differ in as many bits as their Manhattan distance.
            one, other = bits & low_bits, (bits >> np.uint64(1)) & low_bits
            unary = one | other | (one & other) << np.uint64(1)
            root = np.arange(len(rows))
            for i, j in pairs_within(unit_starts([rows[k].to_numpy() for k in unit]), len(rows)):
                close = np.bitwise_count(unary[i] ^ unary[j]) <= distance
                i, j = i[close], j[close]
                near = np.bitwise_count(bits[i] ^ bits[j]) <= distance
                root = joined(root, i[near], j[near])
            tied = np.flatnonzero(root != np.arange(len(rows)))
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"a": node[tied], "b": node[root[tied]]})

    return dealt_in_blocks(placed, ["grid", "cell"], "node").mapInPandas(link, "a bigint, b bigint")


def near_duplicates(df: DataFrame, shingle_words: int = 3, distance: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key``, ``fingerprint`` and ``component_id``, the smallest key of all rows linked to it.

    Rows are linked if their fingerprints differ in at most ``distance`` bits, and
    so on through other rows.  Null and blank texts have fingerprint zero and are
    linked like any other.  ``key`` is an integer; rows without one are linked but
    name no component, which is null where no row has a key.  Repeated rows stay.
    """
    rows = df.select(column(key).cast("bigint").alias("key"), fingerprints(shingle_words)(column(text)).alias("fingerprint"))
    rows = scratch_table(rows, "fingerprints")
    classes = scratch_table(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "classes")
    numbered = classes.select(F.col("fingerprint").alias("node"), "fingerprint")
    components = connected_components(fingerprint_links(numbered, distance))
    placed = classes.join(components, classes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def without_near_duplicates(df: DataFrame, shingle_words: int = 3, distance: int = 3,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of each group of near duplicates the row with the smallest key.

    All columns stay.  Rows with a null key are kept.  Of rows that repeat a kept
    key, one is kept.
    """
    found = near_duplicates(df, shingle_words, distance, key, text)
    kept = found.where(F.col(key) == F.col("component_id")).groupBy(F.col(key).alias("kept")).count()
    once, often = kept.where("count = 1"), kept.where("count > 1")
    rows = packed(df, key=column(key))
    chosen = (
        rows.join(once, F.col("key") == F.col("kept"), "left_semi")
        .union(rows.join(often, F.col("key") == F.col("kept"), "left_semi").dropDuplicates(["key"]))
        .union(rows.where("key is null"))
    )
    return unpacked(chosen, df.columns)


def near_duplicate_groups(df: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row for each document: its fingerprint in hex and its group's smallest document."""
    found = near_duplicates(df, shingle_words, distance)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
