"""Document fingerprints from statistically improbable byte windows.

Every window of a text's UTF-8 bytes has an entropy; how rare its entropy level
is among all windows of a corpus gives its rank.  A window that is the rarest of
its surroundings often enough is selected, and the selected windows go into a
chain of Bloom filters.  Two fingerprints are as alike as their filters' common
bits, less those that chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import batches_of_texts, column, with_results

WINDOW = 16  # bytes of a window, and windows that compete with each other
LEVELS = 1000
LOWEST_LEVEL = 100  # windows of nearly one repeated byte tell nothing
POPULARITY = 6  # surroundings in which a selected window has to be the rarest
FILTER_BITS = 2048
FILTER_WINDOWS = 160
HASHES = 5
_STEP = 1 << 17

_counts = np.arange(WINDOW + 1)
_terms = np.round(_counts * np.log2(np.maximum(_counts, 1)) * (1 << 16)).astype(np.int64)
_GAIN = np.r_[0, np.diff(_terms)]
_MOST = int(_terms[WINDOW])


def window_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level, 0 to ``LEVELS`` - 1, of the window that starts at each byte."""
    size = len(data)
    if size < WINDOW:
        return np.zeros(0, np.int64)
    behind, ahead = np.ones(size, np.uint8), np.ones(size, np.uint8)
    for start in range(0, size, _STEP):
        part = data[start : start + _STEP + WINDOW]
        for lag in range(1, WINDOW):
            same = part[lag:] == part[:-lag]
            own = same[: max(0, min(_STEP, size - start - lag))]
            ahead[start : start + len(own)] += own
            behind[start + lag : start + lag + len(own)] += own
    # Bytes entering at a window's end and leaving at its start change a sum of counts times their logarithm.
    entered, left = np.cumsum(_GAIN[behind]), np.r_[0, np.cumsum(_GAIN[ahead])]
    first = np.sort(data[:WINDOW])
    repeated = _terms[np.diff(np.r_[np.flatnonzero(np.r_[True, first[1:] != first[:-1]]), WINDOW])].sum()
    total = repeated + (entered[WINDOW - 1 :] - entered[WINDOW - 1]) - left[: size - WINDOW + 1]
    return (_MOST - total) * (LEVELS - 1) // _MOST


def selected_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray):
    """Select windows of the texts that lie in ``data`` from ``starts`` to ``ends``: text numbers and positions.

    A text in which no window is popular enough gives its most popular ones.
    """
    levels = window_levels(data)
    order = np.full(len(data) + WINDOW, np.iinfo(np.int64).max)
    order[: len(levels)] = ranks[levels] << 32 | np.arange(len(levels))
    usable = np.zeros(len(order), np.int8)
    long = ends - starts >= WINDOW
    np.add.at(usable, starts[long], 1)
    np.add.at(usable, ends[long] - WINDOW + 1, -1)
    usable = np.cumsum(usable, dtype=np.int8).astype(bool)
    usable[: len(levels)] &= levels >= LOWEST_LEVEL
    order[~usable] = np.iinfo(np.int64).max
    least, width = order, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = least[: len(data)][usable[: len(least)][: len(data)]]
    at, popularity = np.unique(least & 0xFFFFFFFF, return_counts=True)
    text = np.searchsorted(starts, at, side="right") - 1
    enough = np.zeros(len(starts), np.int64)
    np.maximum.at(enough, text, popularity)
    chosen = popularity >= np.minimum(enough, POPULARITY)[text]
    return text[chosen], at[chosen]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text: its Bloom filters in base64, empty for an empty or null text."""
    coded = [(t or "").encode() for t in texts]
    # The whole text stands for itself if it is shorter than a window.
    coded = [c.ljust(WINDOW, b"\0") if c else c for c in coded]
    sizes = np.array([len(c) for c in coded], np.int64)
    full = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[full])
    data = np.frombuffer(b"".join(coded), np.uint8)
    out = [""] * len(texts)
    if not len(full):
        return out
    text, at = selected_windows(data, ends - sizes[full], ends, ranks)
    windows = data[at[:, None] + np.arange(WINDOW)].view("<u8")
    value = np.zeros(len(at), np.uint64)
    for part in windows.T:
        value = _mixed(value * np.uint64(31) + part)
    # A window that a text repeats counts once, at its first place.
    order = np.lexsort((at, value, text))
    first = np.r_[True, (value[order][1:] != value[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(at)]
    keep = np.sort(order[first])
    text, value = text[keep], value[keep]
    bounds = np.searchsorted(text, np.arange(len(full) + 1))
    link = (np.arange(len(text)) - bounds[text]) // FILTER_WINDOWS
    links = -(-np.diff(bounds) // FILTER_WINDOWS)
    offsets = np.r_[0, np.cumsum(links)]
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    for turn in range(HASHES):
        bits[offsets[text] + link, (value >> np.uint64(11 * turn)) % np.uint64(FILTER_BITS)] = True
    filters = np.packbits(bits, axis=1)
    for i, number in enumerate(full):
        out[number] = base64.b64encode(filters[offsets[i] : offsets[i + 1]].tobytes()).decode()
    return out


def likeness(one: str | None, other: str | None) -> float:
    """How alike two fingerprints are, 0 to 1: 1 for equal ones, 0 if only one is empty."""
    if (one or "") == (other or ""):
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BITS // 8), axis=1)
            for x in (one, other))
    if len(a) > len(b) or len(a) == len(b) and one > other:
        a, b = b, a
    size_a, size_b = a.sum(1, dtype=np.float64)[:, None], b.sum(1, dtype=np.float64)[None]
    by_chance = size_a * size_b / FILTER_BITS
    common = a.astype(np.float32) @ b.T.astype(np.float32)
    score = (common - by_chance) / np.maximum(np.minimum(size_a, size_b) - by_chance, 1e-9)
    return float(np.clip(np.average(score.max(1), weights=size_a[:, 0]), 0, 1))


def rarity_ranks(df: DataFrame, text: str = "text") -> list[int]:
    """Rank the entropy levels by how few windows of all texts have them, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for part in batches_of_texts(batch.column(0)):
                for one in part:
                    found += np.bincount(window_levels(np.frombuffer((one or "").encode(), np.uint8)), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(found)], ["level", "windows"])

    counted = df.select(column(text)).mapInArrow(count, "level int, windows bigint")
    # One row for each level.
    totals = dict(counted.groupBy("level").agg(F.sum("windows")).collect())
    order = sorted(range(LEVELS), key=lambda level: (totals.get(level, 0), level))
    return np.argsort(order).tolist()


def with_fingerprints(df: DataFrame, columns: dict[str, str], ranks: list[int],
                      compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add fingerprints of whole texts; ``columns`` maps text columns to the new columns.

    ``compared`` maps further new columns to pairs of text columns, whose
    fingerprints' likeness they hold.  Equal texts have equal fingerprints under
    equal ``ranks``.  Null and empty texts have an empty one.  Columns named like a
    result are replaced.
    """
    order, compared = np.array(ranks, np.int64), compared or {}
    place = {text: i for i, text in enumerate(columns)}
    kinds = [f"f{i} string" for i in range(len(columns))] + [f"l{i} double" for i in range(len(compared))]

    @F.arrow_udf(f"struct<{','.join(kinds).replace(' ', ':')}>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            texts = [field.to_pylist() for field in rows.flatten()]
            # A text that occurs again in the batch is worked out once.
            distinct = pa.array(dict.fromkeys(t for column in texts for t in column), pa.string())
            made = [f for part in batches_of_texts(distinct) for f in text_fingerprints(part, order)]
            known = dict(zip(distinct.to_pylist(), made, strict=True))
            found = [[known[t] for t in column] for column in texts]
            alike = [
                [likeness(a, b) for a, b in zip(found[place[one]], found[place[other]], strict=True)]
                for one, other in compared.values()
            ]
            yield pa.StructArray.from_arrays(
                [*(pa.array(f, pa.string()) for f in found), *(pa.array(x, pa.float64()) for x in alike)],
                [kind.split(" ")[0] for kind in kinds],
            )

    # One function for all columns, so that one Python worker does everything for a row.
    made = fingerprint(F.struct(*[column(text).alias(f"t{i}") for text, i in place.items()]))
    names = [*columns.values(), *compared]
    return with_results(df, **{name: made.getField(kind.split(" ")[0]) for name, kind in zip(names, kinds, strict=True)})
