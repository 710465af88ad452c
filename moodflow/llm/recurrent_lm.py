"""A gated recurrent language model that scores whole documents.

The softmax is factored by word classes: from all tokens before it, the network
predicts the class of the next token, and then the word among those of its class.
Classes follow the words' frequency; the most frequent words stand alone.  The
``WORD_VECTORS`` most frequent words have vectors of their own.  Less frequent ones
share a vector with others about as frequent and divide its probability by their
counts.  The rarest form one class, whose counts are joined to the documents and
never leave the cluster.

Each partition trains on its own documents by truncated backpropagation, from a
common start, and the weights are averaged.  Scoring carries the state through a
document from window to window, so no text is cut.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, scratch_table

END = "\n"  # no word contains it
FREQUENT_WORDS = 150_000
FREQUENT_COUNT = 4  # rarer words stand in for those never seen
WORD_VECTORS = 8192
SHARED_VECTORS = 256
CLASSES = 96
HIDDEN = 24
WINDOW = 24
LANES = 256
SCORED_WINDOW = 2 * WINDOW
LARGEST_EXPONENT = 60  # sums of such exponentials, and their inverses, fit single precision
CHUNK_TOKENS = 4_000_000
START_DOCUMENTS = 600  # documents of the common start


def words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def unflattened(values: np.ndarray) -> dict[str, np.ndarray]:
    """The weight matrices that lie one after the other in a flat array, as views of it."""
    n = HIDDEN
    shapes = {"input": (n, 3 * n), "state": (n, 3 * n), "output": (n, CLASSES), "bias": (CLASSES,)}
    vectors = (len(values) - sum(int(np.prod(shape)) for shape in shapes.values())) // (n + 1)
    out, at = {}, 0
    for name, shape in (shapes | {"vectors": (vectors, n), "word_bias": (vectors,)}).items():
        out[name] = values[at : at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def first_weights(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Small random weights; the biases are the shares of the classes, and of the words in them.

    ``counts`` and ``classes`` have one entry for each word vector, classes in ascending order.
    """
    n, rng = HIDDEN, np.random.default_rng(3)
    flat = rng.normal(0, 0.1, 6 * n * n + (n + 1) * (CLASSES + len(counts))).astype(np.float32)
    w, in_class = unflattened(flat), np.bincount(classes, counts, minlength=CLASSES)
    w["input"] *= 3
    w["vectors"] *= 3
    w["bias"][:] = np.log(np.maximum(in_class / in_class.sum(), 1e-9))
    w["word_bias"][:] = np.log(counts / in_class[classes])
    return flat


def in_lanes(documents: list[np.ndarray], most: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Lay documents end to end in parallel lanes of about equal length.

    Returns the tokens by step and lane (-1 where a lane has ended) and the number
    of the document at each place.
    """
    sizes = np.array([len(d) for d in documents])
    count = int(np.clip(sizes.sum() // max(sizes.max(), WINDOW), 1, most))
    lanes: list[list[int]] = [[] for _ in range(count)]
    filled = [(0, lane) for lane in range(count)]
    for number in np.argsort(-sizes, kind="stable").tolist():
        size, lane = filled[0]
        lanes[lane].append(number)
        heapq.heapreplace(filled, (size + int(sizes[number]), lane))
    steps = max(size for size, _ in filled)
    tokens, owner = (np.full((count, steps), -1, np.int32) for _ in range(2))
    for lane, numbers in enumerate(lanes):
        line = np.concatenate([documents[n] for n in numbers]) if numbers else np.zeros(0, np.int32)
        tokens[lane, : len(line)] = line
        owner[lane, : len(line)] = np.repeat(numbers, sizes[numbers]) if numbers else 0
    return np.ascontiguousarray(tokens.T), np.ascontiguousarray(owner.T)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights of the three gates side by side, as one matrix for each."""
    return np.ascontiguousarray(weights.reshape(HIDDEN, 3, HIDDEN).swapaxes(0, 1))


def _with_ones(rows: np.ndarray) -> np.ndarray:
    """Rows with a last column of ones, which meets the bias in a product."""
    return np.concatenate([rows, np.ones((len(rows), 1), np.float32)], 1)


def _sums_of_runs(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, which are in order, and the sum of the rows of each."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(rows, starts) if len(starts) else rows


def _moderate(vectors: np.ndarray) -> bool:
    """Whether no product with a state, all of whose values lie between -1 and 1, is too large for ``exp``."""
    return float((np.abs(vectors) @ np.ones(vectors.shape[1], np.float32)).max()) < LARGEST_EXPONENT


@dataclass
class Pass:
    """What a forward pass over one window leaves for the backward pass."""

    before: np.ndarray
    gates: list
    states: np.ndarray
    shares: np.ndarray
    exponentials: np.ndarray
    total: np.ndarray


def forward(w: dict[str, np.ndarray], previous: np.ndarray, fresh: np.ndarray, state: np.ndarray,
            keep: bool) -> tuple[np.ndarray, Pass]:
    """Run one window: the last state, and the predicted log shares of the classes."""
    n = HIDDEN
    states = np.empty((*previous.shape, n), np.float32)
    before = np.empty_like(states) if keep else states
    # Gates lie apart, so that each is contiguous.
    inputs = (w["vectors"].take(previous.ravel(), 0) @ _by_gate(w["input"])).reshape(3, *states.shape)
    gates, from_state = [], _by_gate(w["state"])
    for step in range(len(previous)):
        if fresh[step].any():
            state = state * ~fresh[step][:, None]
        held = state @ from_state
        update, reset = _sigmoid(held[:2] + inputs[:2, step])
        new = reset * held[2]
        new += inputs[2, step]
        np.tanh(new, out=new)
        if keep:
            before[step] = state
            gates.append((update, reset, new, held[2]))
        state = state - new
        state *= update
        state += new
        states[step] = state
    # Classes by places: sums and maxima over the classes then run along whole rows.
    output = np.concatenate([w["output"].T, w["bias"][:, None]], 1)
    logits = output @ _with_ones(states.reshape(-1, n)).T
    if not _moderate(output):
        logits -= logits.max(0)
    exponentials = np.exp(logits)
    total = exponentials.sum(0)
    logits -= np.log(total)
    return state, Pass(before, gates, states, logits.T, exponentials, total)


def shares_in_class(w: dict[str, np.ndarray], classes: np.ndarray, states: np.ndarray, target: np.ndarray,
                    slopes: dict[str, np.ndarray] | None = None, to_states: np.ndarray | None = None) -> np.ndarray:
    """The log share of each target word among the words of its class, given the states.

    With ``slopes`` and ``to_states``, the gradients of the mean loss are added to these.
    """
    # In the order of the words, and so of their classes; short integers sort faster.
    real = np.flatnonzero(target >= 0)
    short = np.uint16 if len(classes) < 2**16 else np.int64
    real = real[np.argsort(target[real].astype(short), kind="stable")]
    own, given = target[real], _with_ones(states.take(real, 0))
    vectors = np.concatenate([w["vectors"], w["word_bias"][:, None]], 1)
    moderate, ones = _moderate(vectors), np.ones(len(vectors), np.float32)
    words_from = np.searchsorted(classes, np.arange(CLASSES + 1))
    places_from = np.searchsorted(own, words_from)
    several = (np.diff(words_from) > 1) & (np.diff(places_from) > 0)
    wanted = vectors.take(own, 0)
    chosen, total = np.einsum("ij,ij->i", given, wanted), np.ones(len(real), np.float32)
    if slopes is not None:
        back, to_vectors = np.zeros_like(given), np.zeros_like(vectors)
    for kind in np.flatnonzero(several).tolist():
        places, members = slice(*places_from[kind : kind + 2]), slice(*words_from[kind : kind + 2])
        inside, known = vectors[members], given[places]
        logits = inside @ known.T
        if not moderate:
            most = logits.max(0)
            logits -= most
            chosen[places] -= most
        np.exp(logits, out=logits)
        sums = np.matmul(ones[: len(logits)], logits, out=total[places])
        if slopes is not None:
            np.matmul(logits.T, inside, out=back[places])
            np.matmul(logits, known / sums[:, None], out=to_vectors[members])
    several = several[classes[own]]
    if slopes is not None:
        # The mean share of each word less its part of the targets, which are in order.
        back /= total[:, None]
        back -= wanted
        back *= (several / np.float32(max(len(real), 1)))[:, None]
        to_states[real] += back[:, :-1]
        found, sums = _sums_of_runs(own, given * several[:, None])
        to_vectors[found] -= sums
        to_vectors /= np.float32(max(len(real), 1))
        slopes["vectors"] += to_vectors[:, :-1]
        slopes["word_bias"] += to_vectors[:, -1]
    shares = np.zeros(len(target), np.float32)
    shares[real] = np.where(several, chosen - np.log(total), 0)
    return shares


def gradient(weights: np.ndarray, classes: np.ndarray, previous: np.ndarray, fresh: np.ndarray, target: np.ndarray,
             run: Pass) -> np.ndarray:
    """The mean gradient of one window's loss, flat, by backpropagation through the window."""
    n, (steps, lanes), w = HIDDEN, previous.shape, unflattened(weights)
    slope = np.zeros_like(weights)
    slopes = unflattened(slope)
    real = target.ravel() >= 0
    error = run.exponentials * (real / (max(real.sum(), 1) * run.total)).astype(np.float32)
    places = np.flatnonzero(real)
    error[classes[target.ravel()[places]], places] -= np.float32(1 / max(len(places), 1))
    flat = run.states.reshape(-1, n)
    to_states = error.T @ w["output"].T
    shares_in_class(w, classes, flat, target.ravel(), slopes, to_states)
    to_states = to_states.reshape(steps, lanes, n)
    # Slopes of the new state's input, of update, of reset, and of what the new state takes from the state before.
    to_gates = np.empty((4, steps, lanes, n), np.float32)
    to_before = _by_gate(w["state"]).swapaxes(1, 2)
    back = np.zeros((lanes, n), np.float32)
    for step in range(steps - 1, -1, -1):
        update, reset, new, held = run.gates[step]
        to_new, to_update, to_reset, to_held = to_gates[:, step]
        back += to_states[step]
        kept = back * update
        np.subtract(back, kept, out=to_new)
        np.subtract(run.before[step], new, out=to_update)
        to_update *= kept
        to_update *= 1 - update
        to_new *= 1 - new * new
        np.multiply(to_new, reset, out=to_held)
        np.multiply(to_held, held, out=to_reset)
        to_reset *= 1 - reset
        back = (to_gates[1:, step] @ to_before).sum(0)
        back += kept
        if fresh[step].any():
            back *= ~fresh[step][:, None]
    to_gates = to_gates.reshape(4, -1, n)
    to_input = np.concatenate([to_gates[1], to_gates[2], to_gates[0]], 1)
    read = previous.ravel()
    order = np.argsort(read.astype(np.uint16) if len(w["vectors"]) < 2**16 else read, kind="stable")
    slopes["input"][:] = w["vectors"].take(read, 0).T @ to_input
    found, sums = _sums_of_runs(read[order], (to_input @ w["input"].T).take(order, 0))
    slopes["vectors"][found] += sums
    slopes["state"][:] = np.concatenate(run.before.reshape(-1, n).T @ to_gates[1:], 1)
    slopes["output"][:] = (error @ flat).T
    slopes["bias"][:] = error.sum(1)
    return slope


def windows(documents: list[np.ndarray], end: int, steps: int = WINDOW):
    """Yield each window's previous tokens, document starts, tokens and documents, in order."""
    tokens, owner = in_lanes(documents)
    fresh = np.vstack([np.ones((1, tokens.shape[1]), bool), owner[1:] != owner[:-1]])
    previous = np.where(fresh, end, np.vstack([tokens[:1], tokens[:-1]]))
    for at in range(0, len(tokens), steps):
        part = slice(at, at + steps)
        yield previous[part], fresh[part], tokens[part], owner[part]


class Trainer:
    """Adam over windows, with the state carried from one to the next."""

    def __init__(self, weights: np.ndarray, classes: np.ndarray, end: int, rate: float = 0.004):
        self.weights, self.classes, self.end, self.rate, self.turn = weights.copy(), classes, end, rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def learn(self, documents: list[np.ndarray]) -> None:
        state = None
        for previous, fresh, target, _ in windows(documents, self.end):
            state = np.zeros((previous.shape[1], HIDDEN), np.float32) if state is None else state
            state, run = forward(unflattened(self.weights), previous, fresh, state, keep=True)
            slope = gradient(self.weights, self.classes, previous, fresh, target, run)
            self.turn += 1
            self.mean += np.float32(0.1) * (slope - self.mean)
            slope *= slope
            slope -= self.square
            slope *= np.float32(0.01)
            self.square += slope
            # Both means start at zero; the scale makes up for it.
            scale = np.sqrt(1 - 0.99**self.turn)
            np.sqrt(self.square, out=slope)
            slope += np.float32(1e-8 * scale)
            np.divide(self.mean, slope, out=slope)
            slope *= np.float32(self.rate * scale / (1 - 0.9**self.turn))
            self.weights -= slope


def log_shares(weights: np.ndarray, classes: np.ndarray, documents: list[np.ndarray], end: int) -> np.ndarray:
    """The natural log-probability of each document's sequence of tokens."""
    total = np.zeros(len(documents))
    state, w = None, unflattened(weights)
    for previous, fresh, target, owner in windows(documents, end, SCORED_WINDOW):
        state = np.zeros((previous.shape[1], HIDDEN), np.float32) if state is None else state
        state, run = forward(w, previous, fresh, state, keep=False)
        target = target.ravel()
        real = np.flatnonzero(target >= 0)
        shares = run.shares[real, classes[target[real]]].astype(np.float64)
        shares += shares_in_class(w, classes, run.states.reshape(-1, HIDDEN), target)[real]
        total += np.bincount(owner.ravel()[real], shares, minlength=len(documents))
    return total


def token_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, and each text's end, occurs in all rows: ``word`` and ``count``."""

    def batch_of(counted: Counter) -> pa.RecordBatch:
        found = [pa.array(list(counted), pa.binary()).cast(pa.string()), pa.array(list(counted.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(found, ["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()
        for batch in batches:
            for one in batch.column(0):
                counted.update(words(one.as_py()))
                counted[END.encode()] += 1
                if len(counted) > 400_000:
                    yield batch_of(counted)
                    counted = Counter()
        yield batch_of(counted)

    counted = df.select(column(text)).mapInArrow(count, "word string, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, ``FREQUENT_WORDS`` at most and in order, all down to some count."""
    size = F.floor(F.log2("count") * 16)
    usable = counts.where((F.col("word") != END) & (F.col("count") >= FREQUENT_COUNT))
    # One row for each range of counts: under a thousand.
    ranges = usable.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    held = np.cumsum([r["count"] for r in ranges])
    fitting = [r["size"] for r, words_so_far in zip(ranges, held, strict=True) if words_so_far <= FREQUENT_WORDS]
    least = fitting[-1] if fitting else ranges[0]["size"] + 1 if ranges else 0
    return usable.where(size >= least).orderBy(F.desc("count"), "word")


def _parts(counts: np.ndarray, parts: int) -> np.ndarray:
    """Cut a row of counts into ``parts`` runs of about equal weight at most; the number of each count's run."""
    place = ((np.cumsum(counts) - counts) / max(counts.sum(), 1) * parts).astype(np.int32)
    return np.unique(place, return_inverse=True)[1].astype(np.int32)


class Vocabulary:
    """Vectors, classes and counts of the frequent words; number 0 is a text's end, number 1 all other words."""

    def __init__(self, frequent: list[tuple[str, int]], ends: int, tokens: int, distinct: int):
        counts = np.array([c for _, c in frequent], np.float64)
        own = np.arange(min(len(counts), WORD_VECTORS), dtype=np.int32)
        self.vectors = np.r_[0, 1, 2 + own, 2 + len(own) + _parts(counts[len(own) :], SHARED_VECTORS)].astype(np.int32)
        self.number = {word.encode(): i for i, (word, _) in enumerate(frequent, 2)} | {END.encode(): 0}
        self.counts = np.r_[ends, 0, counts]
        self.rare_total = tokens - int(self.counts.sum())
        self.rare_size = max(self.rare_total + distinct - len(frequent), 1)
        self.log_counts = np.log10(self.counts + 1)
        self.vector_counts = np.bincount(self.vectors, self.counts)
        self.log_part = np.log10(np.maximum(self.counts, 1) / np.maximum(self.vector_counts[self.vectors], 1))
        self.vector_counts[1] = self.rare_total
        self.vector_counts += 1
        self.classes = np.r_[0, 1, 2 + _parts(self.vector_counts[2:], CLASSES - 2)].astype(np.int32)

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        """The number of each token and of the end after them; 1 for all words that are not frequent."""
        get = self.number.get
        return np.array([*map(get, tokens, repeat(1)), 0], np.int32)


def _chunks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[list[np.ndarray]]:
    """The word vectors' numbers for the texts in the first column of all batches, in lists of bounded size."""
    held, size = [], 0
    for batch in batches:
        for one in batch.column(0):
            held.append(vocabulary.vectors[vocabulary.numbers(words(one.as_py()))])
            size += len(held[-1])
            if size >= CHUNK_TOKENS:
                yield held
                held, size = [], 0
    if held:
        yield held


def averaged_weights(df: DataFrame, start: np.ndarray, vocabulary, text: str = "text") -> np.ndarray:
    """Train on every partition's documents from the same start; average the weights by tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, tokens = Trainer(start, vocabulary.value.classes, 0), 0
        for documents in _chunks(batches, vocabulary.value):
            trainer.learn(documents)
            tokens += sum(map(len, documents))
        if tokens:
            columns = [pa.array([tokens], pa.int64()), pa.array([trainer.weights], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["tokens", "weights"])

    trained = df.select(column(text)).mapInArrow(learn, "tokens bigint, weights array<float>")
    averaged = (
        trained.select("tokens", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).alias("weight"))
    )
    # One row for each weight of the network, however many partitions there are.
    found = averaged.toArrow()
    weights = start.copy()
    weights[found["place"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score_documents(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Token counts and the network both learn from all training rows.  Returns for each row ``key``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one counts) and
    ``score`` (log10 probability by the model).  A null text has only its end.
    Rows of null or repeated keys are scored one by one.
    """
    spark = df.sparkSession
    known = df.where(training)
    counts = scratch_table(token_counts(known, text), "token-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = frequent_words(counts).collect()
    ends = sum(r["count"] for r in counts.where(F.col("word") == END).collect())
    vocabulary = Vocabulary([(r["word"], r["count"]) for r in frequent], ends, tokens, distinct)
    shared = spark.sparkContext.broadcast(vocabulary)

    # The keys of the common start are chosen first, so only their texts move.
    texts = known.select(column(key).alias("key"), column(text).alias(text))
    first = texts.select(F.col("key").alias("first")).distinct().orderBy(F.xxhash64("first"), "first").limit(START_DOCUMENTS)
    begun = texts.join(F.broadcast(first), F.col("key") == F.col("first"), "left_semi").select(column(text)).repartition(1)
    start = averaged_weights(begun, first_weights(vocabulary.vector_counts, vocabulary.classes), shared, text)
    weights = averaged_weights(known, start, shared, text)

    kind = "struct<tokens:bigint,known:bigint,counts:double,score:double,rare:array<string>>"

    @F.arrow_udf(kind)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            documents = [words(t.as_py()) for t in texts]
            numbers = [known.numbers(d) for d in documents]
            at = np.r_[0, np.cumsum([len(n) for n in numbers])]
            flat = np.concatenate(numbers)
            network = log_shares(weights, known.classes, [known.vectors[n] for n in numbers], 0) / np.log(10)
            frequent = (flat != 1) & (known.counts[flat] > 0)
            sums = [np.add.reduceat(x, at[:-1]) for x in (frequent.astype(np.int64), known.log_counts[flat], known.log_part[flat])]
            rare = [[d[i].decode() for i in np.flatnonzero(n == 1)] for d, n in zip(documents, numbers, strict=True)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.diff(at)), pa.array(sums[0]), pa.array(sums[1]), pa.array(network + sums[2]),
                 pa.array(rare, pa.list_(pa.string()))],
                ["tokens", "known", "counts", "score", "rare"],
            )

    rows = scratch_table(
        df.select(column(key).alias("key"), F.monotonically_increasing_id().alias("row"), scored(column(text)).alias("found")),
        "scored",
    )
    # Other words meet their counts by hash, and only sums by document come back.
    rare = rows.select("row", F.explode("found.rare").alias("word")).select("row", F.xxhash64("word").alias("word"))
    less = counts.select(F.xxhash64("word").alias("word"), "count")
    matched = rare.join(less, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("count") + 1)).alias("counts"), F.count(F.lit(1)).alias("known")
    )
    other, size = F.coalesce(F.col("m.counts"), F.lit(0.0)), F.size("found.rare")
    smoothing = float(np.log10(tokens + distinct + 1))
    return rows.drop("found.rare").join(matched.alias("m"), "row", "left").select(
        F.col("key").alias(key),
        F.col("found.tokens").alias("n_tokens"),
        (F.col("found.known") + F.coalesce("m.known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("found.counts") + other - F.col("found.tokens") * smoothing).alias("base_score"),
        (F.col("found.score") + other - size * float(np.log10(vocabulary.rare_size))).alias("score"),
    )


def document_likelihoods(df: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw a held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(df.select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
