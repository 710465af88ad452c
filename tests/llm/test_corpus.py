"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, addresses and numbers here are made up for the tests.
"""

import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.llm import bpe, fingerprints, jobs, mixing, pseudonyms, recurrent_lm, sharding, simhash, toxicity, vectors
from moodflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, size):
    return " ".join(rng.choice(["sun", "rain", "Wind", "snow,", "été", "and", "the", "river"], size))


@pytest.fixture(scope="module")
def documents(spark):
    """Sixty texts, with copies, near copies, nulls, blanks, a very long text and a long word."""
    rng = np.random.default_rng(5)
    texts = [_text(rng, n) for n in rng.integers(1, 120, 50)]
    texts += [texts[3], texts[3], texts[7] + " end", None, "", " \n\t", _text(rng, 9000), "a" * 5000, "x", None]
    rows = [(i * 3, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_tokens_match_the_tokenizer_library(spark, documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>Don't<|endoftext|>", "ΑΣ ΣΑΣ İ ǅ", "a\x1cb\x85c d", "é ½² 12 😀", "=" * 300]
    rows = [(i, t) for i, t in enumerate(odd + [r["text"] for r in documents.collect()])]
    found = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), path)
    for row in bpe.decode_tokens(found, path).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    both = bpe.encode_texts(found.select("doc_id", "text"), path, decoded="decoded")
    assert _rows(both) == _rows(bpe.decode_tokens(found, path))
    assert bpe.encoding_digests(empty, path).count() == 0


def test_very_long_words_match_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.WordEncoder(bpe.read_tokenizer(path))
    rng = np.random.default_rng(12)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "a", "acgt", "the", "éüß日本x"):
        for size in (255, 256, 3000):
            text = "so " + "".join(rng.choice(list(letters), size)) + " it is " + letters * 300
            assert encoder.encode([text])[0].as_py() == library.encode(text, add_special_tokens=False).ids
    started = time.monotonic()
    encoder.encode(["".join(rng.choice(list("acgt"), 1_000_000))])
    assert time.monotonic() - started < 60  # pairs merged one by one would take hours


def test_near_duplicates_match_all_pairs(spark, documents, empty):
    found = _rows(simhash.near_duplicates(documents))
    bits = {k: simhash.text_fingerprint(r["text"], 3) for k, r in _rows(documents).items()}
    group = {k: k for k in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r["fingerprint"], r["component_id"]) for k, r in found.items()} == {k: (bits[k], group[k]) for k in bits}
    kept = simhash.without_near_duplicates(documents.union(documents))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == documents.columns
    clashing = simhash.without_near_duplicates(documents.withColumnRenamed("lang", "kept"))
    assert sorted(r["doc_id"] for r in clashing.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_within_three_bits_share_a_cell():
    rng = np.random.default_rng(1)
    masks = [m & (2**64 - 1) for m in simhash.grid_masks(3)]
    count = lambda x: (x & 0x5555555555555555) + ((x >> 1) & 0x5555555555555555)
    for _ in range(500):
        a = int(rng.integers(0, 2**63)) * 2 + 1
        b = a ^ sum(1 << int(i) for i in rng.choice(64, 3, replace=False))
        assert any(count(a) & m == count(b) & m for m in masks)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found.collect()} == want


def test_large_buckets_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("moodflow.llm.components.BLOCK_ROWS", 7)
    rng = np.random.default_rng(2)
    base = rng.standard_normal(16)
    near = [(base + rng.standard_normal(16) * 0.09).tolist() for _ in range(60)]
    odd = [near[0], None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1e300] * 16]
    rows = [(i, v, 1 if i % 10 else None) for i, v in enumerate(near + odd)]
    found = _rows(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    usable = [i for i, v, label in rows if label and v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    x = np.array([np.array(rows[i][1]) / np.abs(rows[i][1]).max() for i in usable])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = {i: int(n) for i, n in zip(usable, (x @ x.T >= 0.93).sum(1) - 1)}
    assert sum(links.values()) > 500
    got = {i: r["n_links"] for i, r in found.items()}
    assert sum(got.values()) >= 0.99 * sum(links.values())
    assert all(n <= links.get(i, 0) for i, n in got.items()) and len(got) == len(rows)
    reach = np.linalg.matrix_power((x @ x.T >= 0.93).astype(float), 8) > 0
    smallest = {i: usable[int(row.argmax())] for i, row in zip(usable, reach, strict=True)}
    for i, r in found.items():
        assert r["component_id"] == smallest.get(i, i) and r["kept"] == (r["component_id"] == i)


def test_hash_tables_grow_with_the_vectors_and_keep_their_recall():
    for rows in (0, 5000, 10**8, 10**10):
        tables, signs = vectors.hash_sizes(rows, 0.93)
        assert rows / 2**signs <= vectors.BUCKET_ROWS
        assert (1 - (1 - vectors.differing(0.93)) ** signs) ** tables <= vectors.MISSED
    assert vectors.hash_sizes(5000, 1.0)[0] == 1


def test_shards_have_all_rows_and_grow_into_the_new_one_only(documents, empty):
    found = sharding.shard_assignment(documents).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
    assert len(found) == 60 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_assignment(empty).count() == 0


def test_shard_shares_follow_the_weights(spark):
    shard = sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 5.0])
    found = {r["shard"]: r["count"] for r in spark.range(16000).groupBy(shard.alias("shard")).count().collect()}
    assert [round(found[i] / 2000) for i in range(3)] == [1, 2, 5]


def test_the_mix_meets_its_targets(documents, empty):
    found = mixing.source_mix(documents).collect()
    size = {k: len((r["text"] or "").encode().split()) for k, r in _rows(documents).items()}
    assert {r["doc_id"]: r["size"] for r in found} == size
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 32 * 2 + 0.02 * t for s, t in target.items())
    assert mixing.source_mix(empty).count() == 0
    assert mixing.mixed_documents(documents).columns == documents.columns


def _targets(sizes, weights, repeats=3):
    """Share the total by weight; who would get over its limit takes the limit, and the rest is shared anew."""
    full = set()
    while True:
        rest = sum(sizes.values()) - repeats * sum(sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        share = {s: repeats * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and share[s] > repeats * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": [7], "b": [900, 40], "c": [0, 0], None: [300]},  # a source without words and one of seven
    {"a": [3], "b": [2], "c": [2]},
    {"a": [0], "b": [0]},
    {"a": [5000], "b": [10] * 60, "c": [1] * 9, "d": [200] * 20, "e": [64]},
])
def test_every_source_meets_its_target(spark, sizes):
    rows = [(i, "w " * n or None, "en", s, n) for i, (s, n) in enumerate((s, n) for s, all_of in sizes.items() for n in all_of)]
    source = {r[0]: r[3] for r in rows}
    held = {s: sum(n) for s, n in sizes.items()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = _targets({s: n for s, n in held.items() if n}, {s: i % 3 + 1 for i, s in enumerate(names)}) if any(held.values()) else {}
    found = mixing.source_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        s = source[r["doc_id"]]
        assert r["source_size"] == held[s] and r["target"] == pytest.approx(want.get(s, 0)) and r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - t) <= 2 + 0.05 * t for s, t in want.items())


def test_rows_without_a_key_are_mixed_like_others(spark):
    rows = [(None, f"word{i} " * 320, "en", "a", 0) for i in range(30)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["text"] for r in found) == sorted(r[1] for r in rows)


def test_whole_copies_of_few_documents_meet_the_targets(spark):
    # A third and two thirds of all words: 0.45 and 2.57 times what the sources have.
    rows = [(i, f"word{i} " * 320, "en", "a" if i < 40 else "b", 0) for i in range(54)]
    found = Counter(r["source"] for r in mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert abs(found["a"] - 18) <= 1 and abs(found["b"] - 36) <= 1


def test_seats_go_to_the_highest_quotients(spark):
    claims = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.4}
    df = spark.createDataFrame([(k, v, 17) for k, v in claims.items()], "name string, claim double, seats long")
    won = Counter(dict.fromkeys(claims, 0))
    for _ in range(17):
        won[max(claims, key=lambda k: claims[k] / (2 * won[k] + 1))] += 1
    got = {r["name"]: r["quota"] for r in mixing.apportioned(df, [], "claim", "seats", "name").collect()}
    assert got == dict(won)


def test_pseudonyms_keep_formats_and_links(spark, empty):
    texts = [
        "write to jo.12@mail.example.com, card 4111 1111 1111 1111.", "jo.12@mail.example.com", None, "", "no data here",
        "on 1980-02-29, 31.12.1999 or 9999-99-99 from 10.0.0.255", "+1 (212) 555-0123 and v2.0.1", "4111111111111112",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.with_pseudonyms(df, "secret").orderBy("doc_id").collect()]
    shape = lambda t: t and re.sub("[a-z]", "a", re.sub(r"\d", "9", t))
    assert [shape(t) for t in found[:5]] == [shape(t) for t in texts[:5]]
    assert found[1] in found[0] and found[1] != texts[1] and found[2:5] == texts[2:5]
    digits = re.search(r"card ([\d ]+)", found[0])[1].replace(" ", "")
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10
    assert luhn(digits) == 0 and luhn(found[7]) != 0
    assert "9999-99-99" in found[5] and "1980-02-29" not in found[5] and "10.0.0.255" not in found[5]
    assert found[6].startswith("+1 (") and found[6].endswith("and v2.0.1") and "555-0123" not in found[6]
    assert pseudonyms.documents_with_pseudonyms(empty, "secret").count() == 0


def test_ordinary_figures_are_no_phone_numbers(spark):
    kept = ["10 000 000 people, 250 000 000 more", "in 1234 5678 9012 rows", "pages 100 200 300, 2019-2020 2021", "+10 000 000 000 euros",
            "1.234.567 or 12-345-678", "200 300 4000"]
    changed = ["+1 (017) 555-7713", "+49 30 1234 5678", "(030) 1234 5678", "212-555-0123", "212.555.0123", "+4930123456"]
    df = spark.createDataFrame(list(enumerate(kept + changed)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.with_pseudonyms(df, "secret").orderBy("doc_id").collect()]
    assert found[: len(kept)] == kept
    assert all(a != b and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(found[len(kept) :], changed, strict=True))


def test_each_session_has_a_secret_of_its_own(spark):
    spark.conf.unset(jobs.SECRET_SETTING)
    first = jobs.pseudonym_secret(spark)
    assert len(first) == 64 and jobs.pseudonym_secret(spark) == first
    spark.conf.unset(jobs.SECRET_SETTING)
    assert jobs.pseudonym_secret(spark) != first


def test_only_valid_numbers_get_pseudonyms(spark):
    kept = ["order 4111111111111112", "at 1700000000001 ms", "4111 1111 1111 1112", "666-12-3456", "912-12-3456", "123-00-4567"]
    changed = ["4111 1111 1111 1111", "123-45-6789", "899-99-9999", "key = '4111111111111112'"]
    df = spark.createDataFrame(list(enumerate(kept + changed)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.with_pseudonyms(df, "secret").orderBy("doc_id").collect()]
    assert found[: len(kept)] == kept
    assert all(a != b and len(a) == len(b) for a, b in zip(found[len(kept) :], changed, strict=True))
    again = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    kinds = [r["replaced"] for r in pseudonyms.documents_with_pseudonyms(again, "secret").orderBy("doc_id").collect()]
    assert kinds == [[]] * len(kept) + [["number"]] * 3 + [["secret"]]


def test_digits_are_permuted_one_to_one(spark):
    three = F.lpad(F.col("id").cast("string"), 3, "0")
    found = spark.range(1000).select(pseudonyms.permuted_digits(three, "test", F.lit("secret")).alias("p"))
    assert found.distinct().count() == 1000 and found.where("length(p) = 3").count() == 1000


def test_toxicity_is_learned_from_document_labels(spark, documents, empty):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        parts = [_text(rng, 8) for _ in range(5)]
        if i % 4 == 0:
            parts[int(rng.integers(5))] += " blockhead"
        rows.append((i, ". ".join(parts), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.with_toxicity(df.where("doc_id >= 400"), weights).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in found]) > 0.97
    assert all("blockhead" in s for r in found for s in r["toxic_sentences"])
    labels = documents.select("doc_id", F.lit(0).alias("toxic"))
    assert documents.count() == toxicity.document_toxicity(documents, labels).where("score < 0.5").count()
    assert toxicity.document_toxicity(empty, labels.limit(0)).count() == 0


def test_ordinary_words_do_not_excuse_an_offending_one():
    rng = np.random.default_rng(4)
    texts = [_text(rng, 12) + (" blockhead" if i % 8 == 0 else "") for i in range(400)]
    scorer = toxicity.ToxicityScorer(toxicity.fit(texts, np.arange(400) % 8 == 0))
    assert scorer.document("blockhead " + "sun and the river " * 20)[0] >= scorer.document("blockhead")[0] > 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    classes = np.array([0, 1, 2, 2, 2, 3, 3, 3, 3])
    start = recurrent_lm.first_weights(np.arange(1, 10), classes)
    start = (start + rng.normal(0, 0.3, len(start))).astype(np.float32)
    texts = [rng.integers(0, 9, n).astype(np.int32) for n in (7, 5, 4)]
    previous, fresh, target, _ = next(recurrent_lm.windows(texts, 0))
    zero = np.zeros((previous.shape[1], recurrent_lm.HIDDEN), np.float32)

    def loss(flat):
        w = recurrent_lm.unflattened(flat)
        _, run = recurrent_lm.forward(w, previous, fresh, zero, keep=True)
        real = np.flatnonzero(target.ravel() >= 0)
        inside = recurrent_lm.shares_in_class(w, classes, run.states.reshape(-1, recurrent_lm.HIDDEN), target.ravel())
        return -(run.shares[real, classes[target.ravel()[real]]].astype(float) + inside[real]).mean(), run

    slope = recurrent_lm.gradient(start, classes, previous, fresh, target, loss(start)[1])
    for at in np.argsort(-np.abs(slope))[:400:20]:
        moved = np.zeros_like(start)
        moved[at] = 0.01
        assert (loss(start + moved)[0] - loss(start - moved)[0]) / 0.02 == pytest.approx(slope[at], rel=0.05, abs=1e-3)


def test_word_probabilities_sum_to_one_and_depend_on_the_words_before():
    classes = np.array([0, 1, 2, 2, 2, 3, 3, 3, 3])
    texts = [np.array([2, 3, 0] * 20 + [4, 2, 0] * 20, np.int32) for _ in range(30)]
    trainer = recurrent_lm.Trainer(recurrent_lm.first_weights(np.ones(9), classes), classes, 0, rate=0.02)
    for _ in range(20):
        trainer.learn(texts)

    def after(*before):
        longer = [np.array([*before, word], np.int32) for word in range(9)]
        scores = recurrent_lm.log_shares(trainer.weights, classes, [*longer, np.array(before, np.int32)], 0)
        return np.exp(scores[:-1] - scores[-1])

    for before in ([2], [4], [5, 1]):
        assert after(*before).sum() == pytest.approx(1, abs=1e-4)
    # Words 2 and 3 share a class, and only the word before tells which of them follows.
    assert after(0, 2)[3] > 5 * after(0, 2)[2] and after(0, 4)[2] > 5 * after(0, 4)[3]


def test_training_takes_each_exponential_once(monkeypatch):
    classes, taken, exp = np.array([0, 1, 2, 2, 2, 3, 3, 3, 3]), [], np.exp
    trainer = recurrent_lm.Trainer(recurrent_lm.first_weights(np.ones(9), classes), classes, 0)
    monkeypatch.setattr(np, "exp", lambda x, *rest, **named: taken.append(np.size(x)) or exp(x, *rest, **named))
    # One window without padding; words 2 to 4 share a class, and so do 5 to 8.
    trainer.learn([np.array([2, 3, 5, 0] * 6, np.int32)] * 8)
    assert sum(taken) == 8 * 6 * (4 * recurrent_lm.CLASSES + 3 + 3 + 4)


def test_large_weights_keep_probabilities_and_gradients_finite():
    classes = np.array([0, 1, 2, 2, 2, 3, 3, 3, 3])
    weights = recurrent_lm.first_weights(np.ones(9), classes) * np.float32(500)
    texts = [np.array([2, 5, word], np.int32) for word in range(9)] + [np.array([2, 5], np.int32)]
    scores = recurrent_lm.log_shares(weights, classes, texts, 0)
    assert np.exp(scores[:-1] - scores[-1]).sum() == pytest.approx(1, abs=1e-3)
    trainer = recurrent_lm.Trainer(weights, classes, 0)
    trainer.learn(texts)
    assert np.isfinite(trainer.weights).all()


def test_likelihoods_count_every_token(documents, empty):
    found = _rows(recurrent_lm.document_likelihoods(documents))
    tokens = {k: [*recurrent_lm.words(r["text"]), b"\n"] for k, r in _rows(documents).items()}
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in tokens}
    counts = Counter(t for k, found_tokens in tokens.items() if not held[k] for t in found_tokens)
    total = sum(counts.values())
    for k, r in found.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[k])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[k], len(tokens[k]), total)
        assert r["n_known"] == sum(t in counts for t in tokens[k])
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert recurrent_lm.document_likelihoods(empty).count() == 0


def test_the_network_learns_from_all_training_rows(documents, monkeypatch):
    learned, train = [], recurrent_lm.averaged_weights

    def counted(df, *rest):
        learned.append(df.count())
        return train(df, *rest)

    monkeypatch.setattr(recurrent_lm, "averaged_weights", counted)
    training = F.col("doc_id") % 7 != 2
    recurrent_lm.score_documents(documents, training)
    assert learned[-1] == documents.where(training).count()


def test_windows_levels_and_likeness():
    data = np.random.default_rng(0).integers(0, 5, 200).astype(np.uint8)
    entropy = [-sum(c / 16 * math.log2(c / 16) for c in Counter(data[i : i + 16].tolist()).values()) for i in range(185)]
    assert np.abs(fingerprints.window_levels(data) - np.array(entropy) / 4 * 999).max() < 1.01
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 7))
    one, other = (" ".join(word() for _ in range(300)) for _ in range(2))
    ranks = np.arange(fingerprints.LEVELS)
    texts = [one, other, one[:1200] + other[1200:], one, "", None, "ab"]
    made = fingerprints.text_fingerprints(texts, ranks)
    assert made[0] == made[3] and made[4] == made[5] == ""
    assert fingerprints.likeness(made[0], made[3]) == 1 and fingerprints.likeness(made[0], "") == 0
    assert fingerprints.likeness(made[0], made[1]) < 0.1 < 0.35 < fingerprints.likeness(made[0], made[2]) < 0.8
