"""Properties of the sentiment model on the sf0.01 labeled posts."""

import datetime as dt
import math
import os
import threading
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from moodflow.functions.text import ENGLISH_STOP_WORDS
from moodflow.operators import model as model_ops
from moodflow.plans import feed as feed_plans
from moodflow.plans import model as model_plans
from moodflow.plans import topic as topic_plans
from moodflow.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, tables):
    return model_ops.valid_training_rows(read_table(spark, tables, "training_posts")).cache()


@pytest.fixture(scope="module")
def fitted(spark, rows, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model") / "m")
    return model_ops.load_or_fit_model(spark, rows, model_dir), model_dir


def test_vocabulary_is_words_seen_five_times(spark, rows, fitted):
    model, _ = fitted
    vectors = {r.word for r in model_ops.word_vectors(model).collect()}
    counted = {r.word for r in model_ops.word_vocabulary(rows).collect()}
    assert vectors == counted
    lengths = {len(r.vector) for r in model_ops.word_vectors(model).collect()}
    assert lengths == {100}


def test_probabilities_and_training_auc(spark, rows, fitted):
    model, _ = fitted
    scored = model_ops.score_with_model(model, rows.select("id", "label", "tweet"))
    stats = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.75


def test_wordless_posts_score_the_intercept(spark, fitted):
    model, _ = fitted
    intercept = model.stages[3].intercept
    df = spark.createDataFrame([("",), ("the and of",), ("zzqqxx unknownword",), (",,,",)], "tweet STRING")
    probabilities = [r.probability for r in model_ops.score_with_model(model, df).collect()]
    for p in probabilities:
        assert p == pytest.approx(1 / (1 + math.exp(-intercept)), rel=1e-12)


def test_saved_model_reloads_with_same_scores(spark, rows, fitted):
    model, model_dir = fitted
    reloaded = PipelineModel.load(model_dir)
    sample = rows.select("id", "tweet").limit(50)
    a = {r.id: r.probability for r in model_ops.score_with_model(model, sample).collect()}
    b = {r.id: r.probability for r in model_ops.score_with_model(reloaded, sample).collect()}
    assert a == b


def test_same_seed_same_vectors(spark, rows, fitted):
    model, _ = fitted
    again = model_ops.fit_sentiment_model(rows)
    first = {r.word: r.vector for r in model_ops.word_vectors(model).collect()}
    second = {r.word: r.vector for r in model_ops.word_vectors(again).collect()}
    assert first == second


def test_embedding_is_sum_of_known_vectors_over_all_words(spark, fitted):
    model, _ = fitted
    vectors = {r.word: np.array(r.vector) for r in model_ops.word_vectors(model).collect()}
    known = sorted(vectors)[:3]
    texts = [" ".join(known), " ".join(known) + " zzqqxx unknownword", "", " ".join(reversed(known))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, tweet STRING")
    got = {r.i: np.array(r.vector) for r in model_ops.embed_with_model(model, df).collect()}
    stop = set(ENGLISH_STOP_WORDS)
    for i, text in enumerate(texts):
        words = [w for w in text.lower().split() if w not in stop]
        expected = np.zeros(100)
        for w in words:
            expected = expected + vectors.get(w, np.zeros(100))
        if words:
            expected = expected / len(words)
        assert np.allclose(got[i], expected, atol=1e-12)
    assert np.allclose(got[0], got[3])
    assert np.linalg.norm(got[1]) < np.linalg.norm(got[0])


def test_training_status_first_reason(spark):
    df = spark.createDataFrame(
        [(1, 1, "ok text"), (2, None, None), (3, None, "x"), (4, 4, "x"), (5, 0, ""), (6, -1, None)],
        "id BIGINT, label INT, tweet STRING",
    )
    got = {r.id: r.status for r in model_ops.training_status(df).collect()}
    assert got == {1: "ok", 2: "null_tweet", 3: "null_label", 4: "bad_label", 5: "ok", 6: "null_tweet"}


def test_holdout_counts(spark, tables):
    row = model_plans.evaluate_sentiment_holdout(spark, tables).first()
    rows = model_ops.valid_training_rows(read_table(spark, tables, "training_posts"))
    hold = rows.where(F.col("id") % 5 == 0)
    assert row.train_rows == rows.where(F.col("id") % 5 != 0).count()
    assert row.holdout_rows == hold.count()
    assert row.holdout_positives == hold.where("label = 1").count()
    assert 0.0 <= row.accuracy <= 1.0
    assert 0.0 <= row.auc <= 1.0


def test_word_weights_restate_the_model_exactly(spark, tables, fitted):
    from moodflow.operators.messages import decode_post_messages

    model, _ = fitted
    messages = decode_post_messages(read_table(spark, tables, "post_topic")).select("partition", "offset", "tweet")
    direct = {(r.partition, r.offset): r.probability for r in model_ops.score_with_model(model, messages).collect()}
    weights = model_ops.word_weights(model)
    via_weights = model_ops.score_with_word_weights(
        messages, weights, float(model.stages[3].intercept), ["partition", "offset"]
    ).collect()
    assert len(via_weights) == len(direct)
    for row in via_weights:
        assert row.probability == pytest.approx(direct[(row.partition, row.offset)], abs=1e-9)


def test_keyword_minute_sentiment_is_mean_of_archive_scores(spark, tables):
    keyword_posts = {
        (r.post_id, r.created_ts) for r in feed_plans.filter_keywords(spark, tables).collect()
    }
    sums = defaultdict(lambda: [0, 0.0])
    for r in feed_plans.score_archive_posts(spark, tables).where(F.col("lang") == "en").collect():
        if (r.post_id, r.created_ts) in keyword_posts:
            end = r.created_ts.replace(second=0, microsecond=0)
            sums[end][0] += 1
            sums[end][1] += r.probability
    expected = {end: (n, total / n) for end, (n, total) in sums.items()}

    got = {}
    for r in feed_plans.keyword_minute_sentiment(spark, tables).collect():
        got[r.window_end - dt.timedelta(minutes=1)] = (r.n_posts, r.sentiment)
    assert got.keys() == expected.keys()
    for start, (n, mean) in expected.items():
        assert got[start][0] == n
        assert got[start][1] == pytest.approx(mean, abs=1e-12)

    stand_in = {
        r.window_end: r.n_posts
        for r in feed_plans.keyword_minute_sentiment_fixed_weights(spark, tables).collect()
    }
    assert {start + dt.timedelta(minutes=1): n for start, (n, _) in got.items()} == stand_in


def test_account_daily_sentiment_is_mean_of_archive_scores(spark, tables):
    followed = {r.id for r in read_table(spark, tables, "watchlist").collect()}
    sums = defaultdict(lambda: [0, 0.0])
    for r in feed_plans.score_archive_posts(spark, tables).where(F.col("lang") == "en").collect():
        if r.author_id in followed:
            key = (r.author_id, r.created_ts.date())
            sums[key][0] += 1
            sums[key][1] += r.probability
    got = {
        (r.author_id, r.date): (r.posts, r.sentiment)
        for r in feed_plans.account_daily_sentiment(spark, tables).collect()
    }
    assert got.keys() == sums.keys()
    for key, (n, total) in sums.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(total / n, abs=1e-12)
    stand_in = {
        (r.author_id, r.date): r.posts
        for r in feed_plans.account_daily_sentiment_fixed_weights(spark, tables).collect()
    }
    assert {key: n for key, (n, _) in got.items()} == stand_in


def test_hourly_sentiment_is_mean_of_message_scores(spark, tables):
    sums = defaultdict(lambda: [0, 0.0])
    for r in topic_plans.score_posts(spark, tables).collect():
        if r.created_ts is not None:
            hour = r.created_ts.replace(minute=0, second=0, microsecond=0)
            sums[hour][0] += 1
            sums[hour][1] += r.probability
    got = {
        r.hour_start: (r.messages, r.sentiment)
        for r in topic_plans.hourly_sentiment(spark, tables).collect()
    }
    assert got.keys() == sums.keys()
    for hour, (n, total) in sums.items():
        assert got[hour][0] == n
        assert got[hour][1] == pytest.approx(total / n, abs=1e-12)
    stand_in = {
        r.hour_start: r.messages
        for r in topic_plans.hourly_sentiment_fixed_weights(spark, tables).collect()
    }
    assert {hour: n for hour, (n, _) in got.items()} == stand_in


def test_classifier_is_at_the_likelihood_optimum(spark):
    # Made-up posts: few words and noisy labels, so the optimum is finite and soon reached.
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["sun", "rain", "wind", "snow"], 3)) for _ in range(600)]
    posts = [(float(rng.random() < 0.3 + 0.15 * t.count("sun")), t) for t in texts]
    rows = spark.createDataFrame(posts, "label double, tweet string").repartition(4)
    model = model_ops.fit_sentiment_model(rows, model_ops.ModelSettings(vector_size=3, step_size=0.2))
    assert model.stages[-1].summary.totalIterations < model.stages[-1].getMaxIter()
    coefficients = {r["index"]: r["coefficient"] for r in model_ops.classifier_coefficients(spark, model).collect()}
    assert sorted(coefficients) == [-1, 0, 1, 2]
    data = model_ops.embed_with_model(model, rows).collect()
    x, y = np.array([r.vector for r in data]), np.array([r.label for r in data])
    error = 1 / (1 + np.exp(-(coefficients[-1] + x @ np.array([coefficients[i] for i in range(3)])))) - y
    # Features are scaled by their deviation, as the optimizer sees them.
    assert abs(error.mean()) < 1e-3
    assert np.abs((error @ x) / len(y) / x.std(axis=0, ddof=1)).max() < 1e-3


def test_tuning_tries_every_setting_and_chooses_the_best(spark, tables):
    found = model_plans.tune_sentiment_model(spark, tables).collect()
    assert sorted((r.stop_words, r.penalty) for r in found) == [(s, p) for s in ("default", "none") for p in (0.0, 0.01, 0.1)]
    (chosen,) = [r for r in found if r.chosen]
    assert 0.0 <= min(r.mean_auc for r in found) and chosen.mean_auc == max(r.mean_auc for r in found) <= 1.0


def test_tuning_trains_all_word_vectors_side_by_side(spark, monkeypatch):
    # Made-up posts.  Each of the eight trainings waits until all have begun.
    rows = spark.createDataFrame([(i, i // 3 % 2, f"sun rain wind {i % 5}") for i in range(60)], "id long, label int, tweet string")
    begun, train = threading.Barrier(8, timeout=60), model_ops.train_word_vectors

    def together(words, settings):
        begun.wait()
        return train(words, settings)

    monkeypatch.setattr(model_ops, "train_word_vectors", together)
    results, vectors = model_ops.cross_validated(rows)
    (best,) = [settings for settings, _, chosen in results if chosen]
    monkeypatch.undo()
    alone = model_ops.fit_sentiment_model(rows, best).stages[2]
    assert sorted(vectors.getVectors().collect()) == sorted(alone.getVectors().collect())
