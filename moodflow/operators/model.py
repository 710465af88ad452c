"""The sentiment model: training rows, the MLlib pipeline, scoring and diagnostics.

The model is four MLlib stages fitted as one pipeline:

1. ``RegexTokenizer(pattern="\\\\W")``: lower-case, split outside [A-Za-z0-9_]
2. ``StopWordsRemover``: the default English stop list
3. ``Word2Vec``: 100-dimensional skip-gram vectors of words seen at least
   5 times (window 5, one pass, step 0.025); a post's feature is the sum of
   its known word vectors divided by its count of all words
4. ``LogisticRegression``: intercept, no penalty, at most 100 iterations,
   tolerance 1e-6

A post's score is the model's probability of label 1.  Every stage runs in
the JVM; scoring ships the fitted vectors to executors once per query, and
its size is bounded by the training vocabulary, not by the data scored.

The model is fitted once with a fixed seed and saved.  Later runs reload the
saved model instead of refitting, so a restarted stream never mixes the
scores of two models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, VectorAssembler, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import ENGLISH_STOP_WORDS, filtered_words
from moodflow.functions.weights import mean_stand_in_weight


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the pipeline; defaults are the fixed model."""

    vector_size: int = 100
    min_count: int = 5
    window_size: int = 5
    word2vec_iterations: int = 1
    step_size: float = 0.025
    seed: int = 42
    max_iter: int = 100
    tol: float = 1e-6
    reg_param: float = 0.0
    remove_stop_words: bool = True


def training_status(training: DataFrame) -> DataFrame:
    """Every training row with ``status``: ok, or why it cannot be used.

    A row is ok when its tweet is not null and its label is 0 or 1; other
    rows get the first of ``null_tweet``, ``null_label``, ``bad_label``.
    """
    status = (
        F.when(F.col("tweet").isNull(), F.lit("null_tweet"))
        .when(F.col("label").isNull(), F.lit("null_label"))
        .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )
    return training.select("id", "label", "tweet", status.alias("status"))


def valid_training_rows(training: DataFrame) -> DataFrame:
    """Rows fit for training; repeated rows and empty tweets are kept."""
    return training.where(F.col("tweet").isNotNull() & F.col("label").isin(0, 1))


def fit_sentiment_model(rows: DataFrame, settings: ModelSettings = ModelSettings(),
                        vectors: Word2VecModel | None = None) -> PipelineModel:
    """Fit the model's stages on valid training rows (the caller filters them)."""
    return fit_with_penalties(rows, settings, [settings.reg_param], vectors)[0]


def _word_stages(settings: ModelSettings) -> tuple[RegexTokenizer, StopWordsRemover]:
    tokenizer = RegexTokenizer(inputCol="tweet", outputCol="tokens", pattern="\\W")
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="filtered_words", stopWords=list(ENGLISH_STOP_WORDS) if settings.remove_stop_words else []
    )
    return tokenizer, remover


def train_word_vectors(words: DataFrame, settings: ModelSettings) -> Word2VecModel:
    """Train word vectors on the texts' ``filtered_words``.

    They depend on the order of the texts and on how they are split, so they are
    trained in one partition in a fixed order: the same rows and seed give the same
    vectors, however the table is stored.
    """
    word2vec = Word2Vec(
        inputCol="filtered_words",
        outputCol="vector",
        vectorSize=settings.vector_size,
        minCount=settings.min_count,
        windowSize=settings.window_size,
        maxIter=settings.word2vec_iterations,
        stepSize=settings.step_size,
        seed=settings.seed,
        numPartitions=1,
    )
    return word2vec.fit(words.select("filtered_words").repartition(1).sortWithinPartitions("filtered_words"))


def fit_with_penalties(rows: DataFrame, settings: ModelSettings, penalties: Sequence[float],
                       vectors: Word2VecModel | None = None) -> list[PipelineModel]:
    """Fit one model for each classifier penalty; all share their word vectors.

    ``vectors`` are those of the same rows and settings, if they are trained already.
    The classifier trains on distributed rows.
    """
    tokenizer, remover = _word_stages(settings)
    classifier = LogisticRegression(
        featuresCol="vector",
        labelCol="label",
        maxIter=settings.max_iter,
        tol=settings.tol,
        fitIntercept=True,
    )
    data = rows.select("tweet", F.col("label").cast("double").alias("label"))
    words = remover.transform(tokenizer.transform(data)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = vectors or train_word_vectors(words, settings)
        embedded = vectors.transform(words)
        return [
            PipelineModel([tokenizer, remover, vectors, classifier.copy({classifier.regParam: penalty}).fit(embedded)])
            for penalty in penalties
        ]
    finally:
        words.unpersist()


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


# Models already loaded by this application, by (application id, model folder).
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def load_or_fit_model(spark: SparkSession, rows: DataFrame, model_dir: str,
                      settings: ModelSettings = ModelSettings(), vectors: Word2VecModel | None = None) -> PipelineModel:
    """Reload the model saved in ``model_dir``, or fit, save and return a new one.

    A new one uses ``vectors``, if given: word vectors of the same rows and settings.
    A model read once is kept for the rest of the application, so jobs that
    share a session share one loaded model.
    """
    key = (spark.sparkContext.applicationId, model_dir)
    if key in _LOADED:
        return _LOADED[key]
    if _path_exists(spark, model_dir + "/metadata"):
        model = PipelineModel.load(model_dir)
    else:
        model = fit_sentiment_model(rows, settings, vectors)
        model.write().overwrite().save(model_dir)
    _LOADED[key] = model
    return model


def positive_probability(probability: str = "probability"):
    """Element 1 of the class-probability vector: P(label = 1)."""
    return F.get(vector_to_array(F.col(probability)), 1)


def score_with_model(model: PipelineModel, posts: DataFrame, text: str = "tweet") -> DataFrame:
    """Add ``probability`` (of label 1) to each post; text must not be null.

    The input's other columns are kept.  Intermediate columns of the
    pipeline are dropped, and Catalyst prunes the unused ones away.
    """
    renamed = posts if text == "tweet" else posts.withColumnRenamed(text, "tweet")
    out = model.transform(renamed).select(*renamed.columns, positive_probability().alias("probability"))
    return out if text == "tweet" else out.withColumnRenamed("tweet", text)


def embed_with_model(model: PipelineModel, posts: DataFrame, text: str = "tweet") -> DataFrame:
    """Add ``vector`` (the embedding feature as an array of doubles) to each post."""
    featurizer = PipelineModel(stages=model.stages[:3])
    renamed = posts if text == "tweet" else posts.withColumnRenamed(text, "tweet")
    out = featurizer.transform(renamed).select(*renamed.columns, vector_to_array(F.col("vector")).alias("vector"))
    return out if text == "tweet" else out.withColumnRenamed("tweet", text)


def word_vectors(model: PipelineModel) -> DataFrame:
    """The fitted vocabulary and its vectors: ``word, vector``."""
    vectors = model.stages[2].getVectors()
    return vectors.select("word", vector_to_array(F.col("vector")).alias("vector"))


def word_weights(model: PipelineModel) -> DataFrame:
    """Each vocabulary word's weight in the model's logit: ``word, weight``.

    The feature is the mean of the post's word vectors (unknown words count
    as zero vectors) and the classifier is linear, so the logit is the
    intercept plus the mean over the post's words of
    ``coefficients . vector(word)``.  The weight table is therefore an exact
    restatement of the model, one number per vocabulary word, and shows
    which words push a score up or down.  It is computed on the executors
    from the vocabulary table; only the 100 coefficients are shipped.
    """
    coefficients = [float(c) for c in model.stages[3].coefficients.toArray()]
    vectors = word_vectors(model)
    dot = F.aggregate(
        F.zip_with(F.col("vector"), F.array(*[F.lit(c) for c in coefficients]), lambda v, c: v * c),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return vectors.select("word", dot.alias("weight"))


def score_with_word_weights(posts: DataFrame, weights: DataFrame, intercept: float,
                            key: list[str], text: str = "tweet") -> DataFrame:
    """Probability of label 1 from a word-weight table: sigmoid(intercept + mean weight).

    Words missing from the table weigh 0 but still count in the mean; a post
    with no words scores the intercept.  ``key`` identifies a post.
    """
    exploded = posts.select(*key, F.explode_outer(filtered_words(F.col(text))).alias("_word"))
    joined = exploded.join(weights, exploded["_word"] == weights["word"], "left")
    per_post = joined.groupBy(*key).agg(
        F.count("_word").alias("_n"), F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("_total")
    )
    mean = F.when(F.col("_n") > 0, F.col("_total") / F.col("_n")).otherwise(F.lit(0.0))
    return per_post.select(
        *key, (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(intercept) + mean)))).alias("probability")
    )


def word_vocabulary(rows: DataFrame, min_count: int = 5) -> DataFrame:
    """Filtered training words seen at least ``min_count`` times, with their counts.

    Counted with a distributed aggregate; it equals the word set Word2Vec
    keeps, because both count the same filtered words.
    """
    return (
        rows.select(F.explode(filtered_words(F.col("tweet"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
    )


def classifier_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Intercept (index -1) and feature coefficients (0..n-1) of the classifier."""
    classifier = model.stages[3]
    values = [(-1, float(classifier.intercept))]
    values += [(i, float(c)) for i, c in enumerate(classifier.coefficients.toArray())]
    return spark.createDataFrame(values, "index INT, coefficient DOUBLE")


def holdout_metrics(spark: SparkSession, rows: DataFrame, model_dir: str,
                    settings: ModelSettings = ModelSettings(), folds: int = 5) -> DataFrame:
    """Train on rows whose id is not divisible by ``folds``, measure on the rest.

    Returns one row: train_rows, holdout_rows, holdout_positives, auc (ties
    counted half, from MLlib's exact ROC with no binning) and accuracy at 0.5.
    """
    is_holdout = (F.col("id") % folds) == 0
    train = rows.where(~is_holdout)
    holdout = rows.where(is_holdout)
    model = load_or_fit_model(spark, train, model_dir, settings)
    scored = score_with_model(model, holdout.select("id", "label", "tweet")).select(
        F.col("label").cast("double").alias("label"), "probability"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("label") == 1, F.lit(1))).alias("pos"),
            F.avg(((F.col("probability") > 0.5) == (F.col("label") == 1)).cast("double")).alias("acc"),
        ).first()
        train_rows = train.count()
        auc = None
        if counts["pos"] and counts["n"] - counts["pos"]:
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
            ).evaluate(scored)
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(train_rows, counts["n"], counts["pos"], auc, counts["acc"])],
        "train_rows BIGINT, holdout_rows BIGINT, holdout_positives BIGINT, auc DOUBLE, accuracy DOUBLE",
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Area under the exact ROC curve of ``probability`` against ``label``; None when a label is absent."""
    labelled = scored.select(F.col("label").cast("double").alias("label"), "probability")
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(labelled)


def cross_validated(rows: DataFrame, penalties: Sequence[float] = (0.0, 0.01, 0.1),
                    folds: int = 3) -> tuple[list[tuple[ModelSettings, float | None, bool]], Word2VecModel]:
    """Mean area under the ROC curve of each setting, with and without stop words, and which is best.

    Folds follow the row's id, so copies of a row share one.  Each fold is scored by
    models, word vectors included, that never saw it.  Ties go to the earlier setting.
    Also returns the best setting's word vectors of all rows.  Word vectors train in one
    task each, so those of all folds, of all rows and of both stop lists train side by side.
    """
    fold_of = F.pmod("id", F.lit(folds))
    choices = (ModelSettings(), ModelSettings(remove_stop_words=False))

    def areas(settings: ModelSettings, fold: int) -> list[float | None]:
        held_out = rows.where(fold_of == fold).select("label", "tweet")
        models = fit_with_penalties(rows.where(fold_of != fold), settings, penalties)
        return [area_under_roc(score_with_model(model, held_out)) for model in models]

    def all_vectors(settings: ModelSettings) -> Word2VecModel:
        tokenizer, remover = _word_stages(settings)
        return train_word_vectors(remover.transform(tokenizer.transform(rows.select("tweet"))), settings)

    # Vectors of all rows take longest, so they start first.
    jobs = [partial(all_vectors, settings) for settings in choices]
    jobs += [partial(areas, settings, fold) for settings in choices for fold in range(folds)]
    with ThreadPool(len(jobs)) as pool:
        done = pool.map(inheritable_thread_target(rows.sparkSession)(lambda job: job()), jobs, chunksize=1)
    found = {}
    for number, settings in enumerate(choices):
        by_fold = done[len(choices) + number * folds :][:folds]
        for penalty, measured in zip(penalties, zip(*by_fold)):
            found[replace(settings, reg_param=penalty)] = [area for area in measured if area is not None]
    means = {settings: sum(areas) / len(areas) if areas else None for settings, areas in found.items()}
    best = max(means, key=lambda settings: -1.0 if means[settings] is None else means[settings])
    vectors = done[choices.index(replace(best, reg_param=choices[0].reg_param))]
    return [(settings, mean, settings == best) for settings, mean in means.items()], vectors


def calibrate_stand_in(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Logistic calibration of labels on the stand-in mean word weight m.

    Fits P(label = 1) = sigmoid(a + b * m) by maximum likelihood with no
    penalty (MLlib's distributed L-BFGS, run to a tight tolerance), then
    measures the mean log-loss at the optimum.
    """
    features = rows.select(
        F.col("label").cast("double").alias("label"),
        mean_stand_in_weight(filtered_words(F.col("tweet"))).alias("m"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembled = VectorAssembler(inputCols=["m"], outputCol="features").transform(features)
        fitted = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=0.0, maxIter=1000, tol=1e-12,
            standardization=False,
        ).fit(assembled)
        a = float(fitted.intercept)
        b = float(fitted.coefficients[0])
        z = F.lit(a) + F.lit(b) * F.col("m")
        # -log P(label | m) written stably: softplus(z) - label * z
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("label") * z
        summary = features.agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss")).first()
    finally:
        features.unpersist()
    return spark.createDataFrame(
        [(summary["rows"], a, b, summary["log_loss"])],
        "rows BIGINT, a DOUBLE, b DOUBLE, log_loss DOUBLE",
    )
