"""Batch jobs of the sentiment model: training table, fit, vocabulary, vectors,
coefficients, holdout evaluation and the stand-in calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import model as model_ops
from moodflow.plans.inputs import model_dir, sentiment_model, table, training_rows
from moodflow.session import fingerprint, workspace
from moodflow.sinks.tables import write_csv_table
from moodflow.sources.tables import read_training_csv, table_path


def clean_training_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate labeled posts: write the ok rows as a headed training CSV and
    quarantine the rest with their status.

    Returns every input row with its status; the ok rows are read back from
    the CSV, so the result shows the text exactly as training will see it.
    """
    if target is None:
        target = workspace(spark, "training", fingerprint(table_path(tables_dir, "training_posts")))
    checked = model_ops.training_status(table(spark, tables_dir, "training_posts"))
    ok = checked.where(F.col("status") == "ok").select("id", "label", "tweet")
    write_csv_table(ok, target + "/training_csv")
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(target + "/quarantine")
    # An ok row never has a null tweet, so a null read back is an empty text
    # (CSV cannot tell the two apart).
    back = read_training_csv(spark, target + "/training_csv").select(
        "id", "label", F.coalesce(F.col("tweet"), F.lit("")).alias("tweet"), F.lit("ok").alias("status")
    )
    quarantined = spark.read.parquet(target + "/quarantine")
    return back.unionByName(quarantined)


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or reload) the model and give each kept training row its probability of label 1.

    Rows unfit for training go to a quarantine table with their status.
    """
    checked = model_ops.training_status(table(spark, tables_dir, "training_posts"))
    quarantine = workspace(spark, "training", fingerprint(table_path(tables_dir, "training_posts")), "unfit")
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine)
    model = sentiment_model(spark, tables_dir)
    rows = training_rows(spark, tables_dir).select("id", "label", "tweet")
    return model_ops.score_with_model(model, rows).select("id", "label", "probability")


def word_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered training words seen at least five times, with their counts."""
    return model_ops.word_vocabulary(training_rows(spark, tables_dir))


def fit_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's 100-dimensional word vectors."""
    return model_ops.word_vectors(sentiment_model(spark, tables_dir))


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic-regression stage's intercept (index -1) and coefficients."""
    return model_ops.classifier_coefficients(spark, sentiment_model(spark, tables_dir))


def evaluate_sentiment_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the labeled posts by id and measure on the rest."""
    return model_ops.holdout_metrics(
        spark, training_rows(spark, tables_dir), model_dir(spark, tables_dir, "holdout")
    )


def calibrate_fixed_weight_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-parameter logistic calibration of labels on the stand-in word-weight score."""
    return model_ops.calibrate_stand_in(spark, training_rows(spark, tables_dir))


def model_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vocabulary word's contribution to the model's logit, to explain scores."""
    return model_ops.word_weights(sentiment_model(spark, tables_dir))


def tune_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose stop words and penalty by cross-validation, and save the best model, fitted on all rows.

    The default stop list removes *not*, *no*, *up* and *down*, which can carry sentiment.
    """
    rows = training_rows(spark, tables_dir)
    results, vectors = model_ops.cross_validated(rows)
    best = next(settings for settings, _, chosen in results if chosen)
    model_ops.load_or_fit_model(spark, rows, model_dir(spark, tables_dir, "tuned", best), best, vectors)
    return spark.createDataFrame(
        [("default" if s.remove_stop_words else "none", s.reg_param, auc, chosen) for s, auc, chosen in results],
        "stop_words STRING, penalty DOUBLE, mean_auc DOUBLE, chosen BOOLEAN",
    )
