"""The corpus pipeline: from raw documents to token ids for training.

Toxic documents and near duplicates go, personal data gets pseudonyms, the sources
are mixed to their weights, and the texts are encoded.  Each stage reads what the
one before wrote.

    run(spark, "/data/tables").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.bpe import encode_texts
from moodflow.llm.common import corpus_table, scratch_folders, scratch_table
from moodflow.llm.jobs import pseudonym_secret, tokenizer_file
from moodflow.llm.mixing import mixed_documents
from moodflow.llm.pseudonyms import with_pseudonyms
from moodflow.llm.simhash import without_near_duplicates
from moodflow.llm.toxicity import fit_toxicity, with_toxicity
from moodflow.sinks.files import remove_own_folder

# Chosen on folds of labelled documents: the most toxic ones found with under 1% of the others lost.
TOXIC_FROM = 0.1


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score ``TOXIC_FROM`` or more, by a model of the labelled ones."""
    weights = fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    scored = with_toxicity(docs, weights, score="toxicity", sentences="toxic_sentences")
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, distance=3)


def pseudonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, and count the characters anew."""
    return with_pseudonyms(docs, pseudonym_secret(spark)).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; returns each document's key, source and token ids."""
    return encode_texts(docs, tokenizer_file()).select("doc_id", "source", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_group),
    ("personal_data", pseudonymous),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a deployment.

    A stage's working tables and its input go once its result is written, so a run
    leaves only its result.  If a stage fails, the result of the one before stays.
    """
    docs, before = corpus_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with scratch_folders() as made:
            docs = scratch_table(stage(spark, docs, sf_dir), name)
        for folder in before + made[:-1]:
            remove_own_folder(spark, folder)
        before = made[-1:]
    return docs
