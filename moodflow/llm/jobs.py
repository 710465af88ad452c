"""The corpus jobs: each applies one operator to a deployment's tables.

Every job is a function of (spark, tables_dir) and covers its whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from moodflow.llm import (
    bpe,
    lexical_search,
    mixing,
    pseudonyms,
    quality,
    recurrent_lm,
    sharding,
    simhash,
    toxicity,
    vectors,
)
from moodflow.llm.common import BATCH_BYTES, corpus_table

# The setting that holds the secret of the pseudonyms; Spark redacts it in its logs.
SECRET_SETTING = "spark.moodflow.pseudonym.secret"


def pseudonym_secret(spark: SparkSession) -> str:
    """The secret that decides all pseudonyms.

    Without the setting the session gets a random one, and pseudonyms of different
    sessions have nothing to do with each other.
    """
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data in all documents by pseudonyms of the same format."""
    return pseudonyms.documents_with_pseudonyms(corpus_table(spark, tables_dir, "documents"), pseudonym_secret(spark))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards by rendezvous hashing."""
    return sharding.shard_assignment(corpus_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity and name the offending sentences."""
    documents = corpus_table(spark, tables_dir, "documents")
    return toxicity.document_toxicity(documents, corpus_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents' sources to target weights."""
    return mixing.source_mix(corpus_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a recurrent language model of the corpus."""
    documents = corpus_table(spark, tables_dir, "documents")
    # More documents side by side make the network's steps cheaper.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * BATCH_BYTES))
    return recurrent_lm.document_likelihoods(documents)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with a byte-pair vocabulary; digests of both."""
    return bpe.encoding_digests(corpus_table(spark, tables_dir, "documents"), tokenizer_file())


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embedding vectors of equal label and a cosine of 0.93 or more."""
    return vectors.near_vectors(corpus_table(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best."""
    documents, items = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.search_documents(documents, items)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and keep those that rules, weighed by their accuracy, find good."""
    return quality.document_quality(corpus_table(spark, tables_dir, "documents"))
