"""The following text of each document, and corpus jobs on tables with nothing to learn from."""

import math

import pytest

from moodflow.llm import recurrent_lm
from moodflow.llm.succession import with_next_text


@pytest.mark.parametrize("count", [0, 1, 2, 97])
def test_each_text_is_followed_by_the_next(spark, count):
    rows = [(i * i - 50, f"text {i}") for i in range(count)]
    found = with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    following = {key: rows[(i + 1) % count][1] for i, (key, _) in enumerate(rows)}
    assert {r["doc_id"]: r["next_text"] for r in found} == following


def test_scores_are_finite_without_training_rows(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "sun and rain"), (2, None)], "doc_id long, text string")
    found = recurrent_lm.score_documents(df.withColumn("first", F.lit(1)), F.lit(False)).collect()
    assert [r["base_score"] for r in found] == [0, 0]
    assert all(math.isfinite(r["score"]) for r in found)
