"""Physical plans: no Python evaluation, one JSON parse per line, pruned scans,
broadcast only of bounded sides."""

import os

import pytest

from moodflow.plans import feed, model, quality, scores, topic, watchlist

BATCH_JOBS = [
    getattr(module, name)
    for module in (feed, topic, scores, watchlist, model, quality)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
    and not isinstance(getattr(module, name), type)
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    """The final adaptive plan after running the query (without the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, tables, job):
    if job.__name__ in ("feed_lines", "post_messages", "table", "training_rows", "sentiment_model", "model_dir", "stream_model"):
        pytest.skip("input helper, not a job")
    plan = _plan(job(spark, tables))
    for node in PYTHON_NODES:
        assert node not in plan


def test_flagship_plan_shape(spark, tables):
    df = feed.minute_sentiment_fixed_weights(spark, tables)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("parseJson") == 1
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) <= 2  # the per-minute aggregate, and the head's distinct ids
    formatted = df._jdf.queryExecution().toString()
    assert "struct<raw:string>" in formatted


def test_message_jobs_parse_each_record_once(spark, tables):
    plan = _plan(topic.hourly_sentiment_fixed_weights(spark, tables))
    assert plan.count("parseJson") == 1
    assert "Generate inline" in plan


def test_top_words_limit_runs_before_the_shuffle(spark, tables):
    plan = _plan(topic.top_words_per_hour(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keyword_counts_combine_before_the_shuffle(spark, tables):
    df = feed.keyword_daily_counts(spark, tables)
    plan = _plan(df)
    assert plan.count("parseJson") == 1
    assert "partial_count" in plan
    assert "struct<raw:string>" in df._jdf.queryExecution().toString()


def test_coverage_broadcasts_only_the_followed_head(spark, tables):
    plan = _plan(feed.followed_minute_coverage(spark, tables))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "TakeOrderedAndProject" in plan or "limit=50" in plan.replace(" ", "")
    assert plan.count("parseJson") == 1
