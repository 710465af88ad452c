"""Each job with oracle SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

from moodflow.plans.oracles import oracle_queries
from tests.helpers import as_multiset, diff_summary, duckdb_rows, find_job

ORACLES = oracle_queries()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle_sql(spark, data_root, name, table_set):
    tables_dir = os.path.join(data_root, table_set)
    result = find_job(name)(spark, tables_dir)
    columns, expected_rows = duckdb_rows(tables_dir, ORACLES[name])
    assert result.columns == columns
    expected = as_multiset(expected_rows)
    actual = as_multiset(result.collect())
    assert actual == expected, diff_summary(expected, actual)
