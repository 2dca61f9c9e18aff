"""Check every query that has a SQL equivalent against its DuckDB reference result."""

import pytest

from tests.catalog import QUERIES, SQL
from tests.comparing import assert_same_rows, run_sql

# Upstream tables from which the other results are derived.
CORE_TABLES = [
    "item_price_features",
    "weekly_panel_build",
    "feature_table_build",
    "panel_feed_merge",
    "price_csv_load",
    "params_store_upsert",
    "model_comparison_run",
    "scenario_features",
]


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases(spark, chain_dir, many_partitions, name):
    expected = run_sql(SQL[name], chain_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, chain_dir), expected)


@pytest.mark.parametrize("name", CORE_TABLES)
def test_query_matches_sql_on_generated_data(spark, sample_dir, name):
    assert_same_rows(QUERIES[name](spark, sample_dir), run_sql(SQL[name], sample_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_same_rows(result, run_sql(SQL[name], empty_dir))
    else:
        assert result.count() == 0
