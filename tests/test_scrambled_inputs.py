"""Check that queries do not rely on row or column order, or on sequential day and week IDs."""

import random

import pyarrow as pa
import pytest

from tests import made_up_chain
from tests.catalog import QUERIES, SQL
from tests.comparing import assert_same_rows, run_sql

CALENDAR_DEPENDENT_QUERIES = [
    "item_price_features",
    "weekly_panel_fanout",
    "panel_feed_merge",
    "promotion_episodes",
    "raw_input_checks",
    "units_reconciliation",
]


def replace_column(table: pa.Table, name: str, values: list) -> pa.Table:
    column = pa.array(values, table[name].type)
    return table.set_column(table.column_names.index(name), name, column)


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory) -> str:
    """Write the synthetic dataset with random day labels, fiscal week IDs and row/column order."""
    rng = random.Random(11)
    tables = dict(made_up_chain.tables())
    calendar = tables["retail_calendar"]
    prices = tables["sell_prices"]
    week_id_map = {week: rng.randrange(-(2**31), 2**31) for week in range(-10, 200)}
    calendar_week_ids = [
        week_id_map[n + rng.choice([0, 0, 0, 1, 9])]
        for n in calendar["wm_yr_wk"].to_pylist()
    ]
    day_labels = rng.sample(calendar["d"].to_pylist(), len(calendar))
    tables["retail_calendar"] = replace_column(
        replace_column(calendar, "wm_yr_wk", calendar_week_ids), "d", day_labels
    )
    price_week_ids = [week_id_map[week] for week in prices["wm_yr_wk"].to_pylist()]
    tables["sell_prices"] = replace_column(prices, "wm_yr_wk", price_week_ids)
    for name, table in tables.items():
        columns = rng.sample(table.column_names, table.num_columns)
        tables[name] = table.select(columns).take(
            rng.sample(range(len(table)), len(table))
        )
    return made_up_chain.write(tmp_path_factory.mktemp("scrambled"), tables)


@pytest.mark.parametrize("name", CALENDAR_DEPENDENT_QUERIES)
def test_query_matches_sql_on_scrambled_inputs(spark, scrambled_dir, monkeypatch, name):
    monkeypatch.setattr("shelfcast.operators.sales.BAND_DAYS", 50)
    expected = run_sql(SQL[name], scrambled_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, scrambled_dir), expected)
