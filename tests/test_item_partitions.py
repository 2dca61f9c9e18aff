"""Test that item-week sorts scale their partition count with input size and keep the same rows."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.plans.inputs import load_retail_data
from shelfcast.queries.common import build_lazy_panel
from tests import made_up_chain
from tests.catalog import QUERIES, SQL
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

ITEM_WEEKS_PER_TASK_TARGET = "shelfcast.operators.panel.ITEM_WEEKS_PER_TASK"
N_WEEKS = 10
SORTING_QUERIES = ["item_feature_table", "promotion_episodes"]


def write_retail_dataset(output_dir, listings: list[tuple]) -> str:
    """Write ten weeks of synthetic sales, two on promotion, for each ``(id, item, store)``."""
    n_days = 7 * N_WEEKS - 4
    day_columns = {f"d_{n}": "bigint" for n in range(1, n_days + 1)}
    units = [None if n % 11 == 0 else n % 9 - 1 for n in range(n_days)]
    sales = [
        (row_id, item, "D", "C", store, "CA", *units)
        for row_id, item, store in listings
    ]
    prices = [
        (store, item, 100 + week, {2: None, 6: 1.5, 7: 1.0}.get(week, 2.0))
        for _, item, store in listings
        for week in range(N_WEEKS)
    ]
    calendar = made_up_chain.make_calendar_rows(made_up_chain.FIRST_DAY, n_days)
    tables = {
        "retail_calendar": made_up_chain.to_arrow_table("retail_calendar", calendar),
        "sales_wide": made_up_chain.to_arrow_table("sales_wide", sales, day_columns),
        "sell_prices": made_up_chain.to_arrow_table("sell_prices", prices),
    }
    return made_up_chain.write(output_dir, tables)


def make_single_store_listings(n_items: int) -> list[tuple]:
    return [(str(n), f"item {n}", "S") for n in range(n_items)]


def make_single_item_listings(n_stores: int) -> list[tuple]:
    return [(str(n), "I", f"store {n}") for n in range(n_stores)]


def get_max_series_per_task(df: DataFrame) -> int:
    pdf = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    return pdf.drop_duplicates(["item_id", "store_id"]).task.value_counts().max()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    return [
        int(n)
        for n in re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
        )
    ]


@pytest.mark.parametrize("name", SORTING_QUERIES)
@pytest.mark.parametrize(
    "listings",
    [
        make_single_store_listings(600),
        make_single_store_listings(2400),
        make_single_item_listings(2400),
    ],
    ids=len,
)
def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, name, listings
):
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, 50 * N_WEEKS)
    data_dir = write_retail_dataset(tmp_path, listings)
    df = QUERIES[name](spark, data_dir)
    assert get_max_series_per_task(df) < 100
    assert_same_rows(df, run_sql(SQL[name], data_dir))


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_repartitioning_preserves_results_for_edge_case_and_empty_inputs(
    spark, chain_dir, empty_dir, monkeypatch, name
):
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, 500)
    for data_dir in (chain_dir, empty_dir):
        assert_same_rows(QUERIES[name](spark, data_dir), run_sql(SQL[name], data_dir))


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_repartitioning_preserves_results_for_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch, name
):
    null_keys = [
        (None, "no id", "S"),
        ("no item", None, "S"),
        ("no store", "item 0", None),
    ]
    duplicate_keys = [
        ("1", "item 1", "S"),
        ("2", "same id", "S"),
        ("same pair", "item 3", "S"),
    ]
    data_dir = write_retail_dataset(
        tmp_path,
        [*make_single_store_listings(6), *null_keys, *duplicate_keys, ("", "", "")],
    )
    expected = QUERIES[name](spark, data_dir).toArrow()
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, N_WEEKS)
    assert_same_rows(QUERIES[name](spark, data_dir), expected, tolerance=0)
    assert expected["item_id"].null_count == expected["store_id"].null_count == 0
    assert {"no id", "same id", ""} < set(expected["item_id"].to_pylist())


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_long_format_sales_are_partitioned_like_wide_format(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, 50 * N_WEEKS)
    wide_dir = write_retail_dataset(tmp_path / "wide", make_single_store_listings(1200))
    wide_data = load_retail_data(spark, wide_dir)
    wide_data.sales.to_long(wide_data.calendar).write.parquet(
        f"{tmp_path}/sales_long.parquet"
    )
    for table in ("retail_calendar.parquet", "sell_prices.parquet"):
        (tmp_path / table).symlink_to(f"{wide_dir}/{table}")
    df = QUERIES[name](spark, str(tmp_path))
    assert get_max_series_per_task(df) < 100
    assert_same_rows(df, run_sql(SQL[name], wide_dir))


def test_promotion_episodes_scale_partitions_without_extra_shuffle(
    spark, chain_dir, monkeypatch
):
    default_counts = get_shuffle_partition_counts(
        QUERIES["promotion_episodes"](spark, chain_dir)
    )
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, 500)
    scaled_counts = get_shuffle_partition_counts(
        QUERIES["promotion_episodes"](spark, chain_dir)
    )
    assert len(scaled_counts) == len(default_counts) and max(scaled_counts) > max(
        default_counts
    )


def test_panel_uses_session_shuffle_partitions(spark, chain_dir, monkeypatch):
    monkeypatch.setattr(ITEM_WEEKS_PER_TASK_TARGET, 500)
    session_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df in (
        build_lazy_panel(spark, chain_dir),
        QUERIES["promo_threshold_sweep"](spark, chain_dir),
    ):
        assert set(get_shuffle_partition_counts(df)) == {session_partitions}


def test_small_dataset_uses_session_shuffle_partitions(spark, chain_dir):
    assert load_retail_data(spark, chain_dir).item_week_partitions is None
