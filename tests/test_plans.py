"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from shelfcast.models import ridge
from shelfcast.models.encoding import FeatureEncoder
from shelfcast.models.terms import Terms, occurring_terms
from shelfcast.operators.features import build_item_features, build_panel_features
from shelfcast.operators.prices import price_histories
from shelfcast.operators.splits import assign_week_blocks
from shelfcast.plans.inputs import load_retail_data
from shelfcast.queries import exploration, items, raw
from shelfcast.queries.common import build_lazy_item_weeks, build_lazy_panel
from shelfcast.queries.panel_sql import WEEKLY_PANEL_BUILD
from tests.comparing import assert_same_rows, get_physical_plan, run_sql


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    """Return the detail block of each node with the given name in a formatted plan."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_name}\b", block)
    ]


def test_feature_plan_has_no_python_udf_single_partition_or_cross_join(
    spark, chain_dir
):
    plan = get_physical_plan(build_panel_features(build_lazy_panel(spark, chain_dir)))
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_day_columns_and_raw_prices_are_not_shuffled(spark, chain_dir):
    shuffles = find_plan_nodes(
        get_physical_plan(build_lazy_panel(spark, chain_dir)), "Exchange"
    )
    assert shuffles
    assert not any(re.search(r"\b(d_\d+|sell_price)#", shuffle) for shuffle in shuffles)


def test_weekly_sums_are_shuffled_twice(spark, chain_dir):
    shuffles = find_plan_nodes(
        get_physical_plan(build_lazy_panel(spark, chain_dir)), "Exchange"
    )
    assert (
        sum(bool(re.search(r"\b(band|weekly_units)#", shuffle)) for shuffle in shuffles)
        == 2
    )


def test_ridge_search_shuffles_each_row_once(spark, chain_features):
    features_df = spark.createDataFrame(chain_features)
    partitioned_df, _ = ridge._partition_by_store(
        assign_week_blocks(features_df), FeatureEncoder().fit(features_df), n_folds=5
    )
    assert partitioned_df.count() == len(chain_features)
    assert len(find_plan_nodes(get_physical_plan(partitioned_df), "Exchange")) == 1


def test_rows_are_deduplicated_before_terms_are_exploded(spark, chain_features):
    features_df = spark.createDataFrame(chain_features)
    encoding = FeatureEncoder().fit(features_df)
    plan = get_physical_plan(
        occurring_terms(features_df, encoding, Terms.of(encoding, degree=2))
    )
    assert plan.index(find_plan_nodes(plan, "Exchange")[0]) < plan.index(
        find_plan_nodes(plan, "Generate")[0]
    )


def test_only_calendar_is_broadcast(spark, chain_dir):
    broadcasts = find_plan_nodes(
        get_physical_plan(build_lazy_panel(spark, chain_dir)), "BroadcastExchange"
    )
    assert broadcasts
    assert not any(re.search("item_id|store_id", broadcast) for broadcast in broadcasts)


def test_aqe_splits_skewed_series_across_tasks(spark, chain_dir, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    panel_df = build_lazy_panel(spark, chain_dir)
    assert_same_rows(panel_df, run_sql(WEEKLY_PANEL_BUILD, chain_dir))
    assert any(
        "skewed" in node
        for node in find_plan_nodes(get_physical_plan(panel_df), "AQEShuffleRead")
    )


def test_item_windows_reuse_join_partitioning(spark, chain_dir):
    item_weeks_df = build_lazy_item_weeks(spark, chain_dir)
    dfs = (
        item_weeks_df,
        build_item_features(item_weeks_df),
        items.promotion_episodes(spark, chain_dir),
    )
    assert (
        len({len(find_plan_nodes(get_physical_plan(df), "Exchange")) for df in dfs})
        == 1
    )


def test_weekly_sums_are_computed_once(spark, chain_dir):
    for query in (items.item_week_sales, exploration.promo_lift):
        assert get_physical_plan(query(spark, chain_dir)).count("arrays_zip(") == 1


def test_band_scans_read_each_day_column_once(spark, sample_dir):
    data = load_retail_data(spark, sample_dir)
    scans = find_plan_nodes(
        get_physical_plan(data.sales.histories(data.calendar)), "Scan parquet"
    )
    assert len(scans) > 1
    assert sorted(re.findall(r"(d_\d+):bigint", "".join(scans))) == sorted(
        data.sales.cells
    )


def test_promotion_filter_does_not_recompute_median(spark, chain_dir):
    promotions_df = items.item_price_features(spark, chain_dir).filter(
        "is_promotion = 1"
    )
    assert get_physical_plan(promotions_df).count("sort_array(") == 1


def test_price_arrays_are_not_rebuilt_per_slot(spark, chain_dir):
    data = load_retail_data(spark, chain_dir)
    slots_df = price_histories(data.prices, data.calendar, data.price_rules).select(
        "slots"
    )
    assert "flatten(" in get_physical_plan(slots_df)
    assert not re.search(r"lambdafunction\(.*flatten\(", get_physical_plan(slots_df))


def test_price_and_store_filters_are_pushed_down(spark, chain_dir):
    plan = get_physical_plan(
        items.item_price_features(spark, chain_dir).filter("store_id = 'CA_1'")
    )
    assert "GreaterThan(sell_price,0.0)" in plan and "EqualTo(store_id,CA_1)" in plan


@pytest.mark.parametrize(
    ("query", "n_days"), [(raw.sales_preview, 6), (raw.hierarchy_counts, 0)]
)
def test_unused_day_columns_are_pruned(spark, chain_dir, query, n_days):
    for scan in find_plan_nodes(
        get_physical_plan(query(spark, chain_dir)), "Scan parquet"
    ):
        assert len(re.findall(r"d_\d+:bigint", scan)) == n_days
