"""Queries that build, update and validate the weekly panel."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import distributions, panel_profiles
from shelfcast.operators.panel import build_panel_from_histories, attach_price_histories
from shelfcast.operators.prices import PriceRules
from shelfcast.operators.sales import get_full_sales_histories
from shelfcast.plans.feed import merge_feed
from shelfcast.plans.inputs import load_retail_data
from shelfcast.plans.panel import build_panel
from shelfcast.queries.common import build_lazy_panel, materialize_panel
from shelfcast.runtime.scratch import materialize, new_scratch_path
from shelfcast.sources.schemas import PANEL_KEY
from shelfcast.sources.tables import read_table


def weekly_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of sales, prices and promotions per department, store and week."""
    return build_panel(spark, data_dir, new_scratch_path(spark, "panel"))


def weekly_panel_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with a fan-out join of each fiscal week's prices to every week it overlaps.

    ``single_unit_sales`` holds the units without fan-out, to quantify the double counting.
    """
    base_data = load_retail_data(spark, data_dir)
    fanout_data = replace(base_data, price_rules=PriceRules(fan_out=True))
    histories = materialize(
        get_full_sales_histories(base_data.sales, base_data.calendar), "sales-histories"
    )
    fanout_panel, panel = (
        build_panel_from_histories(attach_price_histories(histories, d), d)
        for d in (fanout_data, base_data)
    )
    actual_units = panel.select(
        *PANEL_KEY, F.col("unit_sales").alias("single_unit_sales")
    )
    joined_df = fanout_panel.join(actual_units, PANEL_KEY, "left")
    return joined_df.select(*fanout_panel.columns, "single_unit_sales")


def panel_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily sales feed into the stored panel and return each row with its change type."""
    panel_path = new_scratch_path(spark, "panel")
    build_panel(spark, data_dir, panel_path, keep_prices=True)
    return merge_feed(
        spark, data_dir, read_table(spark, data_dir, "sales_feed"), panel_path
    )


def panel_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, series lengths, promotion prevalence and zero-sales weeks in one row."""
    panel = materialize_panel(spark, data_dir, *PANEL_KEY, "unit_sales", "promo_share")
    return panel_profiles.check_report(panel)


def panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each panel column."""
    return distributions.describe_columns(materialize_panel(spark, data_dir))


def panel_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each panel column."""
    return panel_profiles.null_audit(build_lazy_panel(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and number of missing weeks of each series."""
    return panel_profiles.series_coverage(build_lazy_panel(spark, data_dir))


def stockout_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department-weeks with zero sales, flagging promoted ones as suspected stockouts."""
    return panel_profiles.stockout_suspects(build_lazy_panel(spark, data_dir))


def dept_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, weekly volume and promotion intensity per department."""
    return panel_profiles.dept_snapshot(build_lazy_panel(spark, data_dir))


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize store count, weekly volume, promotion share and SNAP days per state."""
    return panel_profiles.state_snapshot(build_lazy_panel(spark, data_dir))
