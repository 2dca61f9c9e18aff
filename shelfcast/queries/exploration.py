"""Exploratory queries on weekly sales: distributions, promotion and event lift, and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import distributions, lift, panel_profiles
from shelfcast.plans.exploration import write_exploration_reports
from shelfcast.queries.common import build_lazy_panel, materialize_panel
from shelfcast.runtime.scratch import new_scratch_path

_DISCOUNT_DEPTH_COLUMN = "sales_weighted_discount_depth"


def panel_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory reports and return each report's row count and control total."""
    scratch_dir = new_scratch_path(spark, "exploration")
    return write_exploration_reports(
        spark, f"{scratch_dir}/panel", f"{scratch_dir}/reports", data_dir
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of weekly units and their skewness on the raw and log scales."""
    return distributions.target_distribution(
        materialize_panel(spark, data_dir, "unit_sales")
    )


def panel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of weekly units, log-transformed units and discount depth."""
    return distributions.panel_histograms(
        materialize_panel(spark, data_dir, "unit_sales", _DISCOUNT_DEPTH_COLUMN)
    )


def dept_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of weekly units by department."""
    return distributions.dept_box_stats(
        materialize_panel(spark, data_dir, "dept_id", "unit_sales")
    )


def discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of discount depth over the department-weeks that have a discount."""
    return distributions.discount_quantiles(build_lazy_panel(spark, data_dir))


def promo_prevalence_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion frequency and discount depth by department."""
    panel = materialize_panel(
        spark, data_dir, "dept_id", "promo_share", _DISCOUNT_DEPTH_COLUMN
    )
    return panel_profiles.promo_prevalence_by_dept(panel)


def sales_by_promo_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's mean weekly units in five promotion intensity buckets."""
    return lift.sales_by_promo_bucket(build_lazy_panel(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's sales lift in weeks with a promotion."""
    return lift.promo_lift(build_lazy_panel(spark, data_dir))


def event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's sales lift in weeks with a calendar event."""
    return lift.event_lift(build_lazy_panel(spark, data_dir))


def snap_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly food sales by state and number of SNAP benefit days."""
    return lift.snap_response(build_lazy_panel(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly units by month of the year."""
    return lift.monthly_seasonality(build_lazy_panel(spark, data_dir))


def yoy_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly units by year and week number."""
    return lift.yoy_seasonality(build_lazy_panel(spark, data_dir))
