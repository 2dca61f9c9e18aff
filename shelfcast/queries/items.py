"""Queries at the item-store grain."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import item_models
from shelfcast.operators import episodes, features, lift, raw_profiles, sales
from shelfcast.operators.panel import (
    repartition_by_series,
    item_histories,
    priced_weeks,
)
from shelfcast.operators.prices import compute_price_features
from shelfcast.plans import features as feature_plans
from shelfcast.plans.inputs import load_calendar, load_retail_data, load_sales
from shelfcast.queries.common import build_lazy_item_weeks
from shelfcast.sources.tables import read_table


def full_history_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's store count and whether it sold early enough for panel inclusion."""
    return sales.compute_item_coverage(
        load_sales(spark, data_dir), load_calendar(spark, data_dir)
    )


def item_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly unit sales per store for each full-history item."""
    calendar = load_calendar(spark, data_dir)
    return sales.item_weeks(
        sales.get_full_sales_histories(load_sales(spark, data_dir), calendar), calendar
    )


def item_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regular price, discount depth and promotion flag for each priced item-week."""
    prices = read_table(spark, data_dir, "sell_prices")
    return compute_price_features(prices, load_calendar(spark, data_dir))


def item_promo_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of priced item-weeks that are on promotion."""
    return raw_profiles.item_promo_rate(item_price_features(spark, data_dir))


def priced_item_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly item sales with price, discount and revenue."""
    return build_lazy_item_weeks(spark, data_dir).select(
        *["item_id", "store_id", "week_start", "dept_id", "units"],
        *["sell_price", "discount_depth", "is_promotion", "revenue"],
    )


def promo_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion frequency and lift for discounts above the 3%, 5% and 10% thresholds."""
    data = load_retail_data(spark, data_dir)
    histories = item_histories(data, for_roll_up=True)
    return lift.threshold_sweep(priced_weeks(repartition_by_series(histories), data))


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past promotion's duration, discount depth and lift over the preceding weeks."""
    return episodes.promotion_episodes(build_lazy_item_weeks(spark, data_dir))


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags, rolling means and the train/holdout split for each priced item-week."""
    return feature_plans.item_feature_table(load_retail_data(spark, data_dir))


def item_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model per item and return its discount response and holdout error."""
    return item_models.fit_item_demand_models(item_feature_table(spark, data_dir))


def approx_item_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles of the lag-1 item sales baseline per department."""
    item_features = features.build_item_features(build_lazy_item_weeks(spark, data_dir))
    return features.persistence_residual_quantiles(item_features)
