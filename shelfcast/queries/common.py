"""Shared inputs and helpers for queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import NotEnoughHistoryError
from shelfcast.operators.panel import item_histories, priced_weeks, build_weekly_panel
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.inputs import load_retail_data
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.scratch import materialize

Query = Callable[[SparkSession, str], DataFrame]

PANEL_KEY_SCHEMA = "dept_id string, store_id string, week_start date"


def double_columns_ddl(*columns: str) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


def build_lazy_item_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the priced item-weeks lazily, for queries that read them once."""
    data = load_retail_data(spark, data_dir)
    return priced_weeks(item_histories(data), data)


def build_lazy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel lazily, for queries that read it once, so unused columns are pruned."""
    return build_weekly_panel(load_retail_data(spark, data_dir))


def materialize_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the panel, or selected columns of it, for queries that read it repeatedly."""
    return materialize(
        build_lazy_panel(spark, data_dir).select(*(columns or "*")), "panel"
    )


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature table, including its train/holdout split column."""
    return build_feature_table(build_lazy_panel(spark, data_dir))


def empty_on_insufficient_history(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame of ``schema`` on ``NotEnoughHistoryError``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NotEnoughHistoryError:
                return create_small_dataframe(spark, [], schema)

        return wrapper

    return decorator
