"""Load the raw tables from a data directory."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from shelfcast.functions.dates import WEEK_START_DAY
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.panel import RetailData
from shelfcast.operators.prices import PriceRules
from shelfcast.operators.sales import FULL_HISTORY_CUTOFF, LongSales, Sales, WideSales
from shelfcast.runtime import filesystem
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.tables import find_table, read_table

PANEL_INPUT_TABLES = ("retail_calendar", "sales_wide", "sales_long", "sell_prices")


def get_raw_table_fingerprints(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = PANEL_INPUT_TABLES
) -> dict[str, str]:
    """Return a change-detection fingerprint for each of ``tables`` present in ``data_dir``."""
    paths = {table: find_table(spark, data_dir, table) for table in tables}
    return {
        table: filesystem.get_path_fingerprint(spark, path)
        for table, path in paths.items()
        if path
    }


def load_calendar(
    spark: SparkSession, data_dir: str, first_weekday: str = WEEK_START_DAY
) -> Calendar:
    """Load ``retail_calendar`` from ``data_dir``."""
    return Calendar(read_table(spark, data_dir, "retail_calendar"), first_weekday)


def load_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Load ``sales_wide``, falling back to ``sales_long`` if only that table exists."""
    if not find_table(spark, data_dir, "sales_wide") and find_table(
        spark, data_dir, "sales_long"
    ):
        return LongSales(read_table(spark, data_dir, "sales_long"))
    return WideSales.of(read_table(spark, data_dir, "sales_wide"))


def load_retail_data(
    spark: SparkSession,
    data_dir: str,
    price_rules: PriceRules = PriceRules(),
    history_cutoff: date = FULL_HISTORY_CUTOFF,
    first_weekday: str = WEEK_START_DAY,
) -> RetailData:
    """Load sales, prices and the calendar, raising an error if a table or column is missing."""
    sales, prices, calendar = run_concurrently(
        spark,
        lambda: load_sales(spark, data_dir),
        lambda: read_table(spark, data_dir, "sell_prices"),
        lambda: load_calendar(spark, data_dir, first_weekday),
    )
    return RetailData(sales, prices, calendar, price_rules, history_cutoff)
