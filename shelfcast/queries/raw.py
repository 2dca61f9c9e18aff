"""Queries that profile and validate the raw tables upstream of the panel."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits, raw_profiles
from shelfcast.operators.reshape import preview_rows
from shelfcast.plans.ingest import ingest_price_lines
from shelfcast.plans.inputs import load_retail_data
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.sources.schemas import TABLE_SCHEMAS, get_day_columns
from shelfcast.sources.tables import read_table


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID columns and first six day columns of the first five sales rows by ``id``."""
    sales = read_table(spark, data_dir, "sales_wide")
    first_day_columns = sorted(
        get_day_columns(sales.columns), key=lambda name: (len(name), name)
    )[:6]
    return preview_rows(
        sales, "id", 5, [*TABLE_SCHEMAS["sales_wide"], *first_day_columns]
    )


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the calendar: row count, date range, event days and SNAP days per state."""
    return raw_profiles.calendar_profile(read_table(spark, data_dir, "retail_calendar"))


def hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, stores and departments at each level of the product and store hierarchies."""
    return raw_profiles.hierarchy_counts(read_table(spark, data_dir, "sales_wide"))


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prices: row count, distinct key counts, range and exact median."""
    return raw_profiles.price_profile(read_table(spark, data_dir, "sell_prices"))


def approx_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct item count and price quantiles using sketches."""
    return raw_profiles.approx_price_profile(read_table(spark, data_dir, "sell_prices"))


def price_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store price files, returning each line's status and, if valid, its typed fields."""
    lines = read_table(spark, data_dir, "price_file_lines")
    parsed_df = ingest_price_lines(lines, new_scratch_path(spark, "price-files"))
    return parsed_df.select("line_id", "status", *TABLE_SCHEMAS["sell_prices"])


def raw_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each data quality check on the sales, price and calendar tables."""
    data = load_retail_data(spark, data_dir)
    return audits.count_input_defects(data.wide_sales, data.prices, data.calendar)


def units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and panel units per store, reporting the units dropped by each filter."""
    return audits.reconcile_units(load_retail_data(spark, data_dir))
