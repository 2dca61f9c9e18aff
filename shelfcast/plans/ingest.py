"""Ingest raw CSV files into typed tables in a data directory for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.calendar import Calendar, with_week_and_event
from shelfcast.operators.sales import WideSales
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.csv_files import read_csv_table, scan_csv_table
from shelfcast.sources.price_files import (
    PRICE_TYPES,
    parse_price_lines,
    read_price_lines,
)
from shelfcast.sources.snapshots import SnapshotTable

# Sales tables hold so many values that dictionary encoding and statistics are a large part of the
# write cost. Min/max statistics are kept only for data skipping by store and date.
_SALES_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#store_id": "true",
    "parquet.column.statistics.enabled#cal_date": "true",
    "parquet.column.statistics.enabled#week_start": "true",
}
# Without dictionary encoding, Zstandard is needed to compress the IDs the long table repeats daily.
_LONG_SALES_PARQUET_OPTIONS = _SALES_PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def ingest_calendar(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Write ``retail_calendar`` with each day's week and event flag. Fails on any invalid value."""
    calendar_df = with_week_and_event(
        read_csv_table(spark, csv_path, "retail_calendar")
    )
    return SnapshotTable(spark, f"{data_dir}/retail_calendar").write(calendar_df)


def ingest_sales(
    spark: SparkSession, csv_path: str, calendar: Calendar, data_dir: str
) -> DataFrame:
    """Write sales files to ``sales_wide`` and ``sales_long``, and return the long table.

    The long table has one dated row per item, store and day.
    """
    raw_df = scan_csv_table(spark, csv_path, "sales_wide")
    wide_table = SnapshotTable(
        spark, f"{data_dir}/sales_wide", options=_SALES_PARQUET_OPTIONS
    )
    long_table = SnapshotTable(
        spark, f"{data_dir}/sales_long", options=_LONG_SALES_PARQUET_OPTIONS
    )
    return long_table.write(WideSales.of(wide_table.write(raw_df)).to_long(calendar))


def ingest_price_lines(lines: DataFrame, data_dir: str) -> DataFrame:
    """Write valid lines to ``sell_prices`` and all others to ``rejected_price_lines``.

    Returns every parsed line with its status.
    """
    spark = lines.sparkSession
    is_valid = F.col("status") == "ok"
    parsed_df = materialize(parse_price_lines(lines), "parsed-prices")
    prices = parsed_df.filter(is_valid).select(*PRICE_TYPES)
    rejected_df = parsed_df.filter(~is_valid).select(
        "file_name", "line_no", "line_text", "status"
    )
    run_concurrently(
        spark,
        lambda: SnapshotTable(spark, f"{data_dir}/sell_prices").write(prices),
        lambda: SnapshotTable(spark, f"{data_dir}/rejected_price_lines").write(
            rejected_df
        ),
    )
    return parsed_df


def ingest_price_files(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Run :func:`ingest_price_lines` on a directory of the stores' price CSV files."""
    return ingest_price_lines(read_price_lines(spark, csv_dir), data_dir)
