"""Validate, deduplicate and upsert daily sales reports into the sales history."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.calendar import MAX_CALENDAR_DAYS, Calendar
from shelfcast.operators.panel import (
    RetailData,
    repartition_by_series,
    aggregate_department_weeks,
    join_price_and_sales_histories,
    priced_weeks,
)
from shelfcast.operators.prices import is_in_period, filter_periods_by_weeks
from shelfcast.operators.sales import WideSales, is_classified
from shelfcast.runtime.bounded import collect_bounded
from shelfcast.sources.schemas import ITEM_KEY

DAY_KEY = [*ITEM_KEY, "d"]

_EPOCH = date(1970, 1, 1)


def validate_reports(reports_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``cal_date``, ``week_start`` and a rejection ``reason`` (null for valid reports)."""
    reason = F.when(F.col("units").isNull(), "null_units").when(
        F.col("cal_date").isNull(), "unknown_day"
    )
    return reports_df.join(calendar.labels, "d", "left").withColumn("reason", reason)


def report_version() -> Column:
    """Return a struct that orders reports by ``received_at``, then by ``report_id``."""
    return F.struct("received_at", "report_id", "units")


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest report per item, store and day, deduplicating before the shuffle."""
    latest_df = reports_df.groupBy(*DAY_KEY).agg(
        F.max(report_version()).alias("winner")
    )
    return latest_df.select(*DAY_KEY, "winner.*")


def filter_newer_reports(winners: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep the reports in ``winners`` that have a new key or supersede the existing report.

    ``existing_df`` has one report per item, store and day. A report with the same ``report_id``
    as the existing one is dropped as a duplicate.
    """
    existing_versions_df = existing_df.select(
        F.struct(*DAY_KEY).alias("day"), report_version().alias("held")
    )
    key_conditions = [F.col(name) == F.col("day")[name] for name in DAY_KEY]
    is_stale_or_duplicate = (F.col("held") >= report_version()) | (
        F.col("held.report_id") == F.col("report_id")
    )
    return winners.join(
        existing_versions_df, [*key_conditions, is_stale_or_duplicate], "left_anti"
    )


def split_valid_reports(
    reports_df: DataFrame, sales: WideSales, calendar: Calendar
) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid reports for known items, and rejected reports with a ``reason``."""
    validated_df = validate_reports(reports_df, calendar)
    reason = F.col("reason")
    valid_df = validated_df.filter(reason.isNull())
    invalid_df = validated_df.filter(reason.isNotNull())
    known_items_df = sales.rows.select(*ITEM_KEY).hint("merge")
    unmatched_df = valid_df.join(known_items_df, ITEM_KEY, "left_anti")
    rejected_df = invalid_df.unionByName(
        unmatched_df.withColumn("reason", F.lit("unknown_item"))
    )
    latest_df = get_latest_reports(valid_df).join(known_items_df, ITEM_KEY)
    return latest_df, rejected_df.select(*reports_df.columns, "reason")


def get_reported_days(reports_df: DataFrame, calendar: Calendar) -> set[str]:
    """Return the distinct day labels present in both the reports and the calendar."""
    labels_df = reports_df.join(calendar.labels, "d").select("d").distinct()
    return {
        label
        for (label,) in collect_bounded(labels_df, MAX_CALENDAR_DAYS, "day labels")
    }


def amended_days(
    data: RetailData, winners: DataFrame, day_labels: set[str]
) -> WideSales:
    """Return wide sales for the given days with the latest reports (``winners``) applied.

    A day that exists only in the reports is null for rows without a report.
    """
    calendar = data.calendar
    sales = data.wide_sales.on_days(day_labels)
    winners = winners.filter(F.col("d").isin(day_labels))
    day_exprs = {}
    for label in sorted(get_reported_days(winners, calendar)):
        epoch_day = (calendar.date_of[label] - _EPOCH).days
        original_expr = sales.cells.get(label, "NULL")
        day_exprs[label] = (
            f"coalesce(try_element_at(reported, {epoch_day}), {original_expr})"
        )
    if not day_exprs:
        return sales
    map_entry = F.struct(F.unix_date("cal_date"), "units")
    reported_units_df = (
        winners.join(calendar.labels, "d")
        .groupBy(*ITEM_KEY)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("reported"))
    )
    joined_df = sales.rows.join(reported_units_df.hint("merge"), ITEM_KEY, "left")
    return replace(sales, rows=joined_df, cells={**sales.cells, **day_exprs})


def early_items(data: RetailData, winners: DataFrame) -> DataFrame:
    """Return the items that have a full history after applying the latest reports."""
    amended_sales = amended_days(
        data, winners, data.calendar.labels_before(data.history_cutoff)
    )
    return amended_sales.items_sold_before(data.history_cutoff, data.calendar)


def rebuild_weeks(
    data: RetailData,
    winners: DataFrame,
    items: DataFrame,
    price_periods: DataFrame,
    weeks: Collection[date],
) -> DataFrame:
    """Recompute the panel rows for the given weeks and items with the latest reports applied.

    Sales and prices for other weeks are not read.
    """
    day_labels = {
        label for label, week in data.calendar.week_of.items() if week in weeks
    }
    sales_df = (
        amended_days(data, winners, day_labels)
        .histories(data.calendar, items)
        .filter(is_classified())
    )
    histories_df = join_price_and_sales_histories(
        filter_periods_by_weeks(price_periods, weeks, data.calendar), sales_df
    )
    item_weeks_df = priced_weeks(repartition_by_series(histories_df), data).filter(
        is_in_period(F.col("week_start"))
    )
    return data.calendar.with_week_context(aggregate_department_weeks(item_weeks_df))
