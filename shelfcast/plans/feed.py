"""Incrementally merge daily sales reports into the stored panel, matching a full rebuild.

The latest valid reports are upserted into a changelog stored with the panel, and invalid ones are
quarantined. The panel records how many changelog batches it has merged, and only the weeks affected
by later batches are recomputed and written. The next merge therefore recovers from an interrupted
one, and merging the same reports again is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import corrections
from shelfcast.operators.panel import RetailData
from shelfcast.plans.panel import load_panel_inputs, load_or_build_price_periods
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.changelog import ChangeLog
from shelfcast.sources.schemas import PANEL_KEY, TABLE_SCHEMAS, to_ddl
from shelfcast.sources.snapshots import SnapshotTable

_FEED_COLUMN_TYPES = TABLE_SCHEMAS["sales_feed"]


def get_report_changelog(spark: SparkSession, panel_path: str) -> ChangeLog:
    """Return the changelog of the latest report per item, store and day across a panel's merges."""
    columns = [*corrections.DAY_KEY, "received_at", "report_id", "units"]
    schema = to_ddl({name: _FEED_COLUMN_TYPES[name] for name in columns})
    return ChangeLog(spark, f"{panel_path}/reports", schema, corrections.DAY_KEY)


def get_rejected_report_changelog(spark: SparkSession, panel_path: str) -> ChangeLog:
    """Return the changelog of reports rejected during a panel's merges, with the ``reason``."""
    schema = to_ddl(_FEED_COLUMN_TYPES | {"reason": "string"})
    return ChangeLog(spark, f"{panel_path}/rejected", schema, ["report_id"])


def merge_feed(
    spark: SparkSession, data_dir: str, reports: DataFrame, panel_path: str
) -> DataFrame:
    """Merge reports into the stored panel that was built from the wide sales in ``data_dir``.

    Returns the merged panel with each row's ``change_kind``.
    """
    panel = SnapshotTable(spark, panel_path)
    changelog = get_report_changelog(spark, panel_path)
    previous_df = panel.read()
    metadata = panel.details()
    data = load_panel_inputs(panel, data_dir)
    _, prices = run_concurrently(
        spark,
        lambda: _log_reports(
            data, reports, changelog, get_rejected_report_changelog(spark, panel_path)
        ),
        lambda: load_or_build_price_periods(panel, data, data_dir),
    )
    latest_reports = changelog.read()
    full_history_items = corrections.early_items(data, latest_reports)
    changed_weeks = _get_changed_weeks(
        data, full_history_items, changelog, metadata.get("merged_batches", 0)
    )
    rebuilt_df = previous_df.limit(0)
    if changed_weeks:
        rebuilt_df = corrections.rebuild_weeks(
            data, latest_reports, full_history_items, prices, changed_weeks
        )
    metadata |= {"merged_batches": changelog.n_batches()}
    merged_df = panel.replace({"week_start": changed_weeks}, rebuilt_df, metadata)

    previous_units = previous_df.select(
        *PANEL_KEY, F.col("unit_sales").alias("earlier_units")
    )
    change_kind = (
        F.when(F.col("earlier_units").isNull(), "inserted")
        .when(F.col("earlier_units") != F.col("unit_sales"), "units_changed")
        .otherwise("units_same")
    )
    joined_df = merged_df.join(previous_units, PANEL_KEY, "left")
    return joined_df.select(*merged_df.columns, change_kind.alias("change_kind"))


def _log_reports(
    data: RetailData, reports: DataFrame, changelog: ChangeLog, quarantine: ChangeLog
) -> None:
    """Upsert valid reports that supersede those in the changelog, and quarantine invalid ones."""
    valid_df, rejected_df = corrections.split_valid_reports(
        reports, data.wide_sales, data.calendar
    )
    reported_days = corrections.get_reported_days(reports, data.calendar)
    existing_reports = changelog.read().filter(F.col("d").isin(reported_days))
    newer_reports = corrections.filter_newer_reports(valid_df, existing_reports)
    run_concurrently(
        reports.sparkSession,
        lambda: changelog.upsert(newer_reports, changelog.n_batches()),
        lambda: quarantine.upsert(rejected_df.distinct(), quarantine.n_batches()),
    )


def _get_changed_weeks(
    data: RetailData,
    full_history_items: DataFrame,
    changelog: ChangeLog,
    n_merged_batches: int,
) -> set[date]:
    """Return the weeks affected by changelog batches after the first ``n_merged_batches``."""
    calendar = data.calendar
    changed_days = corrections.get_reported_days(
        changelog.read(changed_since=n_merged_batches), calendar
    )
    if any(calendar.date_of[day] < data.history_cutoff for day in changed_days):
        # Restating a pre-cutoff day can change which items have a full history, affecting every week.
        combined_items = full_history_items.union(
            corrections.early_items(data, changelog.read(n_merged_batches))
        )
        if not combined_items.groupBy("item_id").count().filter("count = 1").isEmpty():
            return set(calendar.weeks)
    return {calendar.week_of[day] for day in changed_days}
