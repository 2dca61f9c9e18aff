"""Build and persist the weekly panel for reuse by downstream jobs."""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.panel import RetailData, build_weekly_panel
from shelfcast.operators.prices import (
    PERIOD_WEEKS,
    PriceRules,
    price_histories,
    split_price_periods,
)
from shelfcast.plans.inputs import load_retail_data, get_raw_table_fingerprints
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)


def write_panel(
    data: RetailData,
    panel_path: str,
    data_dir: str | None = None,
    keep_prices: bool = False,
) -> DataFrame:
    """Write a panel and its build config, overwriting any earlier one; return the written table.

    If ``data_dir`` is given, the source table fingerprints are also recorded, and ``keep_prices``
    caches the price periods needed by feed merges from the same scan of the raw prices.
    """
    table = SnapshotTable(data.prices.sparkSession, panel_path)
    fingerprints = (
        get_raw_table_fingerprints(table.spark, data_dir) if data_dir else None
    )
    metadata = {"rules": _serialize_build_config(data), "sources": fingerprints}
    if keep_prices and data_dir:
        prices = price_histories(data.prices, data.calendar, data.price_rules)
        prices = materialize(prices, "price-histories")
        panel, _ = run_concurrently(
            table.spark,
            lambda: table.write(build_weekly_panel(data, prices), metadata),
            lambda: load_or_build_price_periods(table, data, data_dir, prices),
        )
    else:
        panel = table.write(build_weekly_panel(data), metadata)
    missing_snap_df = (
        panel.filter(F.col("snap_days_in_week").isNull()).select("state_id").distinct()
    )
    if state_ids := sorted(state for (state,) in missing_snap_df.toLocalIterator()):
        logger.warning(
            "%d state(s) have no benefit-day column: %s", len(state_ids), state_ids
        )
    return panel


def load_or_build_price_periods(
    panel: SnapshotTable,
    data: RetailData,
    data_dir: str,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Return a panel's cached price periods, rebuilding if prices, calendar or config changed."""
    table = SnapshotTable(panel.spark, f"{panel.path}/prices")
    fingerprints = get_raw_table_fingerprints(
        panel.spark, data_dir, ["sell_prices", "retail_calendar"]
    )
    cache_key = (
        fingerprints | _serialize_build_config(data) | {"period_weeks": PERIOD_WEEKS}
    )
    if table.exists() and table.details() == cache_key:
        return table.read()
    if histories is None:
        histories = price_histories(data.prices, data.calendar, data.price_rules)
    periods = split_price_periods(histories, data.calendar, data.price_rules)
    partition_cols = ["first_week", "last_week"]
    return table.write(
        periods.hint("rebalance", *partition_cols), cache_key, partition_cols
    )


def _serialize_build_config(data: RetailData) -> dict:
    return {
        "prices": asdict(data.price_rules),
        "history_cutoff": data.history_cutoff.isoformat(),
        "first_weekday": data.calendar.first_weekday,
    }


def find_changed_inputs(panel: SnapshotTable, data_dir: str) -> list[str]:
    """Return the raw tables that changed since the panel was built, logging a warning if any did."""
    previous = panel.details().get("sources")
    current = get_raw_table_fingerprints(panel.spark, data_dir)
    changed = (
        sorted({table for table, _ in previous.items() ^ current.items()})
        if previous
        else []
    )
    if changed:
        logger.warning(
            "The panel is out of date, build it anew: %s changed", ", ".join(changed)
        )
    return changed


def load_panel_inputs(panel: SnapshotTable, data_dir: str) -> RetailData:
    """Load the raw tables in ``data_dir`` using the stored panel's build config."""
    config = panel.details()["rules"]
    return load_retail_data(
        panel.spark,
        data_dir,
        PriceRules(**config["prices"]),
        date.fromisoformat(config["history_cutoff"]),
        config["first_weekday"],
    )


def build_panel(
    spark: SparkSession, data_dir: str, panel_path: str, keep_prices: bool = False
) -> DataFrame:
    """Build and write the panel for a data directory using the default config.

    Set ``keep_prices`` if a feed merge will follow, so it does not need to rescan the raw prices.
    """
    return write_panel(
        load_retail_data(spark, data_dir), panel_path, data_dir, keep_prices
    )


def load_or_build_panel(
    spark: SparkSession, panel_path: str, data_dir: str | None = None
) -> DataFrame:
    """Load the stored panel if it is complete, without reading the raw tables; otherwise build it.

    Raises an error if the panel is missing and no ``data_dir`` is given.
    """
    table = SnapshotTable(spark, panel_path)
    if data_dir is None or table.exists():
        return table.read()
    return build_panel(spark, data_dir, panel_path)
