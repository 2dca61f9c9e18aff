"""Data quality checks across the raw inputs, and reconciliation of raw units against the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import literal_lookup
from shelfcast.functions.numeric import array_sum, sum_or_zero
from shelfcast.functions.promotions import is_valid_price
from shelfcast.operators.calendar import Calendar, snap_columns_by_state
from shelfcast.operators.panel import RetailData, attach_price_histories
from shelfcast.operators.prices import slot_week_numbers
from shelfcast.operators.reshape import merge_summaries, union_by_name
from shelfcast.operators.sales import WideSales, is_classified, add_full_history_flag
from shelfcast.sources.schemas import ITEM_KEY


def count_input_defects(
    sales: WideSales, prices_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count violations per check as ``check_name, n_bad`` rows, reading each input value once."""
    counts_df = merge_summaries(
        _count_day_defects(sales, calendar),
        _count_key_defects(sales, prices_df, calendar),
    )
    return counts_df.unpivot([], counts_df.columns, "check_name", "n_bad")


def _count_day_defects(sales: WideSales, calendar: Calendar) -> DataFrame:
    daily_units_df = union_by_name(
        band.rows.select(F.explode(band.days()).alias("units"))
        for band in sales.bands()
    )
    n_unknown_days = len(sales.cells.keys() - calendar.date_of)
    return daily_units_df.agg(
        F.lit(n_unknown_days).cast("bigint").alias("day_not_in_calendar"),
        F.count_if(F.col("units").isNull()).alias("null_day_value"),
        F.count_if(F.col("units") < 0).alias("negative_day_value"),
    )


def _count_key_defects(
    sales: WideSales, prices_df: DataFrame, calendar: Calendar
) -> DataFrame:
    sales_keys_df = sales.rows.select(
        *ITEM_KEY,
        is_classified().alias("classified"),
        F.col("state_id")
        .isin(list(snap_columns_by_state(calendar.days)))
        .alias("known_state"),
    )
    n_prices = F.col("n_prices")
    checks = {
        "unclassified_item": F.count_if(~F.col("classified")),
        "unknown_state": F.count_if(~F.col("known_state")),
        "never_priced": F.count_if(n_prices.isNull()),
        "unusable_price": sum_or_zero(n_prices - F.col("n_usable")),
        "week_not_in_calendar": sum_or_zero(n_prices - F.col("n_dated")),
        "price_without_sales": sum_or_zero(
            F.when(F.col("classified").isNull(), n_prices)
        ),
        "repeated_price_key": sum_or_zero(n_prices - F.col("n_weeks")),
    }
    joined_df = sales_keys_df.join(
        _count_price_defects(prices_df, calendar), ITEM_KEY, "full"
    )
    return joined_df.agg(*[count.alias(name) for name, count in checks.items()])


def _count_price_defects(prices_df: DataFrame, calendar: Calendar) -> DataFrame:
    known_weeks = {fiscal_week: True for _, fiscal_week in calendar.fiscal_weeks}
    # Use one bitmask per 64 weeks so the distinct week count is aggregated before the shuffle.
    counts = {
        "n_prices": F.count("*"),
        "n_usable": F.count_if(is_valid_price(F.col("sell_price"))),
        "n_dated": F.count(literal_lookup(known_weeks, F.col("wm_yr_wk"), "boolean")),
        "n_weeks": F.expr("bit_count(bit_or(shiftleft(1L, wm_yr_wk & 63)))"),
    }
    return (
        prices_df.groupBy(*ITEM_KEY, F.shiftright("wm_yr_wk", 6))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy(*ITEM_KEY)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def reconcile_units(data: RetailData) -> DataFrame:
    """Attribute each store's raw units to the panel or to the first filter that excludes them."""
    sales, calendar = data.wide_sales, data.calendar
    full_history_items_df = sales.items_sold_before(data.history_cutoff, calendar)
    histories_df = attach_price_histories(
        sales.histories(calendar), data, keep_unpriced=True
    )
    week_no_by_slot = slot_week_numbers(calendar, data.price_rules)
    priced_weeks = F.array_distinct(
        F.transform("slots", lambda slot: week_no_by_slot[slot])
    )
    priced_units = F.transform(
        priced_weeks, lambda week_no: F.get("weekly_units", week_no)
    )
    item_totals_df = histories_df.select(
        *ITEM_KEY,
        is_classified().alias("classified"),
        array_sum(F.col("weekly_units")).alias("dated"),
        F.zeroifnull(array_sum(priced_units)).alias("priced"),
    )
    dated_total = F.col("dated")
    priced_total = F.col("priced")
    has_full_history = F.col("has_full_history")
    classified = F.col("classified")
    units_by_outcome = {
        "late_item_units": F.when(~has_full_history, dated_total),
        "unclassified_units": F.when(has_full_history & ~classified, dated_total),
        "unpriced_units": F.when(
            has_full_history & classified, dated_total - priced_total
        ),
        "panel_units": F.when(has_full_history & classified, priced_total),
    }
    grouped_by_store = add_full_history_flag(
        item_totals_df, full_history_items_df
    ).groupBy("store_id")
    undated_total = array_sum(
        sales.on_days(sales.cells.keys() - calendar.date_of).days()
    )
    store_totals_df = merge_summaries(
        sales.rows.groupBy("store_id").agg(F.sum(undated_total).alias("undated_units")),
        grouped_by_store.agg(
            *[
                sum_or_zero(units).alias(name)
                for name, units in units_by_outcome.items()
            ]
        ),
        by=["store_id"],
    )
    unit_cols = ["undated_units", *units_by_outcome]
    return store_totals_df.select(
        "store_id", sum(map(F.col, unit_cols)).alias("raw_units"), *unit_cols
    )
