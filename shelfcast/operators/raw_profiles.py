"""Data profiling for the raw calendar, sales and price tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null, percent_where, sum_or_zero
from shelfcast.operators.calendar import snap_columns_by_state, with_week_and_event
from shelfcast.operators.ordering import compute_exact_quantiles
from shelfcast.operators.reshape import merge_summaries

# Distinct counts to compute for the hierarchy, as (scope, grouping column, measure, ID column).
_HIERARCHY_COUNT_SPECS = (
    ("all", None, "items", "item_id"),
    ("all", None, "stores", "store_id"),
    ("all", None, "depts", "dept_id"),
    ("state", "state_id", "stores", "store_id"),
    ("category", "cat_id", "items", "item_id"),
    ("dept", "dept_id", "items", "item_id"),
)


def calendar_profile(calendar_df: DataFrame) -> DataFrame:
    """Return the calendar's day count, date range, event days and SNAP days per state."""
    return with_week_and_event(calendar_df).agg(
        F.count("*").alias("n_days"),
        F.min("cal_date").alias("first_date"),
        F.max("cal_date").alias("last_date"),
        sum_or_zero("has_event").alias("n_event_days"),
        *[
            sum_or_zero(name).alias(f"{name}_days")
            for name in snap_columns_by_state(calendar_df).values()
        ],
    )


def hierarchy_counts(item_stores_df: DataFrame) -> DataFrame:
    """Return exact counts of item-store pairs, items, stores and departments at each level."""
    overall_counts = {"pairs": F.count("*")} | {
        measure: F.count_distinct(id_col)
        for _, group_col, measure, id_col in _HIERARCHY_COUNT_SPECS
        if not group_col
    }
    totals_df = (
        item_stores_df.agg(
            *[count.alias(measure) for measure, count in overall_counts.items()]
        )
        .unpivot([], list(overall_counts), "measure", "n")
        .selectExpr("'all' AS scope", "'all' AS member", "measure", "n")
    )
    level_structs = [
        F.expr(
            f"struct('{scope}' AS scope, {group_col} AS member, '{measure}' AS measure, {id_col} id)"
        )
        for scope, group_col, measure, id_col in _HIERARCHY_COUNT_SPECS
        if group_col
    ]
    level_counts_df = (
        item_stores_df.select(F.inline(F.array(*level_structs)))
        .filter(F.col("member").isNotNull())
        .groupBy("scope", "member", "measure")
        .agg(F.count_distinct("id").alias("n"))
    )
    return totals_df.unionByName(level_counts_df)


def price_profile(prices: DataFrame) -> DataFrame:
    """Return the row, distinct key and missing counts, range and exact median of the raw prices."""
    finite_df = prices.select(finite_or_null(F.col("sell_price")).alias("price"))
    stats_df = finite_df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("price").isNull()).alias("n_missing"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    # Separate distinct counts each scan one column; a combined aggregation would triple every row.
    key_cols = {"n_items": "item_id", "n_stores": "store_id", "n_weeks": "wm_yr_wk"}
    distinct_counts = [
        prices.agg(F.count_distinct(key).alias(name)) for name, key in key_cols.items()
    ]
    median_df = compute_exact_quantiles(finite_df, "price", {"median_price": 0.5})
    return merge_summaries(stats_df, *distinct_counts, median_df).select(
        "n_rows", *key_cols, "n_missing", "min_price", "max_price", "median_price"
    )


def approx_price_profile(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the distinct item count (about 0.8% error) and three price quantiles per store.

    The relative rank error of a quantile is at most ``1 / accuracy``. Only sketches are shuffled.
    """
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    price = finite_or_null(F.col("sell_price"))
    # Hash the IDs first because the HLL sketch skips empty strings.
    approx_items = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("item_id"), 14))
    profile_df = prices.groupBy("store_id").agg(
        F.count("*").alias("n_rows"),
        approx_items.alias("approx_items"),
        F.percentile_approx(price, list(quantiles.values()), accuracy).alias("cuts"),
    )
    return profile_df.withColumns(
        {name: F.col("cuts")[i] for i, name in enumerate(quantiles)}
    ).drop("cuts")


def item_promo_rate(price_features: DataFrame) -> DataFrame:
    """Return the count and percentage of priced item-weeks that are on promotion."""
    is_promoted = F.col("is_promotion") == 1
    return price_features.agg(
        F.count("*").alias("n_item_weeks"),
        F.count_if(is_promoted).alias("n_promoted"),
        percent_where(is_promoted).alias("promo_pct"),
    )
