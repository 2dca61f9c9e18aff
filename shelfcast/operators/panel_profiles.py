"""Data quality profiles of the panel: size, coverage, gaps, nulls and promotion prevalence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent_where
from shelfcast.operators.ordering import compute_exact_quantiles, add_row_number
from shelfcast.operators.reshape import merge_summaries
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY, SERIES_KEY

# A series with fewer weeks than this is reported as short.
SHORT_SERIES_WEEKS = 200


def summarize_coverage(df: DataFrame) -> DataFrame:
    """Return the row count, date range and distinct counts of weeks and series."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_distinct("week_start").alias("n_weeks"),
        F.count_distinct(*SERIES_KEY).alias("n_series"),
    )


def series_coverage(
    panel: DataFrame, short_weeks: int = SHORT_SERIES_WEEKS
) -> DataFrame:
    """Return the week count, date range, missing week count and ``is_short`` flag per series."""
    first_week = F.min("week_start")
    last_week = F.max("week_start")
    n_weeks = F.count("*")
    return panel.groupBy(*SERIES_KEY).agg(
        n_weeks.alias("n_weeks"),
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        (F.floor(F.datediff(last_week, first_week) / 7) + 1 - n_weeks).alias(
            "n_gap_weeks"
        ),
        (n_weeks < short_weeks).alias("is_short"),
    )


def null_audit(frame: DataFrame) -> DataFrame:
    """Return the null count of each column along with the total row count."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(name) for name in frame.columns
    ]
    return (
        frame.agg(F.count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", frame.columns, "column_name", "n_null")
        .select("column_name", "n_null", F.col("_rows").alias("n_rows"))
    )


def is_promoted() -> Column:
    """Return whether any item in a department-week was on promotion."""
    return F.col("promo_share") > 0


def stockout_suspects(panel: DataFrame) -> DataFrame:
    """Return department-weeks with zero sales, flagging promoted ones as suspected stockouts."""
    return panel.filter(F.col("unit_sales") == 0).select(
        *PANEL_KEY, "n_items_priced", "promo_share", is_promoted().alias("is_suspect")
    )


def check_report(panel: DataFrame, short_weeks: int = SHORT_SERIES_WEEKS) -> DataFrame:
    """Summarize coverage, series lengths, promotion prevalence and zero-sales weeks in one row."""
    promo_share = F.col("promo_share")
    has_zero_sales = F.col("unit_sales") == 0
    series_df = series_coverage(panel, short_weeks)
    length_quantiles = {
        "min_series_weeks": 0.0,
        "median_series_weeks": 0.5,
        "max_series_weeks": 1.0,
    }
    share_quantiles = {"median_share_pct": 0.5, "p95_share_pct": 0.95}
    lengths_df, shares_df = run_concurrently(
        panel.sparkSession,
        lambda: compute_exact_quantiles(series_df, "n_weeks", length_quantiles),
        lambda: compute_exact_quantiles(panel, "promo_share", share_quantiles),
    )
    bigint_casts = {
        name: F.col(name).cast("bigint")
        for name in ("min_series_weeks", "max_series_weeks")
    }
    return merge_summaries(
        summarize_coverage(panel),
        lengths_df.withColumns(bigint_casts),
        series_df.agg(F.count_if("is_short").alias("n_short_series")),
        panel.agg(
            percent_where(is_promoted()).alias("any_promo_pct"),
            percent_where(promo_share >= 0.01).alias("share_ge_1_pct"),
            percent_where(promo_share >= 0.05).alias("share_ge_5_pct"),
        ),
        shares_df.withColumns({name: 100 * F.col(name) for name in share_quantiles}),
        panel.agg(
            F.count_if(has_zero_sales).alias("n_zero_sales"),
            percent_where(has_zero_sales).alias("zero_sales_pct"),
            F.count_if(has_zero_sales & is_promoted()).alias("n_suspect"),
        ),
    )


def promo_prevalence_by_dept(panel: DataFrame) -> DataFrame:
    """Return promotion frequency, median nonzero share and mean nonzero discount per department."""
    depth = F.col("sales_weighted_discount_depth")
    frequency_df = panel.groupBy("dept_id").agg(
        F.count("*").alias("n_cells"),
        percent_where(is_promoted()).alias("any_promo_pct"),
        F.avg(F.when(depth > 0, depth)).alias("depth"),
    )
    promoted_df = panel.filter(is_promoted())
    medians_df = compute_exact_quantiles(
        promoted_df, "promo_share", {"share": 0.5}, by=["dept_id"]
    )
    report_df = merge_summaries(frequency_df, medians_df, by=["dept_id"]).select(
        "dept_id",
        "n_cells",
        "any_promo_pct",
        (100 * F.zeroifnull("share")).alias("median_when_nonzero"),
        (100 * F.zeroifnull("depth")).alias("mean_disc_when_nonzero"),
    )
    return add_row_number(report_df, "any_promo_pct", "dept_id")


def dept_snapshot(panel: DataFrame) -> DataFrame:
    """Summarize coverage, weekly volume and promotion intensity per department."""
    return panel.groupBy("dept_id").agg(
        F.count_distinct("week_start").alias("n_weeks"),
        *_store_sales_promo_aggregates(),
        F.avg("sales_weighted_discount_depth").alias("mean_disc_depth"),
    )


def state_snapshot(panel: DataFrame) -> DataFrame:
    """Summarize store count, weekly volume, promotion share and SNAP days per state."""
    return panel.groupBy("state_id").agg(
        *_store_sales_promo_aggregates(),
        F.avg("snap_days_in_week").alias("mean_snap_days"),
    )


def _store_sales_promo_aggregates() -> list[Column]:
    return [
        F.count_distinct("store_id").alias("n_stores"),
        F.avg("unit_sales").alias("mean_weekly_units"),
        F.avg("promo_share").alias("mean_promo_share"),
    ]
