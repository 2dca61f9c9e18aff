"""Sales lift and mean sales by promotion, event, SNAP days and season.

These are descriptive differences in means, not causal estimates. Store size is a confounder:
large stores both sell more and are more likely to have an item on promotion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts
from shelfcast.functions.numeric import lift_pct, percent_where
from shelfcast.functions.promotions import BUCKET_EDGES, promo_bucket, promotion_flag
from shelfcast.operators.ordering import add_row_number
from shelfcast.operators.panel_profiles import is_promoted
from shelfcast.sources.schemas import PANEL_KEY


def _lift_aggregates(is_treated: Column) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for mean control units, mean treated units and lift."""
    control_mean, treated_mean = (
        F.avg(F.when(condition, F.col("unit_sales")))
        for condition in (~is_treated, is_treated)
    )
    return (
        control_mean,
        treated_mean,
        lift_pct(treated_mean, control_mean).alias("lift_pct"),
    )


def promo_lift(panel: DataFrame) -> DataFrame:
    """Compare mean units in weeks with and without a promotion, per department."""
    control_mean, treated_mean, lift = _lift_aggregates(is_promoted())
    return panel.groupBy("dept_id").agg(
        F.count_if(~is_promoted()).alias("n_no_promo"),
        F.count_if(is_promoted()).alias("n_any_promo"),
        control_mean.alias("no_promo"),
        treated_mean.alias("any_promo"),
        lift,
    )


def event_lift(panel: DataFrame) -> DataFrame:
    """Compare mean units in event and non-event weeks per department, ranked by lift."""
    control_mean, treated_mean, lift = _lift_aggregates(F.col("has_event_days") > 0)
    lift_df = panel.groupBy("dept_id").agg(
        control_mean.alias("no_event_week"), treated_mean.alias("event_week"), lift
    )
    return add_row_number(lift_df, F.asc_nulls_last("lift_pct"), "dept_id")


def threshold_sweep(
    item_weeks: DataFrame, thresholds_pct: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Compute promotion frequency and lift per department for each discount threshold.

    All thresholds are evaluated in a single pass over the item-weeks.
    """
    promo_counts = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            F.sum(promotion_flag(F.col("discount_depth"), pct / 100)).alias(
                "n_promoted"
            ),
        )
        for pct in thresholds_pct
    ]
    dept_weeks_df = item_weeks.groupBy(*PANEL_KEY).agg(
        F.sum("units").alias("unit_sales"),
        F.count("*").alias("n_items"),
        F.array(*promo_counts).alias("counts"),
    )
    has_promo = F.col("n_promoted") > 0
    return (
        dept_weeks_df.select("dept_id", "unit_sales", "n_items", F.inline("counts"))
        .groupBy("threshold_pct", "dept_id")
        .agg(
            F.sum("n_items").alias("n_item_weeks"),
            F.sum("n_promoted").alias("n_promoted"),
            percent_where(has_promo).alias("any_promo_pct"),
            _lift_aggregates(has_promo)[-1],
        )
    )


def aggregate_mean_units(panel: DataFrame, *keys: str) -> DataFrame:
    """Return the department-week count and mean units for each group of ``keys``."""
    return panel.groupBy(*keys).agg(
        F.count("*").alias("n_cells"), F.avg("unit_sales").alias("mean_units")
    )


def sales_by_promo_bucket(
    panel: DataFrame, edges: Sequence[float] = BUCKET_EDGES
) -> DataFrame:
    """Compute mean weekly units by department and promotion share bucket."""
    bucket_cols = promo_bucket(F.col("promo_share"), edges)
    return aggregate_mean_units(panel.withColumns(bucket_cols), "dept_id", *bucket_cols)


def snap_response(panel: DataFrame, category: str = "FOODS") -> DataFrame:
    """Compute one category's mean weekly units by state and number of SNAP benefit days."""
    category_df = panel.filter(
        (F.col("cat_id") == category) & F.col("snap_days_in_week").isNotNull()
    )
    return aggregate_mean_units(category_df, "state_id", "snap_days_in_week")


def monthly_seasonality(panel: DataFrame) -> DataFrame:
    """Compute mean weekly units by the month of ``week_start``."""
    return aggregate_mean_units(panel.withColumns(date_parts("week_start")), "month")


def yoy_seasonality(panel: DataFrame) -> DataFrame:
    """Compute mean weekly units by calendar year and ISO week for year-over-year comparison."""
    return aggregate_mean_units(
        panel.withColumns(date_parts("week_start")), "year", "week_of_year"
    )
