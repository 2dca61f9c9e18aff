"""Build seed state, validation status and weekly features for discount scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts
from shelfcast.functions.promotions import PROMO_THRESHOLD
from shelfcast.sources.schemas import SERIES_KEY

# Longest lookback window of any sales feature, in weeks.
RECENT_HISTORY_WEEKS = 12

# Assumed share of a department's items covered by a planned promotion.
PLANNED_PROMO_SHARE = 0.05

# Standard four-week discount schedules to compare for any series.
STANDARD_SCHEDULES = {
    "no_promo": (0.0, 0.0, 0.0, 0.0),
    "light_promo": (0.0, 0.15, 0.0, 0.15),
    "mid_promo": (0.0, 0.2, 0.2, 0.0),
    "deep_promo": (0.3, 0.3, 0.3, 0.3),
}


def build_series_seeds(df: DataFrame) -> DataFrame:
    """Return the latest state of each series, with ``recent_units`` ordered newest first.

    If a series is too short for a lag, that lag falls back to the latest week's sales.
    """
    recency_rank = F.col("age")
    units = F.col("unit_sales").cast("double")
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("week_start"))
    recent_units = F.col("recent_units")
    lags = {
        f"lag{k}": F.coalesce(F.get(recent_units, k - 1), recent_units[0])
        for k in (1, 2, 4)
    }
    carry_forward_cols = ["n_items_priced", "snap_days_in_week"]
    return (
        df.withColumn("age", F.row_number().over(recency_window))
        .filter(recency_rank <= RECENT_HISTORY_WEEKS)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("week_start").alias("last_week"),
            *[
                F.min_by(name, recency_rank).alias(name)
                for name in ("state_id", *carry_forward_cols)
            ],
            *[
                F.avg(F.when(recency_rank <= w, units)).alias(f"roll{w}")
                for w in (4, 12)
            ],
            F.sort_array(
                F.collect_list(F.struct(recency_rank, units.alias("u")))
            ).u.alias("recent_units"),
        )
        .withColumns(lags)
        .select(
            *SERIES_KEY,
            "state_id",
            "last_week",
            *carry_forward_cols,
            *lags,
            "roll4",
            "roll12",
            recent_units,
        )
    )


def validate_scenarios(scenarios: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join scenarios to seeds and add ``status``: ``bad_schedule``, ``unknown_series`` or ``ok``."""
    is_valid_schedule = F.forall(
        "discount_schedule", lambda discount: discount.between(0, 1)
    )
    status = (
        F.when(~is_valid_schedule.eqNullSafe(True), "bad_schedule")
        .when(F.col("last_week").isNull(), "unknown_series")
        .otherwise("ok")
    )
    return scenarios.join(seeds, SERIES_KEY, "left").withColumn("status", status)


def get_accepted_scenarios(validated_df: DataFrame) -> DataFrame:
    """Return the scenarios that passed validation and have a non-empty schedule."""
    return validated_df.filter(
        (F.col("status") == "ok") & (F.size("discount_schedule") > 0)
    )


def get_rejected_scenarios(validated_df: DataFrame) -> DataFrame:
    """Return the scenarios that failed validation, with the rejection ``reason``."""
    return validated_df.filter(F.col("status") != "ok").select(
        "scenario_id", *SERIES_KEY, "discount_schedule", F.col("status").alias("reason")
    )


def expand_seeds_by_schedule(
    seeds: DataFrame, schedules: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Explode each seed over a few named schedules, adding ``plan`` and ``discount_schedule``."""
    map_args = [
        F.lit(arg)
        for name, discounts in schedules.items()
        for arg in (name, list(discounts))
    ]
    schedule_map = F.create_map(*map_args).cast("map<string, array<double>>")
    return seeds.select("*", F.explode(schedule_map).alias("plan", "discount_schedule"))


def forecast_week_start(position: Column) -> Column:
    """Return the week start date for a zero-based position in a schedule."""
    return F.date_add("last_week", 7 * (position + 1))


def build_planned_features(
    position: Column, planned_share: float = PLANNED_PROMO_SHARE
) -> dict[str, Column]:
    """Build the seasonal and promotion features for a schedule position, assuming no events.

    The planned discount is used as the department-wide mean discount depth. Historical values of
    that feature are far smaller, so forecasts for deep discounts are extrapolations.
    """
    discount = F.col("discount_schedule")[position]
    previous_discount = F.coalesce(F.get("discount_schedule", position - 1), F.lit(0.0))
    share, previous_share = (
        F.when(depth > PROMO_THRESHOLD, planned_share).otherwise(0.0)
        for depth in (discount, previous_discount)
    )
    seasonal_features = date_parts(forecast_week_start(position))
    del seasonal_features["year"]
    return {
        **seasonal_features,
        "discount_depth": discount,
        "promo_share": share,
        "mean_discount_depth": discount,
        "sales_weighted_discount_depth": discount * share,
        "promo_share_lag1": previous_share,
        "discount_depth_lag1": previous_discount,
        "has_event_days": F.lit(0),
    }


def explode_scenario_weeks(
    accepted_df: DataFrame, planned_share: float = PLANNED_PROMO_SHARE
) -> DataFrame:
    """Return one row per scenario and forecast week, with all features except sales history."""
    position = F.col("position")
    planned_features = build_planned_features(position, planned_share)
    exploded_df = accepted_df.select(
        "*", F.posexplode("discount_schedule").alias("position", "entry")
    )
    return exploded_df.select(
        "scenario_id",
        (position + 1).alias("step"),
        *SERIES_KEY,
        "state_id",
        forecast_week_start(position).alias("week_start"),
        *[value.alias(name) for name, value in planned_features.items()],
        "snap_days_in_week",
        "n_items_priced",
    )
