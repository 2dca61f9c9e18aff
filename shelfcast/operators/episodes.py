"""Group past promotions into episodes: consecutive promoted weeks for an item and store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.schemas import ITEM_KEY


def promotion_episodes(item_weeks_df: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute each episode's duration, discount depth, units and lift over baseline.

    The baseline is the mean of the non-promoted weeks just before the episode. Every step is
    keyed by item and store, so priced item-weeks need no additional shuffle.
    """
    day = F.col("day")
    is_promoted = F.col("is_promotion") == 1
    window_spec = Window.partitionBy(*ITEM_KEY).orderBy(day)
    baseline_units = F.avg(F.when(~is_promoted, F.col("units")))
    expected_units = F.col("expected_units")
    return (
        item_weeks_df.withColumn("day", F.unix_date("week_start"))
        .withColumn(
            "baseline",
            baseline_units.over(window_spec.rangeBetween(-baseline_days, -1)),
        )
        .filter(is_promoted)
        # Gaps and islands: day - 7 * row_number is constant across consecutive weeks.
        .withColumn("episode", day - 7 * F.row_number().over(window_spec))
        .groupBy("item_id", "store_id", "episode")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.avg("discount_depth").alias("mean_depth"),
            F.sum("units").alias("units"),
            (F.count("*") * F.min_by("baseline", day)).alias("expected_units"),
        )
        .withColumn(
            "lift_ratio", F.when(expected_units > 0, F.col("units") / expected_units)
        )
        .drop("episode")
    )
