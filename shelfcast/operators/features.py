"""Time-series features at department or item grain.

Lags and rolling means are row-based, so they skip over missing weeks, and they use only
preceding rows. A series has at most one row per calendar week, which bounds every window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_parts
from shelfcast.sources.schemas import ITEM_KEY, SERIES_KEY

# Lag offsets and rolling window sizes, in weeks.
LAGS = (1, 2, 4)
ROLLING_WINDOWS = (4, 12)


def series_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by ``week_start``."""
    return Window.partitionBy(*partition_cols).orderBy("week_start")


def history_features(
    column: str,
    window_spec: WindowSpec,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> dict[str, Column]:
    """Build ``<column>_lag<k>`` and ``<column>_roll<w>``, the mean of the previous ``w`` rows.

    A rolling mean is null unless at least half of its window, and at least two rows, are non-null.
    """
    features = {f"{column}_lag{k}": F.lag(column, k).over(window_spec) for k in lags}
    for window_size in windows:
        trailing_window = window_spec.rowsBetween(-window_size, -1)
        has_min_periods = F.count(column).over(trailing_window) >= max(
            2, window_size // 2
        )
        features[f"{column}_roll{window_size}"] = F.when(
            has_min_periods, F.avg(column).over(trailing_window)
        )
    return features


def build_panel_features(
    panel_df: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add date parts, sales lags and rolling means, lagged promotion features, and log sales.

    Last week's promotion matters because shoppers who stocked up then buy less this week.
    """
    window_spec = series_window(SERIES_KEY)
    sales_features = history_features("unit_sales", window_spec, lags, windows)
    features = {
        **date_parts("week_start"),
        **{name: value.cast("double") for name, value in sales_features.items()},
        "promo_share_lag1": F.lag("promo_share").over(window_spec),
        "discount_depth_lag1": F.lag("sales_weighted_discount_depth").over(window_spec),
    }
    log_features = {
        f"log_{name}": F.log1p(name) for name in ("unit_sales", *sales_features)
    }
    return panel_df.withColumns(features).withColumns(log_features)


def complete_rows(
    features_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Besides the first weeks of each series, this drops zero-sales weeks, whose sales-weighted
    discount depth is null, and the week after each.
    """
    return features_df.dropna(subset=columns and list(columns))


def build_item_features(item_weeks_df: DataFrame) -> DataFrame:
    """Build sales lags, rolling means and lagged discount per priced item-week, keeping nulls."""
    window_spec = series_window(ITEM_KEY)
    features = history_features("units", window_spec)
    features["discount_depth_lag1"] = F.lag("discount_depth").over(window_spec)
    base_cols = [
        "item_id",
        "store_id",
        "week_start",
        "dept_id",
        "units",
        "discount_depth",
    ]
    return item_weeks_df.select(*base_cols).withColumns(features)


def persistence_residual_quantiles(
    item_features_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of the persistence forecast's log residuals per department.

    The relative rank error is at most ``1 / accuracy``. Only quantile sketches are shuffled.
    """
    quantiles = {"q05": 0.05, "q10": 0.1, "q90": 0.9, "q95": 0.95}
    residual = F.log1p("units") - F.log1p("units_lag1")
    quantiles_df = (
        item_features_df.filter((F.col("units") >= 0) & (F.col("units_lag1") >= 0))
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(residual, list(quantiles.values()), accuracy).alias(
                "cuts"
            ),
        )
    )
    return quantiles_df.withColumns(
        {name: F.col("cuts")[i] for i, name in enumerate(quantiles)}
    ).drop("cuts")
