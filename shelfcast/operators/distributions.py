"""Column distributions: summary statistics, histograms and box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from shelfcast.functions.numeric import sample_skewness
from shelfcast.operators.ordering import compute_exact_quantiles
from shelfcast.operators.reshape import merge_summaries
from shelfcast.runtime.bounded import broadcast_if_small, create_small_dataframe


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: summary statistics for numbers and dates, the mode for others.

    Dates are summarised as days since the Unix epoch and have no standard deviation.
    """
    date_cols = [f.name for f in df.schema if isinstance(f.dataType, DateType)]
    numeric_cols = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    categorical_cols = [
        name for name in df.columns if name not in date_cols + numeric_cols
    ]
    numeric_exprs = {name: F.unix_date(name) for name in date_cols} | {
        name: F.col(name) for name in numeric_cols
    }
    values_df = _unpivot_columns(df, numeric_exprs, "double")
    moments_df = values_df.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean_value"),
        F.when(~F.col("column_name").isin(date_cols), F.stddev_samp("value")).alias(
            "std_value"
        ),
    )
    quantiles = {
        "min_value": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_value": 1.0,
    }
    modes_df = (
        _unpivot_columns(df, {name: F.col(name) for name in categorical_cols}, "string")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy("column_name")
        .agg(
            F.sum("uses").alias("n"),
            F.count("*").alias("n_distinct"),
            F.min_by("value", F.struct(-F.col("uses"), "value")).alias("top_value"),
            F.max("uses").alias("top_count"),
        )
    )
    all_columns_df = create_small_dataframe(
        df.sparkSession,
        [(name, 0, 0 if name in categorical_cols else None) for name in df.columns],
        "column_name string, n bigint, n_distinct bigint",
    )
    quartiles_df = compute_exact_quantiles(
        values_df, "value", quantiles, by=["column_name"]
    )
    return merge_summaries(
        all_columns_df, modes_df, moments_df, quartiles_df, by=["column_name"]
    )


def _unpivot_columns(
    df: DataFrame, columns: dict[str, Column], data_type: str
) -> DataFrame:
    """Unpivot the given columns into ``column_name, value`` rows, dropping nulls."""
    map_args = [
        arg for name, c in columns.items() for arg in (F.lit(name), c.cast(data_type))
    ]
    values_by_name = F.create_map(*map_args).cast(f"map<string, {data_type}>")
    return df.select(F.explode(values_by_name).alias("column_name", "value")).dropna(
        subset="value"
    )


def histogram(df: DataFrame, value_col: str, n_bins: Column, by: str) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum.

    ``n_bins`` may vary by group. Empty bins are included. Bins are left-closed, and the last
    also includes the maximum. A group with a constant value gets a range of width 1.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        by, F.col(value_col).alias("value")
    )
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy(by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.col("bin")
    unclamped_bin = F.floor(
        F.round(F.try_divide(n_bins * (F.col("value") - low), span), 9)
    )
    counts_df = (
        values_df.join(broadcast_if_small(ranges_df), by)
        .groupBy(
            by,
            "low",
            "high",
            F.least(unclamped_bin, n_bins - 1).cast("int").alias("bin"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy(by, "low", "high")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    )
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), n_bins - 1))
    ).select(
        by,
        "bin",
        (low + span * bin_index / n_bins).alias("lo"),
        (low + span * (bin_index + 1) / n_bins).alias("hi"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n"),
    )


def box_stats(
    df: DataFrame, value_col: str, by: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group.

    Whiskers end at the furthest values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    quartiles_df = compute_exact_quantiles(
        df, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[by]
    )
    x = F.col(value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    low_fence = q1 - iqr_multiplier * (q3 - q1)
    high_fence = q3 + iqr_multiplier * (q3 - q1)
    return (
        df.select(by, value_col)
        .join(broadcast_if_small(quartiles_df), by)
        .groupBy(by)
        .agg(
            F.count(x).alias("n_cells"),
            *[F.min(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(F.least(F.when(x >= low_fence, x), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(x <= high_fence, x), q3)).alias("whisker_high"),
            F.count_if((x < low_fence) | (x > high_fence)).alias("n_outliers"),
        )
    )


def dept_box_stats(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics of weekly units per department."""
    return box_stats(panel, "unit_sales", by="dept_id").withColumnRenamed(
        "median", "median_units"
    )


def target_distribution(
    panel: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of weekly units, and skewness before and after the log transform."""
    units = F.col("unit_sales")
    quantiles = {f"p{pct:02d}": pct / 100 for pct in percentiles}
    skewness_df = panel.agg(
        F.count("*").alias("n_rows"),
        sample_skewness(units).alias("skew_raw"),
        sample_skewness(F.log1p(units)).alias("skew_log"),
    )
    summary_df = merge_summaries(
        skewness_df, compute_exact_quantiles(panel, "unit_sales", quantiles)
    )
    return summary_df.select("n_rows", *quantiles, "skew_raw", "skew_log")


def discount_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95)
) -> DataFrame:
    """Compute percentiles of sales-weighted discount depth, in percent, over discounted weeks."""
    depth_col = "sales_weighted_discount_depth"
    quantiles = {str(pct): pct / 100 for pct in percentiles}
    return (
        compute_exact_quantiles(
            panel.filter(F.col(depth_col) > 0), depth_col, quantiles
        )
        .unpivot([], list(quantiles), "pct", "depth")
        .filter(F.col("depth").isNotNull())
        .select(F.col("pct").cast("int"), (100 * F.col("depth")).alias("depth_pct"))
    )


def panel_histograms(
    panel: DataFrame, unit_bins: int = 80, depth_bins: int = 40
) -> DataFrame:
    """Compute histograms of weekly units, log units, and positive discount depth in percent."""
    depth = F.col("sales_weighted_discount_depth")
    measures = {
        "units": F.col("unit_sales"),
        "log_units": F.log1p("unit_sales"),
        "depth_pct": F.when(depth > 0, 100 * depth),
    }
    values_df = _unpivot_columns(panel, measures, "double").withColumnRenamed(
        "column_name", "measure"
    )
    n_bins = F.when(F.col("measure") == "depth_pct", depth_bins).otherwise(unit_bins)
    return histogram(values_df, "value", n_bins, by="measure")
