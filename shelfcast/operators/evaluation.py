"""Evaluate predictions against actual sales and compare models.

A *scored* DataFrame has one row per model and department-week, with ``model_name`` and
``pred_log`` alongside the actual ``unit_sales`` and ``log_unit_sales``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRICS, regression_metrics, rmse
from shelfcast.functions.numeric import safe_percent, percent_where
from shelfcast.operators.distributions import histogram
from shelfcast.operators.ordering import (
    compute_exact_quantiles,
    get_top_k_rows,
    add_row_number,
)
from shelfcast.operators.reshape import pivot_report, merge_summaries
from shelfcast.runtime.bounded import broadcast_if_small, collect_bounded
from shelfcast.sources.schemas import PANEL_KEY

ACTUAL_COLUMNS = [*PANEL_KEY, "unit_sales", "log_unit_sales"]

# Residual quantiles that bound the 90% and 80% prediction intervals.
INTERVAL_QUANTILES = {"q05": 0.05, "q10": 0.1, "q90": 0.9, "q95": 0.95}

# Wide reports have one column per model; this matches Spark's default limit on pivot values.
MAX_REPORT_COLUMNS = 10_000


def residual() -> Column:
    """Return actual minus predicted sales on the log scale."""
    return F.col("log_unit_sales") - F.col("pred_log")


def unit_residual() -> Column:
    """Return actual minus predicted sales in units."""
    return F.col("unit_sales") - F.expm1("pred_log")


def _metric_aggregates() -> list[Column]:
    return regression_metrics(
        F.col("pred_log"), F.col("log_unit_sales"), F.col("unit_sales")
    )


def _order_by_error() -> list[Column]:
    """Return sort keys that order models by unit RMSE to three decimals, then by name."""
    return [F.bround("rmse_raw", 3).asc_nulls_last(), F.col("model_name")]


def persistence_forecast(df: DataFrame) -> DataFrame:
    """Add the naive forecast, which predicts the previous week's sales."""
    return df.withColumn("pred_log", F.col("log_unit_sales_lag1"))


def join_predictions(actuals_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Inner-join actuals with the stored, non-null predictions to build a scored DataFrame."""
    non_null_df = predictions_df.filter(F.col("pred_log").isNotNull())
    return actuals_df.join(
        non_null_df.select(*PANEL_KEY, "model_name", "pred_log"), PANEL_KEY
    )


def actuals_with_predictions(
    actuals_df: DataFrame, predictions_df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return all actuals with a ``pred_log_<model>`` column for each of the given models."""
    selected_df = predictions_df.filter(F.col("model_name").isin(list(model_names)))
    pivoted_df = pivot_report(
        selected_df,
        PANEL_KEY,
        "model_name",
        "pred_log",
        model_names,
        prefix="pred_log_",
    )
    return actuals_df.select(*ACTUAL_COLUMNS).join(pivoted_df, PANEL_KEY, "left")


def with_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Return each prediction in units, with its residual, absolute error and relative error."""
    pred_raw = F.expm1("pred_log")
    return scored_df.select(
        *PANEL_KEY,
        "unit_sales",
        "pred_log",
        pred_raw.alias("pred_raw"),
        residual().alias("residual"),
        F.abs(unit_residual()).alias("abs_error"),
        (F.try_divide(pred_raw, F.col("unit_sales")) - 1).alias("pct_err"),
    )


def compute_metrics(scored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, the six regression metrics and any extra aggregates per model."""
    return scored_df.groupBy("model_name").agg(
        F.count("*").alias("n_scored"), *_metric_aggregates(), *extra_aggs
    )


def improvement_over_baseline(
    metrics_df: DataFrame, baseline: str, model: str
) -> DataFrame:
    """Compute a model's improvement over a baseline for each metric.

    Positive values are always better, including for R-squared.
    """
    unpivoted_df = metrics_df.unpivot("model_name", list(METRICS), "metric", "value")
    baseline_value = F.col(baseline)
    model_value = F.col(model)
    improvement = F.when(
        F.col("metric").startswith("r2"), model_value - baseline_value
    ).otherwise(baseline_value - model_value)
    return pivot_report(
        unpivoted_df, ["metric"], "model_name", "value", [baseline, model]
    ).select(
        "metric",
        baseline_value.alias(f"{baseline}_value"),
        model_value.alias(f"{model}_value"),
        improvement.alias("abs_improvement"),
        safe_percent(improvement, F.abs(baseline_value)).alias("pct_improvement"),
    )


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Add each model's rank as ``place``, lowest unit RMSE first."""
    return add_row_number(metrics_df, *_order_by_error())


def compare_models(
    holdout_df: DataFrame, predictions_df: DataFrame, linear_model: str
) -> DataFrame:
    """Rank models on a holdout set and compare each with the naive and linear baselines.

    The naive RMSE is computed on each model's own rows, since models may cover different rows.
    """
    naive_rmse = rmse(F.col("unit_sales") - F.col("unit_sales_lag1")).alias(
        "naive_rmse"
    )
    ranked_df = rank_models(
        compute_metrics(join_predictions(holdout_df, predictions_df), naive_rmse)
    )
    n_holdout = holdout_df.agg(F.count("*")).scalar()
    linear_rmse = (
        ranked_df.filter(F.col("model_name") == linear_model)
        .select("rmse_raw")
        .scalar()
    )
    baselines = {"naive": F.col("naive_rmse"), "linear": linear_rmse}
    return ranked_df.select(
        "model_name",
        "place",
        "n_scored",
        (n_holdout - F.col("n_scored")).alias("n_missing"),
        *METRICS,
        *[
            safe_percent(baseline_rmse - F.col("rmse_raw"), baseline_rmse).alias(
                f"pct_better_than_{name}"
            )
            for name, baseline_rmse in baselines.items()
        ],
    )


def residual_diagnostics(scored_df: DataFrame) -> DataFrame:
    """Compute each model's residual mean and stddev, and range of predicted and actual logs."""
    return scored_df.groupBy("model_name").agg(
        F.count("*").alias("n_scored"),
        F.avg(residual()).alias("mean_residual"),
        F.stddev_pop(residual()).alias("std_residual"),
        F.min(F.least("pred_log", "log_unit_sales")).alias("range_low"),
        F.max(F.greatest("pred_log", "log_unit_sales")).alias("range_high"),
    )


def residual_histograms(
    scored_df: DataFrame, n_models: int = 3, bins: int = 40
) -> DataFrame:
    """Compute residual histograms for the top ``n_models`` models."""
    top_models_df = get_top_k_rows(
        compute_metrics(scored_df), n_models, *_order_by_error()
    ).select("model_name")
    residuals_df = scored_df.join(
        broadcast_if_small(top_models_df), "model_name"
    ).withColumn("r", residual())
    return histogram(residuals_df, "r", F.lit(bins), by="model_name")


def errors_by_dept(errors_df: DataFrame) -> DataFrame:
    """Compute RMSE and median bias per department from :func:`with_prediction_errors` output."""
    stats_df = errors_df.groupBy("dept_id").agg(
        F.count("*").alias("n_obs"),
        F.avg("unit_sales").alias("mean_actual"),
        F.avg("pred_raw").alias("mean_pred"),
        rmse(F.col("abs_error")).alias("rmse_raw"),
    )
    bias_df = compute_exact_quantiles(
        errors_df, "pct_err", {"median_pct_err": 0.5}, by=["dept_id"]
    )
    return merge_summaries(stats_df, bias_df, by=["dept_id"])


def rmse_breakdown(
    holdout_df: DataFrame, scored_df: DataFrame, segment_col: str
) -> DataFrame:
    """Compute unit RMSE per model and holdout segment; null where a model has no predictions."""
    model_ranks_df = rank_models(compute_metrics(scored_df)).selectExpr(
        "model_name", "place AS model_place"
    )
    errors_df = scored_df.groupBy(segment_col, "model_name").agg(
        F.count("*").alias("n_scored"), rmse(unit_residual()).alias("rmse_raw")
    )
    ranks = F.sequence(F.lit(1), F.lit(max(model_ranks_df.count(), 1)))
    return (
        holdout_df.select(segment_col)
        .distinct()
        .withColumn("model_place", F.explode(ranks))
        .join(model_ranks_df, "model_place")
        .join(errors_df, [segment_col, "model_name"], "left")
        .fillna({"n_scored": 0})
    )


def pivot_breakdown(breakdown_df: DataFrame, segment_col: str) -> DataFrame:
    """Pivot :func:`rmse_breakdown` output to a row per segment and a column per model, best first."""
    model_ranks_df = breakdown_df.select("model_place", "model_name").distinct()
    model_names = [
        name
        for _, name in sorted(
            collect_bounded(model_ranks_df, MAX_REPORT_COLUMNS, "models")
        )
    ]
    return pivot_report(
        breakdown_df, [segment_col], "model_name", "rmse_raw", model_names
    )


def residual_summary(
    residuals_df: DataFrame,
    quantiles: Mapping[str, float] = INTERVAL_QUANTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count, mean, stddev and exact quantiles of ``residual``, pooled or per group."""
    moments_df = residuals_df.groupBy(*by).agg(
        F.count("*").alias("n_holdout"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_pop("residual").alias("std_residual"),
    )
    return merge_summaries(
        moments_df,
        compute_exact_quantiles(residuals_df, "residual", quantiles, by),
        by=by,
    )


def interval_coverage_by_dept(
    residuals_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the pooled 80% interval's coverage per department, and each one's own interval."""
    low, high = compute_exact_quantiles(
        residuals_df, "residual", {"low": 0.1, "high": 0.9}
    ).first()
    is_covered = F.col("residual").between(
        F.lit(low) - tolerance, F.lit(high) + tolerance
    )
    coverage_df = residuals_df.groupBy("dept_id").agg(
        F.count("*").alias("n_holdout"),
        F.count_if(is_covered).alias("n_covered"),
        percent_where(is_covered).alias("coverage_pct"),
    )
    dept_intervals_df = compute_exact_quantiles(
        residuals_df, "residual", {"dept_q10": 0.1, "dept_q90": 0.9}, ["dept_id"]
    )
    return merge_summaries(coverage_df, dept_intervals_df, by=["dept_id"])
