"""Queries that rebuild the model stores from their save logs and compare the stored models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.metrics import METRICS
from shelfcast.operators import evaluation
from shelfcast.operators.splits import get_holdout_rows
from shelfcast.plans.comparison import write_error_breakdown, join_holdout_predictions
from shelfcast.plans.replay import replay_save_log
from shelfcast.queries.common import materialize_features
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources import stores
from shelfcast.sources.tables import read_table

# The models whose forecasts are logged in saved_predictions. The first is the linear baseline.
LOGGED_MODELS = ("prior_linear", "prior_lasso", "prior_poly", "prior_kernel", "planner")


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.get_latest_predictions(
        read_table(spark, data_dir, "saved_predictions")
    )


def metrics_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the save log into a store and return each model's latest holdout metrics."""
    store = stores.MetricsStore(spark, new_scratch_path(spark, "metrics"))
    return replay_save_log(read_table(spark, data_dir, "saved_results"), store)


def params_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the save log into a store and return each model's latest parameters and types."""
    store = stores.ParamsStore(spark, new_scratch_path(spark, "params"))
    return replay_save_log(read_table(spark, data_dir, "saved_results"), store)


def predictions_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the save log and return the latest prediction per model and department-week."""
    store = stores.PredictionsStore(spark, new_scratch_path(spark, "predictions"))
    return replay_save_log(read_table(spark, data_dir, "saved_predictions"), store)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by their latest RMSE in units and flag the top three."""
    latest_metrics = stores.get_latest_metrics(
        read_table(spark, data_dir, "saved_results")
    )
    ranked = evaluation.rank_models(latest_metrics)
    return ranked.selectExpr("model_name", "place", "place <= 3 AS is_top3", *METRICS)


def holdout_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual holdout sales with one prediction column per logged model."""
    holdout = get_holdout_rows(materialize_features(spark, data_dir))
    predictions = _predictions(spark, data_dir)
    return evaluation.actuals_with_predictions(holdout, predictions, LOGGED_MODELS)


def model_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models on one holdout and compare them to the naive and linear baselines."""
    features, predictions = run_concurrently(
        spark,
        lambda: materialize_features(spark, data_dir),
        lambda: predictions_store_upsert(spark, data_dir),
    )
    return evaluation.compare_models(
        get_holdout_rows(features), predictions, LOGGED_MODELS[0]
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each logged model's holdout residuals."""
    holdout = get_holdout_rows(materialize_features(spark, data_dir))
    scored = evaluation.join_predictions(holdout, _predictions(spark, data_dir))
    return evaluation.residual_diagnostics(scored)


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of holdout residuals for the top three logged models."""
    scored = join_holdout_predictions(
        materialize_features(spark, data_dir), _predictions(spark, data_dir)
    )
    return evaluation.residual_histograms(scored)


def rmse_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout RMSE by department."""
    return _compute_rmse_by_segment(spark, data_dir, "dept_id")


def rmse_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout RMSE by week."""
    return _compute_rmse_by_segment(spark, data_dir, "week_start")


def _compute_rmse_by_segment(
    spark: SparkSession, data_dir: str, segment_col: str
) -> DataFrame:
    features = materialize_features(spark, data_dir)
    scored = join_holdout_predictions(features, _predictions(spark, data_dir))
    return write_error_breakdown(
        features, scored, segment_col, new_scratch_path(spark, "breakdown")
    )
