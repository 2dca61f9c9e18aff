"""Walk-forward backtest on the holdout: forecast each week, monitor errors and retrain on drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import rmse
from shelfcast.models.encoding import TARGET_COL
from shelfcast.models.fitted import FittedModel
from shelfcast.models.forecaster import fit_encoding_and_models
from shelfcast.models.tuning import Spec
from shelfcast.operators.calendar import MAX_CALENDAR_DAYS
from shelfcast.operators.evaluation import residual
from shelfcast.operators.splits import get_holdout_rows, get_training_rows
from shelfcast.runtime.bounded import collect_bounded, create_small_dataframe
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY
from shelfcast.sources.snapshots import SnapshotTable

# A week is flagged as drift if its mean residual is more than this many standard errors from 0.
DRIFT_STANDARD_ERRORS = 2.0

REPORT_SCHEMA = """week_start date, model_version int, n_fit bigint, n_scored bigint,
    mean_residual double, rmse_log double, frozen_rmse_log double, is_drift boolean"""


def replay_with_retraining(
    features: DataFrame,
    spec: Spec,
    output_dir: str,
    drift_threshold: float = DRIFT_STANDARD_ERRORS,
) -> DataFrame:
    """Report each holdout week's model version, error metrics, baseline RMSE and drift flag.

    Version 1, the baseline, is fitted on the training rows. When a week drifts, a new version is
    fitted on all rows through that week and serves from the following week. Models are saved to
    ``<output_dir>/versions/<n>``, and every forecast with its actual sales to ``<output_dir>/log``.
    ``drift_threshold`` is measured in standard errors.
    """
    spark = features.sparkSession
    week = F.col("week_start")
    train_df = get_training_rows(features)
    future_df = get_holdout_rows(features)
    forecast_log = SnapshotTable(spark, f"{output_dir}/log")
    report_rows = []
    baseline_rmse = {}
    version = 1
    while True:
        (model,) = fit_encoding_and_models(train_df, {"model": spec}).values()
        scored_df = _save_and_score(
            model, f"{output_dir}/versions/{version}", future_df
        )
        weekly_errors = _collect_weekly_errors(scored_df, drift_threshold)
        baseline_rmse = baseline_rmse or {
            row.week_start: row.rmse_log for row in weekly_errors
        }
        served_errors = weekly_errors[
            : next((n for n, row in enumerate(weekly_errors, 1) if row.is_drift), None)
        ]
        for row in served_errors:
            version_info = row.week_start, version, model.encoding.n_rows
            report_rows.append(
                (*version_info, *row[1:-1], baseline_rmse[row.week_start], row.is_drift)
            )
        served_weeks = [row.week_start for row in served_errors]
        forecasts = scored_df.filter(week.isin(served_weeks)).withColumn(
            "model_version", F.lit(version)
        )
        forecast_log.replace({"week_start": served_weeks}, forecasts)
        if not served_errors or not served_errors[-1].is_drift:
            return create_small_dataframe(spark, report_rows, REPORT_SCHEMA)
        train_df = features.filter(week <= served_weeks[-1])
        future_df = features.filter(week > served_weeks[-1])
        version += 1


def _save_and_score(model: FittedModel, path: str, df: DataFrame) -> DataFrame:
    """Save the model and score all remaining weeks in one job, even if it only serves the first few."""
    scored_df = model.transform(df).select(
        *PANEL_KEY, "unit_sales", TARGET_COL, "pred_log"
    )
    jobs = lambda: model.save(path), lambda: materialize(scored_df, "scores")
    return run_concurrently(df.sparkSession, *jobs)[1]


def _collect_weekly_errors(scored_df: DataFrame, drift_threshold: float) -> list:
    n_scored = F.count("*")
    mean_residual = F.avg(residual())
    rmse_log = rmse(residual())
    is_drift = F.abs(mean_residual) > drift_threshold * rmse_log / F.sqrt(n_scored)
    agg_exprs = [
        n_scored,
        mean_residual,
        rmse_log.alias("rmse_log"),
        is_drift.alias("is_drift"),
    ]
    weekly_df = scored_df.groupBy("week_start").agg(*agg_exprs)
    return sorted(collect_bounded(weekly_df, MAX_CALENDAR_DAYS, "weeks"))
