"""Queries for the final model's discount scenario forecasts and their evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import explanation, interpretation
from shelfcast.models.forecaster import (
    Forecaster,
    holdout_residuals,
    recursive_backtest,
)
from shelfcast.models.ridge import fit_with_encoding
from shelfcast.models.tuning import DEFAULT_SPECS, FINAL_MODEL
from shelfcast.operators import evaluation, lift, scenarios
from shelfcast.operators.reshape import union_by_name
from shelfcast.operators.splits import get_training_rows
from shelfcast.plans import forecasting, retraining, serving
from shelfcast.plans.end_to_end import ForecastPipeline
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.feed import merge_feed
from shelfcast.plans.panel import build_panel
from shelfcast.queries.common import (
    PANEL_KEY_SCHEMA,
    double_columns_ddl,
    empty_on_insufficient_history,
    materialize_features,
    materialize_panel,
)
from shelfcast.runtime.scratch import materialize, new_scratch_path
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY, to_ddl
from shelfcast.sources.stores import ParamsStore
from shelfcast.sources.tables import read_table, require_table_path

_FINAL_SPEC = DEFAULT_SPECS[FINAL_MODEL]
_FORECAST_SCHEMA = (
    f"scenario_id bigint, step int, {PANEL_KEY_SCHEMA}, "
    + double_columns_ddl("discount_depth", "forecast_units", "lower_80", "upper_80")
)
_FORECAST_UNIT_COLUMNS = ("forecast_units", "lower_80", "upper_80")


def _materialize_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    residuals = holdout_residuals(
        materialize_features(spark, data_dir), {FINAL_MODEL: _FINAL_SPEC}
    )
    return materialize(residuals[FINAL_MODEL], "residuals")


def _forecast_scenarios(spark: SparkSession, data_dir: str, lag_rule: str) -> DataFrame:
    work_dir = new_scratch_path(spark, "forecast")
    return forecasting.run_scenario_forecast(
        spark,
        panel_path=f"{work_dir}/panel",
        scenarios_path=require_table_path(spark, data_dir, "discount_scenarios"),
        output=work_dir,
        params=forecasting.save_default_params(spark, f"{work_dir}/params"),
        data_dir=data_dir,
        lag_rule=lag_rule,
    )


def _write_panel_and_params(
    spark: SparkSession, data_dir: str, work_dir: str, keep_prices: bool = False
) -> ParamsStore:
    """Write the panel and default parameters to ``work_dir`` and return the parameter store."""
    return run_concurrently(
        spark,
        lambda: build_panel(spark, data_dir, f"{work_dir}/panel", keep_prices),
        lambda: forecasting.save_default_params(spark, f"{work_dir}/params"),
    )[1]


def series_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each series, used to initialize its forecasts."""
    return scenarios.build_series_seeds(materialize_features(spark, data_dir)).drop(
        "recent_units"
    )


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar and promotion features for each future week of every valid scenario."""
    seeds = materialize(series_seed(spark, data_dir), "seeds")
    validated_df = scenarios.validate_scenarios(
        read_table(spark, data_dir, "discount_scenarios"), seeds
    )
    forecasting.quarantine_scenarios(validated_df, new_scratch_path(spark, "scenarios"))
    return scenarios.explode_scenario_weeks(
        scenarios.get_accepted_scenarios(validated_df)
    )


@empty_on_insufficient_history(
    "n_holdout bigint, "
    + double_columns_ddl(
        "mean_residual", "std_residual", *evaluation.INTERVAL_QUANTILES
    )
)
def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the final model's pooled holdout residuals, which set prediction interval width."""
    return evaluation.residual_summary(_materialize_residuals(spark, data_dir))


@empty_on_insufficient_history(
    "dept_id string, n_holdout bigint, n_covered bigint, "
    + double_columns_ddl("coverage_pct", "dept_q10", "dept_q90")
)
def interval_coverage_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's coverage by the pooled 80% interval and its residual quantiles."""
    return evaluation.interval_coverage_by_dept(_materialize_residuals(spark, data_dir))


@empty_on_insufficient_history(
    f"{PANEL_KEY_SCHEMA}, unit_sales bigint, {double_columns_ddl('fitted_log', 'fitted_units')}"
)
def deployment_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the final model on the full history and return its in-sample predictions."""
    work_dir = new_scratch_path(spark, "deployment")
    features, params = run_concurrently(
        spark,
        lambda: materialize_features(spark, data_dir),
        lambda: forecasting.save_default_params(spark, f"{work_dir}/params"),
    )
    model = forecasting.refit_for_deployment(features, params, f"{work_dir}/model")
    return model.transform(features).selectExpr(
        *PANEL_KEY,
        "unit_sales",
        "pred_log AS fitted_log",
        "expm1(pred_log) AS fitted_units",
    )


@empty_on_insufficient_history(_FORECAST_SCHEMA)
def scenario_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units with 80% prediction intervals for every valid scenario."""
    return _forecast_scenarios(spark, data_dir, lag_rule="carried")


@empty_on_insufficient_history(_FORECAST_SCHEMA)
def scenario_forecast_exact_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scenarios with exact lags and rolling means, not the planners' approximation."""
    return _forecast_scenarios(spark, data_dir, lag_rule="exact")


@empty_on_insufficient_history(
    "dept_id string, store_id string, step int, week_start date, "
    + double_columns_ddl(*scenarios.STANDARD_SCHEDULES)
)
def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts for the four standard discount schedules per department and store."""
    return Forecaster.fit(
        materialize_features(spark, data_dir), _FINAL_SPEC, levels=()
    ).compare()


@empty_on_insufficient_history(
    "scenario_id bigint, dept_id string, store_id string, n_weeks int, "
    + double_columns_ddl("planned_units", "baseline_units", "uplift_ratio")
)
def scenario_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each submitted schedule's uplift over a no-promotion baseline for the same weeks."""
    forecaster = Forecaster.fit(
        materialize_features(spark, data_dir), _FINAL_SPEC, levels=()
    )
    return forecaster.uplift(
        forecaster.screen(read_table(spark, data_dir, "discount_scenarios"))
    )


@empty_on_insufficient_history(
    "dept_id string, n_promo_cells bigint, "
    + double_columns_ddl(
        "fitted_units", "baseline_units", "adjusted_lift_pct", "naive_lift_pct"
    )
)
def adjusted_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's covariate-adjusted promotion lift with its naive lift."""
    panel = materialize_panel(spark, data_dir)
    features = build_feature_table(panel)
    effects = interpretation.estimate_promotion_effects(
        fit_with_encoding(features, _FINAL_SPEC), features
    )
    naive_lift = lift.promo_lift(panel).selectExpr(
        "dept_id", "lift_pct AS naive_lift_pct"
    )
    return interpretation.adjusted_lift(effects).join(naive_lift, "dept_id")


@empty_on_insufficient_history(
    f"{PANEL_KEY_SCHEMA}, unit_sales bigint, "
    + double_columns_ddl(
        "promo_share", "fitted_units", "baseline_units", "incremental_units"
    )
)
def promotion_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental units for each promoted department-week using the final model."""
    features = materialize_features(spark, data_dir)
    effects = interpretation.estimate_promotion_effects(
        fit_with_encoding(features, _FINAL_SPEC), features
    )
    incremental_units = (F.col("fitted_units") - F.col("baseline_units")).alias(
        "incremental_units"
    )
    return effects.select(
        *PANEL_KEY,
        "unit_sales",
        "promo_share",
        "fitted_units",
        "baseline_units",
        incremental_units,
    )


@empty_on_insufficient_history(
    "horizon int, n_scored bigint, "
    + double_columns_ddl("rmse_log", "rmse_raw", "one_step_rmse_log")
)
def recursive_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the final model recursively and report holdout error by forecast horizon."""
    features = materialize_features(spark, data_dir)
    return recursive_backtest(
        features, fit_with_encoding(get_training_rows(features), _FINAL_SPEC)
    )


@empty_on_insufficient_history(f"""scenario_id bigint, status string, n_weeks int,
    {double_columns_ddl("total_units", "first_lower_80", "first_upper_80")},
    alpha double, interaction_only boolean""")
def raw_to_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, including tuning, and summarize each scenario's result.

    Tuning and forecasting are separate runs that share an output directory, as they would be under
    a scheduler. The second run resumes after the stages completed by the first.
    """
    output_dir = new_scratch_path(spark, "run")
    ForecastPipeline(spark, data_dir, output_dir).run(until="tuning")
    resumed_pipeline = ForecastPipeline(spark, data_dir, output_dir)
    resumed_pipeline.run()
    return resumed_pipeline.summary()


@empty_on_insufficient_history(
    f"scenario_id bigint, step int, {to_ddl(explanation.EXPLANATION_FIELDS)}"
)
def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's promotion, sales, calendar and series contributions and top term."""
    forecaster = Forecaster.fit(
        materialize_features(spark, data_dir), _FINAL_SPEC, levels=()
    )
    return forecaster.explain(
        forecaster.screen(read_table(spark, data_dir, "discount_scenarios"))
    )


@empty_on_insufficient_history(
    f"""request_no int, scenario_id bigint, step int, week_start date, {double_columns_ddl(*_FORECAST_UNIT_COLUMNS)},
    model_origin string, model_is_stale boolean"""
)
def forecast_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all scenarios three times: from a cold start, from the saved model and after new sales.

    The requests share state only through the work directory, as separate processes would.
    """
    work_dir = new_scratch_path(spark, "serving")
    responses = []
    params = _write_panel_and_params(spark, data_dir, work_dir, keep_prices=True)
    panel_path = f"{work_dir}/panel"
    input_paths = (
        panel_path,
        f"{work_dir}/models",
        require_table_path(spark, data_dir, "discount_scenarios"),
    )
    for request_no in (1, 2, 3):
        if request_no == 3:
            merge_feed(
                spark, data_dir, read_table(spark, data_dir, "sales_feed"), panel_path
            )
        output_dir = f"{work_dir}/request-{request_no}"
        forecast_df, served_model = serving.serve_forecast_request(
            spark, *input_paths, output_dir, params=params
        )
        responses.append(
            forecast_df.select(
                F.lit(request_no).alias("request_no"),
                *("scenario_id", "step", "week_start", *_FORECAST_UNIT_COLUMNS),
                F.lit(served_model.origin).alias("model_origin"),
                F.lit(served_model.is_stale).alias("model_is_stale"),
            )
        )
    return union_by_name(responses)


@empty_on_insufficient_history(
    f"scenario_id bigint, step int, {PANEL_KEY_SCHEMA}, "
    + double_columns_ddl(
        *(
            f"{measure}_{name}"
            for name in serving.MODEL_NAMES
            for measure in _FORECAST_UNIT_COLUMNS
        )
    )
)
def stored_models_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every valid scenario, with intervals, using each of the six stored models."""
    work_dir = new_scratch_path(spark, "serving")
    params = _write_panel_and_params(spark, data_dir, work_dir)
    registry = serving.ModelRegistry(spark, f"{work_dir}/models", f"{work_dir}/panel")
    registry.deploy(serving.MODEL_NAMES, params, levels=(80,))
    scenarios_df = read_table(spark, data_dir, "discount_scenarios")
    return serving.serve_multi_model_forecasts(
        registry, serving.MODEL_NAMES, scenarios_df, work_dir
    )


@empty_on_insufficient_history(retraining.REPORT_SCHEMA)
def drift_retraining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdout week by week, retraining the final model whenever its residuals drift."""
    work_dir = new_scratch_path(spark, "retraining")
    return retraining.replay_with_retraining(
        materialize_features(spark, data_dir), _FINAL_SPEC, work_dir
    )
