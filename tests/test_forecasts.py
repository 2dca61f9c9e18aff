"""Tests that batch forecasts match a dense reference model run on one scenario at a time."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfcast.errors import MissingInputError
from shelfcast.models.encoding import SALES_FEATURES, TARGET_COL
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.interpretation import CURRENT_PROMO_FEATURES
from shelfcast.models.recursion import carried_lags, exact_lags
from shelfcast.models.ridge import RidgeSpec
from shelfcast.models.tuning import DEFAULT_SPECS, FINAL_MODEL
from shelfcast.plans.end_to_end import STAGES, ForecastPipeline
from shelfcast.plans.forecasting import load_final_spec
from shelfcast.plans.panel import build_panel
from shelfcast.queries import forecasts
from shelfcast.queries.exploration_sql import PROMO_LIFT
from shelfcast.sources.stores import ParamsStore
from tests import dense, made_up_chain
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def deployed(chain_features):
    return dense.final_model(chain_features)


@pytest.fixture(scope="module")
def series(chain_features):
    return dict(list(chain_features.groupby(["dept_id", "store_id"])))


@pytest.fixture(scope="module")
def residuals(chain_features) -> pd.DataFrame:
    train, holdout = dense.split(chain_features)
    return holdout.assign(
        residual=holdout[TARGET_COL] - dense.final_model(train).predict(holdout)
    )


@pytest.fixture(scope="module")
def requests(series) -> list[tuple]:
    """Return the ID, series key, discount schedule and expected status of each scenario."""
    rows = []
    for row in made_up_chain.tables()["discount_scenarios"].to_pylist():
        key, schedule = (row["dept_id"], row["store_id"]), row["discount_schedule"]
        is_valid = schedule is not None and all(
            x is not None and 0 <= x <= 1 for x in schedule
        )
        status = (
            "bad_schedule"
            if not is_valid
            else "ok" if key in series else "unknown_series"
        )
        rows.append((row["scenario_id"], key, schedule, status))
    return rows


def test_residual_quantiles(spark, chain_dir, residuals):
    values = residuals.residual
    expected = {
        "n_holdout": len(values),
        "mean_residual": values.mean(),
        "std_residual": values.std(ddof=0),
    }
    expected |= {f"q{pct:02d}": values.quantile(pct / 100) for pct in (5, 10, 90, 95)}
    assert_same_rows(
        forecasts.residual_quantiles(spark, chain_dir), pd.DataFrame([expected])
    )


def test_interval_coverage(spark, chain_dir, residuals):
    lower, upper = residuals.residual.quantile([0.1, 0.9])
    flagged = residuals.assign(
        covered=residuals.residual.between(lower - 1e-9, upper + 1e-9)
    )
    expected = flagged.groupby("dept_id", as_index=False).agg(
        n_holdout=("covered", "size"),
        n_covered=("covered", "sum"),
        coverage_pct=("covered", lambda covered: 100 * covered.mean()),
        dept_q10=("residual", lambda values: values.quantile(0.1)),
        dept_q90=("residual", lambda values: values.quantile(0.9)),
    )
    assert_same_rows(forecasts.interval_coverage_by_dept(spark, chain_dir), expected)


def test_deployment_refit(spark, chain_dir, chain_features, deployed):
    fitted = deployed.predict(chain_features)
    expected = chain_features[[*dense.KEY, "unit_sales"]]
    expected = expected.assign(fitted_log=fitted, fitted_units=np.expm1(fitted))
    assert_same_rows(forecasts.deployment_model_refit(spark, chain_dir), expected)


@pytest.mark.parametrize("exact", [False, True])
def test_scenario_forecasts(
    spark, chain_dir, deployed, series, residuals, requests, exact
):
    offsets = [0, *residuals.residual.quantile([0.1, 0.9])]
    rows = []
    for scenario_id, key, schedule, status in requests:
        if status == "ok":
            for step, log_pred in enumerate(
                dense.forecast(deployed, series[key], schedule, exact), 1
            ):
                week = series[key].week_start.max() + timedelta(weeks=step)
                rows.append(
                    (
                        scenario_id,
                        step,
                        *key,
                        week,
                        schedule[step - 1],
                        *np.expm1(log_pred + offsets),
                    )
                )
    query = (
        forecasts.scenario_forecast_exact_lags
        if exact
        else forecasts.scenario_forecast_run
    )
    measures = ["discount_depth", "forecast_units", "lower_80", "upper_80"]
    expected = pd.DataFrame(
        rows, columns=["scenario_id", "step", *dense.KEY, *measures]
    )
    assert_same_rows(query(spark, chain_dir), expected, 1e-7)


def test_scenario_uplift(spark, chain_dir, deployed, series, requests):
    rows = []
    for scenario_id, key, schedule, status in requests:
        if status == "ok" and schedule:
            scenario_units, baseline_units = (
                np.expm1(dense.forecast(deployed, series[key], discounts)).sum()
                for discounts in (schedule, [0.0] * len(schedule))
            )
            ratio = scenario_units / baseline_units if baseline_units > 0 else None
            rows.append(
                (
                    scenario_id,
                    *key,
                    len(schedule),
                    scenario_units,
                    baseline_units,
                    ratio,
                )
            )
    result = forecasts.scenario_uplift(spark, chain_dir).toArrow()
    assert_same_rows(result, pd.DataFrame(rows, columns=result.column_names), 1e-7)
    ratios = result.to_pandas().set_index("scenario_id").uplift_ratio
    no_discount_ids = [
        n
        for n, _, discounts, status in requests
        if (discounts, status) == ([0.0] * 4, "ok")
    ]
    assert set(ratios[no_discount_ids]) == {1}


def test_standard_schedules(spark, chain_dir, deployed, series):
    schedules = [[0, 0, 0, 0], [0, 0.15, 0, 0.15], [0, 0.2, 0.2, 0], [0.3] * 4]
    rows = []
    for key, history in series.items():
        units = np.expm1(
            [dense.forecast(deployed, history, schedule) for schedule in schedules]
        )
        for step in range(1, 5):
            week = history.week_start.max() + timedelta(weeks=step)
            rows.append((*key, step, week, *units[:, step - 1]))
    result = forecasts.scenario_comparison(spark, chain_dir)
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))


def test_promotion_effects(spark, chain_dir, chain_features, deployed):
    promo_rows = chain_features[chain_features.promo_share > 0]
    fitted = np.expm1(deployed.predict(promo_rows))
    baseline = np.expm1(
        deployed.predict(
            promo_rows.assign(**dict.fromkeys(CURRENT_PROMO_FEATURES, 0.0))
        )
    )
    weekly_increments = promo_rows[[*dense.KEY, "unit_sales", "promo_share"]].assign(
        fitted_units=fitted,
        baseline_units=baseline,
        incremental_units=fitted - baseline,
    )
    assert_same_rows(
        forecasts.promotion_increments(spark, chain_dir), weekly_increments
    )

    totals = weekly_increments.groupby("dept_id", as_index=False).agg(
        n_promo_cells=("fitted_units", "size"),
        fitted_units=("fitted_units", "sum"),
        baseline_units=("baseline_units", "sum"),
    )
    naive_lift = (
        run_sql(PROMO_LIFT, chain_dir).to_pandas().set_index("dept_id").lift_pct
    )
    expected = totals.assign(
        adjusted_lift_pct=100 * (totals.fitted_units / totals.baseline_units - 1),
        naive_lift_pct=totals.dept_id.map(naive_lift),
    )
    main_depts = expected[expected.dept_id.isin(made_up_chain.DEPARTMENTS)]
    assert (main_depts.adjusted_lift_pct > 0).all()
    assert_same_rows(forecasts.adjusted_promo_lift(spark, chain_dir), expected)


def test_recursive_backtest(spark, chain_dir, chain_features, series):
    model = dense.final_model(dense.split(chain_features)[0])
    error_rows = []
    for train, holdout in map(dense.split, series.values()):
        history = list(train.unit_sales)
        for horizon in range(len(holdout) if len(train) >= 12 else 0):
            row = holdout[horizon : horizon + 1]
            recursive_row = row.assign(
                **dict(
                    zip(
                        SALES_FEATURES,
                        np.log1p(dense.compute_expected_lag_features(history)),
                    )
                )
            )
            (log_pred,), (one_step_pred,), actual = (
                model.predict(recursive_row),
                model.predict(row),
                row[TARGET_COL].item(),
            )
            history.append(np.expm1(log_pred))
            error_rows.append(
                (
                    horizon + 1,
                    actual - log_pred,
                    np.expm1(actual) - history[-1],
                    actual - one_step_pred,
                )
            )
    errors = pd.DataFrame(
        error_rows, columns=["horizon", "rmse_log", "rmse_raw", "one_step_rmse_log"]
    )
    expected = errors.groupby("horizon").agg(dense.rmse)
    expected.insert(0, "n_scored", errors.groupby("horizon").size())
    assert_same_rows(
        forecasts.recursive_holdout_backtest(spark, chain_dir), expected.reset_index()
    )


def test_diverging_forecast_is_null_for_all_remaining_steps(
    spark, chain_features, series
):
    schedule = [0.0, 0.1, 1.0, 1.0, 1.0, 0.0, 0.0]
    key = ("FOODS_A", "TX_1")
    forecaster = Forecaster.fit(
        spark.createDataFrame(chain_features), RidgeSpec(0.001, degree=2)
    )
    expected = dense.forecast(
        dense.final_model(chain_features, 0.001, False), series[key], schedule
    )
    assert np.isfinite(expected[0]) and np.isnan(expected[-1])

    result = forecaster.forecast_series(*key, schedule).orderBy("step").toPandas()

    np.testing.assert_allclose(np.log1p(result.forecast_units), expected, rtol=1e-4)
    assert list(result.lower_80.isna()) == list(np.isnan(expected))
    with pytest.raises(ValueError, match="unknown_series"):
        forecaster.forecast_series("FOODS_A", "nowhere", [0.1])
    with pytest.raises(ValueError, match="bad_schedule"):
        forecaster.forecast_series(*key, [15])


def test_prediction_interval_is_null_without_training_weeks(spark, chain_features):
    holdout_df = spark.createDataFrame(dense.split(chain_features)[1])
    forecaster = Forecaster.fit(holdout_df, DEFAULT_SPECS[FINAL_MODEL])
    result = forecaster.forecast_series("FOODS_A", "TX_1", [0.1])
    assert dict(result.dtypes)["lower_80"] == "double"
    (row,) = result.collect()
    assert row.forecast_units > 0 and row.lower_80 is None and row.upper_80 is None


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (carried_lags, [[200, 120, 110, 130, 84.5833], [210, 200, 120, 160, 92.9167]]),
        (exact_lags, [[200, 120, 100, 132.5, 80.8333], [210, 200, 110, 160, 96.6667]]),
    ],
)
def test_lag_update_rules_match_hand_computed_values(rule, expected):
    recent_sales = np.arange(120.0, 0, -10)[None]
    lags = initial_lags = exact_lags(recent_sales)
    assert initial_lags.tolist() == [[120, 110, 90, 105, 65]]
    for forecast, expected_lags in zip((200, 210), expected):
        recent_sales = np.column_stack([[forecast], recent_sales[:, :-1]])
        lags = rule(recent_sales, lags, initial_lags)
        np.testing.assert_allclose(lags[0], expected_lags, atol=1e-4)


def test_load_final_spec_requires_stored_params(spark, tmp_path):
    store = ParamsStore(spark, str(tmp_path))
    store.save({"ridge": {"alpha": 1.0}})
    with pytest.raises(MissingInputError, match=FINAL_MODEL):
        load_final_spec(store)


def test_pipeline_forecasts_with_tuned_model(
    spark, chain_dir, chain_features, series, requests
):
    train, holdout = dense.split(chain_features)

    def compute_cv_rmse(params: tuple[float, bool]) -> float:
        design = dense.DenseDesignMatrix(train, 2, params[1])
        return dense.compute_fold_rmses(
            train, lambda rows: dense.DenseLinearModel(design, rows, params[0])
        ).mean()

    best_params = min(
        [
            (10.0**n, interaction_only)
            for interaction_only in (False, True)
            for n in range(-1, 4)
        ],
        key=compute_cv_rmse,
    )
    errors = holdout[TARGET_COL] - dense.final_model(train, *best_params).predict(
        holdout
    )
    offsets = errors.quantile([0.1, 0.9])
    model = dense.final_model(chain_features, *best_params)
    rows = []
    for scenario_id, key, schedule, status in requests:
        log_preds = (
            dense.forecast(model, series[key], schedule)
            if status == "ok"
            else np.array([])
        )
        is_complete = len(log_preds) and not np.isnan(log_preds).any()
        totals = (
            [np.expm1(log_preds).sum(), *np.expm1(log_preds[0] + offsets)]
            if is_complete
            else [None] * 3
        )
        rows.append((scenario_id, status, len(log_preds), *totals, *best_params))
    result = forecasts.raw_to_forecast_run(spark, chain_dir)
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns), 1e-7)


def test_pipeline_reruns_only_incomplete_and_stale_stages(spark, tmp_path, caplog):
    data_dir = made_up_chain.write(tmp_path / "data", made_up_chain.tables())
    pipeline = ForecastPipeline(spark, data_dir, str(tmp_path / "run"))
    assert pipeline.run(until="features") == ["panel", "features"]
    spark.range(1).write.parquet(pipeline.tables["tuning"].next_folder())
    assert pipeline.run() == ["tuning", "forecasts"]
    assert pipeline.run() == []
    initial_summary = pipeline.summary().toArrow()

    build_panel(spark, data_dir, pipeline.tables["panel"].path)
    assert pipeline.run() == list(STAGES[1:])
    assert_same_rows(pipeline.summary(), initial_summary)

    scenario_subset = made_up_chain.tables()["discount_scenarios"][:5]
    made_up_chain.write(tmp_path / "data", {"discount_scenarios": scenario_subset})
    assert pipeline.run() == ["forecasts"]

    assert "out of date" not in caplog.text
    prices = made_up_chain.tables()["sell_prices"][9:]
    made_up_chain.write(tmp_path / "data", {"sell_prices": prices})
    assert pipeline.run() == [] and "build it anew: sell_prices changed" in caplog.text
