"""Tests for serving stored models: all model types, reuse without refitting, and panel updates."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.models import FittedModel
from shelfcast.models.encoding import (
    PROMO_FEATURES,
    SALES_FEATURES,
    SEASON_FEATURES,
    TARGET_COL,
)
from shelfcast.models.forecaster import fit_encoding_and_models
from shelfcast.models.tuning import DEFAULT_SPECS, FINAL_MODEL
from shelfcast.operators import prices
from shelfcast.plans import serving
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.forecasting import save_default_params
from shelfcast.plans.retraining import replay_with_retraining
from shelfcast.queries import forecasts
from shelfcast.queries.panel_sql import PANEL_FEED_MERGE, WEEKLY_PANEL_BUILD
from shelfcast.sources.snapshots import SnapshotTable
from tests import dense, made_up_chain
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def compute_reference_forecasts(model, features: pd.DataFrame) -> pd.DataFrame:
    """Return log-scale predictions for all valid scenarios, ordered by scenario and step."""
    history_by_series = dict(list(features.groupby(["dept_id", "store_id"])))
    rows = []
    for scenario in (
        made_up_chain.tables()["discount_scenarios"].sort_by("scenario_id").to_pylist()
    ):
        history, schedule = (
            history_by_series.get((scenario["dept_id"], scenario["store_id"])),
            scenario["discount_schedule"],
        )
        if (
            history is not None
            and schedule
            and all(x is not None and 0 <= x <= 1 for x in schedule)
        ):
            for step, pred_log in enumerate(
                dense.forecast(model, history, schedule), 1
            ):
                week = history.week_start.max() + pd.Timedelta(weeks=step)
                rows.append(
                    (scenario["scenario_id"], step, week, schedule[step - 1], pred_log)
                )
    return pd.DataFrame(
        rows, columns=["scenario_id", "step", "week_start", "discount", "pred_log"]
    )


def with_predicted_units(
    predictions: pd.DataFrame, features: pd.DataFrame, fit_fn, suffix: str = ""
) -> pd.DataFrame:
    train, holdout = dense.split(features)
    offsets = [
        0,
        *(holdout[TARGET_COL] - fit_fn(train).predict(holdout)).quantile([0.1, 0.9]),
    ]
    column_names = [
        name + suffix for name in ("forecast_units", "lower_80", "upper_80")
    ]
    unit_columns = {
        name: np.expm1(predictions.pred_log + offset)
        for name, offset in zip(column_names, offsets)
    }
    return predictions.assign(**unit_columns).drop(columns=["discount", "pred_log"])


def test_stored_model_is_reused_and_forecasts_from_updated_panel(
    spark, chain_dir, chain_features
):
    merged_df = spark.createDataFrame(run_sql(PANEL_FEED_MERGE, chain_dir)).drop(
        "change_kind"
    )
    model = dense.final_model(chain_features)
    requests = [
        (chain_features, "fitted", False),
        (chain_features, "stored", False),
        (build_feature_table(merged_df).orderBy(dense.KEY).toPandas(), "stored", True),
    ]
    expected = pd.concat(
        with_predicted_units(
            compute_reference_forecasts(model, features),
            chain_features,
            dense.final_model,
        ).assign(request_no=request_no, model_origin=origin, model_is_stale=is_stale)
        for request_no, (features, origin, is_stale) in enumerate(requests, 1)
    )
    result = forecasts.forecast_refresh_run(spark, chain_dir)
    assert_same_rows(result, expected[result.columns], 1e-7)


def test_refresh_reads_raw_prices_once(spark, chain_dir, monkeypatch):
    call_results = []
    original_slotted_prices = prices.slotted_prices

    def spy_slotted_prices(*args):
        call_results.append(original_slotted_prices(*args))
        return call_results[-1]

    monkeypatch.setattr(prices, "slotted_prices", spy_slotted_prices)
    result = forecasts.forecast_refresh_run(spark, chain_dir)
    assert collect_sorted_rows(result.select("request_no").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert len(call_results) == 1


def test_all_stored_models_match_reference_forecasts(spark, chain_dir, chain_features):
    result = forecasts.stored_models_forecast_run(spark, chain_dir).orderBy(
        "scenario_id", "step"
    )
    exact_fit_fns = {
        "linear": lambda pdf: dense.DenseLinearModel(
            dense.DenseDesignMatrix(pdf), pdf, 0
        ),
        "ridge": lambda pdf: dense.DenseLinearModel(
            dense.DenseDesignMatrix(pdf), pdf, 10
        ),
        "poly_ridge": dense.final_model,
    }
    for name, fit_fn in exact_fit_fns.items():
        reference = compute_reference_forecasts(fit_fn(chain_features), chain_features)
        expected = with_predicted_units(reference, chain_features, fit_fn, f"_{name}")
        assert_same_rows(result.select(*expected.columns), expected, 1e-6)

    (train, holdout), design = dense.split(chain_features), dense.DenseDesignMatrix(
        chain_features
    )
    svr_tolerance = (
        dense.rmse(
            holdout[TARGET_COL] - exact_fit_fns["linear"](train).predict(holdout)
        )
        / 2
    )
    approximate_cases = {
        "lasso": (
            dense.DenseLinearModel(design, chain_features, 0.001, lasso=True),
            0.005,
        )
    }
    for name in ("svr_rbf", "svr_poly"):
        approximate_cases[name] = (
            dense.AdmmSvr(design, chain_features, DEFAULT_SPECS[name]),
            svr_tolerance,
        )
    for name, (model, tolerance) in approximate_cases.items():
        reference = compute_reference_forecasts(model, chain_features)
        log_diffs = (
            np.log1p(result.toPandas()[f"forecast_units_{name}"]) - reference.pred_log
        )
        assert (
            dense.rmse(
                log_diffs[(reference.step == 1) & (reference.discount == 0)].to_numpy()
            )
            <= tolerance
        )


@pytest.mark.parametrize("name", ["lasso", "svr_poly"])
def test_save_load_round_trip_preserves_predictions(
    spark, chain_features, tmp_path, name
):
    features_df = spark.createDataFrame(chain_features)
    model = fit_encoding_and_models(
        features_df.where("store_id != 'TX_2'"), {name: DEFAULT_SPECS[name]}
    )[name]
    model.save(str(tmp_path))
    loaded_model = FittedModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.transform(features_df), model.transform(features_df), 0
    )


def test_registry_fits_once_and_reports_staleness(spark, chain_dir, tmp_path, caplog):
    panel_table = SnapshotTable(spark, f"{tmp_path}/panel")
    params_store = save_default_params(spark, f"{tmp_path}/params")
    panel_df = panel_table.write(
        spark.createDataFrame(run_sql(WEEKLY_PANEL_BUILD, chain_dir))
    )
    registry = serving.ModelRegistry(spark, f"{tmp_path}/models", panel_table.path)
    spark.range(1).write.parquet(
        SnapshotTable(spark, f"{tmp_path}/models/ridge").next_folder()
    )
    with pytest.raises(MissingInputError, match="no model ridge; stored are: none"):
        registry.serve("ridge")
    assert registry.serve("ridge", params_store).origin == "fitted"

    panel_table.write(
        panel_df.repartition(3).withColumn("revenue", F.col("revenue") * (1 + 1e-15))
    )
    reused_model = registry.serve("ridge", params_store)
    assert (reused_model.origin, reused_model.is_stale, caplog.text) == (
        "stored",
        False,
        "",
    )

    panel_table.write(panel_df.where("store_id != 'TX_1'"))
    params_store.save({"ridge": {"alpha": 1.0}})
    stale_model = registry.serve("ridge", params_store)
    assert (
        stale_model.is_stale
        and stale_model.forecaster.seeds.where("store_id = 'TX_1'").isEmpty()
    )
    assert (
        "panel has changed" in caplog.text
        and "settings of ridge have changed" in caplog.text
    )
    with pytest.raises(MissingInputError, match="without lower_70"):
        registry.serve("ridge", levels=[70])


def test_explanations_match_per_term_contributions(spark, chain_dir, chain_features):
    model = dense.final_model(chain_features)
    explanations = []
    calendar_features = (*SEASON_FEATURES, "has_event_days", "snap_days_in_week")
    feature_groups = PROMO_FEATURES, SALES_FEATURES, calendar_features
    term_names = model.design.names
    n_main_effects = len(model.design.names) - len(model.design.pairs)

    class ContributionRecorder:
        def predict(self, row):
            contributions = model.design.matrix(row)[0] * model.weights
            attributions = contributions[:n_main_effects].copy()
            for feature_indices in np.transpose(model.design.pairs):
                np.add.at(
                    attributions, feature_indices, contributions[n_main_effects:] / 2
                )
            attributions = pd.Series(attributions, term_names[:n_main_effects])
            group_totals = [attributions[list(group)].sum() for group in feature_groups]
            _, *top_term = min(
                zip(-np.abs(contributions).round(6), term_names, contributions)
            )
            if abs(pred_log := model.predict(row)[0]) <= 20:
                group_totals.append(attributions.sum() - sum(group_totals))
                explanations.append(
                    (pred_log, model.intercept, *group_totals, *top_term)
                )
            return [pred_log]

    reference = compute_reference_forecasts(
        ContributionRecorder(), chain_features
    ).dropna()
    expected_rows = [
        (*key, *explanation)
        for *key, explanation in zip(
            reference.scenario_id, reference.step, explanations
        )
    ]
    result = forecasts.forecast_explanations(spark, chain_dir)
    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns), 1e-7)


def test_drift_triggers_retraining_and_new_model_version(
    spark, chain_features, tmp_path
):
    weeks = sorted(set(dense.split(chain_features)[1].week_start))[:5]
    features = chain_features[chain_features.week_start <= weeks[-1]].copy()
    features.loc[features.week_start.isin([weeks[1], weeks[-1]]), TARGET_COL] += 1
    train = dense.split(features)[0]
    version = 1
    expected_rows = []
    model = frozen_model = dense.final_model(train)
    for week in weeks:
        week_features = features[features.week_start == week]
        errors, frozen_errors = (
            week_features[TARGET_COL] - m.predict(week_features)
            for m in (model, frozen_model)
        )
        is_drift = abs(errors.mean()) > 2 * dense.rmse(errors) / np.sqrt(
            len(week_features)
        )
        metrics = errors.mean(), dense.rmse(errors), dense.rmse(frozen_errors)
        expected_rows.append(
            (week, version, len(train), len(week_features), *metrics, is_drift)
        )
        if is_drift:
            train = features[features.week_start <= week]
            version = version + 1
            model = dense.final_model(train)

    features_df = spark.createDataFrame(features)
    result = replay_with_retraining(
        features_df, DEFAULT_SPECS[FINAL_MODEL], str(tmp_path)
    )

    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns))
    assert 3 <= version <= 5
    grouped_log = (
        SnapshotTable(spark, f"{tmp_path}/log")
        .read()
        .groupBy("week_start", "model_version")
    )
    assert collect_sorted_rows(grouped_log.count()) == [
        (*row[:2], row[3]) for row in expected_rows
    ]
    latest_model = FittedModel.load(spark, f"{tmp_path}/versions/{version}")
    assert latest_model.encoding.n_rows == len(features)
