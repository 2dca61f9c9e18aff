"""Test that landmark-based SVR approximates support vector regression on the full kernel matrix."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfcast.errors import NotConvergedError
from shelfcast.models.encoding import NUMERIC_FEATURES, TARGET_COL, FeatureEncoder
from shelfcast.models.kernels import Kernel, Landmarks, compute_scale_gammas
from shelfcast.models.quasi_newton import minimize
from shelfcast.models.svr import SvrSpec, fit_svr, validate_svr
from shelfcast.models.tuning import (
    DEFAULT_SPECS,
    PARAM_GRIDS,
    fit_models,
    spec_from_params,
)
from shelfcast.operators.splits import assign_week_blocks
from shelfcast.plans.training import KERNEL_MODELS, run_kernels
from shelfcast.queries import regression
from shelfcast.sources.stores import ModelStores
from tests import dense


def predictions(spark, model, pdf) -> np.ndarray:
    scored_pdf = model.transform(spark.createDataFrame(pdf)).toPandas()
    return pdf[dense.KEY].merge(scored_pdf).pred_log.to_numpy()


def compute_error_threshold(features, spec: SvrSpec) -> float:
    """Return 110% of the holdout RMSE of the exact SVR or linear baseline, whichever is worse."""
    train, holdout = dense.split(features)
    design = dense.DenseDesignMatrix(train)
    models = dense.AdmmSvr(design, train, spec), dense.DenseLinearModel(
        design, train, 0
    )
    return 1.1 * max(
        dense.rmse(holdout[TARGET_COL] - model.predict(holdout)) for model in models
    )


def test_fit_approximates_exact_svr_when_all_rows_are_landmarks(spark, chain_features):
    train, holdout = dense.split(chain_features)
    train_df = spark.createDataFrame(train)
    specs = [
        DEFAULT_SPECS["svr_rbf"],
        DEFAULT_SPECS["svr_poly"],
        SvrSpec("rbf", 1.0, 0.1),
    ]
    for model in fit_svr(
        train_df, FeatureEncoder().fit(train_df), specs, n_landmarks=len(train)
    ):
        exact_model = dense.AdmmSvr(dense.DenseDesignMatrix(train), train, model.spec)
        assert model.kernel.gamma == pytest.approx(exact_model.gamma)
        assert (
            dense.rmse(predictions(spark, model, train) - exact_model.predict(train))
            < 0.01
        )
        assert (
            dense.rmse(
                predictions(spark, model, holdout) - exact_model.predict(holdout)
            )
            < 0.02
        )


@pytest.fixture(scope="module")
def support_shares(spark, chain_dir) -> dict[str, tuple]:
    return {
        row[0]: row[1:]
        for row in regression.svr_support_share(spark, chain_dir).collect()
    }


@pytest.mark.parametrize("name", KERNEL_MODELS)
def test_scores_and_support_vectors(
    spark, chain_dir, chain_features, support_shares, name
):
    scores = getattr(regression, f"{name}_scores")(spark, chain_dir).toPandas()
    train, holdout = dense.split(
        scores.assign(error=scores[TARGET_COL] - scores.pred_log)
    )
    assert len(scores) == len(chain_features)
    assert dense.rmse(holdout.error) <= compute_error_threshold(
        chain_features, DEFAULT_SPECS[name]
    )
    assert list(train.is_support) == list(
        train.error.abs() >= DEFAULT_SPECS[name].epsilon
    )
    assert holdout.is_support.isna().all()
    support_stats = len(train), train.is_support.sum(), 100 * train.is_support.mean()
    assert support_shares[name] == pytest.approx(
        (DEFAULT_SPECS[name].epsilon, *support_stats)
    )


def test_fit_uses_non_landmark_rows_and_is_order_independent(spark, chain_features):
    train, holdout = dense.split(chain_features)

    def fit_and_predict(pdf, n_partitions):
        df = spark.createDataFrame(pdf).repartition(n_partitions)
        (model,) = fit_svr(df, FeatureEncoder().fit(df), [DEFAULT_SPECS["svr_rbf"]], 60)
        return model, predictions(spark, model, holdout)

    model, base_preds = fit_and_predict(train, 1)
    assert dense.rmse(holdout[TARGET_COL] - base_preds) <= compute_error_threshold(
        chain_features, model.spec
    )
    np.testing.assert_allclose(
        fit_and_predict(train[::-1], 5)[1], base_preds, atol=1e-6
    )

    diffs = (
        dense.DenseDesignMatrix(train).matrix(train)[:, None, :17]
        - model.landmarks.vectors[:, 1:18]
    )
    is_landmark = np.abs(diffs).max(axis=2).min(axis=1) < 1e-9
    assert is_landmark.sum() == 60
    shifted_train = train.assign(**{TARGET_COL: train[TARGET_COL] + ~is_landmark})
    assert np.mean(fit_and_predict(shifted_train, 1)[1] - base_preds) > 0.8


def test_cv_errors_approximate_exact_svr(spark, chain_features):
    train = dense.split(chain_features)[0]
    train_df = spark.createDataFrame(train)
    spec = SvrSpec("rbf", 1.0, 0.1, 0.01)
    errors = validate_svr(
        assign_week_blocks(train_df),
        FeatureEncoder().fit(train_df),
        [spec],
        5,
        len(train),
    )
    expected = dense.compute_fold_rmses(
        train,
        lambda fold_train: dense.AdmmSvr(
            dense.DenseDesignMatrix(train), fold_train, spec
        ),
    )
    np.testing.assert_allclose(errors[0], expected, rtol=0.03)


def test_run_kernels_saves_best_hyperparameters(
    spark, tmp_path, chain_dir, chain_features
):
    stores = ModelStores.at(spark, str(tmp_path))
    result = run_kernels(spark.createDataFrame(chain_features), stores).toPandas()
    ranking = (
        regression.kernel_cv_ranking(spark, chain_dir).toPandas().sort_values("place")
    )
    n_train, n_holdout = map(len, dense.split(chain_features))

    assert sorted(result.model_name) == sorted(KERNEL_MODELS)
    for row in result.itertuples():
        model_ranking = ranking[ranking.model_name == row.model_name]
        spec = spec_from_params(row.model_name, stores.params.settings(row.model_name))
        assert list(model_ranking.place) == list(range(1, 11))
        assert model_ranking.cv_rmse_log.round(6).is_monotonic_increasing
        assert spec == PARAM_GRIDS[row.model_name][model_ranking.candidate.iloc[0] - 1]
        assert (row.c, row.gamma, row.epsilon) == (
            spec.c,
            str(spec.gamma),
            spec.epsilon,
        )
        assert (row.n_tune, row.n_train, row.n_holdout) == (n_train, n_train, n_holdout)
        assert row.rmse_log <= compute_error_threshold(chain_features, spec)
    assert stores.predictions.read().count() == 2 * n_holdout


def test_converges_in_one_pass_when_target_is_within_epsilon_tube(
    spark, chain_features, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.svr_training._MAX_PASSES", 1)
    train = dense.split(chain_features)[0].assign(**{TARGET_COL: 2.4})
    train_df = spark.createDataFrame(train)
    (model,) = fit_svr(
        train_df, FeatureEncoder().fit(train_df), [DEFAULT_SPECS["svr_rbf"]], 20
    )
    np.testing.assert_allclose(predictions(spark, model, train), 2.4)


@pytest.mark.parametrize(
    ("name", "limit"),
    [("svr_rbf", "svr_training._MAX_PASSES"), ("lasso", "lasso._MAX_ITERATIONS")],
)
def test_fit_raises_when_not_converged(spark, chain_features, monkeypatch, name, limit):
    monkeypatch.setattr(f"shelfcast.models.{limit}", 1)
    features_df = spark.createDataFrame(chain_features)
    with pytest.raises(NotConvergedError):
        fit_models(
            features_df, FeatureEncoder().fit(features_df), {name: DEFAULT_SPECS[name]}
        )


def make_store_effect_features(n_stores: int, n_train_weeks: int) -> pd.DataFrame:
    """Generate synthetic rows whose target has a store effect independent of numeric features."""
    rng = np.random.default_rng(0)
    store_idx, week_idx = np.indices([n_stores, n_train_weeks + 8]).reshape(2, -1)
    pdf = pd.DataFrame(
        {name: rng.normal(size=len(store_idx)) for name in NUMERIC_FEATURES}
    )
    store_effect = rng.normal(0, 0.4, n_stores)[store_idx]
    noise = rng.normal(0, 0.19, len(store_idx))
    pdf[TARGET_COL] = 4 + 0.5 * pdf.log_unit_sales_lag1 + store_effect + noise
    return pdf.assign(
        unit_sales=np.expm1(pdf[TARGET_COL]).round().astype(int),
        dept_id="D",
        store_id=[f"S{idx:04d}" for idx in store_idx],
        state_id="CA",
        week_start=[date(2014, 1, 7) + timedelta(weeks=int(idx)) for idx in week_idx],
        split=np.where(week_idx < n_train_weeks, "train", "holdout"),
    )


def test_learns_store_effects_for_hundreds_of_stores(spark):
    train, holdout = dense.split(make_store_effect_features(400, 20))
    train_df = spark.createDataFrame(train)
    specs = [DEFAULT_SPECS[name] for name in KERNEL_MODELS]
    encoding = FeatureEncoder().fit(train_df)
    design = dense.DenseDesignMatrix(train)
    for model in fit_svr(train_df, encoding, specs):
        exact_preds = dense.CoordinateDescentSvr(design, train, model.spec).predict(
            holdout
        )
        holdout_rmse = dense.rmse(
            holdout[TARGET_COL] - predictions(spark, model, holdout)
        )
        assert holdout_rmse <= 1.1 * dense.rmse(holdout[TARGET_COL] - exact_preds)
        assert model.store_weights.where("own_weights[1] != 0").count() == 399
    assert validate_svr(assign_week_blocks(train_df), encoding, specs[:1])[0, -1] < 0.24


def test_tuning_uses_only_last_eighty_weeks(spark, tmp_path, monkeypatch):
    for name in KERNEL_MODELS:
        monkeypatch.setitem(PARAM_GRIDS, name, [DEFAULT_SPECS[name]])
    features = make_store_effect_features(4, 100)
    features.loc[
        features.week_start < date(2014, 1, 7) + timedelta(weeks=20), TARGET_COL
    ] += 3
    stores = ModelStores.at(spark, str(tmp_path))
    for row in run_kernels(spark.createDataFrame(features), stores).collect():
        assert (row.n_tune, row.n_train, row.n_holdout) == (320, 400, 32)
        assert row.cv_rmse_log < 0.6


def test_scale_gamma_is_computed_from_fold_training_rows(frame):
    rows = [(0, 0.0, [1.0, 2.0]), (1, 1.0, [1.0, 5.0]), (2, 1.0, [1.0, 100.0])]
    encoded_df = frame("block int, has_indicator double, vector array<double>", rows)
    expected = {1: 1 / (2 * np.var([2, 0])), 2: 1 / (2 * np.var([2, 0, 5, 1]))}
    assert compute_scale_gammas(encoded_df, n_features=2, n_folds=2) == pytest.approx(
        expected
    )


def test_kernels_include_store_indicators_without_materializing_them():
    geometry = Landmarks(np.array([[1.0, 2.0], [1.0, 0.0]]), 2).compare(
        np.array([[1.0, 3.0]])
    )
    rbf_kernel = Kernel("rbf", 1.0)
    poly_kernel = Kernel("poly", 1.0, 2, 0.0)
    np.testing.assert_allclose(rbf_kernel.shared(geometry), np.exp([[-1, -9]]))
    np.testing.assert_allclose(
        rbf_kernel.shared(geometry, has_indicator=1), np.exp([[-2, -10]])
    )
    np.testing.assert_allclose(
        rbf_kernel.own(geometry), np.exp([[-1, -9]]) - np.exp([[-3, -11]])
    )
    assert poly_kernel.shared(geometry).tolist() == [[36, 0]]
    assert poly_kernel.own(geometry).tolist() == [[13, 1]]


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 8)
    target = np.arange(8.0)
    optimizer = minimize(np.zeros(8), lambda vector: vector, tolerance=1e-14)
    point = next(optimizer)
    with pytest.raises(StopIteration):
        for _ in range(200):
            diff = point - target
            point = optimizer.send((1 + scales @ diff**2 / 2, scales * diff))
    np.testing.assert_allclose(point, target, atol=1e-5)


def test_svr_spec_rejects_unknown_kernel_and_missing_degree():
    with pytest.raises(ValueError, match="Unknown kernel"):
        SvrSpec("sigmoid", 1.0, 0.1)
    with pytest.raises(ValueError, match="degree"):
        SvrSpec("poly", 1.0, 0.1)
