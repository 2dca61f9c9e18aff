"""Test least squares, ridge and lasso against dense solutions over the full design matrix."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from shelfcast.errors import NotEnoughHistoryError
from shelfcast.models import partials
from shelfcast.models.encoding import PROMO_FEATURES, TARGET_COL, FeatureEncoder
from shelfcast.models.lasso import LassoSpec, fit_lasso, validate_lasso
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.ridge import LEAST_SQUARES, RidgeSpec, fit_ridge
from shelfcast.models.tuning import PARAM_GRIDS, GridSearchResult, fit_models
from shelfcast.models.vectors import with_feature_vector
from shelfcast.operators.splits import assign_week_blocks
from shelfcast.plans.training import run_regularized
from shelfcast.queries import regression
from shelfcast.sources.stores import ModelStores
from tests import dense
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def train(chain_features):
    return dense.split(chain_features)[0]


@pytest.fixture(scope="module")
def holdout(chain_features):
    return dense.split(chain_features)[1]


@pytest.fixture(scope="module")
def linear(train):
    return dense.DenseLinearModel(dense.DenseDesignMatrix(train), train, 0)


@pytest.fixture(scope="module")
def searches(train) -> pd.DataFrame:
    """Cross-validate and rank every ridge, lasso and polynomial candidate using dense fits."""
    rows = []
    for model_name in ("ridge", "lasso", "poly_ridge"):
        for candidate, spec in enumerate(PARAM_GRIDS[model_name], 1):
            interaction_only = (
                spec.interaction_only if model_name == "poly_ridge" else None
            )
            design = dense.DenseDesignMatrix(
                train, 2 if model_name == "poly_ridge" else 1, interaction_only
            )
            fit = partial(
                dense.DenseLinearModel,
                design,
                alpha=spec.alpha,
                lasso=model_name == "lasso",
            )
            errors = dense.compute_fold_rmses(train, fit)
            rows.append(
                (
                    model_name,
                    candidate,
                    spec.alpha,
                    interaction_only,
                    errors.mean(),
                    errors.std(),
                    fit,
                )
            )
    param_cols = ["model_name", "candidate", "alpha", "interaction_only"]
    cv_results = pd.DataFrame(
        rows, columns=[*param_cols, "cv_rmse_log", "cv_std", "fit"]
    )
    rmse_by_model = cv_results.cv_rmse_log.round(6).groupby(cv_results.model_name)
    return cv_results.assign(place=rmse_by_model.rank(method="first").astype(int))


def holdout_scores(linear, holdout) -> pd.DataFrame:
    pred_log = linear.predict(holdout)
    pred_raw = np.expm1(pred_log)
    return holdout[[*dense.KEY, "unit_sales"]].assign(
        pred_log=pred_log,
        pred_raw=pred_raw,
        residual=holdout[TARGET_COL] - pred_log,
        abs_error=abs(pred_raw - holdout.unit_sales),
        pct_err=pred_raw / holdout.unit_sales.replace(0, np.nan) - 1,
    )


def rank_coefficients_by_magnitude(model: dense.DenseLinearModel) -> pd.DataFrame:
    coefs = pd.DataFrame({"term": model.design.names, "coefficient": model.weights})
    coefs = coefs.assign(size=-coefs.coefficient.abs().round(6)).sort_values(
        ["size", "term"]
    )
    return coefs.assign(place=range(1, len(coefs) + 1))


def get_model_weights(
    model: PolynomialModel, design: dense.DenseDesignMatrix
) -> np.ndarray:
    weights_by_term = dict(model.coefficients().collect())
    return np.array([weights_by_term.get(name, 0.0) for name in design.names])


def test_holdout_scores_include_store_unseen_in_training(
    spark, chain_dir, linear, train, holdout
):
    assert set(holdout.store_id) - set(train.store_id)
    result = regression.linear_holdout_scores(spark, chain_dir)
    assert_same_rows(result, holdout_scores(linear, holdout))


def test_dept_errors(spark, chain_dir, linear, holdout):
    expected = holdout_scores(linear, holdout).groupby("dept_id", as_index=False)
    expected = expected.agg(
        n_obs=("pred_raw", "size"),
        mean_actual=("unit_sales", "mean"),
        mean_pred=("pred_raw", "mean"),
        rmse_raw=("abs_error", dense.rmse),
        median_pct_err=("pct_err", "median"),
    )
    assert_same_rows(regression.dept_errors(spark, chain_dir), expected)


def test_residual_histogram(spark, chain_dir, linear, holdout):
    counts, edges = np.histogram(holdout_scores(linear, holdout).residual, 40)
    bins = {
        "model_name": "linear",
        "bin": range(40),
        "lo": edges[:-1],
        "hi": edges[1:],
        "n": counts,
    }
    assert_same_rows(
        regression.baseline_residual_histogram(spark, chain_dir), pd.DataFrame(bins)
    )


def test_coefficients_match_minimum_norm_solution(spark, chain_dir, linear):
    coefs = rank_coefficients_by_magnitude(linear).rename(columns={"term": "feature"})
    expected = coefs[["feature", "coefficient"]].assign(
        abs_coef=coefs.coefficient.abs(),
        place=coefs.place,
        is_promo_feature=coefs.feature.isin(PROMO_FEATURES),
    )
    assert_same_rows(regression.linear_coefficients(spark, chain_dir), expected)


def test_implied_lift_detects_synthetic_promotion_effect(
    spark, chain_dir, linear, train
):
    names = ["sales_weighted_discount_depth", "promo_share"]
    weights = np.array(
        [linear.weights[linear.design.names.index(name)] for name in names]
    )
    expected = pd.DataFrame(
        {"feature": names, "train_std": train[names].std().to_numpy()}
    ).assign(
        coefficient=weights,
        multiplier=np.exp(weights),
        lift_pct=100 * np.expm1(weights),
    )
    assert expected.lift_pct[0] > 5
    assert_same_rows(regression.implied_promo_lift(spark, chain_dir), expected)


def test_linear_baseline_outperforms_naive_forecast(spark, chain_dir, linear, holdout):
    naive_metrics = pd.Series(dense.metrics(holdout, holdout.log_unit_sales_lag1))
    linear_metrics = pd.Series(dense.metrics(holdout, linear.predict(holdout)))
    improvement = (naive_metrics - linear_metrics) * np.where(
        naive_metrics.index.str.startswith("r2"), -1, 1
    )
    expected = pd.DataFrame(
        {"metric": naive_metrics.index.to_series(), "naive_value": naive_metrics}
    ).assign(
        linear_value=linear_metrics,
        abs_improvement=improvement,
        pct_improvement=100 * improvement / naive_metrics.abs(),
    )
    assert improvement["rmse_log"] > 0
    assert_same_rows(regression.baseline_model_run(spark, chain_dir), expected)


def test_regularization_paths(spark, chain_dir, searches):
    paths = searches[searches.model_name != "poly_ridge"].assign(
        is_best=searches.place == 1
    )
    expected = paths[
        ["model_name", "candidate", "alpha", "cv_rmse_log", "cv_std", "is_best"]
    ]
    assert_same_rows(regression.regularization_paths(spark, chain_dir), expected, 1e-6)


def test_poly_ridge_ranking(spark, chain_dir, searches):
    top_candidates = searches[
        (searches.model_name == "poly_ridge") & (searches.place <= 8)
    ]
    expected = top_candidates[
        ["candidate", "place", "interaction_only", "alpha", "cv_rmse_log"]
    ]
    assert_same_rows(regression.poly_ridge_cv_ranking(spark, chain_dir), expected)


def test_top_terms(spark, chain_dir, train):
    ridge = rank_coefficients_by_magnitude(
        dense.DenseLinearModel(dense.DenseDesignMatrix(train), train, 10)
    ).assign(model_name="ridge")
    poly = rank_coefficients_by_magnitude(dense.final_model(train)).assign(
        model_name="poly_ridge"
    )
    expected = pd.concat([ridge[:10], poly[:15]])[
        ["model_name", "term", "place", "coefficient"]
    ]
    assert_same_rows(regression.ridge_top_terms(spark, chain_dir), expected)


def test_run_regularized_refits_best_candidates_and_saves_results(
    spark, tmp_path, chain_features, searches, linear
):
    train, holdout = dense.split(chain_features)
    stores = ModelStores.at(spark, str(tmp_path))
    stores.params.save({"other": {"depth": 3}})
    best_candidates = searches[searches.place == 1]
    models = {"linear": linear} | {
        row.model_name: row.fit(train) for row in best_candidates.itertuples()
    }
    scores = pd.DataFrame(
        {"model_name": name, "n_holdout": len(holdout)}
        | dense.metrics(holdout, model.predict(holdout))
        for name, model in models.items()
    )
    best_params = best_candidates[
        ["model_name", "alpha", "interaction_only", "cv_rmse_log"]
    ]

    result = run_regularized(spark.createDataFrame(chain_features), stores)

    assert_same_rows(result, best_params.merge(scores, how="right"), 1e-6)
    assert_same_rows(
        stores.metrics.read().drop("result_id"), scores.drop(columns="n_holdout"), 1e-6
    )
    counts_df = stores.predictions.read().groupBy("model_name").count()
    assert collect_sorted_rows(counts_df) == [
        (name, len(holdout)) for name in sorted(models)
    ]
    assert stores.params.settings("lasso") == {
        "alpha": best_candidates.alpha[best_candidates.model_name == "lasso"].item()
    }
    assert stores.params.settings("other") == {"depth": 3}


def test_lasso_satisfies_kkt_conditions(spark, chain_dir, train):
    design = dense.DenseDesignMatrix(train)
    result = (
        regression.lasso_feature_selection(spark, chain_dir)
        .toPandas()
        .set_index("feature")
    )
    result = result.loc[design.names]
    x = design.matrix(train)
    weights = result.coefficient.to_numpy()
    residuals = train[TARGET_COL].to_numpy() - x @ weights - result.intercept.iloc[0]
    gradient = x.T @ residuals / len(x)
    is_active = weights != 0

    assert abs(residuals.mean()) < 1e-9
    np.testing.assert_allclose(
        gradient[is_active], 0.001 * np.sign(weights[is_active]), atol=1e-9
    )
    assert np.abs(gradient[~is_active]).max() <= 0.001 + 1e-9
    assert list(result.is_kept) == list(is_active)
    assert set(zip(result.n_kept, result.n_features)) == {
        (is_active.sum(), len(weights))
    }


@pytest.fixture(scope="module")
def many_stores(train) -> pd.DataFrame:
    """Reassign training rows to 40 stores with random target offsets.

    The data is skewed: one store holds about a third of the rows.
    """
    rng = np.random.default_rng(3)
    store_idx = np.where(
        rng.random(len(train)) < 1 / 3, 7, rng.integers(40, size=len(train))
    )
    shifted_target = train[TARGET_COL] + rng.normal(0, 0.4, 40)[store_idx]
    return train.assign(
        store_id=[f"S{n:02d}" for n in store_idx], **{TARGET_COL: shifted_target}
    )


def test_lasso_is_exact_when_stores_are_added_incrementally(spark, many_stores):
    train_df = spark.createDataFrame(many_stores)
    design = dense.DenseDesignMatrix(many_stores)
    encoding = FeatureEncoder().fit(train_df)
    fit = partial(dense.DenseLinearModel, design, alpha=0.005, lasso=True)
    specs = [LassoSpec(0.005)]

    (model,) = fit_lasso(train_df, encoding, specs, stores_per_step=6)
    errors = validate_lasso(
        assign_week_blocks(train_df), encoding, specs, stores_per_step=12
    )

    assert 6 < model.store_weights.where("own_weights[0] != 0").count() < 39
    np.testing.assert_allclose(
        get_model_weights(model, design), fit(many_stores).weights, atol=1e-6
    )
    np.testing.assert_allclose(
        errors[0], dense.compute_fold_rmses(many_stores, fit), atol=1e-6
    )


def test_ridge_is_exact_across_many_tasks_and_batches(
    spark, many_stores, configure, monkeypatch
):
    monkeypatch.setattr(partials, "_MAX_TASK_ROWS", 80)
    monkeypatch.setattr(partials, "FAN_IN", 3)
    train_df = spark.createDataFrame(many_stores)
    design = dense.DenseDesignMatrix(many_stores, degree=2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    (model,) = fit_ridge(
        train_df, FeatureEncoder().fit(train_df), [RidgeSpec(0.5, degree=2)]
    )
    expected = dense.DenseLinearModel(design, many_stores, 0.5)
    np.testing.assert_allclose(
        get_model_weights(model, design), expected.weights, atol=1e-8
    )
    assert model.intercept == pytest.approx(expected.intercept)


def test_ridge_matches_mllib_on_same_feature_vectors(spark, train, holdout):
    train_df = spark.createDataFrame(train)
    design = dense.DenseDesignMatrix(train)
    encoding = FeatureEncoder().fit(train_df)
    holdout_df = with_feature_vector(spark.createDataFrame(holdout), encoding).orderBy(
        *dense.KEY
    )
    vectors = [row.features.toArray() for row in holdout_df.collect()]
    np.testing.assert_allclose(vectors, design.matrix(holdout), atol=1e-12)

    # MLlib divides the loss by the row count and the penalty by the target's standard deviation.
    reg_param = 10 * train[TARGET_COL].std(ddof=0) / len(train)
    estimator = LinearRegression(
        labelCol=TARGET_COL, regParam=reg_param, standardization=False
    )
    expected = estimator.fit(
        with_feature_vector(train_df, encoding)
    ).coefficients.toArray()
    (model,) = fit_ridge(train_df, encoding, [RidgeSpec(10)])
    np.testing.assert_allclose(get_model_weights(model, design), expected, atol=1e-9)


def test_constant_feature_has_zero_coefficient(spark, train):
    train_df = spark.createDataFrame(train.assign(promo_share=0.1))
    encoding = FeatureEncoder().fit(train_df)
    specs = {"linear": LEAST_SQUARES, "lasso": LassoSpec(0.001)}
    for model in fit_models(train_df, encoding, specs).values():
        assert dict(model.coefficients().collect())["promo_share"] == 0


def test_model_fit_on_single_row_predicts_that_target(spark, train, holdout):
    train_df = spark.createDataFrame(train[:1])
    encoding = FeatureEncoder().fit(train_df)
    specs = {
        "linear": LEAST_SQUARES,
        "poly": RidgeSpec(1.0, degree=2),
        "lasso": LassoSpec(0.1),
    }
    for model in fit_models(train_df, encoding, specs).values():
        predictions = (
            model.transform(spark.createDataFrame(holdout)).toPandas().pred_log
        )
        np.testing.assert_allclose(predictions, train[TARGET_COL].iloc[0])


def test_model_save_load_round_trip(spark, tmp_path, train, holdout):
    train_df = spark.createDataFrame(train)
    holdout_df = spark.createDataFrame(holdout)
    (model,) = fit_ridge(
        train_df, FeatureEncoder().fit(train_df), [RidgeSpec(1.0, degree=2)]
    )
    model.save(str(tmp_path))
    loaded_model = PolynomialModel.load(spark, str(tmp_path))
    assert_same_rows(loaded_model.transform(holdout_df), model.transform(holdout_df), 0)
    assert_same_rows(loaded_model.coefficients(), model.coefficients(), 0)


def test_tuning_raises_with_fewer_than_six_weeks(spark, tmp_path, chain_features):
    first_weeks = sorted(set(chain_features.week_start))[:5]
    features_df = spark.createDataFrame(
        chain_features[chain_features.week_start.isin(first_weeks)]
    )
    with pytest.raises(NotEnoughHistoryError, match="6 weeks"):
        run_regularized(features_df, ModelStores.at(spark, str(tmp_path)))


def test_grid_search_breaks_ties_by_candidate_order():
    errors = np.array([[0.3, 0.3], [0.2, 0.2000004], [0.2, 0.2]])
    assert GridSearchResult(PARAM_GRIDS["ridge"][:3], errors).ranking == [1, 2, 0]
