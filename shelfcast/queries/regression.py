"""Queries that train, tune and interpret the sales regression models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRICS
from shelfcast.models import interpretation
from shelfcast.models.encoding import FeatureEncoder
from shelfcast.models.lasso import fit_lasso
from shelfcast.models.ridge import LEAST_SQUARES, fit_ridge, fit_with_encoding
from shelfcast.models.terms import occurring_terms
from shelfcast.models.tuning import DEFAULT_SPECS, summarize_grid_search
from shelfcast.operators import evaluation
from shelfcast.operators.distributions import histogram
from shelfcast.operators.reshape import union_by_name
from shelfcast.operators.splits import (
    get_holdout_rows,
    get_recent_rows,
    get_training_rows,
)
from shelfcast.plans import training
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.panel import load_or_build_panel
from shelfcast.queries.common import (
    PANEL_KEY_SCHEMA,
    double_columns_ddl,
    empty_on_insufficient_history,
    materialize_features,
)
from shelfcast.runtime.scratch import materialize, new_scratch_path
from shelfcast.sources.stores import ModelStores

_CV_ERROR_SCHEMA = double_columns_ddl("cv_rmse_log", "cv_std")
_KERNEL_PARAMS_SCHEMA = (
    "c double, gamma string, epsilon double, degree int, coef0 double"
)
_SVR_SCORE_SCHEMA = f"""{PANEL_KEY_SCHEMA}, split string, log_unit_sales double, pred_log double,
    is_support boolean"""


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_training_rows(materialize_features(spark, data_dir))


@empty_on_insufficient_history(
    "metric string, "
    + double_columns_ddl(
        "naive_value", "linear_value", "abs_improvement", "pct_improvement"
    )
)
def baseline_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics of least squares against the naive previous-week forecast."""
    panel_df = load_or_build_panel(spark, new_scratch_path(spark, "panel"), data_dir)
    return training.run_baseline(build_feature_table(panel_df))


@empty_on_insufficient_history(
    f"{PANEL_KEY_SCHEMA}, unit_sales bigint, "
    + double_columns_ddl("pred_log", "pred_raw", "residual", "abs_error", "pct_err")
)
def linear_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's predictions and errors for each holdout row."""
    features_df = materialize_features(spark, data_dir)
    model = fit_with_encoding(get_training_rows(features_df), LEAST_SQUARES)
    return evaluation.with_prediction_errors(
        model.transform(get_holdout_rows(features_df))
    )


def dept_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's holdout error and bias by department."""
    return evaluation.errors_by_dept(
        materialize(linear_holdout_scores(spark, data_dir), "errors")
    )


def baseline_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of the linear baseline's holdout residuals, to check for bias."""
    residuals_df = linear_holdout_scores(spark, data_dir).selectExpr(
        "'linear' AS model_name", "residual"
    )
    return histogram(
        materialize(residuals_df, "errors"), "residual", F.lit(40), by="model_name"
    )


@empty_on_insufficient_history(
    "feature string, coefficient double, abs_coef double, place int, is_promo_feature boolean"
)
def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's coefficients, ranked by descending magnitude."""
    model = fit_with_encoding(_load_training_rows(spark, data_dir), LEAST_SQUARES)
    return interpretation.rank_coefficients(model)


@empty_on_insufficient_history(
    "feature string, "
    + double_columns_ddl("train_std", "coefficient", "multiplier", "lift_pct")
)
def implied_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's implied lift per standard deviation of each promo feature."""
    train_df = _load_training_rows(spark, data_dir)
    return interpretation.implied_lift(
        fit_with_encoding(train_df, LEAST_SQUARES), train_df
    )


@empty_on_insufficient_history(
    f"model_name string, candidate int, alpha double, {_CV_ERROR_SCHEMA}, is_best boolean"
)
def regularization_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of ridge and lasso at each regularization strength."""
    _, grid_searches = training.tune(
        _load_training_rows(spark, data_dir), ["ridge", "lasso"]
    )
    return summarize_grid_search(spark, grid_searches).selectExpr(
        "model_name",
        "candidate",
        "alpha",
        "cv_rmse_log",
        "cv_std",
        "place = 1 AS is_best",
    )


@empty_on_insufficient_history("""feature string, coefficient double, is_kept boolean,
    intercept double, n_kept int, n_features int""")
def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the lasso selects and which it shrinks to zero."""
    train_df = _load_training_rows(spark, data_dir)
    (model,) = fit_lasso(
        train_df, FeatureEncoder().fit(train_df), [DEFAULT_SPECS["lasso"]]
    )
    return interpretation.selected_features(model)


@empty_on_insufficient_history(
    "candidate int, place int, interaction_only boolean, alpha double, cv_rmse_log double"
)
def poly_ridge_cv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 polynomial ridge candidates by cross-validation error."""
    _, grid_searches = training.tune(
        _load_training_rows(spark, data_dir), ["poly_ridge"]
    )
    top_candidates_df = summarize_grid_search(spark, grid_searches).filter("place <= 8")
    return top_candidates_df.select(
        "candidate", "place", "interaction_only", "alpha", "cv_rmse_log"
    )


@empty_on_insufficient_history(
    "model_name string, term string, place int, coefficient double"
)
def ridge_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ridge and top 15 polynomial ridge terms by coefficient magnitude."""
    train_df = _load_training_rows(spark, data_dir)
    top_k_by_model = {"ridge": 10, "poly_ridge": 15}
    encoding = FeatureEncoder().fit(train_df)
    models = fit_ridge(
        train_df, encoding, [DEFAULT_SPECS[name] for name in top_k_by_model]
    )
    return union_by_name(
        interpretation.top_terms(
            model, k, occurring_terms(train_df, encoding, model.terms)
        ).select(F.lit(name).alias("model_name"), "term", "place", "coefficient")
        for (name, k), model in zip(top_k_by_model.items(), models)
    )


@empty_on_insufficient_history(
    f"""model_name string, alpha double, interaction_only boolean, cv_rmse_log double,
    n_holdout bigint, {double_columns_ddl(*METRICS)}"""
)
def regularized_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tuned hyperparameters and holdout metrics for the regression models.

    Covers the linear, ridge, lasso and polynomial ridge models.
    """
    stores = ModelStores.at(spark, new_scratch_path(spark, "stores"))
    return training.run_regularized(materialize_features(spark, data_dir), stores)


@empty_on_insufficient_history(_SVR_SCORE_SCHEMA)
def svr_rbf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with an RBF-kernel support vector regression (SVR)."""
    return training.score_with_svr(
        materialize_features(spark, data_dir), DEFAULT_SPECS["svr_rbf"]
    )


@empty_on_insufficient_history(_SVR_SCORE_SCHEMA)
def svr_poly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a polynomial-kernel support vector regression (SVR)."""
    return training.score_with_svr(
        materialize_features(spark, data_dir), DEFAULT_SPECS["svr_poly"]
    )


@empty_on_insufficient_history(
    "model_name string, epsilon double, n_train bigint, n_support bigint, support_pct double"
)
def svr_support_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of training rows that are support vectors, per SVR model."""
    specs = {name: DEFAULT_SPECS[name] for name in training.KERNEL_MODELS}
    return training.compute_support_vector_shares(
        _load_training_rows(spark, data_dir), specs
    )


@empty_on_insufficient_history(
    f"model_name string, candidate int, place int, {_KERNEL_PARAMS_SCHEMA}, {_CV_ERROR_SCHEMA}"
)
def kernel_cv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates per kernel, cross-validated on the last 80 training weeks."""
    train_df = _load_training_rows(spark, data_dir)
    _, grid_searches = training.tune(
        train_df, training.KERNEL_MODELS, get_recent_rows(train_df)
    )
    return (
        summarize_grid_search(spark, grid_searches)
        .filter("place <= 10")
        .drop("alpha", "interaction_only")
    )


@empty_on_insufficient_history(
    f"""model_name string, n_candidates int, n_tune bigint, n_train bigint, n_holdout bigint,
    {_KERNEL_PARAMS_SCHEMA}, {double_columns_ddl("cv_rmse_log", *METRICS)}"""
)
def kernel_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tuned hyperparameters and holdout metrics for both SVR models."""
    stores = ModelStores.at(spark, new_scratch_path(spark, "stores"))
    return training.run_kernels(materialize_features(spark, data_dir), stores)
