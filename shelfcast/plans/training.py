"""Tune, fit and score models on a feature table, and save the results to the shared stores.

Encoding, tuning and fitting use training rows only, to avoid leaking the holdout.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRICS
from shelfcast.models.encoding import TARGET_COL, Encoding, FeatureEncoder
from shelfcast.models.ridge import LEAST_SQUARES, fit_with_encoding
from shelfcast.models.svr import SvrSpec, fit_svr, support_vector_share
from shelfcast.models.tuning import (
    PARAM_GRIDS,
    Model,
    GridSearchResult,
    Spec,
    fit_models,
    grid_search,
    summarize_grid_search,
    spec_to_params,
)
from shelfcast.operators import evaluation
from shelfcast.operators.reshape import union_by_name
from shelfcast.operators.splits import (
    get_holdout_rows,
    get_recent_rows,
    get_training_rows,
    assign_week_blocks,
)
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY
from shelfcast.sources.stores import ModelStores

logger = logging.getLogger(__name__)

KERNEL_MODELS = ("svr_rbf", "svr_poly")


def tune(
    train: DataFrame, model_names: Sequence[str], tuning_rows: DataFrame | None = None
) -> tuple[Encoding, dict[str, GridSearchResult]]:
    """Fit the encoding on ``train``; grid-search each model on it, or on ``tuning_rows`` if set."""
    encoding, cv_blocks = run_concurrently(
        train.sparkSession,
        lambda: FeatureEncoder().fit(train),
        lambda: assign_week_blocks(train if tuning_rows is None else tuning_rows),
    )
    return encoding, grid_search(
        cv_blocks, encoding, {name: PARAM_GRIDS[name] for name in model_names}
    )


def run_baseline(features: DataFrame) -> DataFrame:
    """Return the holdout improvement of least squares over the persistence forecast, per metric."""
    linear = fit_with_encoding(get_training_rows(features), LEAST_SQUARES)
    holdout = get_holdout_rows(features)
    naive = evaluation.persistence_forecast(holdout)
    scored = _union_model_predictions(
        {"naive": naive, "linear": linear.transform(holdout)}
    )
    return evaluation.improvement_over_baseline(
        evaluation.compute_metrics(scored), "naive", "linear"
    )


def run_regularized(features: DataFrame, stores: ModelStores) -> DataFrame:
    """Tune, refit, score and save the linear, ridge, lasso and polynomial ridge models."""
    train = get_training_rows(features)
    encoding, search_results = tune(train, ["ridge", "lasso", "poly_ridge"])
    models = fit_models(
        train, encoding, {"linear": LEAST_SQUARES} | _get_best_specs(search_results)
    )
    return _score_and_save(models, search_results, features, stores).select(
        "model_name", "alpha", "interaction_only", "cv_rmse_log", "n_holdout", *METRICS
    )


def run_kernels(features: DataFrame, stores: ModelStores) -> DataFrame:
    """Tune the RBF and polynomial SVR models on recent weeks, then refit, score and save them."""
    train = get_training_rows(features)
    tuning_rows = get_recent_rows(train)
    n_tune = tuning_rows.count()
    encoding, search_results = tune(train, KERNEL_MODELS, tuning_rows)
    models = fit_models(train, encoding, _get_best_specs(search_results))
    counts = create_small_dataframe(
        features.sparkSession,
        [
            (name, len(PARAM_GRIDS[name]), n_tune, encoding.n_rows)
            for name in KERNEL_MODELS
        ],
        "model_name string, n_candidates int, n_tune bigint, n_train bigint",
    )
    results = _score_and_save(models, search_results, features, stores).join(
        counts, "model_name"
    )
    param_cols = ["c", "gamma", "epsilon", "degree", "coef0"]
    return results.select(
        *counts.columns, "n_holdout", *param_cols, "cv_rmse_log", *METRICS
    )


def score_with_svr(features: DataFrame, spec: SvrSpec) -> DataFrame:
    """Fit one SVR model, score every row, and flag the support vectors."""
    train = get_training_rows(features)
    (model,) = fit_svr(train, FeatureEncoder().fit(train), [spec])
    is_support = F.when(F.col("split") == "train", model.is_support()).alias(
        "is_support"
    )
    scored = model.transform(features).select(
        *PANEL_KEY, "split", TARGET_COL, "pred_log", is_support
    )
    scored = materialize(scored, "svr-scores")
    n_train, n_support, support_pct = support_vector_share(scored).first()
    logger.info(
        "%d of %d training rows (%.1f%%) are support vectors",
        n_support,
        n_train,
        support_pct,
    )
    return scored


def compute_support_vector_shares(
    train: DataFrame, specs: Mapping[str, SvrSpec]
) -> DataFrame:
    """Fit the named SVR models and count the rows on or outside each model's epsilon tube."""
    return union_by_name(
        support_vector_share(
            model.transform(train).withColumn("is_support", model.is_support())
        ).select(
            F.lit(name).alias("model_name"),
            F.lit(model.spec.epsilon).alias("epsilon"),
            "*",
        )
        for name, model in fit_models(train, FeatureEncoder().fit(train), specs).items()
    )


def _get_best_specs(search_results: Mapping[str, GridSearchResult]) -> dict[str, Spec]:
    return {name: result.best for name, result in search_results.items()}


def _union_model_predictions(predictions: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(
            F.lit(name).alias("model_name"),
            *PANEL_KEY,
            "unit_sales",
            TARGET_COL,
            "pred_log"
        )
        for name, df in predictions.items()
    )


def _score_and_save(
    models: Mapping[str, Model],
    search_results: dict[str, GridSearchResult],
    features: DataFrame,
    stores: ModelStores,
) -> DataFrame:
    """Save holdout predictions, metrics and best parameters; return the metrics and parameters."""
    spark = features.sparkSession
    holdout = get_holdout_rows(features)
    scored = _union_model_predictions(
        {name: model.transform(holdout) for name, model in models.items()}
    )
    scored = materialize(scored, "holdout-scores")
    metrics = evaluation.compute_metrics(scored).withColumnRenamed(
        "n_scored", "n_holdout"
    )
    run_concurrently(
        spark,
        lambda: stores.metrics.save(metrics),
        lambda: stores.params.save(
            {name: spec_to_params(r.best) for name, r in search_results.items()}
        ),
        lambda: stores.predictions.save(scored),
    )
    return metrics.join(
        summarize_grid_search(spark, search_results).filter("place = 1"),
        "model_name",
        "left",
    )
