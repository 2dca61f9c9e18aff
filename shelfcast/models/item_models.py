"""Fit one small ridge regression per item, pooled across stores.

An item's rows are never collected. Spark sums their cross products with map-side aggregation,
and both the fit and the holdout error are computed from these sufficient statistics.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_array
from shelfcast.functions.metrics import rmse
from shelfcast.models.partials import as_matrix, from_upper_triangle
from shelfcast.operators.reshape import pivot_report

# The target, then the features. Discount depth must be the first feature: its weight is reported.
_REGRESSION_EXPRS = (
    "log1p(units)",
    "discount_depth",
    "discount_depth_lag1",
    "log1p(units_lag1)",
    "log1p(units_roll4)",
    "log1p(units_roll12)",
)
_VALID_ROW_FILTER = (
    "units >= 0 AND units_lag1 >= 0 AND units_roll4 >= 0 AND units_roll12 >= 0"
)


def fit_item_demand_models(item_df: DataFrame, alpha: float = 10.0) -> DataFrame:
    """Return each item's discount coefficient, holdout RMSE and naive baseline RMSE.

    ``depth_coefficient`` is the change in log units per standard deviation of discount depth.
    """

    @F.arrow_udf("array<double>")
    def fit_items(
        train_grams: pa.Array, has_variance: pa.Array, eval_grams: pa.Array
    ) -> pa.Array:
        train_grams = from_upper_triangle(as_matrix(train_grams))
        eval_grams = from_upper_triangle(as_matrix(eval_grams))
        results = _fit(train_grams, as_matrix(has_variance) > 0, eval_grams, alpha)
        return pa.ListArray.from_arrays(
            np.arange(len(results) + 1) * 2, results.ravel()
        )

    fitted = fit_items(
        "train.sums", "train.varies", F.coalesce("holdout.sums", "train.sums")
    )
    fitted_df = _aggregate_item_stats(item_df).withColumn("fitted", fitted)
    return fitted_df.selectExpr(
        "item_id",
        "train.n AS n_train",
        "coalesce(holdout.n, 0) AS n_holdout",
        "fitted[0] AS depth_coefficient",
        "if(holdout IS NULL, NULL, fitted[1]) AS rmse_log",
        "holdout.naive_rmse AS naive_rmse_log",
    )


def _aggregate_item_stats(item_df: DataFrame) -> DataFrame:
    """Aggregate ``train`` and ``holdout`` statistics for each item that has training rows."""
    names = [f"v{i}" for i in range(len(_REGRESSION_EXPRS))]
    sum_exprs = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(["1", *names], 2)
    ]
    has_variance_exprs = [
        f"int(min({feature}) < max({feature}))" for feature in names[1:]
    ]
    summary = F.struct(
        F.count("*").alias("n"),
        sql_array(sum_exprs, "double").alias("sums"),
        sql_array(has_variance_exprs, "double").alias("varies"),
        rmse(F.log1p("units") - F.log1p("units_lag1")).alias("naive_rmse"),
    )
    return (
        item_df.filter(_VALID_ROW_FILTER)
        .withColumns(
            {name: F.expr(expr) for name, expr in zip(names, _REGRESSION_EXPRS)}
        )
        .groupBy("item_id", "split")
        .agg(summary.alias("summary"))
        .transform(pivot_report, ["item_id"], "split", "summary", ["train", "holdout"])
        .filter(F.col("train").isNotNull())
    )


def _fit(
    train_grams: np.ndarray,
    has_variance: np.ndarray,
    eval_grams: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Return each item's weight for the first standardized feature and its evaluation RMSE.

    Both sets of Gram matrices hold per-item cross products of the constant, target and features.
    """
    n = train_grams[:, :1, :1]
    means = train_grams[:, 0, 1:] / n[:, 0]
    scatter = train_grams[:, 1:, 1:] - n * means[:, :, None] * means[:, None, :]
    variances = np.diagonal(scatter, axis1=1, axis2=2)[:, 1:] / n[:, 0]
    # A constant feature is scaled by 0, so only the penalty acts on its weight.
    scales = np.where(has_variance & (variances > 0), variances, np.inf) ** -0.5
    xtx = scatter[:, 1:, 1:] * scales[:, :, None] * scales[:, None, :]
    xty = scatter[:, 1:, :1] * scales[:, :, None]
    weights = np.linalg.solve(xtx + alpha * np.eye(scales.shape[1]), xty)[:, :, 0]
    slopes = weights * scales
    intercepts = means[:, 0] - (slopes * means[:, 1:]).sum(axis=1)
    residual_coefs = np.column_stack([-intercepts, np.ones(len(train_grams)), -slopes])
    squared_errors = np.einsum(
        "ni,nij,nj->n", residual_coefs, eval_grams, residual_coefs
    ).clip(0)
    depth_weight = np.where(has_variance[:, 0], weights[:, 0], 0.0)
    return np.column_stack(
        [depth_weight, np.sqrt(squared_errors / eval_grams[:, 0, 0])]
    )
