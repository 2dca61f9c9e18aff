"""Lasso regression, solved to convergence from sufficient statistics aggregated in Spark.

The objective is half the mean squared error plus ``alpha`` times the L1 norm of the weights.
Solving it requires only the Gram matrix of the shared features and each store's column sums.

A store has a nonzero weight only if its absolute residual sum reaches ``alpha`` times the number
of rows, so at most RMSE / ``alpha`` stores do, regardless of the total store count. The solver
therefore runs on a working set of stores, and Spark checks the KKT conditions for the rest.
Violators are added to the working set and the solver runs again, so the result is exact.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotConvergedError
from shelfcast.functions.literals import sql_array
from shelfcast.models.encoding import STORE_COL, TARGET_COL, Encoding
from shelfcast.models.partials import PartialSums, as_matrix, spread, tree_aggregate
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.terms import Terms
from shelfcast.operators.splits import N_FOLDS
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY

# Maximum number of stores added to the working set per iteration.
STORES_PER_STEP = 2_048

_GRADIENT_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200_000

# All sums are laid out as the target, then the feature vector, whose constant 1 gives the row count.
_TARGET, _COUNT, _FEATURES = 0, 1, slice(1, None)


@dataclass(frozen=True)
class LassoSpec:
    """Lasso hyperparameters; ``alpha`` is the L1 regularization strength."""

    alpha: float

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError(f"The penalty must be positive: {self.alpha}")


def fit_lasso(
    rows: DataFrame,
    encoding: Encoding,
    specs: Sequence[LassoSpec],
    stores_per_step: int = STORES_PER_STEP,
) -> list[PolynomialModel]:
    """Fit one model per spec on the rows that the encoding was fitted on."""
    single_block_df = rows.withColumn("block", F.lit(0))
    sums, (weights,) = _solve_working_set(
        single_block_df, encoding, specs, 1, stores_per_step
    )
    models = []
    for shared_weights, working_weights in zip(weights.shared.T, weights.own.T):
        working_weights_df = create_small_dataframe(
            rows.sparkSession,
            zip(sums.stores, working_weights),
            f"{STORE_COL} string, own double",
        )
        store_weights = encoding.stores.join(
            working_weights_df, STORE_COL, "left"
        ).select(STORE_COL, F.array(F.zeroifnull("own")).alias("own_weights"))
        models.append(
            PolynomialModel(encoding, Terms.of(encoding), shared_weights, store_weights)
        )
    return models


def validate_lasso(
    blocked: DataFrame,
    encoding: Encoding,
    specs: Sequence[LassoSpec],
    n_folds: int = N_FOLDS,
    stores_per_step: int = STORES_PER_STEP,
) -> np.ndarray:
    """Return validation RMSE by spec (row) and fold (column). Requires a ``block`` column."""
    sums, fold_weights = _solve_working_set(
        blocked, encoding, specs, n_folds, stores_per_step
    )
    return np.column_stack(
        [sums.rmse(weights, fold) for fold, weights in enumerate(fold_weights, 1)]
    )


@dataclass(frozen=True)
class _FoldWeights:
    """One fold's weights for the shared terms and working-set stores, with one column per alpha."""

    shared: np.ndarray
    own: np.ndarray

    @property
    def to_residual(self) -> np.ndarray:
        """Coefficients that map target and features to the residual, excluding store weights."""
        return np.vstack([np.ones(self.shared.shape[1]), -self.shared])


@dataclass(frozen=True)
class _BlockSums:
    """Per-block Gram matrices over all rows, and per-block column sums of working-set stores."""

    grams: np.ndarray
    stores: list[str]
    store_sums: np.ndarray

    def fit(self, fold: int, alphas: np.ndarray, first_store: str) -> _FoldWeights:
        """Solve for the optimal weights on a fold's training blocks."""
        has_indicator = np.array([[store != first_store] for store in self.stores])
        store_sums = self.store_sums[:fold].sum(axis=0) * has_indicator
        return _run_fista(self.grams[:fold].sum(axis=0), store_sums, alphas)

    def rmse(self, weights: _FoldWeights, block: int) -> np.ndarray:
        """Return the RMSE on one block for each alpha."""
        gram = self.grams[block]
        sums = self.store_sums[block]
        residual_coefs = weights.to_residual
        shared_sse = (residual_coefs * (gram @ residual_coefs)).sum(axis=0)
        sse_reduction = weights.own * (
            2 * sums @ residual_coefs - sums[:, [_COUNT]] * weights.own
        )
        return np.sqrt(
            (shared_sse - sse_reduction.sum(axis=0)).clip(0) / gram[_COUNT, _COUNT]
        )


def _solve_working_set(
    blocked: DataFrame,
    encoding: Encoding,
    specs: Sequence[LassoSpec],
    n_folds: int,
    stores_per_step: int,
) -> tuple[_BlockSums, list[_FoldWeights]]:
    """Start from the largest stores and expand the working set until no KKT violations remain."""
    spark = blocked.sparkSession
    alphas = np.array([spec.alpha for spec in specs])
    shape = (n_folds + 1, len(encoding.shared_features) + 2)
    values = F.concat(F.array(TARGET_COL), encoding.vector()).alias("values")
    rows = blocked.select("block", *PANEL_KEY, values)
    store_sums_df = _aggregate_store_sums(rows, *shape)
    grams, working_set = run_concurrently(
        spark,
        lambda: _aggregate_block_grams(rows, encoding.n_rows, *shape),
        store_sums_df.orderBy(F.desc("size"), STORE_COL).limit(stores_per_step).toArrow,
    )
    while True:
        store_sums = as_matrix(working_set["sums"].combine_chunks()).reshape(-1, *shape)
        sums = _BlockSums(
            grams, working_set[STORE_COL].to_pylist(), store_sums.swapaxes(0, 1)
        )
        fold_weights = [
            sums.fit(fold, alphas, encoding.first_store)
            for fold in range(1, n_folds + 1)
        ]
        if len(sums.stores) == encoding.n_stores:
            return sums, fold_weights
        working_set_df = spark.createDataFrame(working_set.select([STORE_COL]))
        remaining_df = store_sums_df.join(working_set_df, STORE_COL, "left_anti")
        violators_df = remaining_df.withColumn(
            "pull", _pull(grams, fold_weights, alphas)
        ).filter("pull > 1")
        new_stores = (
            violators_df.orderBy(F.desc("pull"), STORE_COL)
            .limit(stores_per_step)
            .drop("pull")
            .toArrow()
        )
        if new_stores.num_rows == 0:
            return sums, fold_weights
        working_set = pa.concat_tables([working_set, new_stores])


def _aggregate_block_grams(
    rows: DataFrame, n_rows: int, n_blocks: int, width: int
) -> np.ndarray:
    def sum_cross_products(batches: Iterator[pa.RecordBatch]) -> PartialSums:
        sums = defaultdict(float)
        for batch in batches:
            values = as_matrix(batch["values"])
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks).tolist():
                block_values = values[blocks == block]
                sums[block, 0] += block_values.T @ block_values
        return sums

    partitioned_df, n_partitions = spread(rows, n_rows, F.struct(*PANEL_KEY))
    totals = tree_aggregate(
        partitioned_df.select("block", "values"), n_partitions, sum_cross_products
    )
    zeros = np.zeros(width * width)
    return np.array(
        [
            totals.get((block, 0), zeros).reshape(width, width)
            for block in range(n_blocks)
        ]
    )


def _aggregate_store_sums(rows: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Return each store's row count (``size``) and column ``sums``, flattened in block order."""
    column_sums = sql_array((f"sum(values[{i}])" for i in range(width)), "double")
    block_exprs = (
        f"coalesce(max(if(block = {block}, sums, NULL)), array_repeat(0D, {width}))"
        for block in range(n_blocks)
    )
    flattened_sums = F.flatten(sql_array(block_exprs, "array<double>"))
    return (
        rows.groupBy(STORE_COL, "block")
        .agg(F.count("*").alias("size"), column_sums.alias("sums"))
        .groupBy(STORE_COL)
        .agg(F.sum("size").alias("size"), flattened_sums.alias("sums"))
    )


def _pull(
    grams: np.ndarray, fold_weights: Sequence[_FoldWeights], alphas: np.ndarray
) -> Column:
    """Return each store's maximum ratio of absolute gradient to penalty, over folds and alphas.

    A ratio above 1 violates the KKT conditions, so the store's weight cannot remain 0.
    """
    train_counts = grams[:, _COUNT, _COUNT].cumsum()
    weights = np.array(
        [fold.to_residual / (n * alphas) for fold, n in zip(fold_weights, train_counts)]
    )

    @F.arrow_udf("double")
    def compute_gradient_ratio(sums: pa.Array) -> pa.Array:
        block_sums = as_matrix(sums).reshape(len(sums), -1, weights.shape[1])
        gradients = np.einsum(
            "sfi,fia->sfa", block_sums.cumsum(axis=1)[:, :-1], weights
        )
        return pa.array(np.abs(gradients).max(axis=(1, 2)))

    return compute_gradient_ratio("sums")


def _run_fista(gram: np.ndarray, sums: np.ndarray, alphas: np.ndarray) -> _FoldWeights:
    """Solve for the shared and per-store weights of every alpha using FISTA with adaptive restart.

    See Beck and Teboulle (2009); O'Donoghue and Candes (2015).
    """
    gram, sums = gram / gram[_COUNT, _COUNT], sums / gram[_COUNT, _COUNT]
    shared_gram = gram[_FEATURES, _FEATURES]
    cross_gram = sums[:, _FEATURES]
    store_fractions = sums[:, [_COUNT]]
    xty = np.vstack([gram[_FEATURES, [_TARGET]], sums[:, [_TARGET]]])
    n_shared = len(shared_gram)

    # Diagonal preconditioning: step by each weight's inverse curvature, scaled to avoid overshoot.
    curvature = np.vstack([np.diag(shared_gram)[:, None], store_fractions])
    curvature[curvature == 0] = 1.0
    scale = np.sqrt(curvature[:n_shared])
    step_size = 1 / (
        curvature * (np.linalg.eigvalsh(shared_gram / scale / scale.T)[-1] + 1)
    )
    is_penalized = np.arange(len(step_size))[:, None] > 0
    threshold = step_size * alphas * is_penalized

    weights = lookahead = np.zeros((len(xty), len(alphas)))
    steps_since_restart = np.zeros(len(alphas))
    for _ in range(_MAX_ITERATIONS):
        w, u = lookahead[:n_shared], lookahead[n_shared:]
        gradient = (
            np.concatenate(
                [
                    shared_gram @ w + cross_gram.T @ u,
                    cross_gram @ w + store_fractions * u,
                ]
            )
            - xty
        )
        updated = lookahead - step_size * gradient
        updated -= np.clip(updated, -threshold, threshold)
        gradient_mapping = (lookahead - updated) / step_size
        delta = updated - weights
        weights = updated
        if np.abs(gradient_mapping).max() < _GRADIENT_TOLERANCE:
            return _FoldWeights(weights[:n_shared], weights[n_shared:])
        steps_since_restart = np.where(
            (gradient_mapping * delta).sum(axis=0) > 0, 0, steps_since_restart + 1
        )
        lookahead = weights + delta * (steps_since_restart / (steps_since_restart + 3))
    raise NotConvergedError(
        f"The lasso did not converge: a gradient is {np.abs(gradient_mapping).max():.1e}"
    )
