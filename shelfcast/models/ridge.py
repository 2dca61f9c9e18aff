"""Exact least squares, ridge and polynomial ridge for any number of stores, in two passes.

With interactions, 5,000 stores produce over 100,000 terms, far too many for one normal-equation
matrix. However, terms from different stores are never nonzero in the same row, so the matrix is
block diagonal apart from the few hundred shared terms:

1. Each store's store-specific (``own``) terms are eliminated within its partition (a Schur
   complement). This leaves one small system over the shared terms, which is summed across tasks
   and solved.
2. Given the shared weights, the store-specific weights are solved for each store.

All candidates and folds share the same two passes. Rows are shuffled once, by store: a fold's
training Gram matrix is the cumulative sum of the Gram matrices of the preceding blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.encoding import STORE_COL, TARGET_COL, Encoding, FeatureEncoder
from shelfcast.models.partials import (
    MIN_TASK_ROWS,
    PartialKey,
    PartialSums,
    as_matrix,
    block_gram_matrices,
    spread,
    group_batches_by_store,
    tree_aggregate,
)
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.terms import Term, Terms
from shelfcast.operators.splits import N_FOLDS
from shelfcast.runtime.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RidgeSpec:
    """Ridge hyperparameters. ``alpha`` scales the L2 penalty, which excludes the intercept.

    With ``alpha`` 0 this is ordinary least squares. State indicators are sums of store indicators,
    so the solution is not unique and the minimum-norm one is used.
    """

    alpha: float
    degree: int = 1
    interaction_only: bool = False

    def __post_init__(self):
        if self.alpha < 0:
            raise ValueError(f"The penalty cannot be negative: {self.alpha}")


LEAST_SQUARES = RidgeSpec(alpha=0.0)


def fit_ridge(
    rows: DataFrame, encoding: Encoding, specs: Sequence[RidgeSpec]
) -> list[PolynomialModel]:
    """Fit one model per spec. ``rows`` must be the data that the encoding was fitted on."""
    problem = _Problem.of(encoding, specs, n_folds=1)
    partitioned_df, n_tasks = _partition_by_store(
        rows.withColumn("block", F.lit(0)), encoding, n_folds=1
    )
    shared_weights = tree_aggregate(
        partitioned_df, n_tasks, problem.eliminate_stores, problem.solve_shared
    )

    def solve_store_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, store, weights, _ in problem.solve_stores(batches, shared_weights):
            if store != problem.first_store:
                yield pa.record_batch({STORE_COL: [store], "weights": [weights]})

    weights_df = partitioned_df.mapInArrow(
        solve_store_weights, f"{STORE_COL} string, weights array<array<double>>"
    )
    weights_df = materialize(weights_df, "store-weights")
    return [
        PolynomialModel(
            encoding,
            terms,
            shared_weights[1, i],
            weights_df.selectExpr(STORE_COL, f"weights[{i}] AS own_weights"),
        )
        for i, terms in enumerate(problem.terms)
    ]


def fit_with_encoding(rows: DataFrame, spec: RidgeSpec) -> PolynomialModel:
    """Fit an encoding and then a model, both on the same rows."""
    return fit_ridge(rows, FeatureEncoder().fit(rows), [spec])[0]


def validate_ridge(
    blocked: DataFrame,
    encoding: Encoding,
    specs: Sequence[RidgeSpec],
    n_folds: int = N_FOLDS,
) -> np.ndarray:
    """Return validation RMSE by spec (row) and fold (column). Requires a ``block`` column."""
    problem = _Problem.of(encoding, specs, n_folds)
    partitioned_df, n_tasks = _partition_by_store(blocked, encoding, n_folds)
    shared_weights = tree_aggregate(
        partitioned_df, n_tasks, problem.eliminate_stores, problem.solve_shared
    )

    def sum_validation_errors(batches: Iterator[pa.RecordBatch]) -> PartialSums:
        sums = defaultdict(float)
        for fold, _, _, errors in problem.solve_stores(batches, shared_weights):
            sums[fold, 0] += errors
        return sums

    totals = tree_aggregate(partitioned_df, n_tasks, sum_validation_errors)
    errors = np.column_stack([totals[fold, 0] for fold in range(1, n_folds + 1)])
    return np.sqrt(np.maximum(errors[1:], 0) / errors[0])


def _partition_by_store(
    blocked: DataFrame, encoding: Encoding, n_folds: int
) -> tuple[DataFrame, int]:
    encoded_df = blocked.select(
        "block", STORE_COL, TARGET_COL, encoding.vector().alias("vector")
    )
    # Each task returns partial sums per fold, so more folds need more rows to amortize that cost.
    partitioned_df, n_tasks = spread(
        encoded_df, encoding.n_rows, F.col(STORE_COL), MIN_TASK_ROWS * n_folds**0.5
    )
    return partitioned_df.sortWithinPartitions(STORE_COL), n_tasks


def _term_values(vectors: np.ndarray, terms: Sequence[Term]) -> np.ndarray:
    return (
        vectors[:, [term.left for term in terms]]
        * vectors[:, [term.right for term in terms]]
    )


@dataclass(frozen=True)
class _Problem:
    """Executor-side linear algebra for fitting a list of candidate models."""

    alphas: list[float]
    terms: list[Terms]
    widest: Terms
    first_store: str
    n_folds: int

    @classmethod
    def of(
        cls, encoding: Encoding, specs: Sequence[RidgeSpec], n_folds: int
    ) -> "_Problem":
        terms = [
            Terms.of(encoding, spec.degree, spec.interaction_only) for spec in specs
        ]
        widest = max(
            terms, key=lambda term_set: len(term_set.shared) + len(term_set.own)
        )
        return cls(
            [spec.alpha for spec in specs], terms, widest, encoding.first_store, n_folds
        )

    def eliminate_stores(self, batches: Iterator[pa.RecordBatch]) -> PartialSums:
        """Accumulate the shared terms' normal equations per fold and candidate, target first.

        For unpenalized candidates, a second stacked matrix gives the squared norm of all
        store-specific weights as a function of the shared weights.
        """

        def build_columns(rows: pa.RecordBatch) -> np.ndarray:
            design_matrix = _term_values(
                as_matrix(rows["vector"]), self.widest.shared + self.widest.own
            )
            return np.column_stack([rows[TARGET_COL].to_numpy(), design_matrix])

        sums = defaultdict(float)
        own_offset = 1 + len(self.widest.shared)
        for fold, store, gram, _ in self._fold_grams(batches, build_columns):
            for i, terms in enumerate(self.terms):
                shared = slice(1 + len(terms.shared))
                own = slice(own_offset, own_offset + len(terms.own))
                own_coefs = (
                    self._own_solver(i, store, gram[own, own]) @ gram[own, shared]
                )
                reduced = gram[shared, shared] - gram[shared, own] @ own_coefs
                if self.alphas[i] == 0:
                    reduced = np.stack([reduced, own_coefs.T @ own_coefs])
                sums[fold, i] += reduced
        return sums

    def solve_shared(self, key: PartialKey, total: np.ndarray) -> np.ndarray:
        """Solve the aggregated normal equations for one fold and candidate's shared weights."""
        alpha = self.alphas[key[1]]
        n_shared = len(self.terms[key[1]].shared)
        reduced, *own_norm = total.reshape(-1, n_shared + 1, n_shared + 1)
        matrix, rhs = reduced[1:, 1:], reduced[1:, 0]
        penalty_matrix = np.diag(np.arange(n_shared) > 0).astype(float)
        if alpha > 0:
            return np.linalg.solve(matrix + alpha * penalty_matrix, rhs)
        norm_matrix = own_norm[0][1:, 1:]
        norm_rhs = own_norm[0][1:, 0]
        weights = _min_norm_solution(
            matrix, rhs, norm_matrix + penalty_matrix, norm_rhs
        )
        always_zero = (np.diag(matrix) == 0) & (np.diag(norm_matrix) == 0)
        return np.where(always_zero, 0.0, weights)

    def solve_stores(
        self, batches: Iterator[pa.RecordBatch], shared_weights: PartialSums
    ) -> Iterator[tuple[int, str, list[np.ndarray], np.ndarray]]:
        """Yield the fold, store, store-specific weights per candidate, and validation errors.

        The errors array holds the validation row count, then each candidate's sum of squared errors.
        """
        keys = sorted(shared_weights)

        def build_columns(rows: pa.RecordBatch) -> np.ndarray:
            vectors = as_matrix(rows["vector"])
            target = rows[TARGET_COL].to_numpy()
            design_matrix = _term_values(vectors, self.widest.shared)
            residuals = [
                target
                - design_matrix[:, : len(shared_weights[key])] @ shared_weights[key]
                for key in keys
            ]
            return np.column_stack([_term_values(vectors, self.widest.own), *residuals])

        for fold, store, train_gram, val_gram in self._fold_grams(
            batches, build_columns
        ):
            weights, errors = [], [val_gram[0, 0]]
            for i, terms in enumerate(self.terms):
                own = slice(len(terms.own))
                resid = len(self.widest.own) + keys.index((fold, i))
                w = (
                    self._own_solver(i, store, train_gram[own, own])
                    @ train_gram[own, resid]
                )
                weights.append(w)
                errors.append(
                    val_gram[resid, resid]
                    + w @ (val_gram[own, own] @ w - 2 * val_gram[own, resid])
                )
            yield fold, store, weights, np.array(errors)

    def _fold_grams(
        self, batches: Iterator[pa.RecordBatch], build_columns: Callable
    ) -> Iterator[tuple]:
        """Yield the fold, store, and training and validation Gram matrices of the built columns.

        Rows are streamed one batch at a time, so memory use is independent of store size.
        """
        for store, store_batches in group_batches_by_store(batches):
            grams = sum(
                block_gram_matrices(build_columns(b), b["block"], self.n_folds + 1)
                for b in store_batches
            )
            for fold, train_gram in enumerate(accumulate(grams[:-1]), 1):
                yield fold, store, train_gram, grams[fold]

    def _own_solver(
        self, candidate_index: int, store: str, gram: np.ndarray
    ) -> np.ndarray:
        """Invert a store's penalized Gram block; zero for the reference store (no indicator)."""
        if store == self.first_store:
            return np.zeros_like(gram)
        if self.alphas[candidate_index] == 0:
            return np.linalg.pinv(gram, rcond=_RANK_TOLERANCE, hermitian=True)
        return np.linalg.inv(gram + self.alphas[candidate_index] * np.eye(len(gram)))


def _min_norm_solution(
    matrix: np.ndarray, rhs: np.ndarray, norm_matrix: np.ndarray, norm_rhs: np.ndarray
) -> np.ndarray:
    """Return the solution of ``matrix @ w = rhs`` that minimizes the given quadratic norm."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = range_basis @ (range_basis.T @ rhs / eigenvalues[is_nonzero])
    null_rhs = null_basis.T @ (norm_rhs - norm_matrix @ solution)
    return solution + null_basis @ np.linalg.solve(
        null_basis.T @ norm_matrix @ null_basis, null_rhs
    )
