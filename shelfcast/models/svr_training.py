"""Minimize the SVR objective over a distributed dataset, for many fits at once.

The optimizer updates only the shared weights. At each point, the store-specific (``own``) weights
are solved within each store's partition, and the loss and gradient at that optimum are summed.
State outside the tasks therefore does not grow with the number of stores, and a task holds one
store in memory at a time (departments times weeks rows).

The first pass fits kernel ridge regression to give each fit a warm start and a preconditioner.
Each later pass evaluates all unconverged fits. Rows have a ``block`` column; a fit for fold ``k``
trains on the blocks below ``k`` and validates on block ``k``.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.errors import NotConvergedError
from shelfcast.models.encoding import STORE_COL, TARGET_COL
from shelfcast.models.kernels import NystromBases, Kernel, Landmarks
from shelfcast.models.partials import (
    PartialSums,
    as_matrix,
    group_batches_by_store,
    tree_aggregate,
    from_upper_triangle,
    upper_triangle,
)
from shelfcast.models.quasi_newton import minimize
from shelfcast.models.tube_loss import (
    TubeLossParams,
    average_curvature,
    fit_store_weights,
)

logger = logging.getLogger(__name__)

_MAX_PASSES = 300


@dataclass(frozen=True)
class Objective:
    """The kernel, loss parameters and fold that define one fit's objective."""

    kernel: Kernel
    c: float
    epsilon: float
    smoothing: float
    fold: int


class Fit:
    """Optimizer state for one objective, including the ``best`` coefficients found so far.

    Each optimizer point is the intercept followed by the weights of the shared basis features.
    """

    def __init__(self, objective: Objective, start: _KernelRidge, tolerance: float):
        loss_weight = objective.c * start.curvature
        self.objective = objective
        self.bases = start.bases
        self._search = minimize(
            start.point(loss_weight), partial(start.solve, loss_weight), tolerance
        )
        self._point = next(self._search)
        self._best_value = np.inf
        self.finished = False
        self.best = self.coefficients()
        self.validation_rmse = np.nan

    def coefficients(self) -> np.ndarray:
        """Return the intercept and landmark coefficients to evaluate next, or the best if finished."""
        if self.finished:
            return self.best
        return np.concatenate([self._point[:1], self.bases.shared @ self._point[1:]])

    def accept(self, sums: np.ndarray) -> None:
        """Advance the optimizer using the sums aggregated at the current point."""
        (n_validation, squared_error, store_loss, slope_sum), landmark_slopes = (
            sums[:4],
            sums[4:],
        )
        weights, c = self._point[1:], self.objective.c
        value = weights @ weights / 2 + store_loss
        gradient = np.concatenate(
            [[-c * slope_sum], weights - c * landmark_slopes @ self.bases.shared]
        )
        if value < self._best_value:
            self.best, self._best_value = self.coefficients(), value
            self.validation_rmse = np.sqrt(squared_error / max(n_validation, 1))
        try:
            self._point = self._search.send((value, gradient))
        except StopIteration:
            self.finished = True


@dataclass(frozen=True)
class SvrTrainer:
    """Trains SVR fits with shared landmarks on encoded rows partitioned and sorted by store."""

    rows: DataFrame
    n_tasks: int
    n_stores: int
    landmarks: Landmarks

    def train(self, objectives: Sequence[Objective], tolerance: float) -> list[Fit]:
        """Optimize every objective, raising ``NotConvergedError`` if any fails to converge."""
        warm_starts = self._ridge_starts(objectives)
        unfinished = fits = [
            Fit(obj, warm_starts[obj.kernel, obj.fold], tolerance) for obj in objectives
        ]
        for n_passes in range(1, _MAX_PASSES + 1):
            self._advance(unfinished)
            unfinished = [fit for fit in unfinished if not fit.finished]
            if not unfinished:
                logger.info("%d fit(s) converged in %d passes", len(fits), n_passes)
                return fits
        raise NotConvergedError(
            f"{len(unfinished)} of {len(fits)} kernel fits did not converge in {_MAX_PASSES} passes"
        )

    def store_weights(self, fits: Sequence[Fit]) -> DataFrame:
        """Return each fit's ``weights`` for every store that has an indicator.

        The weights are a 1 followed by one coefficient per store-specific landmark.
        """
        landmarks = self.landmarks
        eval_points = [_EvaluationPoints.of([fit]) for fit in fits]

        def solve_store_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for store in _stores(batches, landmarks):
                if store.has_indicator:
                    own_coefs = [
                        points.own_basis @ points.solve(store)[0][0]
                        for points in eval_points
                    ]
                    weights = [np.insert(coefs, 0, 1.0) for coefs in own_coefs]
                    yield pa.record_batch(
                        {STORE_COL: [store.name], "weights": [weights]}
                    )

        return self.rows.mapInArrow(
            solve_store_weights, f"{STORE_COL} string, weights array<array<double>>"
        )

    def _ridge_starts(
        self, objectives: Sequence[Objective]
    ) -> Mapping[tuple, _KernelRidge]:
        landmarks = self.landmarks
        own_scale = self.n_stores**-0.5
        kernel_folds = list(dict.fromkeys((obj.kernel, obj.fold) for obj in objectives))
        bases = {kernel: landmarks.bases(kernel) for kernel in dict(kernel_folds)}

        def sum_gram_matrices(batches: Iterator[pa.RecordBatch]) -> PartialSums:
            sums = defaultdict(float)
            for store in _stores(batches, landmarks):
                for i, (kernel, fold) in reversed(list(enumerate(kernel_folds))):
                    n_rows = store.rows_before(fold)
                    shared_features, own_features = map(
                        np.matmul, store.values(kernel, n_rows), bases[kernel]
                    )
                    target_and_intercept = [store.target[:n_rows], np.ones(n_rows)]
                    columns = np.column_stack(
                        [
                            *target_and_intercept,
                            shared_features,
                            own_scale * own_features,
                        ]
                    )
                    sums[i, 0] += columns.T @ columns
            return {key: upper_triangle(gram) for key, gram in sums.items()}

        grams = tree_aggregate(
            self.rows, self.n_tasks, sum_gram_matrices, lambda _, total: total
        )
        return {
            kernel_fold: _KernelRidge(
                bases[kernel_fold[0]], from_upper_triangle(grams[i, 0])
            )
            for i, kernel_fold in enumerate(kernel_folds)
        }

    def _advance(self, fits: list[Fit]) -> None:
        """Evaluate every fit's current point in one pass, reusing kernel matrices across fits."""
        groups = defaultdict(list)
        for fit in sorted(
            fits, key=lambda fit: (repr(fit.objective.kernel), -fit.objective.fold)
        ):
            groups[fit.objective.kernel, fit.objective.fold].append(fit)
        landmarks = self.landmarks
        eval_points = [_EvaluationPoints.of(group) for group in groups.values()]

        def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> PartialSums:
            sums = defaultdict(float)
            for store in _stores(batches, landmarks):
                for i, points in enumerate(eval_points):
                    sums[i, 0] += points.sums(store)
            return sums

        totals = tree_aggregate(self.rows, self.n_tasks, evaluate_partition)
        for i, group in enumerate(groups.values()):
            for fit, sums in zip(group, totals[i, 0].reshape(len(group), -1)):
                fit.accept(sums)


class _KernelRidge:
    """Kernel ridge solver using the Gram matrix of target, intercept, shared and store features.

    Store-specific weights are tied across stores here, which is enough to estimate how much of a
    change in the shared weights they absorb.
    """

    def __init__(self, bases: NystromBases, gram: np.ndarray):
        self.bases = bases
        self._mean = gram[0, 1] / gram[1, 1]
        eigenvalues, eigenvectors = np.linalg.eigh(gram[1:, 1:])
        self._values = eigenvalues.clip(0)
        self._vectors = eigenvectors[: 1 + bases.shared.shape[1]]
        self._pull = (gram[1:, 0] - self._mean * gram[1:, 1]) @ eigenvectors
        ridge_coefs = self._pull / (1 + self._values)
        explained_ss = ridge_coefs @ (2 * self._pull - self._values * ridge_coefs)
        squared_error = max(gram[0, 0] - self._mean * gram[0, 1] - explained_ss, 0)
        self.curvature = average_curvature(np.sqrt(squared_error / gram[1, 1]))

    def solve(self, loss_weight: float, vector: np.ndarray) -> np.ndarray:
        """Multiply ``vector`` by the inverse Hessian of the ridge objective for ``loss_weight``."""
        return self._vectors @ (
            vector @ self._vectors / (1 + loss_weight * self._values)
        )

    def point(self, loss_weight: float) -> np.ndarray:
        """Return the ridge solution with squared errors weighted by ``loss_weight``."""
        solution = self._vectors @ (
            loss_weight * self._pull / (1 + loss_weight * self._values)
        )
        solution[0] += self._mean
        return solution


class _StoreData:
    """One store's rows, sorted by block, with cached matrices for the most recently used kernel."""

    def __init__(self, name: str, rows: pa.RecordBatch, landmarks: Landmarks):
        self.name = name
        self.has_indicator = rows["has_indicator"][0].as_py()
        self.target = rows[TARGET_COL].to_numpy()
        self._blocks = rows["block"].to_numpy()
        self._geometry = landmarks.compare(as_matrix(rows["vector"]))
        self._n_own = landmarks.n_own
        self._kernel = self._shared = self._own = None

    def rows_before(self, block: int) -> int:
        return int(np.searchsorted(self._blocks, block))

    def values(self, kernel: Kernel, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared and store-specific landmark kernel matrices for the first ``n_rows``."""
        if kernel != self._kernel or n_rows > len(self._shared):
            self._kernel = kernel
            self._shared = kernel.shared(
                self._geometry.head(n_rows), self.has_indicator
            )
            self._own = self.has_indicator * kernel.own(
                self._geometry.head(n_rows, self._n_own)
            )
        return self._shared[:n_rows], self._own[:n_rows]


def _stores(
    batches: Iterator[pa.RecordBatch], landmarks: Landmarks
) -> Iterator[_StoreData]:
    for name, store_batches in group_batches_by_store(batches):
        (rows,) = pa.Table.from_batches(store_batches).combine_chunks().to_batches()
        yield _StoreData(name, rows, landmarks)


@dataclass(frozen=True)
class _EvaluationPoints:
    """Current points of fits that share a kernel and fold, stacked one per row for the executors."""

    kernel: Kernel
    fold: int
    own_basis: np.ndarray
    coefficients: np.ndarray
    tubes: TubeLossParams

    @staticmethod
    def of(fits: Sequence) -> _EvaluationPoints:
        objective = fits[0].objective
        coefficients = np.array([fit.coefficients() for fit in fits])
        c_values, epsilons = np.array(
            [(fit.objective.c, fit.objective.epsilon) for fit in fits]
        ).T
        loss_params = TubeLossParams(c_values, epsilons, objective.smoothing)
        return _EvaluationPoints(
            objective.kernel,
            objective.fold,
            fits[0].bases.own,
            coefficients,
            loss_params,
        )

    def solve(self, store: _StoreData) -> tuple[np.ndarray, np.ndarray]:
        """Return a store's optimal weights and its residuals on the training and validation rows."""
        n_train = store.rows_before(self.fold)
        n_total = store.rows_before(self.fold + 1)
        shared_kernel, own_kernel = store.values(self.kernel, n_total)
        shared_pred = (
            self.coefficients[:, :1] + self.coefficients[:, 1:] @ shared_kernel.T
        )
        residuals = store.target[:n_total] - shared_pred
        features = own_kernel @ self.own_basis
        weights = fit_store_weights(
            features[:n_train], residuals[:, :n_train], self.tubes
        )
        return weights, residuals - weights @ features.T

    def sums(self, store: _StoreData) -> np.ndarray:
        """Return one store's contribution to the sums passed to :meth:`Fit.accept`."""
        weights, residuals = self.solve(store)
        train_residuals, val_residuals = np.hsplit(
            residuals, [store.rows_before(self.fold)]
        )
        loss, slope = self.tubes.loss(train_residuals)
        return np.column_stack(
            [
                np.full(len(weights), val_residuals.shape[1]),
                np.square(val_residuals).sum(axis=1),
                np.square(weights).sum(axis=1) / 2 + loss,
                slope.sum(axis=1),
                slope @ store.values(self.kernel, train_residuals.shape[1])[0],
            ]
        )
