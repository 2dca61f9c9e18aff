"""Kernels between encoded rows and a fixed set of landmarks.

One-hot store indicators are never materialized. Instead, the kernel over the full feature vector
is decomposed into a shared kernel, which treats any two rows as coming from different stores, and
a correction for rows from the same store. A fitted model is therefore the sum of a shared function
and a per-store function.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import PANEL_KEY


class PairwiseMetrics(NamedTuple):
    """Dot products and squared distances between rows and landmarks, excluding store indicators."""

    dots: np.ndarray
    distances: np.ndarray

    def head(
        self, n_rows: int | None, n_landmarks: int | None = None
    ) -> PairwiseMetrics:
        """Return the metrics for the first ``n_rows`` rows and ``n_landmarks`` landmarks."""
        return PairwiseMetrics(*(matrix[:n_rows, :n_landmarks] for matrix in self))


@dataclass(frozen=True)
class Kernel:
    """``rbf`` is exp(-gamma * |x - z| ** 2); ``poly`` is (gamma * x @ z + coef0) ** ``degree``."""

    kind: str
    gamma: float
    degree: int | None = None
    coef0: float | None = None

    def shared(
        self, metrics: PairwiseMetrics, has_indicator: float | np.ndarray = 0.0
    ) -> np.ndarray:
        """Evaluate the shared kernel between rows and landmarks, which have no store indicator."""
        return self._values(metrics, 0, has_indicator)

    def own(self, metrics: PairwiseMetrics) -> np.ndarray:
        """Evaluate the per-store kernel: the same-store value minus the cross-store value."""
        return self._values(metrics, 1, 0) - self._values(metrics, 0, 2)

    def _values(
        self, metrics: PairwiseMetrics, dot_offset: float, distance_offset
    ) -> np.ndarray:
        if self.kind == "rbf":
            exponents = metrics.distances + distance_offset
            exponents *= -self.gamma
            return np.exp(exponents, out=exponents)
        base = metrics.dots * self.gamma
        base += self.gamma * dot_offset + self.coef0
        # Repeated multiplication is much faster than general exponentiation.
        power = base.copy()
        for _ in range(self.degree - 1):
            power *= base
        return power


class NystromBases(NamedTuple):
    """Projections from kernel values to orthonormal features, where the penalty is plain L2."""

    shared: np.ndarray
    own: np.ndarray


@dataclass(frozen=True)
class Landmarks:
    """Landmark points for the Nystrom approximation (Williams and Seeger, 2001).

    The shared function uses all landmarks; each per-store function uses the first ``n_own``.
    """

    vectors: np.ndarray
    n_own: int

    @classmethod
    def pick(
        cls, encoded_df: DataFrame, max_samples: int, per_store_fraction: float
    ) -> Landmarks:
        """Sample up to ``max_samples`` rows and prepend the zero vector as landmarks.

        The zero vector represents the average week and captures a store's baseline level. Rows are
        sampled by key hash, weighted by squared norm, because uniform sampling would miss rare,
        deep promotions. Each store has few rows, so it uses only a fraction of the landmarks.
        """
        key_hash = F.abs(F.xxhash64(*PANEL_KEY).cast("double"))
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        ranked_df = encoded_df.withColumn("turn", key_hash / squared_norm).orderBy(
            "turn", *PANEL_KEY
        )
        samples = np.array([row.vector for row in ranked_df.take(max_samples)])
        return cls(
            np.insert(samples, 0, 0.0, axis=0),
            1 + min(round(max_samples * per_store_fraction), len(samples)),
        )

    def compare(self, vectors: np.ndarray, repeatable: bool = False) -> PairwiseMetrics:
        """Compute pairwise metrics between feature vectors and the landmarks.

        If ``repeatable``, a row's results are bitwise identical at any position in a batch.
        """
        features = vectors[:, 1:]
        landmarks = self.vectors[:, 1:]
        dots = (
            np.einsum("ni,mi->nm", features, landmarks)
            if repeatable
            else features @ landmarks.T
        )
        distances = (
            (features**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1) - 2 * dots
        )
        return PairwiseMetrics(dots, np.maximum(distances, 0))

    def bases(self, kernel: Kernel) -> NystromBases:
        """Compute the Nystrom bases of the shared and per-store kernels."""
        metrics = self.compare(self.vectors)
        store_gram = kernel.own(metrics.head(self.n_own, self.n_own))
        return NystromBases(
            _inverse_sqrt(kernel.shared(metrics)), _inverse_sqrt(store_gram)
        )


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_cutoff = eigenvalues > max(1e-10 * eigenvalues[-1], 0)
    return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


def compute_scale_gammas(
    encoded_df: DataFrame, n_features: int, n_folds: int
) -> dict[int, float]:
    """Return ``1 / (n_features * variance)`` per fold, over all entries of its training rows."""
    # Subtract 1 to cancel the vector's leading constant.
    initial_value = F.col("has_indicator") - 1
    total = F.aggregate("vector", initial_value, lambda acc, x: acc + x)
    sum_squares = F.aggregate("vector", initial_value, lambda acc, x: acc + x * x)
    block_stats_df = encoded_df.groupBy("block").agg(
        F.count("*") * n_features, F.sum(total), F.sum(sum_squares)
    )
    sums = np.array(sorted(block_stats_df.collect()))
    gammas = {}
    for fold in range(1, n_folds + 1):
        n_entries, total, sum_squares = sums[sums[:, 0] < fold, 1:].sum(axis=0).tolist()
        variance = sum_squares / n_entries - (total / n_entries) ** 2
        gammas[fold] = 1 / (n_features * variance) if variance > 0 else 1.0
    return gammas
