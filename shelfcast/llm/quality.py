"""Quality classifier using regularized discriminant analysis (Friedman, 1989) on text statistics.

Good and bad documents are each modelled by a Gaussian with its own covariance. Spark aggregates
the moments of all labelled rows, so only a few hundred values are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.manifests import read_manifest, write_manifest
from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.text_statistics import NAMES, compute_text_statistics
from shelfcast.runtime.bounded import collect_bounded

THRESHOLD = 0.3
POOLING = 0.3
SHRINKAGE = 0.01

_N_FEATURES = len(NAMES)


@dataclass(frozen=True)
class GaussianDensity:
    """A multivariate Gaussian, stored as its mean and the Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant, whitening by forward substitution."""
        whitened = (features - self.mean).T.copy()
        for index, row in enumerate(self.factor):
            whitened[index] = (whitened[index] - row[:index] @ whitened[:index]) / row[
                index
            ]
        return (
            -0.5 * np.square(whitened).sum(axis=0) - np.log(np.diag(self.factor)).sum()
        )


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities of bad and good documents, and the prior log odds of a good one."""

    bad: GaussianDensity
    good: GaussianDensity
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> QualityModel:
        """Fit on every row from :func:`measure` whose id has a ``quality`` label of 0 or 1.

        Duplicate labels count once, conflicting labels count once per class, and null ids are
        ignored. Only the statistics are joined, so no text is shuffled.
        """
        valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
            "quality in (0, 1)"
        )
        features = features_df.select("doc_id", F.col("statistics").alias("point"))
        train_df = features.join(valid_labels.distinct(), "doc_id").select(
            "quality", "point"
        )
        # Without this shuffle, feature extraction and summing would need two Python workers per task.
        partial_sums = train_df.hint("rebalance").mapInArrow(
            _sum_moments, "cell long, total double"
        )
        moments = np.zeros((2, _N_FEATURES + 1, _N_FEATURES + 1))
        sums = partial_sums.groupBy("cell").agg(F.sum("total"))
        for cell, total in collect_bounded(sums, moments.size, "moments"):
            moments.flat[cell] = total
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build the model from each class's Gram matrix of an intercept column and the features.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        towards the overall variances by ``shrinkage``, which makes it positive definite.
        If a class has no examples, every text is scored with the smoothed fraction of good labels.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("Pooling lies in [0, 1] and shrinkage in (0, 1]")
        counts = moments[:, 0, 0]
        n_features = moments.shape[1] - 1
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = GaussianDensity(np.zeros(n_features), np.eye(n_features))
            return cls(standard_normal, standard_normal, prior_log_odds)

        means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
        # A constant feature gets the same variance in both classes, so it does not affect the score.
        target = np.diag(np.where(variances > 1e-10, variances, 1.0))
        blended = (1 - pooling) * np.array(covariances) + pooling * pooled
        factors = np.linalg.cholesky((1 - shrinkage) * blended + shrinkage * target)
        return cls(*map(GaussianDensity, means, factors), prior_log_odds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, including its Cholesky factors, to a new JSON file."""
        write_manifest(spark, path, asdict(self) | {"statistics": NAMES})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. Raise if it was fitted on different statistics."""
        state = read_manifest(spark, path, "a quality model")
        if state["statistics"] != list(NAMES):
            raise ValueError(f"{path} was fitted on other text statistics")
        bad, good = (
            GaussianDensity(
                np.array(state[name]["mean"]), np.array(state[name]["factor"])
            )
            for name in ("bad", "good")
        )
        return cls(bad, good, state["prior_log_odds"])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        return np.exp(-np.logaddexp(0.0, -self.prior_log_odds - log_likelihood_ratio))

    def predict(
        self, features_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Replace ``statistics`` with a ``score`` in [0, 1] and a ``predicted`` label of 0 or 1."""

        @F.arrow_udf("double")
        def score(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(statistics)))

        scored = features_df.withColumn("score", score("statistics")).drop("statistics")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to documents whose text scores at least ``threshold``."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(compute_text_statistics(texts)))

        return docs.filter(score("text") >= threshold)


def measure(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column computed from the full text. Null texts are treated as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        return RaggedArray(
            features.ravel(), _N_FEATURES * np.arange(len(features) + 1)
        ).to_list_array()

    return docs.withColumn("statistics", statistics("text"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _N_FEATURES + 1, _N_FEATURES + 1))
    for batch in batches:
        features = _to_feature_matrix(batch["point"])
        for label, moment in enumerate(moments):
            design_matrix = np.insert(
                features[batch["quality"].to_numpy() == label], 0, 1.0, axis=1
            )
            moment += design_matrix.T @ design_matrix
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "total": moments.flat[cells]})


def _mean_and_covariance(moment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moment[0, 1:] / moment[0, 0]
    return mean, moment[1:, 1:] / moment[0, 0] - np.outer(mean, mean)
