"""Kernel support vector regression whose cost is linear in the number of rows.

The objective is standard: half the squared weight norm plus ``c`` times the epsilon-insensitive
loss, with an unpenalized intercept. Two approximations allow distributed training. The solution is
restricted to the span of a few hundred landmarks (Nystrom approximation), and the loss is slightly
smoothed so that it can be minimized in the primal (Chapelle, 2007). Every row contributes to the
loss and every store has its own weights, but results only approximate those of an exact solver.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent_where
from shelfcast.models.encoding import STORE_COL, TARGET_COL, Encoding
from shelfcast.models.fitted import FittedModel, Predictor
from shelfcast.models.kernels import Kernel, Landmarks, compute_scale_gammas
from shelfcast.models.partials import spread
from shelfcast.models.svr_training import Fit, Objective, SvrTrainer
from shelfcast.operators.splits import N_FOLDS
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY


class _SolverConfig(NamedTuple):
    own_share: float
    smoothing: float
    tolerance: float


# Tuning only needs to rank the candidates, so a lower-precision fit is sufficient.
FIT_LANDMARKS, TUNING_LANDMARKS = 768, 256
_FIT_CONFIG = _SolverConfig(own_share=1 / 8, smoothing=0.02, tolerance=1e-5)
_TUNING_CONFIG = _SolverConfig(own_share=1 / 16, smoothing=0.03, tolerance=2e-4)

# Each row needs hundreds of kernel evaluations, so tasks are small and chunks are smaller still to
# fit in the CPU cache.
_MIN_TASK_ROWS, _CHUNK_ROWS = 1_000, 256


@dataclass(frozen=True)
class SvrSpec:
    """SVR hyperparameters for an ``rbf`` or ``poly`` kernel. ``gamma`` may be ``"scale"``."""

    kernel: str
    c: float
    epsilon: float
    gamma: float | str = "scale"
    degree: int | None = None
    coef0: float | None = None

    def __post_init__(self):
        if self.kernel not in ("rbf", "poly"):
            raise ValueError(f"Unknown kernel: {self.kernel}")
        if self.kernel == "poly" and (self.degree is None or self.coef0 is None):
            raise ValueError("A polynomial kernel needs a degree and coef0")

    def objective(self, scale_gamma: float, smoothing: float, fold: int) -> Objective:
        """Build the objective for a fold, using ``scale_gamma`` when ``gamma`` is ``"scale"``."""
        gamma = scale_gamma if self.gamma == "scale" else self.gamma
        kernel = Kernel(self.kernel, gamma, self.degree, self.coef0)
        return Objective(kernel, self.c, self.epsilon, smoothing, fold)


@dataclass(frozen=True)
class SvrModel(FittedModel):
    """A fitted SVR model. ``coefficients`` holds the intercept, then one value per landmark.

    Each store's weights are a 1 for its indicator, then one coefficient per store-specific landmark.
    """

    encoding: Encoding
    spec: SvrSpec
    kernel: Kernel
    landmarks: Landmarks
    coefficients: np.ndarray
    store_weights: DataFrame

    @property
    def n_own_weights(self) -> int:
        return 1 + self.landmarks.n_own

    def predictor(self) -> Predictor:
        kernel = self.kernel
        landmarks = self.landmarks
        coefficients = self.coefficients

        def predict(vectors: np.ndarray, own_weights: np.ndarray) -> np.ndarray:
            predictions = np.full(len(vectors), coefficients[0])
            for start in range(0, len(vectors), _CHUNK_ROWS):
                chunk = slice(start, start + _CHUNK_ROWS)
                pairwise = landmarks.compare(vectors[chunk], repeatable=True)
                shared_kernel = kernel.shared(pairwise, own_weights[chunk, :1])
                own_kernel = kernel.own(pairwise.head(None, landmarks.n_own))
                predictions[chunk] += np.einsum(
                    "nm,m->n", shared_kernel, coefficients[1:]
                )
                predictions[chunk] += np.einsum(
                    "nm,nm->n", own_kernel, own_weights[chunk, 1:]
                )
            return predictions

        return predict

    def state(self) -> dict[str, Any]:
        return {
            "spec": asdict(self.spec),
            "kernel": asdict(self.kernel),
            "landmarks": self.landmarks.vectors.tolist(),
            "n_own": self.landmarks.n_own,
            "coefficients": self.coefficients.tolist(),
        }

    @classmethod
    def from_state(
        cls, state: dict, encoding: Encoding, store_weights: DataFrame
    ) -> Self:
        settings = SvrSpec(**state["spec"]), Kernel(**state["kernel"])
        landmarks = Landmarks(np.array(state["landmarks"]), state["n_own"])
        return cls(
            encoding,
            *settings,
            landmarks,
            np.array(state["coefficients"]),
            store_weights,
        )

    def is_support(self) -> Column:
        """Flag scored training rows that are support vectors (on or outside the epsilon tube)."""
        return F.abs(F.col(TARGET_COL) - F.col("pred_log")) >= self.spec.epsilon


def support_vector_share(scored_df: DataFrame) -> DataFrame:
    """Return the count and percentage of support vectors among rows with non-null ``is_support``."""
    return scored_df.filter(F.col("is_support").isNotNull()).agg(
        F.count("*").alias("n_train"),
        F.count_if("is_support").alias("n_support"),
        percent_where(F.col("is_support")).alias("support_pct"),
    )


def fit_svr(
    rows: DataFrame,
    encoding: Encoding,
    specs: Sequence[SvrSpec],
    n_landmarks: int = FIT_LANDMARKS,
) -> list[SvrModel]:
    """Fit one model per spec. ``rows`` must be the data that the encoding was fitted on."""
    single_block_df = rows.withColumn("block", F.lit(0))
    with _train_folds(
        single_block_df, 1, encoding, specs, n_landmarks, _FIT_CONFIG
    ) as (trainer, fits):
        weights_df = materialize(trainer.store_weights(fits), "store-weights")
    store_weight_dfs = [
        weights_df.selectExpr(STORE_COL, f"weights[{i}] AS own_weights")
        for i in range(len(fits))
    ]
    return [
        SvrModel(
            encoding,
            spec,
            fit.objective.kernel,
            trainer.landmarks,
            fit.best,
            store_weights,
        )
        for spec, fit, store_weights in zip(specs, fits, store_weight_dfs)
    ]


def validate_svr(
    blocked: DataFrame,
    encoding: Encoding,
    specs: Sequence[SvrSpec],
    n_folds: int = N_FOLDS,
    n_landmarks: int = TUNING_LANDMARKS,
) -> np.ndarray:
    """Return validation RMSE by spec (row) and fold (column). Requires a ``block`` column.

    All folds share the same encoding and landmarks. A ``"scale"`` gamma is computed per fold.
    """
    with _train_folds(
        blocked, n_folds, encoding, specs, n_landmarks, _TUNING_CONFIG
    ) as (_, fits):
        return np.array([fit.validation_rmse for fit in fits]).reshape(
            len(specs), n_folds
        )


@contextmanager
def _train_folds(
    blocked: DataFrame,
    n_folds: int,
    encoding: Encoding,
    specs: Sequence[SvrSpec],
    n_landmarks: int,
    precision: _SolverConfig,
) -> Iterator[tuple[SvrTrainer, list[Fit]]]:
    """Yield the trainer and one fit per spec and fold, caching the training data until exit."""
    has_indicator = (
        (F.col(STORE_COL) != encoding.first_store).cast("double").alias("has_indicator")
    )
    vector = encoding.vector().alias("vector")
    encoded_df = blocked.select(*PANEL_KEY, "block", has_indicator, TARGET_COL, vector)
    landmarks, scale_gammas = run_concurrently(
        blocked.sparkSession,
        lambda: Landmarks.pick(encoded_df, n_landmarks, precision.own_share),
        lambda: compute_scale_gammas(encoded_df, encoding.n_features, n_folds),
    )
    objectives = [
        spec.objective(scale_gammas[fold], precision.smoothing, fold)
        for spec in specs
        for fold in scale_gammas
    ]
    partitioned_df, n_tasks = spread(
        encoded_df, encoding.n_rows, F.col(STORE_COL), _MIN_TASK_ROWS
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        STORE_COL, "block", *PANEL_KEY
    ).persist()
    try:
        trainer = SvrTrainer(partitioned_df, n_tasks, encoding.n_stores, landmarks)
        yield trainer, trainer.train(objectives, precision.tolerance)
    finally:
        partitioned_df.unpersist()
