"""Smoothed epsilon-insensitive (SVR) loss and a Newton solver for per-store weights."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.errors import NotConvergedError

_MAX_STEPS = 2_000
_TOLERANCE = 1e-8
_MIN_RMSE = 0.02


class TubeLossParams(NamedTuple):
    """Loss hyperparameters for a batch of fits, one fit per row of the residual matrix.

    ``smoothing`` is the half-width, in log units, of the quadratic region around each hinge point.
    """

    cs: np.ndarray
    epsilons: np.ndarray
    smoothing: float

    def only(self, fit_indices: np.ndarray) -> TubeLossParams:
        """Return the hyperparameters of the selected fits."""
        return TubeLossParams(
            self.cs[fit_indices], self.epsilons[fit_indices], self.smoothing
        )

    def loss(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fit's loss scaled by ``c``, and the unscaled derivative at each residual."""
        total = slope = 0.0
        for sign in (1, -1):
            excess = sign * residuals + (self.smoothing - self.epsilons[:, None])
            ramp = np.minimum(np.maximum(excess / (2 * self.smoothing), 0), 1)
            total = total + np.vecdot(ramp, excess - self.smoothing * ramp)
            slope = slope + sign * ramp
        return self.cs * total, slope

    def curvatures(self, features: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Return the loss Hessian of each fit. Only rows in a quadratic region contribute."""
        quadratic_masks = (
            np.abs(np.abs(residuals) - self.epsilons[:, None]) < self.smoothing
        )
        gram_matrices = [
            (rows := features.compress(mask, axis=0)).T @ rows
            for mask in quadratic_masks
        ]
        return np.array(gram_matrices) * (self.cs / (2 * self.smoothing))[:, None, None]


def fit_store_weights(
    features: np.ndarray, targets: np.ndarray, loss_params: TubeLossParams
) -> np.ndarray:
    """Return the weights that minimise ``||w||^2 / 2 + loss`` for each row of ``targets``.

    Uses Newton's method with backtracking line search, vectorised over all unconverged fits.
    """
    identity = np.eye(features.shape[1])
    active = np.arange(len(targets))
    # Warm-start from ridge regression at the loss's average curvature, which is near the optimum.
    target_rms = np.sqrt(np.vecdot(targets, targets) / max(len(features), 1))
    loss_scale = (loss_params.cs * average_curvature(target_rms))[:, None, None]
    rhs = loss_scale * (targets @ features)[:, :, None]
    weights = np.linalg.solve(identity + loss_scale * (features.T @ features), rhs)[
        :, :, 0
    ]
    steps = np.zeros_like(weights)
    objectives = np.full(len(targets), np.inf)
    decrements = 0 * target_rms

    for _ in range(_MAX_STEPS):
        trial_weights = weights[active] + steps[active]
        residuals = targets[active] - trial_weights @ features.T
        loss, slope = loss_params.only(active).loss(residuals)
        trial_objectives = np.vecdot(trial_weights, trial_weights) / 2 + loss
        accepted = trial_objectives <= objectives[active] - 0.1 * decrements[active]
        steps, decrements = steps / 2, decrements / 2
        if len(updated := active[accepted]):
            weights[updated], objectives[updated] = (
                trial_weights[accepted],
                trial_objectives[accepted],
            )
            gradient = trial_weights[accepted] - loss_params.cs[updated, None] * (
                slope[accepted] @ features
            )
            hessians = identity + loss_params.only(updated).curvatures(
                features, residuals[accepted]
            )
            steps[updated] = -np.linalg.solve(hessians, gradient[:, :, None])[:, :, 0]
            decrements[updated] = -np.vecdot(gradient, steps[updated])
        active = np.flatnonzero(decrements > _TOLERANCE * objectives + 1e-15)
        if not len(active):
            return weights
    raise NotConvergedError(
        f"A store's own weights did not converge in {_MAX_STEPS:,} steps"
    )


def average_curvature(rmse: float | np.ndarray) -> float | np.ndarray:
    """Estimate the loss's mean curvature as twice the residual density, about 0.8 / RMSE."""
    return 0.8 / np.maximum(rmse, _MIN_RMSE)
