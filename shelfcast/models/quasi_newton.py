"""Generator-based L-BFGS optimizer in which the caller evaluates the objective.

Each evaluation is a pass over a distributed table. Because an optimizer only yields the next point
to evaluate, a single pass can serve any number of optimizers.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence

import numpy as np

Optimizer = Generator[np.ndarray, tuple[float, np.ndarray], None]
Preconditioner = Callable[[np.ndarray], np.ndarray]

_HISTORY_SIZE = 30

# Absolute tolerance on the expected decrease, so optimization stops even if the objective is near 0.
_EPSILON = 1e-15


def minimize(
    point: np.ndarray, preconditioner: Preconditioner, tolerance: float
) -> Optimizer:
    """Yield points to evaluate and receive their objective value and gradient until convergence.

    ``preconditioner`` multiplies a vector by an approximate inverse Hessian. Optimization stops
    once the expected decrease, relative to the objective value, is below ``tolerance``.
    """
    value, gradient = yield point
    history = deque(maxlen=_HISTORY_SIZE)
    while True:
        direction = -_apply_inverse_hessian(gradient, history, preconditioner)
        while True:
            slope = gradient @ direction
            if -slope / 2 <= max(tolerance * value, _EPSILON):
                return
            new_value, new_gradient = yield point + direction
            if new_value <= value + 1e-4 * slope:
                break
            direction = direction * np.clip(
                slope / (2 * (value + slope - new_value)), 0.05, 0.5
            )
        grad_delta = new_gradient - gradient
        if direction @ grad_delta > 0:
            history.append((direction, grad_delta))
        point = point + direction
        value = new_value
        gradient = new_gradient


def _apply_inverse_hessian(
    vector: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    preconditioner: Preconditioner,
) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion of Nocedal (1980)."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    vector = preconditioner(vector)
    if history:
        step, grad_delta = history[-1]
        vector = (
            vector * (step @ grad_delta) / (grad_delta @ preconditioner(grad_delta))
        )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_delta @ vector / (step @ grad_delta))
    return vector
