"""Reference implementations of the models, using dense in-memory matrices and textbook formulas."""

from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd

from shelfcast.models.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SALES_FEATURES,
    TARGET_COL,
)

KEY = ["dept_id", "store_id", "week_start"]


def split(features: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the features into training and holdout sets."""
    return features[features.split == "train"], features[features.split == "holdout"]


class DenseDesignMatrix:
    """Design matrix with an explicit column for every one-hot indicator and polynomial term."""

    def __init__(
        self, rows: pd.DataFrame, degree: int = 1, interaction_only: bool = False
    ):
        numeric_df = rows[list(NUMERIC_FEATURES)]
        self.mean = numeric_df.mean()
        self.scale = numeric_df.std(ddof=0).where(numeric_df.nunique() > 1, 1.0)
        self.levels = [
            (c, level)
            for c in CATEGORICAL_FEATURES
            for level in sorted(set(rows[c]))[1:]
        ]
        names = [
            *NUMERIC_FEATURES,
            *(f"{column}_{level}" for column, level in self.levels),
        ]
        self.pairs = list(combinations(range(len(names)), 2)) if degree == 2 else []
        if degree == 2 and not interaction_only:
            self.pairs += [(n, n) for n in range(len(names))]
        poly_names = [
            f"{names[a]}^2" if a == b else f"{names[a]} {names[b]}"
            for a, b in self.pairs
        ]
        self.names = names + poly_names

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[list(NUMERIC_FEATURES)] - self.mean) / self.scale
        x = np.column_stack([scaled, *(rows[c] == level for c, level in self.levels)])
        left, right = np.array(self.pairs, dtype=int).reshape(-1, 2).T
        return np.hstack([x, x[:, left] * x[:, right]])


class DenseLinearModel:
    """Ridge regression, minimum-norm least squares if ``alpha`` is 0, or lasso if ``lasso`` is set."""

    def __init__(
        self,
        design: DenseDesignMatrix,
        rows: pd.DataFrame,
        alpha: float,
        lasso: bool = False,
    ):
        self.design = design
        x = design.matrix(rows)
        y = rows[TARGET_COL].to_numpy()
        x_centred = x - x.mean(axis=0)
        y_centred = y - y.mean()
        if lasso:
            self.weights = _fit_lasso_coordinate_descent(x_centred, y_centred, alpha)
        elif alpha == 0:
            self.weights = np.linalg.lstsq(x_centred, y_centred, rcond=1e-9)[0]
        else:
            penalised_gram = x_centred.T @ x_centred + alpha * np.eye(x.shape[1])
            self.weights = np.linalg.solve(penalised_gram, x_centred.T @ y_centred)
        self.intercept = y.mean() - x.mean(axis=0) @ self.weights

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.design.matrix(rows) @ self.weights + self.intercept


def final_model(
    rows: pd.DataFrame, alpha: float = 100, interaction_only: bool = True
) -> DenseLinearModel:
    """Fit a degree-2 polynomial ridge model and its feature encoding on the same rows."""
    return DenseLinearModel(DenseDesignMatrix(rows, 2, interaction_only), rows, alpha)


def _fit_lasso_coordinate_descent(
    x: np.ndarray, y: np.ndarray, alpha: float
) -> np.ndarray:
    gram = x.T @ x / len(y)
    xty = x.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    non_constant_indices = np.flatnonzero(np.diag(gram) > 1e-20)
    while True:
        prev_weights = weights.copy()
        for j in non_constant_indices:
            residual_corr = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                max(residual_corr - alpha, 0) + min(residual_corr + alpha, 0)
            ) / gram[j, j]
        if np.abs(weights - prev_weights).max() < 1e-10:
            return weights


def folds(rows: pd.DataFrame):
    """Yield the training and validation rows for five expanding-window folds."""
    weeks = sorted(set(rows.week_start))
    fold_size = len(weeks) // 6
    for cutoff in range(len(weeks) - 5 * fold_size, len(weeks), fold_size):
        week_splits = weeks[:cutoff], weeks[cutoff : cutoff + fold_size]
        yield tuple(
            rows[rows.week_start.isin(split_weeks)] for split_weeks in week_splits
        )


def compute_fold_rmses(rows: pd.DataFrame, fit) -> np.ndarray:
    """Call ``fit`` on each fold's training rows and return the validation RMSE per fold."""
    return np.array(
        [
            rmse(valid[TARGET_COL] - fit(train).predict(valid))
            for train, valid in folds(rows)
        ]
    )


def rmse(errors) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


def metrics(rows: pd.DataFrame, pred_log) -> dict[str, float]:
    """Compute RMSE, MAE and R-squared on both the log and raw scales."""
    result = {}
    scales = {
        "log": (rows[TARGET_COL], pred_log),
        "raw": (rows.unit_sales, np.expm1(pred_log)),
    }
    for scale, (actual, predicted) in scales.items():
        errors = actual - predicted
        result[f"rmse_{scale}"] = rmse(errors)
        result[f"mae_{scale}"] = errors.abs().mean()
        result[f"r2_{scale}"] = (
            1 - (errors**2).sum() / ((actual - actual.mean()) ** 2).sum()
        )
    return result


def compute_expected_lag_features(history: list[float]) -> list[float]:
    """Return lags 1, 2 and 4, followed by the 4-week and 12-week rolling means."""
    lags = [history[-k] if len(history) >= k else history[-1] for k in (1, 2, 4)]
    return [*lags, np.mean(history[-4:]), np.mean(history[-12:])]


def forecast(
    model: DenseLinearModel, series: pd.DataFrame, schedule, exact: bool = False
) -> np.ndarray:
    """Recursively forecast one scenario's weekly log sales, returning NaN once they diverge."""
    last_row = series.iloc[-1].to_dict()
    history = list(series.unit_sales)
    initial_lags = lag_features = compute_expected_lag_features(history)
    if not exact:
        history = initial_lags[2::-1]
    predictions = np.full(len(schedule), np.nan)
    for step, (prev_discount, discount) in enumerate(zip([0.0, *schedule], schedule)):
        week = pd.Timestamp(last_row["week_start"] + timedelta(weeks=step + 1))
        promo_share = 0.05 * (discount > 0.05)
        values = [week.month, week.week, week.quarter, int(week.month >= 10)]
        values += [
            promo_share,
            discount,
            promo_share * discount,
            0.05 * (prev_discount > 0.05),
            prev_discount,
            0,
        ]
        row = last_row | dict(zip(NUMERIC_FEATURES, values))
        row |= dict(zip(SALES_FEATURES, np.log1p(lag_features)))
        (predicted,) = model.predict(pd.DataFrame([row]))
        if abs(predicted) > 20:
            break
        predictions[step] = predicted
        history.append(np.expm1(predicted))
        roll12 = (9 * initial_lags[4] + sum(history[-3:])) / 12
        approx_lags = [*history[:-4:-1], np.mean(history[-4:]), roll12]
        lag_features = compute_expected_lag_features(history) if exact else approx_lags
    return predictions


class AdmmSvr:
    """Support vector regression on the full kernel matrix, solved in the dual by ADMM."""

    def __init__(self, design: DenseDesignMatrix, rows: pd.DataFrame, spec):
        self.design = design
        self.spec = spec
        self.x = design.matrix(rows)
        scale_gamma = 1 / (self.x.shape[1] * self.x.var())
        self.gamma = scale_gamma if spec.gamma == "scale" else spec.gamma
        y = rows[TARGET_COL].to_numpy()
        n = len(rows)
        rho = 0.1 / spec.c
        kkt_matrix = np.block(
            [[self._kernel(self.x) + rho * np.eye(n), np.ones((n, 1))], [np.ones(n), 0]]
        )
        kkt_inverse = np.linalg.inv(kkt_matrix)[:, :n]
        clipped_duals = np.zeros(n)
        multipliers = np.zeros(n)
        for _ in range(1500):
            solution = kkt_inverse @ (y + rho * (clipped_duals - multipliers))
            prox_input = solution[:n] + multipliers
            soft_thresholded = prox_input - np.clip(
                prox_input, -spec.epsilon / rho, spec.epsilon / rho
            )
            clipped_duals = np.clip(soft_thresholded, -spec.c, spec.c)
            multipliers = prox_input - clipped_duals
        self.duals = solution[:n]
        self.intercept = solution[n]

    def _kernel(self, x: np.ndarray) -> np.ndarray:
        dot_products = x @ self.x.T
        if self.spec.kernel == "poly":
            return (self.gamma * dot_products + self.spec.coef0) ** self.spec.degree
        return np.exp(
            -self.gamma
            * ((x**2).sum(1)[:, None] + (self.x**2).sum(1) - 2 * dot_products)
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self._kernel(self.design.matrix(rows)) @ self.duals + self.intercept


class CoordinateDescentSvr(AdmmSvr):
    """SVR solved by coordinate descent on an augmented Lagrangian; scales to thousands of rows."""

    def __init__(self, design: DenseDesignMatrix, rows: pd.DataFrame, spec):
        self.design = design
        self.spec = spec
        self.x = design.matrix(rows)
        self.gamma = (
            1 / (self.x.shape[1] * self.x.var())
            if spec.gamma == "scale"
            else spec.gamma
        )
        gram = self._kernel(self.x)
        rng = np.random.default_rng(0)
        # The duals sum to 0, so centring the kernel gives the same solution and converges much faster.
        kernel_means = gram.mean(axis=0)
        rho = 0.1 * (gram.diagonal().mean() - kernel_means.mean())
        gram += (kernel_means.mean() + rho - kernel_means)[:, None] - kernel_means
        offset = rows[TARGET_COL].mean()
        self.duals = np.zeros(len(rows))
        residuals = rows[TARGET_COL].to_numpy() - offset
        for _ in range(60):
            for i in rng.permutation(len(rows)).tolist():
                dual = self.duals.item(i)
                curvature = gram.item(i, i)
                partial_residual = residuals.item(i) + curvature * dual
                soft_thresholded = (
                    max(partial_residual - spec.epsilon, 0)
                    + min(partial_residual + spec.epsilon, 0)
                ) / curvature
                if delta := min(max(soft_thresholded, -spec.c), spec.c) - dual:
                    self.duals[i] += delta
                    residuals -= delta * gram[i]
            offset = offset + rho * self.duals.sum()
            residuals = residuals - rho * self.duals.sum()
        self.intercept = offset - kernel_means @ self.duals
