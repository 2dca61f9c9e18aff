"""Recursive multi-step forecasting: each prediction feeds the next week's lag features.

A window function cannot read its own output, and one join per step would grow the query plan with
the horizon. Each scenario therefore stays in a single row, and a task advances all scenarios in a
batch together, one week at a time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.models.encoding import SALES_FEATURES
from shelfcast.models.fitted import FittedModel
from shelfcast.models.partials import as_matrix
from shelfcast.operators.scenarios import RECENT_HISTORY_WEEKS

# A log prediction above this in absolute value has diverged. It and all later predictions are null.
MAX_LOG_UNITS = 20.0


def exact_lags(recent: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """Compute exact lags 1, 2 and 4 and the 4- and 12-week rolling means.

    Missing weeks are NaN in ``recent``. The means skip them, and missing lags fall back to lag 1.
    """
    lags = recent[:, [0, 1, 3]]
    means = [np.nanmean(recent[:, :window_size], axis=1) for window_size in (4, 12)]
    return np.column_stack([np.where(np.isnan(lags), recent[:, :1], lags), *means])


def carried_lags(
    recent: np.ndarray, previous: np.ndarray, seed: np.ndarray
) -> np.ndarray:
    """Approximate the lag features with the planners' rule, which needs only five seed values.

    The latest forecast becomes lag 1 and shifts the other lags by one position. The 12-week mean
    holds nine of its weeks at the initial mean.
    """
    roll4_window = np.column_stack([recent[:, 0], previous[:, :3]])
    lags = roll4_window[:, :3]
    roll12 = (9 * seed[:, 4] + lags.sum(axis=1)) / 12
    return np.column_stack([lags, roll4_window.mean(axis=1), roll12])


LAG_RULES: dict[str, Callable[..., np.ndarray]] = {
    "carried": carried_lags,
    "exact": exact_lags,
}


def recursive_predictions(
    model: FittedModel,
    vectors: Column,
    lag_rule: str,
    own_weights_col: str = "own_weights",
) -> Column:
    """Return an array column with one log prediction per future feature vector in ``vectors``.

    Sales features are recomputed at each step, starting from the row's ``recent_units``. Each row
    must also have its store-specific weights in ``own_weights_col``.
    """
    forecast_batch = _make_batch_forecaster(model, lag_rule)

    @F.arrow_udf("array<double>")
    def forecast_weeks(
        weekly_vectors: pa.Array, recent_units: pa.Array, own_weights: pa.Array
    ) -> pa.Array:
        offsets, predictions, _ = forecast_batch(
            weekly_vectors, recent_units, own_weights
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(predictions, from_pandas=True)
        )

    return forecast_weeks(vectors, _padded_history(), own_weights_col)


def recursive_features(model: FittedModel, vectors: Column, lag_rule: str) -> Column:
    """Return the feature vectors :func:`recursive_predictions` uses; null for null predictions."""
    forecast_batch = _make_batch_forecaster(model, lag_rule)

    @F.arrow_udf("array<array<double>>")
    def complete_weeks(
        weekly_vectors: pa.Array, recent_units: pa.Array, own_weights: pa.Array
    ) -> pa.Array:
        offsets, predictions, features = forecast_batch(
            weekly_vectors, recent_units, own_weights
        )
        vector_offsets = np.arange(len(features) + 1) * features.shape[1]
        diverged = np.isnan(predictions)
        feature_vectors = pa.ListArray.from_arrays(
            vector_offsets, features.ravel(), mask=pa.array(diverged)
        )
        return pa.ListArray.from_arrays(offsets, feature_vectors)

    return complete_weeks(vectors, _padded_history(), "own_weights")


def _padded_history() -> Column:
    null_padding = F.array_repeat(F.lit(None).cast("double"), RECENT_HISTORY_WEEKS)
    return F.slice(F.concat("recent_units", null_padding), 1, RECENT_HISTORY_WEEKS)


def _make_batch_forecaster(
    model: FittedModel, lag_rule: str
) -> Callable[..., tuple[np.ndarray, ...]]:
    """Build a function that maps a batch of scenarios to offsets, predictions and feature vectors."""
    if lag_rule not in LAG_RULES:
        raise ValueError(
            f"The lag rule must be one of {', '.join(LAG_RULES)}, not {lag_rule}"
        )
    update_lags = LAG_RULES[lag_rule]
    predict = model.predictor()
    scaling = model.encoding.scaling
    sales_indices = [1 + list(scaling).index(name) for name in SALES_FEATURES]
    means, scales = np.array([scaling[name] for name in SALES_FEATURES]).T

    def forecast_batch(
        weekly_vectors: pa.Array, recent_units: pa.Array, own_weights: pa.Array
    ) -> tuple:
        horizons = weekly_vectors.value_lengths().to_numpy()
        offsets = np.concatenate([[0], horizons.cumsum()])
        feature_matrix = as_matrix(weekly_vectors.flatten()).copy()
        weight_matrix = as_matrix(own_weights)
        predictions = np.full(len(feature_matrix), np.nan)
        active_rows = np.arange(len(weekly_vectors))
        recent = as_matrix(recent_units)
        lag_features = seed = exact_lags(recent)
        for step in range(horizons.max()):
            step_features = feature_matrix[offsets[active_rows] + step]
            step_features[:, sales_indices] = (np.log1p(lag_features) - means) / scales
            feature_matrix[offsets[active_rows] + step] = step_features
            step_predictions = predict(step_features, weight_matrix[active_rows])
            in_bounds = np.abs(step_predictions) <= MAX_LOG_UNITS
            predictions[offsets[active_rows[in_bounds]] + step] = step_predictions[
                in_bounds
            ]
            still_active = in_bounds & (horizons[active_rows] > step + 1)
            active_rows = active_rows[still_active]
            recent = np.column_stack(
                [np.expm1(step_predictions[still_active]), recent[still_active, :-1]]
            )
            lag_features = update_lags(
                recent, lag_features[still_active], seed[active_rows]
            )
        return offsets, predictions, feature_matrix

    return forecast_batch
