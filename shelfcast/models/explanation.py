"""Decompose linear and quadratic model predictions into feature group contributions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.models.encoding import (
    PROMO_FEATURES,
    SALES_FEATURES,
    SEASON_FEATURES,
    STORE_COL,
)
from shelfcast.models.fitted import FittedModel
from shelfcast.models.partials import as_matrix
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.terms import Term

# Features per contribution column. All others, mainly the indicators, count toward series_part.
_FEATURE_GROUPS = {
    "promo_part": PROMO_FEATURES,
    "sales_part": SALES_FEATURES,
    "calendar_part": (*SEASON_FEATURES, "has_event_days", "snap_days_in_week"),
}
CONTRIBUTION_COLUMNS = ("intercept", *_FEATURE_GROUPS, "series_part")
EXPLANATION_FIELDS = dict.fromkeys(("pred_log", *CONTRIBUTION_COLUMNS), "double") | {
    "top_term": "string",
    "top_contribution": "double",
}

_CHUNK_ROWS = 1024


def explain_prediction(model: FittedModel, vector: Column) -> Column:
    """Return a struct column of :data:`EXPLANATION_FIELDS` that explains each row's prediction.

    Rows must have a feature vector, a store ID and ``own_weights``. A term contributes its weight
    times its value, and an interaction is split equally between its two features, so the
    contributions sum to ``pred_log``. The top term has the largest absolute contribution; ties at
    six decimal places are broken by name.
    """
    if not isinstance(model, PolynomialModel):
        raise ValueError("Only a model whose terms have names can be explained")
    terms = model.terms.shared + model.terms.own
    n_shared = len(model.terms.shared)
    left, right = np.array([term[:2] for term in terms]).T
    attribution = _attribution_matrix(model)
    shared_weights = model.weights
    predict = model.predictor()

    def get_term_name(idx: int, store: str) -> str:
        term = terms[idx]
        return (
            term.name
            if idx < n_shared
            else f"{term.name}{STORE_COL}_{store}{term.suffix}"
        )

    def explain_chunk(
        vectors: np.ndarray, store_weights: np.ndarray, stores: list[str]
    ) -> pa.Array:
        weights = np.hstack(
            [np.tile(shared_weights, (len(store_weights), 1)), store_weights]
        )
        contributions = vectors[:, left] * vectors[:, right] * weights
        magnitudes = np.abs(contributions[:, 1:]).round(6)
        top_terms = [
            min(
                (get_term_name(idx, store), row[idx])
                for idx in 1 + np.flatnonzero(is_max)
            )
            for row, is_max, store in zip(
                contributions, magnitudes == magnitudes.max(1)[:, None], stores
            )
        ]
        group_totals = np.einsum(
            "nt,tp->np", np.ascontiguousarray(contributions), attribution
        ).T
        return pa.StructArray.from_arrays(
            [predict(vectors, store_weights), *group_totals, *zip(*top_terms)],
            [*EXPLANATION_FIELDS],
        )

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in EXPLANATION_FIELDS.items())
    )
    def explain(
        vectors: pa.Array, store_weights: pa.Array, stores: pa.Array
    ) -> pa.Array:
        columns = as_matrix(vectors), as_matrix(store_weights), stores.to_pylist()
        chunks = (
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(stores), _CHUNK_ROWS)
        )
        return pa.concat_arrays(
            [explain_chunk(*(col[chunk] for col in columns)) for chunk in chunks]
        )

    return explain(vector, "own_weights", STORE_COL)


def _attribution_matrix(model: PolynomialModel) -> np.ndarray:
    """Return the fraction of each term (shared terms first) attributed to each feature group."""
    series_idx = CONTRIBUTION_COLUMNS.index("series_part")
    group_by_feature = {
        name: CONTRIBUTION_COLUMNS.index(group)
        for group, names in _FEATURE_GROUPS.items()
        for name in names
    }
    group_indices = [
        group_by_feature.get(name, series_idx)
        for name, _ in model.encoding.shared_features
    ]

    def get_factor_groups(term: Term) -> list[int]:
        return [group_indices[idx - 1] for idx in (term.left, term.right) if idx]

    term_groups = [
        get_factor_groups(term) or [CONTRIBUTION_COLUMNS.index("intercept")]
        for term in model.terms.shared
    ]
    term_groups += [[*get_factor_groups(term), series_idx] for term in model.terms.own]
    return np.array(
        [
            np.bincount(groups, minlength=len(CONTRIBUTION_COLUMNS)) / len(groups)
            for groups in term_groups
        ]
    )
