"""Fitted linear or quadratic regression model, shared by least squares, ridge and lasso."""

from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.encoding import STORE_COL, Encoding
from shelfcast.models.fitted import FittedModel, Predictor
from shelfcast.models.terms import Term, Terms
from shelfcast.runtime.bounded import create_small_dataframe


@dataclass(frozen=True)
class PolynomialModel(FittedModel):
    """A feature encoding and one weight per term. ``weights`` covers the shared terms only."""

    encoding: Encoding
    terms: Terms
    weights: np.ndarray
    store_weights: DataFrame

    @property
    def intercept(self) -> float:
        """The prediction with numeric features at their means and categories at reference levels."""
        return float(self.weights[0])

    @property
    def n_own_weights(self) -> int:
        return len(self.terms.own)

    def predictor(self) -> Predictor:
        vector_size = len(self.encoding.shared_features) + 1
        quadratic_form = np.zeros((vector_size, vector_size))
        for term, weight in zip(self.terms.shared, self.weights):
            quadratic_form[term.left, term.right] = weight
        own_indices = [term.left for term in self.terms.own]

        def predict(vectors: np.ndarray, own_weights: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum gives bit-identical results wherever a row falls in the batch.
            shared_pred = np.einsum(
                "nj,nj->n", np.einsum("ni,ij->nj", vectors, quadratic_form), vectors
            )
            return shared_pred + np.einsum(
                "nk,nk->n", vectors.take(own_indices, axis=1), own_weights
            )

        return predict

    def coefficients(self) -> DataFrame:
        """Return each ``term`` and its ``coefficient``, excluding the intercept."""
        shared_df = create_small_dataframe(
            self.store_weights.sparkSession,
            zip([term.name for term in self.terms.shared[1:]], self.weights[1:]),
            "term string, coefficient double",
        )
        store_df = (
            self.store_weights.select(
                STORE_COL, F.posexplode("own_weights").alias("n", "coefficient")
            )
            .withColumn("term_no", F.col("n") + len(self.terms.shared))
            .select(self.terms.full_name().alias("term"), "coefficient")
        )
        return shared_df.unionByName(store_df)

    def state(self) -> dict[str, Any]:
        return {
            "terms": [self.terms.shared, self.terms.own],
            "weights": self.weights.tolist(),
        }

    @classmethod
    def from_state(
        cls, state: dict, encoding: Encoding, store_weights: DataFrame
    ) -> Self:
        terms = Terms(
            *([Term(*fields) for fields in group] for group in state["terms"])
        )
        return cls(encoding, terms, np.array(state["weights"]), store_weights)
