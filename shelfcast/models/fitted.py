"""Base class for fitted sales models with an encoding, shared weights and per-store weights."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.encoding import STORE_COL, Encoding
from shelfcast.models.partials import as_matrix
from shelfcast.sources.snapshots import SnapshotTable

Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


class FittedModel(ABC):
    """A fitted model that supports scoring, forecasting and persistence.

    Per-store weights grow with the number of stores, so they are kept in a DataFrame of
    ``store_id, own_weights`` that is joined to the rows being scored.
    """

    encoding: Encoding
    store_weights: DataFrame

    @property
    @abstractmethod
    def n_own_weights(self) -> int:
        """The number of weights per store."""

    @abstractmethod
    def predictor(self) -> Predictor:
        """Return an executor-side function that predicts from feature vectors and store weights."""

    @abstractmethod
    def state(self) -> dict[str, Any]:
        """Return the JSON-serializable model state, excluding the encoding and store weights."""

    @classmethod
    @abstractmethod
    def from_state(
        cls, state: dict, encoding: Encoding, store_weights: DataFrame
    ) -> Self:
        """Rebuild a model from the output of :meth:`state`."""

    def with_own_weights(
        self, df: DataFrame, output_col: str = "own_weights"
    ) -> DataFrame:
        """Join per-store weights to each row, using zeros for stores without an indicator."""
        zeros = F.array_repeat(F.lit(0.0), self.n_own_weights)
        joined_df = df.join(
            self.store_weights.withColumnRenamed("own_weights", output_col),
            STORE_COL,
            "left",
        )
        return joined_df.withColumn(output_col, F.coalesce(output_col, zeros))

    def prediction(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Predict log units for rows with ``own_weights``; ``overrides`` replace feature values."""
        predict = self.predictor()

        @F.arrow_udf("double")
        def predict_log_units(vectors: pa.Array, store_weights: pa.Array) -> pa.Array:
            return pa.array(predict(as_matrix(vectors), as_matrix(store_weights)))

        return predict_log_units(self.encoding.vector(overrides), F.col("own_weights"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``pred_log``, predicted one step ahead from each row's actual features."""
        scored_df = self.with_own_weights(df).withColumn("pred_log", self.prediction())
        return scored_df.drop("own_weights")

    def save(self, path: str, **notes) -> None:
        """Write the encoding, the weights and any ``notes`` as a single snapshot."""
        table = SnapshotTable(self.store_weights.sparkSession, path)
        metadata = {
            "kind": type(self).__name__,
            "encoding": self.encoding.state(),
            "notes": notes,
        }
        table.write(self.store_weights, self.state() | metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        """Load a model of any type written by :meth:`save`."""
        return cls.load_with_notes(spark, path)[0]

    @staticmethod
    def load_with_notes(
        spark: SparkSession, path: str
    ) -> tuple["FittedModel", dict[str, Any]]:
        """Load a model and its notes from the same snapshot version."""
        table = SnapshotTable(spark, path)
        version = table.require_folder()
        state = table.details(version)
        store_weights = table.read(version)
        model_cls = {
            subclass.__name__: subclass for subclass in FittedModel.__subclasses__()
        }[state["kind"]]
        encoding = Encoding(**state["encoding"], stores=store_weights.select(STORE_COL))
        return model_cls.from_state(state, encoding, store_weights), state["notes"]
