"""Stores for each model's holdout metrics, tuned parameters and predictions.

Every record carries a save timestamp and id, and conflicts are resolved by last-write-wins. An
upsert is therefore a single grouped max over the existing and new rows: it benefits from partial
aggregation before the shuffle, is idempotent, and does not depend on how records are batched.
"""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.functions.json_params import (
    ALLOW_DUPLICATE_KEYS_CONF,
    PARAMS_TYPE,
    parse_typed_params,
)
from shelfcast.functions.metrics import METRICS
from shelfcast.functions.numeric import finite_or_null
from shelfcast.runtime.bounded import collect_bounded, create_small_dataframe
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import setting
from shelfcast.sources.snapshots import SnapshotTable

PREDICTION_KEY = ["model_name", "week_start", "dept_id", "store_id"]

# Maximum number of distinct (model, week) pairs that one batch of predictions may affect.
MAX_AFFECTED_ROWS = 1_000_000

_SAVE_METADATA_SCHEMA = "model_name string, saved_at timestamp_ntz, result_id bigint"


def _build_save_metadata(id_column: str) -> dict[str, Column]:
    """Build the save timestamp (UTC) and id columns from the current time."""
    microseconds = time.time_ns() // 1_000
    now = datetime(1970, 1, 1) + timedelta(microseconds=microseconds)
    return {
        "saved_at": F.lit(str(now)).cast("timestamp_ntz"),
        id_column: F.lit(microseconds),
    }


def _get_latest_per_model(df: DataFrame) -> DataFrame:
    record = F.struct(*[name for name in df.columns if name != "model_name"])
    latest_record = F.max_by(record, F.struct("saved_at", "result_id")).alias("entry")
    return df.groupBy("model_name").agg(latest_record).select("model_name", "entry.*")


def get_latest_metrics(df: DataFrame) -> DataFrame:
    """Return each model's latest ``holdout_metrics`` as columns; non-finite values become null."""
    metric_cols = [
        finite_or_null(F.col("holdout_metrics")[name]).alias(name) for name in METRICS
    ]
    metrics_df = df.filter(F.col("holdout_metrics").isNotNull())
    return _get_latest_per_model(
        metrics_df.select("model_name", "saved_at", "result_id", *metric_cols)
    )


def prediction_version() -> Column:
    """Build a struct whose max is the latest prediction; null if ``pred_log`` is null or non-finite."""
    has_value = finite_or_null(F.col("pred_log")).isNotNull()
    return F.when(has_value, F.struct("saved_at", "save_id", "pred_log"))


def get_latest_predictions(df: DataFrame) -> DataFrame:
    """Return every key with its latest valid prediction, if any. Nulls never overwrite a value."""
    latest_df = df.groupBy(*PREDICTION_KEY).agg(
        F.max(prediction_version()).alias("entry")
    )
    return latest_df.select(
        *PREDICTION_KEY, "entry.pred_log", "entry.save_id", "entry.saved_at"
    )


class MetricsStore:
    """Holdout metrics, stored as one JSON line per model. Saving overwrites the whole record."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, "json")

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert records with columns ``model_name, saved_at, result_id, holdout_metrics``."""
        self.table.write(
            _get_latest_per_model(
                self.table.with_stored(get_latest_metrics(updates_df))
            )
        )

    def save(self, metrics_df: DataFrame) -> None:
        """Save a run's metrics with the current timestamp."""
        record_cols = {
            "holdout_metrics": F.struct(*METRICS),
            **_build_save_metadata("result_id"),
        }
        self.upsert(metrics_df.withColumns(record_cols))

    def read(self) -> DataFrame:
        """Return one row per model, or an empty DataFrame if nothing has been saved."""
        if self.table.exists():
            return self.table.read().drop("saved_at")
        metrics_schema = ", ".join(f"{name} double" for name in METRICS)
        return create_small_dataframe(
            self.table.spark, [], f"{_SAVE_METADATA_SCHEMA}, {metrics_schema}"
        ).drop("saved_at")


class ParamsStore:
    """Typed parameters, stored as one JSON line per model. Saving overwrites the whole record."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, "json")
        self.quarantine = SnapshotTable(spark, f"{path}/unreadable")

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert records with columns ``model_name, saved_at, result_id, params_json``.

        Records whose ``params_json`` text is not a JSON object are quarantined instead.
        """
        with setting(self.table.spark, ALLOW_DUPLICATE_KEYS_CONF, "true"):
            parsed_df = materialize(_parse_saved_params(updates_df), "params")
        malformed_df = parsed_df.filter(F.col("params").isNull()).drop("params")
        self.quarantine.write(self.quarantine.with_stored(malformed_df).distinct())
        self._merge(parsed_df.filter(F.col("params").isNotNull()))

    def save(self, settings: Mapping[str, Mapping[str, Any]]) -> None:
        """Save each model's parameters with the current timestamp."""
        json_rows = [
            (model_name, json.dumps(params, allow_nan=False))
            for model_name, params in settings.items()
        ]
        updates_df = create_small_dataframe(
            self.table.spark, json_rows, "model_name string, params_json string"
        )
        self._merge(
            _parse_saved_params(
                updates_df.withColumns(_build_save_metadata("result_id"))
            )
        )

    def read(self) -> DataFrame:
        """Return one row per model and parameter, or an empty DataFrame if nothing has been saved."""
        params_df = self._entries().select(
            "model_name", "result_id", F.inline("params")
        )
        return params_df.select(
            "model_name",
            "param",
            "result_id",
            "value_type",
            "number_value",
            "text_value",
        )

    def settings(self, model_name: str) -> dict[str, Any]:
        """Return a model's parameters as Python values. Nested values are returned as None."""
        record = self._entries().filter(F.col("model_name") == model_name).first()
        if record is None:
            raise MissingInputError(
                f"The store at {self.table.path} has no parameters for {model_name}"
            )
        return {
            name: {"number": number, "boolean": text == "true"}.get(value_type, text)
            for name, value_type, number, text in record.params
        }

    def _entries(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return create_small_dataframe(
            self.table.spark, [], f"{_SAVE_METADATA_SCHEMA}, params {PARAMS_TYPE}"
        )

    def _merge(self, parsed_df: DataFrame) -> None:
        self.table.write(
            _get_latest_per_model(self.table.with_stored(parsed_df.drop("params_json")))
        )


class PredictionsStore:
    """Log-scale predictions, stored as Parquet and keyed by model, week, department and store."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert records with the ``PREDICTION_KEY`` columns and ``pred_log, save_id, saved_at``.

        Only the affected models and weeks are read and rewritten; other files are left untouched.
        """
        predictions_df = updates_df.select(
            *PREDICTION_KEY, "pred_log", "save_id", "saved_at"
        )
        model_week_cols = ["model_name", "week_start"]
        affected_keys = collect_bounded(
            predictions_df.select(model_week_cols).distinct(),
            MAX_AFFECTED_ROWS,
            "model weeks in a batch",
        )
        key_filter = {
            name: {row[name] for row in affected_keys} for name in model_week_cols
        }
        if self.table.exists():
            predictions_df = predictions_df.unionByName(
                self.table.read(within=key_filter)
            )
        self.table.replace(
            key_filter,
            get_latest_predictions(predictions_df).sortWithinPartitions(
                model_week_cols
            ),
        )

    def save(self, predictions_df: DataFrame) -> None:
        """Save a run's predictions with the current timestamp."""
        self.upsert(predictions_df.withColumns(_build_save_metadata("save_id")))

    def read(self) -> DataFrame:
        """Return the stored predictions. Raise if none were saved, as there is nothing to compare."""
        if not self.table.exists():
            raise MissingInputError(
                f"No predictions at {self.table.path}: train a model first"
            )
        return self.table.read().drop("saved_at")


@dataclass(frozen=True)
class ModelStores:
    """The metrics, parameter and prediction stores shared by model runs."""

    metrics: MetricsStore
    params: ParamsStore
    predictions: PredictionsStore

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "ModelStores":
        """Open the stores under ``base_dir``. They do not need to exist yet."""
        return cls(
            MetricsStore(spark, f"{base_dir}/metrics"),
            ParamsStore(spark, f"{base_dir}/params"),
            PredictionsStore(spark, f"{base_dir}/predictions"),
        )


def _parse_saved_params(df: DataFrame) -> DataFrame:
    json_df = df.select("model_name", "saved_at", "result_id", "params_json")
    return json_df.dropna(subset="params_json").withColumn(
        "params", parse_typed_params("params_json")
    )
