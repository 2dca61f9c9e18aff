"""Model registry: fit models once, store them by name, and serve forecast requests from them.

A model is saved atomically with its encoding, prediction interval offsets and lineage metadata.
The series seeds (the state that forecasts start from) are stored separately and kept in sync with
the panel, so new sales roll the forecasts forward without a refit and mark the model as stale.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError, NotEnoughHistoryError
from shelfcast.models.fitted import FittedModel
from shelfcast.models.forecaster import (
    Forecaster,
    fit_encoding_and_models,
    forecast_with_models,
    interval_offsets,
    interval_quantiles,
)
from shelfcast.models.ridge import LEAST_SQUARES
from shelfcast.models.tuning import (
    DEFAULT_SPECS,
    FINAL_MODEL,
    Spec,
    spec_to_params,
    spec_from_params,
)
from shelfcast.operators.scenarios import build_series_seeds
from shelfcast.operators.splits import get_training_rows
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.forecasting import quarantine_scenarios
from shelfcast.runtime import filesystem
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import ParamsStore
from shelfcast.sources.tables import read_path

logger = logging.getLogger(__name__)

MODEL_NAMES = ("linear", "ridge", "poly_ridge", "lasso", "svr_rbf", "svr_poly")

# Prediction interval levels, in percent, that every stored model can serve.
STORED_INTERVAL_LEVELS = (50, 80, 90, 95)


@dataclass(frozen=True)
class ServedModel:
    """A forecaster with its origin (newly ``fitted`` or ``stored``) and a staleness flag."""

    forecaster: Forecaster
    origin: str
    is_stale: bool


class ModelRegistry:
    """Directory-backed registry of named models that forecast a stored panel."""

    def __init__(self, spark: SparkSession, folder: str, panel_path: str):
        self.spark, self.folder = spark, folder
        self._panel = SnapshotTable(spark, panel_path)
        self._seeds = SnapshotTable(spark, f"{folder}/seeds")

    def names(self) -> list[str]:
        """Return the names of the models that have a committed snapshot."""
        tables = {
            name: SnapshotTable(self.spark, self._path(name)) for name in MODEL_NAMES
        }
        return [name for name, table in tables.items() if table.exists()]

    def deploy(
        self,
        names: Sequence[str],
        params: ParamsStore,
        levels: Sequence[int] = STORED_INTERVAL_LEVELS,
    ) -> None:
        """Calibrate the named models on the holdout, refit them on all rows and save them.

        Other models in the registry are left unchanged.
        """
        specs = {name: load_model_spec(params, name) for name in names}
        snapshot_path = self._panel.require_folder()
        features = build_feature_table(self._panel.read(snapshot_path))
        if get_training_rows(features).isEmpty():
            raise NotEnoughHistoryError(
                "No week precedes the holdout to calibrate intervals by"
            )
        models, offsets, panel_digest = run_concurrently(
            self.spark,
            lambda: fit_encoding_and_models(features, specs),
            lambda: interval_offsets(features, specs, levels),
            lambda: self._refresh_seeds(snapshot_path, features),
        )
        for name, model in models.items():
            lineage = {
                "panel_rows": panel_digest,
                "settings": spec_to_params(specs[name]),
            }
            model.save(self._path(name), offsets=offsets[name], **lineage)

    def serve(
        self,
        name: str = FINAL_MODEL,
        params: ParamsStore | None = None,
        levels: Sequence[int] = (80,),
        **settings,
    ) -> ServedModel:
        """Load a model with the panel's latest seeds, passing ``settings`` to the forecaster.

        A stored model is never refitted. A missing model is deployed first if ``params`` is given;
        otherwise ``MissingInputError`` is raised.
        """
        origin = "stored" if name in self.names() else "fitted"
        if origin == "fitted":
            if params is None:
                stored_names = ", ".join(self.names()) or "none"
                raise MissingInputError(
                    f"{self.folder} has no model {name}; stored are: {stored_names}"
                )
            self.deploy([name], params, sorted({*STORED_INTERVAL_LEVELS, *levels}))
        model, metadata = FittedModel.load_with_notes(self.spark, self._path(name))
        if missing_bounds := sorted(
            interval_quantiles(levels).keys() - metadata["offsets"].keys()
        ):
            raise MissingInputError(
                f"{name} was deployed without {', '.join(missing_bounds)}"
            )

        is_stale = metadata["panel_rows"] != self._refresh_seeds(
            self._panel.require_folder()
        )
        if is_stale:
            logger.warning(
                "The panel has changed since %s was fitted; deploy it again", name
            )
        if origin == "stored" and params and params.table.exists():
            _warn_if_params_changed(params, name, metadata["settings"])
        offsets = {
            bound: metadata["offsets"][bound] for bound in interval_quantiles(levels)
        }
        return ServedModel(
            Forecaster(model, self._seeds.read(), offsets, **settings), origin, is_stale
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _refresh_seeds(
        self, snapshot_path: str, features: DataFrame | None = None
    ) -> str:
        """Sync the stored seeds with a panel snapshot and return that snapshot's row digest."""
        fingerprint = f"{snapshot_path}: {filesystem.get_path_fingerprint(self.spark, snapshot_path)}"
        if (
            not self._seeds.exists()
            or self._seeds.details()["panel_files"] != fingerprint
        ):
            panel = self._panel.read(snapshot_path)
            seeds = build_series_seeds(
                build_feature_table(panel) if features is None else features
            )
            self._seeds.write(
                seeds,
                {"panel_files": fingerprint, "panel_rows": compute_table_digest(panel)},
            )
        return self._seeds.details()["panel_rows"]


def load_model_spec(params: ParamsStore, name: str) -> Spec:
    """Load a model's spec from the parameter store. Least squares needs no lookup."""
    if name not in MODEL_NAMES:
        raise MissingInputError(
            f"There is no model {name}; choose from {', '.join(MODEL_NAMES)}"
        )
    return (
        spec_from_params(name, params.settings(name))
        if name in DEFAULT_SPECS
        else LEAST_SQUARES
    )


def compute_table_digest(df: DataFrame) -> str:
    """Return a content digest that ignores row order and floating-point summation error."""
    # Sums tend to cluster around round values; adding pi shifts them off float rounding boundaries.
    normalized_cols = [
        (F.col(name) + math.pi).cast("float") if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    ]
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*normalized_cols).cast("decimal(38)"))
    ).first()
    return f"{n_rows} rows, hashes summing to {hash_sum}"


def serve_forecast_request(
    spark: SparkSession,
    panel_path: str,
    models_path: str,
    scenarios_path: str,
    output: str,
    **options,
) -> tuple[DataFrame, ServedModel]:
    """Write scenario forecasts to ``<output>/forecasts`` and return them with the served model.

    ``options`` are passed to :meth:`ModelRegistry.serve`.
    """
    scenarios = read_path(spark, scenarios_path, "discount_scenarios")
    served = ModelRegistry(spark, models_path, panel_path).serve(**options)
    validated = served.forecaster.screen(scenarios)
    metadata = {"model_origin": served.origin, "model_is_stale": served.is_stale}
    return (
        _write_forecasts(
            served.forecaster.forecast(validated), validated, output, metadata
        ),
        served,
    )


def serve_multi_model_forecasts(
    registry: ModelRegistry, names: Sequence[str], scenarios: DataFrame, output: str
) -> DataFrame:
    """Write forecasts from several stored models to ``<output>/forecasts`` without refitting."""
    forecasters = {name: registry.serve(name).forecaster for name in names}
    validated = forecasters[names[0]].screen(scenarios)
    forecasts = forecast_with_models(forecasters, validated)
    return _write_forecasts(forecasts, validated, output, {"models": list(names)})


def _write_forecasts(
    forecasts: DataFrame, validated: DataFrame, output: str, metadata: dict
) -> DataFrame:
    table = SnapshotTable(validated.sparkSession, f"{output}/forecasts")
    quarantine_scenarios(validated, output)
    return table.write(forecasts, metadata)


def _warn_if_params_changed(
    params: ParamsStore, name: str, deployed_params: dict
) -> None:
    try:
        current_params = spec_to_params(load_model_spec(params, name))
    except MissingInputError:
        return
    if current_params != deployed_params:
        logger.warning(
            "The settings of %s have changed since it was fitted; deploy it again", name
        )
