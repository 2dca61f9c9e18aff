"""Refit the final model from its stored hyperparameters and forecast discount scenarios."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.forecaster import Forecaster
from shelfcast.models.polynomial import PolynomialModel
from shelfcast.models.ridge import RidgeSpec, fit_with_encoding
from shelfcast.models.tuning import (
    DEFAULT_SPECS,
    FINAL_MODEL,
    spec_to_params,
    spec_from_params,
)
from shelfcast.operators.scenarios import get_rejected_scenarios
from shelfcast.plans.features import build_feature_table
from shelfcast.plans.panel import load_or_build_panel
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import ParamsStore
from shelfcast.sources.tables import read_path


def save_default_params(spark: SparkSession, path: str) -> ParamsStore:
    """Save the default hyperparameters to a parameter store, so forecasts can run without tuning."""
    store = ParamsStore(spark, path)
    store.save({model: spec_to_params(spec) for model, spec in DEFAULT_SPECS.items()})
    return store


def load_final_spec(params: ParamsStore) -> RidgeSpec:
    """Load the final forecasting model's hyperparameters, raising an error if none are stored."""
    return spec_from_params(FINAL_MODEL, params.settings(FINAL_MODEL))


def refit_for_deployment(
    features: DataFrame, params: ParamsStore, path: str
) -> PolynomialModel:
    """Fit the final model and a new feature encoding on the full history, and save them together."""
    fit_with_encoding(features, load_final_spec(params)).save(path)
    return PolynomialModel.load(features.sparkSession, path)


def quarantine_scenarios(validated_df: DataFrame, output: str) -> DataFrame:
    """Write the scenarios that failed validation, with the reason, to ``<output>/rejected``."""
    table = SnapshotTable(validated_df.sparkSession, f"{output}/rejected")
    return table.write(get_rejected_scenarios(validated_df))


def run_scenario_forecast(
    spark: SparkSession,
    panel_path: str,
    scenarios_path: str,
    output: str,
    params: ParamsStore,
    data_dir: str | None = None,
    **forecaster_kwargs,
) -> DataFrame:
    """Forecast a table of scenarios, write to ``<output>/forecasts`` and return the written table.

    ``forecaster_kwargs`` are forwarded to :meth:`Forecaster.fit`.
    """
    scenarios, spec, features = run_concurrently(
        spark,
        lambda: read_path(spark, scenarios_path, "discount_scenarios"),
        lambda: load_final_spec(params),
        lambda: build_feature_table(load_or_build_panel(spark, panel_path, data_dir)),
    )
    forecaster = Forecaster.fit(features, spec, **forecaster_kwargs)
    validated_df = forecaster.screen(scenarios)
    quarantine_scenarios(validated_df, output)
    return SnapshotTable(spark, f"{output}/forecasts").write(
        forecaster.forecast(validated_df)
    )
