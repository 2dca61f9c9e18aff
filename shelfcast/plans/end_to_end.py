"""Resumable end-to-end pipeline from raw tables to tuned scenario forecasts.

Stages pass data through stored tables. Each output records its input versions, and a stage is
skipped only if its output is complete and those versions are still current. A complete panel is
never rebuilt automatically, since it may contain merged sales reports, but a run logs a warning
if the raw tables have changed since it was built. Rebuilding the panel invalidates all downstream
stages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.forecaster import Forecaster
from shelfcast.models.tuning import FINAL_MODEL, summarize_grid_search, spec_to_params
from shelfcast.operators.splits import get_training_rows
from shelfcast.plans.features import write_feature_table
from shelfcast.plans.forecasting import load_final_spec, quarantine_scenarios
from shelfcast.plans.panel import build_panel, find_changed_inputs
from shelfcast.plans.training import tune
from shelfcast.runtime import filesystem
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import ParamsStore
from shelfcast.sources.tables import read_table, require_table_path

logger = logging.getLogger(__name__)

STAGES = ("panel", "features", "tuning", "forecasts")


class ForecastPipeline:
    """Staged forecasting pipeline. Each stage writes its table to ``<output_dir>/<stage>``."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.tables = {
            name: SnapshotTable(spark, f"{output_dir}/{name}") for name in STAGES
        }
        self.params = ParamsStore(spark, f"{output_dir}/params")

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run missing or stale stages up to and including ``until``; return those that ran."""
        stage_fns = [
            self._build_panel,
            self._build_features,
            self._tune,
            self._forecast,
        ]
        executed_stages = []
        if self.tables["panel"].exists():
            find_changed_inputs(self.tables["panel"], self.data_dir)
        for stage, stage_fn in zip(STAGES[: STAGES.index(until) + 1], stage_fns):
            table = self.tables[stage]
            input_versions = self._input_versions(stage)
            if (
                table.exists()
                and table.details().get("made_from", []) == input_versions
            ):
                logger.info("Stage %s is up to date", stage)
            else:
                stage_fn(table, {"made_from": input_versions})
                executed_stages.append(stage)
        return executed_stages

    def summary(self) -> DataFrame:
        """Summarize a completed run per scenario: status, total units and first-week interval."""
        is_complete = F.count("forecast_units") == F.count("*")
        first_week_bounds = [
            F.when(is_complete, F.min_by(bound, "step")).alias(f"first_{bound}")
            for bound in ("lower_80", "upper_80")
        ]
        totals = (
            self.tables["forecasts"]
            .read()
            .groupBy("scenario_id")
            .agg(
                F.count("*").cast("int").alias("n_weeks"),
                F.when(is_complete, F.sum("forecast_units")).alias("total_units"),
                *first_week_bounds,
            )
        )
        rejected_df = SnapshotTable(self.spark, f"{self.output_dir}/rejected").read()
        spec = load_final_spec(self.params)
        return (
            self._scenarios()
            .select("scenario_id")
            .join(
                rejected_df.selectExpr("scenario_id", "reason AS status"),
                "scenario_id",
                "left",
            )
            .join(totals, "scenario_id", "left")
            .fillna({"status": "ok", "n_weeks": 0})
            .withColumn("alpha", F.lit(spec.alpha))
            .withColumn("interaction_only", F.lit(spec.interaction_only))
        )

    def _input_versions(self, stage: str) -> list[str]:
        versions = [
            self.tables[name].current_folder() for name in STAGES[: STAGES.index(stage)]
        ]
        if stage == "forecasts":
            scenarios_path = require_table_path(
                self.spark, self.data_dir, "discount_scenarios"
            )
            versions.append(filesystem.get_path_fingerprint(self.spark, scenarios_path))
        return versions

    def _scenarios(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "discount_scenarios")

    def _build_panel(self, table: SnapshotTable, _: dict) -> None:
        build_panel(self.spark, self.data_dir, table.path)

    def _build_features(self, table: SnapshotTable, metadata: dict) -> None:
        write_feature_table(self.tables["panel"].read(), table.path, details=metadata)

    def _tune(self, table: SnapshotTable, metadata: dict) -> None:
        _, search_results = tune(
            get_training_rows(self.tables["features"].read()), [FINAL_MODEL]
        )
        self.params.save(
            {FINAL_MODEL: spec_to_params(search_results[FINAL_MODEL].best)}
        )
        table.write(summarize_grid_search(self.spark, search_results), metadata)

    def _forecast(self, table: SnapshotTable, metadata: dict) -> None:
        forecaster = Forecaster.fit(
            self.tables["features"].read(), load_final_spec(self.params)
        )
        validated_df = forecaster.screen(self._scenarios())
        quarantine_scenarios(validated_df, self.output_dir)
        table.write(forecaster.forecast(validated_df), metadata)
