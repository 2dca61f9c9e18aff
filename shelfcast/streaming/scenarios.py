"""Generate forecasts for planners' discount scenarios as they arrive."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.errors import MissingInputError
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.scenarios import get_rejected_scenarios
from shelfcast.streaming.job import StreamJob

_SERIES_KEY_SCHEMA = "dept_id string, store_id string"


class ScenarioForecasts(StreamJob):
    """Appends the weekly forecasts for each scenario exactly once.

    ``fit_forecaster`` is called only if the job directory has no saved forecaster, so a restarted
    job uses the same model.
    """

    source_table = "discount_scenarios"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        fit_forecaster: Callable[[], Forecaster],
    ):
        super().__init__(spark, job_dir)
        self._fit = fit_forecaster

    @cached_property
    def forecaster(self) -> Forecaster:
        """Load the saved forecaster, fitting and saving it first if it does not exist."""
        path = f"{self.folder}/forecaster"
        try:
            return Forecaster.load(self.spark, path)
        except MissingInputError:
            self._fit().save(path)
            return Forecaster.load(self.spark, path)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = self.forecaster.screen(source)
        return {
            "forecasts": self._append_to(
                "forecasts", self.forecaster.forecast(validated_df)
            ),
            "rejected": self._append_to(
                "rejected", get_rejected_scenarios(validated_df)
            ),
        }

    def read(self) -> DataFrame:
        measure_cols = ["discount_depth", "forecast_units", *self.forecaster.offsets]
        measures_schema = ", ".join(f"{name} double" for name in measure_cols)
        schema = f"scenario_id bigint, step int, {_SERIES_KEY_SCHEMA}, week_start date, {measures_schema}"
        return self._appended("forecasts", schema)

    def rejected(self) -> DataFrame:
        """Return the scenarios that could not be forecast, with their rejection ``reason``."""
        schema = f"scenario_id bigint, {_SERIES_KEY_SCHEMA}, discount_schedule array<double>, reason string"
        return self._appended("rejected", schema)
