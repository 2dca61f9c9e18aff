"""Incrementally update each model's weekly bias and error as its predictions are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.metrics import rmse
from shelfcast.operators.splits import build_week_filter
from shelfcast.sources.changelog import ChangeLog
from shelfcast.sources.schemas import PANEL_KEY
from shelfcast.sources.stores import PREDICTION_KEY, prediction_version
from shelfcast.streaming.job import StreamJob

_MODEL_WEEK_KEY = ["model_name", "week_start"]
_MODEL_WEEK_SCHEMA = "model_name string, week_start date"
_CURRENT_PREDICTION_SCHEMA = (
    f"{_MODEL_WEEK_SCHEMA}, dept_id string, store_id string, pred_log double"
)
_SCORE_SCHEMA = (
    f"{_MODEL_WEEK_SCHEMA}, n_scored bigint, mean_residual double, rmse_log double"
)


class ForecastMonitor(StreamJob):
    """Scores the latest prediction for each key against the actuals in a static panel.

    A newer prediction must retract the older one from the totals, which a streaming sum cannot
    do. The stream therefore keeps the latest prediction per key, and each micro-batch recomputes
    the scores of the affected model-weeks.
    """

    source_table = "saved_predictions"

    def __init__(self, spark: SparkSession, job_dir: str, panel: DataFrame):
        super().__init__(spark, job_dir)
        self.actuals = panel.filter(F.col("unit_sales") >= 0).select(
            *PANEL_KEY, "unit_sales"
        )
        self.predictions = ChangeLog(
            spark, f"{job_dir}/predictions", _CURRENT_PREDICTION_SCHEMA, PREDICTION_KEY
        )
        self.scores = ChangeLog(
            spark, f"{job_dir}/scores", _SCORE_SCHEMA, _MODEL_WEEK_KEY
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = (
            source.filter(prediction_version().isNotNull())
            .groupBy(*PREDICTION_KEY)
            .agg(F.max(prediction_version()).pred_log.alias("pred_log"))
        )
        return {
            "scores": latest_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        return self.scores.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.predictions.upsert(batch_df, batch_id)
        residual = F.log1p("unit_sales") - F.col("pred_log")
        scores_df = (
            self.predictions.read()
            .filter(build_week_filter(changed_df))
            .join(self.actuals, PANEL_KEY)
            .groupBy(*_MODEL_WEEK_KEY)
            .agg(
                F.count("*").alias("n_scored"),
                F.avg(residual).alias("mean_residual"),
                rmse(residual).alias("rmse_log"),
            )
        )
        affected_keys_df = changed_df.select(*_MODEL_WEEK_KEY).distinct()
        self.scores.upsert(scores_df.join(affected_keys_df, _MODEL_WEEK_KEY), batch_id)
