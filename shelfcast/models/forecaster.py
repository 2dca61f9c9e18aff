"""Batch forecasting of discount scenarios, with prediction intervals."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughHistoryError, RejectedScenarioError
from shelfcast.functions.metrics import rmse
from shelfcast.models.encoding import SALES_FEATURES, TARGET_COL, FeatureEncoder
from shelfcast.models.explanation import explain_prediction
from shelfcast.models.fitted import FittedModel
from shelfcast.models.recursion import recursive_features, recursive_predictions
from shelfcast.models.tuning import Spec, fit_models
from shelfcast.operators import scenarios
from shelfcast.operators.evaluation import residual, unit_residual
from shelfcast.operators.ordering import compute_exact_quantiles
from shelfcast.operators.reshape import pivot_report
from shelfcast.operators.splits import get_holdout_rows, get_training_rows
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.schemas import PANEL_KEY, SERIES_KEY
from shelfcast.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)


def fit_encoding_and_models(
    df: DataFrame, specs: Mapping[str, Spec]
) -> dict[str, FittedModel]:
    """Fit a shared encoding, then one model per named spec, on the same rows."""
    return fit_models(df, FeatureEncoder().fit(df), specs)


def holdout_residuals(
    features_df: DataFrame, specs: Mapping[str, Spec]
) -> dict[str, DataFrame]:
    """Fit each named model on the training split and return its holdout ``residual`` values."""
    holdout_df = get_holdout_rows(features_df)
    return {
        name: model.transform(holdout_df).select(
            *PANEL_KEY, residual().alias("residual")
        )
        for name, model in fit_encoding_and_models(
            get_training_rows(features_df), specs
        ).items()
    }


def interval_quantiles(levels: Sequence[int]) -> dict[str, float]:
    """Return the lower and upper quantiles of each percent level, keyed like ``lower_80``."""
    if not all(0 < level < 100 for level in levels):
        raise ValueError(
            f"Interval levels are percentages between 0 and 100, not {levels}"
        )
    return {
        f"{side}_{level}": (100 + sign * level) / 200
        for level in levels
        for side, sign in (("lower", -1), ("upper", 1))
    }


def interval_offsets(
    features_df: DataFrame, specs: Mapping[str, Spec], levels: Sequence[int]
) -> dict[str, dict[str, float | None]]:
    """Return each named model's holdout residual quantiles for the given interval levels."""
    quantiles = interval_quantiles(levels)
    default_offsets = {name: dict.fromkeys(quantiles) for name in specs}
    try:
        residuals = holdout_residuals(features_df, specs) if quantiles else {}
    except NotEnoughHistoryError:
        logger.warning("No week precedes the holdout, so forecasts get no intervals")
        return default_offsets

    def compute_offsets(name: str) -> dict[str, float | None]:
        return (
            compute_exact_quantiles(residuals[name], "residual", quantiles)
            .first()
            .asDict()
        )

    offsets = run_concurrently(
        features_df.sparkSession,
        *(partial(compute_offsets, name) for name in residuals),
    )
    return default_offsets | dict(zip(residuals, offsets))


@dataclass(frozen=True)
class Forecaster:
    """A model fitted on all history, with each series' latest state and the interval offsets."""

    model: FittedModel
    seeds: DataFrame
    offsets: Mapping[str, float | None]
    lag_rule: str = "carried"
    planned_share: float = scenarios.PLANNED_PROMO_SHARE

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        spec: Spec,
        levels: Sequence[int] = (80,),
        **settings,
    ) -> "Forecaster":
        """Calibrate intervals of the given percent levels on the holdout, and refit on all rows.

        ``settings`` may override ``lag_rule`` and ``planned_share``.
        """
        models, seeds_df, offsets = run_concurrently(
            features_df.sparkSession,
            lambda: fit_encoding_and_models(features_df, {"model": spec}),
            lambda: materialize(scenarios.build_series_seeds(features_df), "seeds"),
            lambda: interval_offsets(features_df, {"model": spec}, levels),
        )
        return cls(models["model"], seeds_df, offsets["model"], **settings)

    def save(self, path: str) -> None:
        """Save the forecaster. The seeds are written last and act as the commit marker."""
        self.model.save(f"{path}/model")
        settings = {
            name: getattr(self, name)
            for name in ("offsets", "lag_rule", "planned_share")
        }
        SnapshotTable(self.seeds.sparkSession, f"{path}/seeds").write(
            self.seeds, settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a forecaster written by :meth:`save`."""
        seeds_table = SnapshotTable(spark, f"{path}/seeds")
        return cls(
            FittedModel.load(spark, f"{path}/model"),
            seeds_table.read(),
            **seeds_table.details(),
        )

    def screen(self, requests_df: DataFrame) -> DataFrame:
        """Validate scenarios, adding the seed and ``status`` that the other methods require."""
        return scenarios.validate_scenarios(requests_df, self.seeds)

    def forecast(self, validated_df: DataFrame) -> DataFrame:
        """Forecast units and interval bounds per accepted scenario and step. Supports streaming."""
        measures = [
            value.alias(name) for name, value in self._units(F.col("pred_log")).items()
        ]
        return self._weekly(scenarios.get_accepted_scenarios(validated_df)).select(
            "scenario_id", "step", *PANEL_KEY, "discount_depth", *measures
        )

    def explain(self, validated_df: DataFrame) -> DataFrame:
        """Decompose the log prediction for each accepted scenario and step that has a forecast."""
        features = recursive_features(
            self.model, self._planned_vectors(), self.lag_rule
        )
        weekly_df = self.model.with_own_weights(
            scenarios.get_accepted_scenarios(validated_df)
        ).select("*", F.posexplode_outer(features).alias("position", "vector"))
        explanation = explain_prediction(self.model, F.col("vector")).alias("parts")
        explained_df = weekly_df.dropna(subset="vector").select(
            "scenario_id", "position", explanation
        )
        return explained_df.selectExpr("scenario_id", "position + 1 AS step", "parts.*")

    def forecast_series(
        self, dept_id: str, store_id: str, schedule: Sequence[float]
    ) -> DataFrame:
        """Forecast a single scenario. Raises if the schedule is invalid or the series unknown."""
        request_df = create_small_dataframe(
            self.seeds.sparkSession,
            [(0, dept_id, store_id, [float(discount) for discount in schedule])],
            "scenario_id bigint, dept_id string, store_id string, discount_schedule array<double>",
        )
        validated_df = self.screen(request_df)
        status = validated_df.first().status
        if status != "ok":
            raise RejectedScenarioError(
                f"Cannot forecast {dept_id} in {store_id}: {status}"
            )
        return self.forecast(validated_df).drop("scenario_id")

    def compare(
        self, schedules: Mapping[str, Sequence[float]] = scenarios.STANDARD_SCHEDULES
    ) -> DataFrame:
        """Forecast units for every series under a few named schedules, one column per schedule."""
        plans_df = scenarios.expand_seeds_by_schedule(self.seeds, schedules)
        weekly_df = self._weekly(plans_df.filter(F.size("discount_schedule") > 0))
        index_cols = [*SERIES_KEY, "step", "week_start"]
        return pivot_report(
            weekly_df, index_cols, "plan", "forecast_units", list(schedules)
        )

    def uplift(self, validated_df: DataFrame) -> DataFrame:
        """Compare each accepted scenario's total units with a no-discount baseline.

        The baseline covers the same weeks and is computed in the same row, which avoids a shuffle
        by series.
        """
        n_weeks = F.size("discount_schedule")
        baseline = F.col("baseline_units")
        total_units = F.aggregate(
            "predictions", F.lit(0.0), lambda acc, x: acc + F.expm1(x)
        )
        return (
            self.model.with_own_weights(scenarios.get_accepted_scenarios(validated_df))
            .withColumn("predictions", self._predictions())
            .withColumn("planned_units", total_units)
            .withColumn("discount_schedule", F.array_repeat(F.lit(0.0), n_weeks))
            .withColumn("predictions", self._predictions())
            .withColumn("baseline_units", total_units)
            .select(
                "scenario_id",
                *SERIES_KEY,
                n_weeks.alias("n_weeks"),
                "planned_units",
                baseline,
                F.when(baseline > 0, F.col("planned_units") / baseline).alias(
                    "uplift_ratio"
                ),
            )
        )

    def _units(self, pred_log: Column) -> dict[str, Column]:
        bounds = {
            name: F.expm1(pred_log + F.lit(offset))
            for name, offset in self.offsets.items()
        }
        return {"forecast_units": F.expm1(pred_log)} | bounds

    def _predictions(self, weights_col: str = "own_weights") -> Column:
        """Return an array of log predictions, one per week of a seeded row's schedule."""
        vectors = self._planned_vectors()
        return recursive_predictions(self.model, vectors, self.lag_rule, weights_col)

    def _planned_vectors(self) -> Column:
        def build_vector(_: Column, position: Column) -> Column:
            sales_placeholders = dict.fromkeys(SALES_FEATURES, F.lit(0.0))
            planned_features = scenarios.build_planned_features(
                position, self.planned_share
            )
            return self.model.encoding.vector(planned_features | sales_placeholders)

        return F.transform("discount_schedule", build_vector)

    def _weekly(self, seeded_df: DataFrame) -> DataFrame:
        position = F.col("position")
        return (
            self.model.with_own_weights(seeded_df)
            .withColumn("predictions", self._predictions())
            .select(
                "*", F.posexplode_outer("predictions").alias("position", "pred_log")
            )
            .withColumns(
                {
                    "step": position + 1,
                    "week_start": scenarios.forecast_week_start(position),
                    "discount_depth": F.col("discount_schedule")[position],
                    "forecast_units": F.expm1("pred_log"),
                }
            )
        )


def forecast_with_models(
    forecasters: Mapping[str, Forecaster], validated_df: DataFrame
) -> DataFrame:
    """Return every forecaster's units and bounds per accepted scenario and step.

    Columns are suffixed with the forecaster's name. Each one forecasts recursively within the
    scenario's row, so the results do not need to be joined.
    """
    df = scenarios.get_accepted_scenarios(validated_df)
    position = F.col("position")
    for name, forecaster in forecasters.items():
        df = forecaster.model.with_own_weights(df, f"own_{name}")
    predictions = {
        name: forecaster._predictions(f"own_{name}")
        for name, forecaster in forecasters.items()
    }
    measures = [
        value.alias(f"{measure}_{name}")
        for name, forecaster in forecasters.items()
        for measure, value in forecaster._units(F.col(name)[position]).items()
    ]
    steps = F.posexplode("discount_schedule").alias("position", "discount_depth")
    week_start = scenarios.forecast_week_start(position).alias("week_start")
    weekly_df = df.withColumns(predictions).select("*", steps)
    return weekly_df.select(
        "scenario_id", (position + 1).alias("step"), *SERIES_KEY, week_start, *measures
    )


def recursive_backtest(features_df: DataFrame, model: FittedModel) -> DataFrame:
    """Compute the holdout error of recursive multi-step forecasts, by horizon.

    All features except the sales history use actual values. Series with fewer than twelve training
    weeks are skipped. ``one_step_rmse_log`` scores the same rows using their actual sales history.
    """
    week_struct = F.struct(
        "week_start",
        "unit_sales",
        TARGET_COL,
        F.col("pred_log").alias("one_step"),
        model.encoding.vector().alias("vector"),
    )
    holdout_weeks_df = (
        model.transform(get_holdout_rows(features_df))
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(week_struct)).alias("weeks"))
    )
    seeds_df = scenarios.build_series_seeds(get_training_rows(features_df)).select(
        *SERIES_KEY, "recent_units"
    )
    seeds_df = seeds_df.filter(F.size("recent_units") == scenarios.RECENT_HISTORY_WEEKS)
    return (
        model.with_own_weights(holdout_weeks_df.join(seeds_df, SERIES_KEY))
        .withColumn(
            "predictions", recursive_predictions(model, F.col("weeks.vector"), "exact")
        )
        .select(
            "weeks", F.posexplode_outer("predictions").alias("position", "pred_log")
        )
        .filter(F.col("pred_log").isNotNull())
        .selectExpr("position + 1 AS horizon", "pred_log", "weeks[position] AS week")
        .select("horizon", "pred_log", "week.*")
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_scored"),
            rmse(residual()).alias("rmse_log"),
            rmse(unit_residual()).alias("rmse_raw"),
            rmse(F.col(TARGET_COL) - F.col("one_step")).alias("one_step_rmse_log"),
        )
    )
