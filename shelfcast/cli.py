"""The command line: ``python -m shelfcast <command>``, or the same under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast import errors
from shelfcast.functions.dates import WEEK_START_DAY
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.recursion import LAG_RULES
from shelfcast.models.tuning import FINAL_MODEL
from shelfcast.operators import audits, panel_profiles
from shelfcast.operators.prices import PriceRules
from shelfcast.operators.sales import FULL_HISTORY_CUTOFF
from shelfcast.plans import training
from shelfcast.plans.comparison import run_comparison
from shelfcast.plans.end_to_end import STAGES, ForecastPipeline
from shelfcast.plans.exploration import write_exploration_reports
from shelfcast.plans.feed import merge_feed
from shelfcast.plans.forecasting import save_default_params
from shelfcast.plans.ingest import ingest_calendar, ingest_price_files, ingest_sales
from shelfcast.plans.inputs import load_calendar, load_retail_data
from shelfcast.plans.panel import find_changed_inputs, load_or_build_panel, write_panel
from shelfcast.plans.retraining import replay_with_retraining
from shelfcast.plans.serving import (
    MODEL_NAMES,
    STORED_INTERVAL_LEVELS,
    ModelRegistry,
    serve_forecast_request,
    load_model_spec,
)
from shelfcast.runtime.session import build_session
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.stores import ModelStores
from shelfcast.sources.tables import read_path, read_stream, read_table
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.monitor import ForecastMonitor
from shelfcast.streaming.promotions import PromotionFlags
from shelfcast.streaming.sales import StockoutAlerts, WeeklyItemSales
from shelfcast.streaming.scenarios import ScenarioForecasts


class Commands:
    """The commands, over a folder of raw tables and a work folder for all that is derived."""

    def __init__(self, spark: SparkSession, data: str, work: str):
        self.spark = spark
        self.data = data
        self.work = work
        self.panel_path = f"{work}/panel"
        self.stores = ModelStores.at(spark, work)
        self.models = ModelRegistry(spark, f"{work}/models", self.panel_path)

    def ingest(self, table: str, csv: str) -> DataFrame:
        """Load delivered CSV files into the data folder; sales need the calendar to be there."""
        if table == "calendar":
            return ingest_calendar(self.spark, csv, self.data)
        if table == "sales":
            return ingest_sales(
                self.spark, csv, load_calendar(self.spark, self.data), self.data
            )
        return ingest_price_files(self.spark, csv, self.data).groupBy("status").count()

    def check_inputs(self) -> DataFrame:
        """Count the defects in the raw tables."""
        data = load_retail_data(self.spark, self.data)
        return audits.count_input_defects(data.wide_sales, data.prices, data.calendar)

    def build_panel(
        self, history_cutoff: date, first_weekday: str, **price_rules
    ) -> DataFrame:
        """Build the weekly panel anew and check it."""
        rules = PriceRules(**price_rules)
        data = load_retail_data(
            self.spark, self.data, rules, history_cutoff, first_weekday
        )
        return panel_profiles.check_report(
            write_panel(data, self.panel_path, self.data)
        )

    def merge_feed(self, reports: str) -> DataFrame:
        """Merge daily sales reports into the stored panel."""
        feed = read_path(self.spark, reports, "sales_feed")
        merged = merge_feed(self.spark, self.data, feed, self.panel_path)
        return merged.groupBy("change_kind").count()

    def explore(self) -> DataFrame:
        """Publish the distribution, lift and seasonality reports."""
        return write_exploration_reports(
            self.spark, self.panel_path, f"{self.work}/reports", self.data
        )

    def train(self, family: str) -> DataFrame:
        """Fit a family of models and score it on the holdout."""
        if family == "baseline":
            return training.run_baseline(self._features())
        run = (
            training.run_regularized
            if family == "regularized"
            else training.run_kernels
        )
        return run(self._features(), self.stores)

    def use_defaults(self) -> DataFrame:
        """Store the default model settings, to forecast without tuning."""
        return save_default_params(self.spark, self.stores.params.table.path).read()

    def compare(self) -> DataFrame:
        """Rank the stored models and publish their error breakdowns."""
        reports = f"{self.work}/reports"
        return run_comparison(
            self._features(), self.stores.predictions, reports
        ).orderBy("place")

    def deploy(self, models: list[str], levels: list[int]) -> None:
        """Fit models on the whole panel, by their stored settings, and keep them for forecasts."""
        self._require_panel()
        self.models.deploy(models, self.stores.params, levels)

    def forecast(self, scenarios: str, model: str, **settings) -> DataFrame:
        """Forecast a table of discount scenarios with a kept model, fitted first if need be."""
        self._require_panel()
        paths = self.panel_path, self.models.folder, scenarios, f"{self.work}/scenarios"
        params = self.stores.params
        return serve_forecast_request(
            self.spark, *paths, name=model, params=params, **settings
        )[0]

    def what_if(
        self, dept_id: str, store_id: str, discounts: list[float], model: str
    ) -> DataFrame:
        """Forecast one department of one store under one discount schedule."""
        return self._forecaster(model).forecast_series(dept_id, store_id, discounts)

    def explain(self, scenarios: str) -> DataFrame:
        """Split the final model's forecasts into promotion, recent sales, calendar and series."""
        forecaster = self._forecaster()
        screened = forecaster.screen(
            read_path(self.spark, scenarios, "discount_scenarios")
        )
        table = SnapshotTable(self.spark, f"{self.work}/scenarios/explanations")
        return table.write(forecaster.explain(screened))

    def replay_drift(self, model: str) -> DataFrame:
        """Replay the holdout week by week, retraining a model whenever its residuals drift."""
        spec = load_model_spec(self.stores.params, model)
        folder = f"{self.work}/drift/{model}"
        return replay_with_retraining(self._features(), spec, folder)

    def run_all(self, until: str) -> DataFrame | None:
        """Go from raw tables to tuned forecasts, skipping the stages that are up to date."""
        run = ForecastPipeline(self.spark, self.data, self.work)
        run.run(until)
        return run.summary() if until == STAGES[-1] else None

    def stream(self, job: str, inbox: str, every: str | None) -> DataFrame:
        """Follow a folder of Parquet deliveries and keep a table current."""
        stream = self._stream_job(job, f"{self.work}/streams/{job}")
        stream.run(read_stream(self.spark, inbox, stream.source_table), every)
        return stream.read()

    def _stream_job(self, job: str, folder: str) -> StreamJob:
        spark, data = self.spark, self.data
        if job == "scenarios":
            return ScenarioForecasts(spark, folder, self._forecaster)
        if job == "monitor":
            return ForecastMonitor(
                spark, folder, load_or_build_panel(spark, self.panel_path, data)
            )
        calendar = load_calendar(spark, data)
        if job == "stockouts":
            return StockoutAlerts(
                spark, folder, calendar, read_table(spark, data, "sell_prices")
            )
        return (WeeklyItemSales if job == "sales" else PromotionFlags)(
            spark, folder, calendar
        )

    def _features(self) -> DataFrame:
        run = ForecastPipeline(self.spark, self.data, self.work)
        run.run(until="features")
        return run.tables["features"].read()

    def _require_panel(self) -> None:
        load_or_build_panel(self.spark, self.panel_path, self.data)
        find_changed_inputs(SnapshotTable(self.spark, self.panel_path), self.data)

    def _forecaster(self, model: str = FINAL_MODEL) -> Forecaster:
        self._require_panel()
        return self.models.serve(model, self.stores.params, levels=(80, 90)).forecaster


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail promotion analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable) -> Callable:
        name = method.__name__.replace("_", "-")
        purpose = inspect.getdoc(method)
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.add_argument("--data", required=True, help="folder of the raw tables")
        sub.add_argument(
            "--work", required=True, help="folder for everything that is derived"
        )
        sub.set_defaults(method=method)
        return sub.add_argument

    add = command(Commands.ingest)
    add("table", choices=["calendar", "sales", "prices"])
    add("csv", help="a CSV file, or a folder of them")

    command(Commands.check_inputs)

    add = command(Commands.build_panel)
    add(
        "--threshold",
        type=float,
        default=PriceRules.threshold,
        help="depth of a promotion",
    )
    add(
        "--lookback",
        type=int,
        default=PriceRules.lookback,
        help="weeks behind a regular price",
    )
    add(
        "--fan-out",
        action="store_true",
        help="price a week from every fiscal week it touches",
    )
    add(
        "--history-cutoff",
        type=date.fromisoformat,
        default=FULL_HISTORY_CUTOFF,
        metavar="DATE",
    )
    add("--first-weekday", default=WEEK_START_DAY, help="day on which weeks start")

    command(Commands.merge_feed)("reports", help="a table of daily sales reports")
    command(Commands.explore)
    command(Commands.train)("family", choices=["baseline", "regularized", "kernels"])
    command(Commands.use_defaults)
    command(Commands.compare)

    add = command(Commands.deploy)
    add("models", nargs="+", choices=MODEL_NAMES)
    add(
        "--levels",
        type=int,
        nargs="+",
        default=STORED_INTERVAL_LEVELS,
        help="interval levels in percent",
    )

    add = command(Commands.forecast)
    add("scenarios", help="a table of discount scenarios")
    add("--model", choices=MODEL_NAMES, default=FINAL_MODEL)
    add(
        "--levels", type=int, nargs="+", default=[80], help="interval levels in percent"
    )
    add("--lag-rule", choices=list(LAG_RULES), default=Forecaster.lag_rule)

    add = command(Commands.what_if)
    add("dept_id")
    add("store_id")
    add("discounts", type=float, nargs="+", help="each week's discount, as a fraction")
    add("--model", choices=MODEL_NAMES, default=FINAL_MODEL)

    command(Commands.explain)("scenarios", help="a table of discount scenarios")
    command(Commands.replay_drift)("--model", choices=MODEL_NAMES, default=FINAL_MODEL)

    command(Commands.run_all)("--until", choices=STAGES, default=STAGES[-1])

    add = command(Commands.stream)
    add("job", choices=["sales", "stockouts", "promotions", "scenarios", "monitor"])
    add("inbox", help="folder into which Parquet files are delivered")
    add("--every", help="keep running with this interval, such as '1 minute'")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    commands = Commands(build_session(), options.pop("data"), options.pop("work"))
    try:
        result = options.pop("method")(commands, **options)
    except errors.ShelfcastError as error:
        parser.exit(1, f"shelfcast: {error}\n")
    if result is not None:
        result.show(truncate=40)
