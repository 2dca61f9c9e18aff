"""Tests that streaming jobs apply arbitrarily late corrections and restart without lost or duplicate rows."""

from datetime import date, datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.models.forecaster import Forecaster
from shelfcast.models.tuning import DEFAULT_SPECS, FINAL_MODEL
from shelfcast.operators.prices import compute_price_features
from shelfcast.operators.scenarios import get_rejected_scenarios
from shelfcast.plans.inputs import load_calendar
from shelfcast.sources.tables import read_stream, read_table
from shelfcast.streaming.monitor import ForecastMonitor
from shelfcast.streaming.promotions import PromotionFlags
from shelfcast.streaming.sales import StockoutAlerts, WeeklyItemSales
from shelfcast.streaming.scenarios import ScenarioForecasts
from tests import made_up_chain
from tests.comparing import assert_same_rows, collect_sorted_rows

# In the synthetic calendar, this week covers d_11 to d_17 and uses prices from fiscal week 101.
WEEK = date(2012, 9, 11)


@pytest.fixture(scope="module")
def calendar(spark, chain_dir):
    return load_calendar(spark, chain_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes source rows, runs a job on all available data and reads its output."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_run(job, rows):
        table = (
            made_up_chain.to_arrow_table(job.source_table, rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(table, source_dir / f"{uuid4()}.parquet")
        job.run(read_stream(spark, str(source_dir), job.source_table))
        return job.read()

    return write_and_run


def report(report_id: int, day: int, units: int | None, hour: int = 12) -> tuple:
    return (
        report_id,
        "I",
        None,
        None,
        "S",
        "CA",
        f"d_{day}",
        units,
        datetime(2012, 10, 1, hour),
    )


def test_reports_upsert_by_day_and_failed_batch_is_replayed(
    spark, folder, calendar, deliver
):
    class FailAfterWriteJob(WeeklyItemSales):
        def _store(self, changed_weeks, batch_id):
            super()._store(changed_weeks, batch_id)
            raise OSError("lost before the commit")

    job = WeeklyItemSales(spark, folder, calendar)
    assert job.read().count() == job.rejected().count() == 0
    first_batch = [
        report(5, 11, 4),
        report(5, 11, 4),
        report(6, 12, 0),
        report(7, 13, None),
        report(8, 0, 1),
    ]
    assert collect_sorted_rows(deliver(job, first_batch)) == [("I", "S", WEEK, 2, 1, 4)]

    with pytest.raises(StreamingQueryException):
        deliver(
            FailAfterWriteJob(spark, folder, calendar),
            [report(9, 12, -1), report(10, 18, 2)],
        )
    result = deliver(job, [report(4, 11, 50), report(11, 11, 60, hour=11)])

    assert collect_sorted_rows(result) == [
        ("I", "S", WEEK, 2, 0, 3),
        ("I", "S", date(2012, 9, 18), 1, 0, 2),
    ]
    assert collect_sorted_rows(job.rejected().select("report_id", "reason")) == [
        (7, "null_units"),
        (8, "unknown_day"),
    ]


def test_corrections_trigger_and_retract_stockout_alert(
    spark, folder, calendar, deliver
):
    prices = made_up_chain.to_arrow_table(
        "sell_prices", [("S", "I", 100, 10.0), ("S", "I", 101, 8.0)]
    )
    job = StockoutAlerts(spark, folder, calendar, spark.createDataFrame(prices))
    assert (
        collect_sorted_rows(deliver(job, [report(day, day, 0) for day in range(4, 17)]))
        == []
    )
    assert collect_sorted_rows(deliver(job, [report(17, 17, 0)])) == [
        ("I", "S", WEEK, 8.0, 0.2)
    ]
    assert (
        collect_sorted_rows(deliver(job, [report(20, 11, 2), report(21, 12, -2)])) == []
    )


def test_late_price_adds_and_retracts_promotions(spark, folder, calendar, deliver):
    job = PromotionFlags(spark, folder, calendar)
    assert collect_sorted_rows(deliver(job, [("S", "I", 101, 8.0)])) == []
    assert collect_sorted_rows(deliver(job, [("S", "I", 100, 10.0)])) == [
        ("S", "I", WEEK, 8.0, 10.0, 0.2)
    ]
    assert collect_sorted_rows(deliver(job, [("S", "I", 100, 8.0)])) == []


def test_new_week_writes_only_changed_rows(spark, folder, calendar, deliver):
    job = PromotionFlags(spark, folder, calendar)
    price_history = [
        ("S", i, 100 + n, 8.0 if n % 5 == 1 else 10.0) for i in "IJ" for n in range(15)
    ]
    assert deliver(job, price_history + [("S", "I", 100, 12.0)]).count() == 6
    assert (
        deliver(
            job, [("S", "I", 115, 7.0), ("S", "J", 115, 10.0), *price_history[:3]]
        ).count()
        == 7
    )
    assert spark.read.parquet(f"{job.promotions.path}/batch-00000001/*").count() == 1
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoints/promotions")
    # 16 fiscal weeks yield 17 prices, as the first also covers the calendar's partial first week.
    assert collect_sorted_rows(
        state_df.selectExpr("size(value.groupState.prices)")
    ) == [(17,), (17,)]


def test_streaming_promotions_match_batch(spark, chain_dir, folder, calendar, deliver):
    prices = made_up_chain.tables()["sell_prices"]
    job = PromotionFlags(spark, folder, calendar)
    deliver(job, prices[:9000])
    batch_df = compute_price_features(
        read_table(spark, chain_dir, "sell_prices"), calendar
    )
    assert_same_rows(
        deliver(job, prices[8000:]),
        batch_df.filter("is_promotion = 1").drop("is_promotion"),
    )


def test_items_in_same_state_group_keep_separate_prices(
    spark, chain_dir, folder, calendar, deliver, monkeypatch
):
    monkeypatch.setattr("shelfcast.streaming.promotions.STATE_GROUPS", 3)
    prices = made_up_chain.tables()["sell_prices"]
    for micro_batch in (prices[:500], prices[1::2], prices[::2], prices[:500]):
        streamed_df = deliver(PromotionFlags(spark, folder, calendar), micro_batch)

    batch_df = compute_price_features(
        read_table(spark, chain_dir, "sell_prices"), calendar
    )
    assert_same_rows(
        streamed_df, batch_df.filter("is_promotion = 1").drop("is_promotion")
    )
    assert (
        spark.read.format("statestore").load(f"{folder}/checkpoints/promotions").count()
        == 3
    )
    assert spark.read.parquet(f"{folder}/promotions/batch-00000003/*").isEmpty()


def test_monitor_excludes_superseded_predictions(spark, frame, folder, deliver):
    def make_prediction(save_id, store_id, pred_log, hour=12, model="m"):
        return (
            save_id,
            model,
            WEEK,
            "D",
            store_id,
            pred_log,
            datetime(2012, 10, 1, hour),
        )

    actuals = [("D", "S", WEEK, 0), ("D", "T", WEEK, 0), ("D", "returns", WEEK, -3)]
    panel_df = frame(
        "dept_id string, store_id string, week_start date, unit_sales bigint", actuals
    )
    job = ForecastMonitor(spark, folder, panel_df)
    deliver(
        job,
        [make_prediction(1, s, 9.0) for s in ("S", "returns", "unknown")]
        + [make_prediction(2, "S", 2.0, model="n")],
    )
    updates = [
        make_prediction(3, "S", 1.0),
        make_prediction(3, "T", -7.0),
        make_prediction(4, "S", None),
        make_prediction(5, "T", 5.0, hour=1),
    ]
    assert collect_sorted_rows(deliver(job, updates)) == [
        ("m", WEEK, 2, 3.0, 5.0),
        ("n", WEEK, 1, -2.0, 2.0),
    ]


def test_scenarios_are_forecast_once_without_refitting_on_restart(
    spark, chain_dir, chain_features, folder, deliver
):
    features_df = spark.createDataFrame(chain_features)
    forecaster = Forecaster.fit(
        features_df, DEFAULT_SPECS[FINAL_MODEL], levels=(80, 90)
    )
    scenarios = made_up_chain.tables()["discount_scenarios"]
    deliver(ScenarioForecasts(spark, folder, lambda: forecaster), scenarios[40:])
    restarted_job = ScenarioForecasts(
        spark, folder, lambda: pytest.fail("The model was fitted again")
    )

    forecasts_df = deliver(restarted_job, scenarios[:40])

    validated_df = forecaster.screen(read_table(spark, chain_dir, "discount_scenarios"))
    assert_same_rows(forecasts_df, forecaster.forecast(validated_df), 0)
    rejection_cols = ["scenario_id", "reason"]
    assert_same_rows(
        restarted_job.rejected().select(rejection_cols),
        get_rejected_scenarios(validated_df).select(rejection_cols),
    )
    assert forecasts_df.filter("lower_90 >= lower_80 OR upper_90 <= upper_80").isEmpty()


def test_running_job_picks_up_new_files(spark, tmp_path, folder, calendar):
    job = WeeklyItemSales(spark, folder, calendar)
    source_dir = tmp_path / "live"
    source_dir.mkdir()
    queries = job.start(
        read_stream(spark, str(source_dir), job.source_table), processingTime="1 second"
    )
    try:
        for units in (3, 8):
            micro_batch = made_up_chain.to_arrow_table(
                job.source_table, [report(units, 11, units)]
            )
            spark.createDataFrame(micro_batch).write.mode("append").parquet(
                str(source_dir)
            )
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted_rows(job.read()) == [("I", "S", WEEK, 1, 0, units)]
    finally:
        for query in queries:
            query.stop()
