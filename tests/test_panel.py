"""Tests for building, storing and updating the weekly panel."""

import logging
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingColumnError, MissingInputError, SizeLimitError
from shelfcast.operators import calendar as calendars
from shelfcast.operators import corrections
from shelfcast.operators.panel import RetailData, build_weekly_panel
from shelfcast.operators.prices import (
    PriceRules,
    compute_price_features,
    price_histories,
    split_price_periods,
    explode_price_histories,
)
from shelfcast.operators.reshape import union_by_name
from shelfcast.operators.sales import WideSales, get_full_sales_histories, item_weeks
from shelfcast.plans import feed
from shelfcast.plans.inputs import load_retail_data
from shelfcast.plans.panel import build_panel, load_or_build_panel, write_panel
from shelfcast.queries.panel_sql import PANEL_FEED_MERGE, WEEKLY_PANEL_BUILD
from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.tables import read_table
from tests import made_up_chain
from tests.catalog import QUERIES, SQL
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SATURDAY = date(2011, 1, 29)


@pytest.fixture
def chain(frame):
    """Return a RetailData factory taking daily units and weekly prices keyed by (item, store).

    The calendar starts on a Saturday.
    """

    def build(units: dict[tuple, list], prices: dict[tuple, list]) -> RetailData:
        calendar_df = frame(
            to_ddl(TABLE_SCHEMAS["retail_calendar"]),
            made_up_chain.make_calendar_rows(SATURDAY, 400),
        )
        n_days = max(map(len, units.values()), default=0)
        day_types = {f"d_{n + 1}": "bigint" for n in range(n_days)}
        sales_schema = TABLE_SCHEMAS["sales_wide"] | day_types
        sales_rows = [
            (i + s, i, "D", "C", s, "CA", *daily_units)
            for (i, s), daily_units in units.items()
        ]
        price_rows = [
            (s, i, 100 + n, p)
            for (i, s), weekly_prices in prices.items()
            for n, p in enumerate(weekly_prices)
        ]
        return RetailData(
            WideSales.of(frame(to_ddl(sales_schema), sales_rows)),
            frame(to_ddl(TABLE_SCHEMAS["sell_prices"]), price_rows),
            calendars.Calendar(calendar_df),
        )

    return build


def collect_ordered_by_week(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("week_start").select(*columns).collect()]


def with_saturday_week_start(data: RetailData) -> RetailData:
    return replace(data, calendar=calendars.Calendar(data.calendar.days, "SAT"))


def test_regular_price_is_median_of_previous_four_prices(chain):
    prices = [10, 10, 8, 10, *[None] * 30, 12, 9, 9.5]
    data = with_saturday_week_start(chain({}, {("a", "s"): prices}))
    features_df = compute_price_features(data.prices, data.calendar)
    assert collect_ordered_by_week(
        features_df, "regular_price", "discount_depth", "is_promotion"
    ) == [
        *[(10, 0, 0), (10, 0, 0), (10, 0.2, 1), (10, 0, 0)],
        *[(10, 0, 0), (10, 0.1, 1), (9.5, 0, 0)],
    ]
    strict_df = compute_price_features(
        data.prices, data.calendar, PriceRules(threshold=0.2, lookback=1)
    )
    assert collect_ordered_by_week(
        strict_df.where("is_promotion = 1"), "sell_price", "regular_price"
    ) == [(9, 12)]


def test_price_fan_out_double_counts_week_spanning_two_fiscal_weeks(chain):
    data = chain({("a", "s"): [1] * 14}, {("a", "s"): [10, 8]})
    fan_out_data = replace(data, price_rules=PriceRules(fan_out=True))
    measures = "unit_sales", "revenue", "promo_share", "n_items_priced"
    first_week = (3, 30, 0, 1)
    last_week = (4, 32, 1, 1)
    assert collect_ordered_by_week(build_weekly_panel(data), *measures) == [
        first_week,
        (7, 70, 0, 1),
        last_week,
    ]
    assert collect_ordered_by_week(build_weekly_panel(fan_out_data), *measures) == [
        first_week,
        (14, 126, 0.5, 1),
        last_week,
    ]
    assert_same_rows(
        build_weekly_panel(with_saturday_week_start(fan_out_data)),
        build_weekly_panel(with_saturday_week_start(data)),
    )


def test_item_with_early_sale_in_any_store_is_retained_in_all_stores(chain):
    units = {
        ("early", "s"): [0, 1, 0],
        ("early", "t"): [0, 0, 0],
        ("late", "s"): [-1, None, 9],
    }
    data = chain(units, {})
    item_weeks_df = item_weeks(
        get_full_sales_histories(data.sales, data.calendar, date(2011, 1, 31)),
        data.calendar,
    )
    assert collect_sorted_rows(
        item_weeks_df.select("item_id", "store_id", "units")
    ) == [
        ("early", "s", 1),
        ("early", "t", 0),
    ]


def test_sales_weighted_discount_depth_ignores_returns(chain):
    last_week = {"a": (3, 8), "b": (1, 10), "c": (-2, 5)}
    units = {
        (item, "s"): [1, *[0] * 13, units_sold]
        for item, (units_sold, _) in last_week.items()
    }
    prices = {(item, "s"): [10, 10, price] for item, (_, price) in last_week.items()}
    panel_df = build_weekly_panel(with_saturday_week_start(chain(units, prices)))
    depths = collect_ordered_by_week(
        panel_df, "unit_sales", "sales_weighted_discount_depth"
    )
    assert depths == [(3, 0), (0, None), (2, pytest.approx(0.15))]


def test_long_format_sales_produce_same_panel(spark, chain_dir, tmp_path):
    wide_data = load_retail_data(spark, chain_dir)
    other_tables = {
        name: made_up_chain.tables()[name]
        for name in ("retail_calendar", "sell_prices")
    }
    input_dir = made_up_chain.write(tmp_path, other_tables)
    wide_data.sales.to_long(wide_data.calendar).write.parquet(
        f"{input_dir}/sales_long.parquet"
    )
    long_data = load_retail_data(spark, input_dir)
    assert_same_rows(
        build_weekly_panel(long_data), run_sql(WEEKLY_PANEL_BUILD, chain_dir)
    )


@pytest.mark.parametrize(
    "name", ["weekly_panel_build", "panel_feed_merge", "raw_input_checks"]
)
def test_reading_day_columns_in_bands_preserves_results(
    spark, chain_dir, monkeypatch, name
):
    monkeypatch.setattr("shelfcast.operators.sales.BAND_DAYS", 31)
    assert_same_rows(QUERIES[name](spark, chain_dir), run_sql(SQL[name], chain_dir))


def test_union_of_partial_panels_matches_full_panel(spark, chain_dir):
    data = load_retail_data(spark, chain_dir)
    is_texas = F.col("store_id").startswith("TX")
    partial_panels = [
        build_weekly_panel(replace(data, prices=data.prices.where(predicate)))
        for predicate in (is_texas, ~is_texas)
    ]
    assert_same_rows(
        union_by_name(partial_panels), run_sql(WEEKLY_PANEL_BUILD, chain_dir)
    )


def test_errors_name_missing_input_or_column(spark, tmp_path):
    tables = made_up_chain.tables()
    input_dir = made_up_chain.write(
        tmp_path, {n: tables[n] for n in ("retail_calendar", "sell_prices")}
    )
    with pytest.raises(MissingInputError, match="sales_wide"):
        load_retail_data(spark, input_dir)
    made_up_chain.write(
        tmp_path, {"sales_wide": tables["sales_wide"].drop_columns("state_id")}
    )
    with pytest.raises(MissingColumnError, match="state_id"):
        load_retail_data(spark, input_dir)


def test_oversized_calendar_raises_size_limit_error(spark, chain_dir, monkeypatch):
    monkeypatch.setattr(calendars, "MAX_CALENDAR_DAYS", 100)
    with pytest.raises(SizeLimitError, match="calendar days"):
        load_retail_data(spark, chain_dir)


def test_uncommitted_panel_is_rebuilt_and_committed_panel_is_reused(
    spark, chain_dir, tmp_path, caplog
):
    path = str(tmp_path)
    expected = run_sql(WEEKLY_PANEL_BUILD, chain_dir)
    spark.createDataFrame(expected[:10]).write.parquet(
        SnapshotTable(spark, path).next_folder()
    )
    with pytest.raises(MissingInputError):
        load_or_build_panel(spark, path)
    with caplog.at_level(logging.WARNING):
        assert_same_rows(load_or_build_panel(spark, path, chain_dir), expected)
    assert "no benefit-day column: ['NV']" in caplog.text
    assert_same_rows(load_or_build_panel(spark, path, "/no/such/folder"), expected)


def test_feed_merge_is_incremental_recoverable_and_idempotent(
    spark, chain_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    reports_df = read_table(spark, chain_dir, "sales_feed")
    batches = [reports_df.where(F.col("report_id") % 3 == n) for n in range(3)]
    build_panel(spark, chain_dir, path)
    first_merge_df = feed.merge_feed(spark, chain_dir, batches[2], path).drop(
        "change_kind"
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "rebuild_weeks", lambda *_: 1 / 0)
        feed.merge_feed(spark, chain_dir, batches[1], path)
    assert_same_rows(load_or_build_panel(spark, path), first_merge_df)

    feed.merge_feed(spark, chain_dir, batches[0], path)
    replayed_df = feed.merge_feed(spark, chain_dir, reports_df, path)
    expected = run_sql(PANEL_FEED_MERGE, chain_dir).drop_columns("change_kind")
    assert_same_rows(
        replayed_df.where("change_kind = 'units_same'").drop("change_kind"), expected
    )
    rejected_pdf = feed.get_rejected_report_changelog(spark, path).read().toPandas()
    assert set(rejected_pdf.reason) == {"null_units", "unknown_day", "unknown_item"}
    assert rejected_pdf.report_id.is_unique
    assert feed.get_report_changelog(spark, path).read(changed_since=3).isEmpty()


def test_merge_preserves_panel_settings_and_unaffected_weeks(
    spark, frame, chain_dir, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    write_panel(load_retail_data(spark, chain_dir, first_weekday="SAT"), table.path)
    table.write(table.read().withColumn("revenue", F.lit(-1.0)), table.details())
    report = (
        1,
        "FOODS_A-0",
        None,
        None,
        "CA_1",
        "CA",
        "d_400",
        999,
        datetime(2014, 1, 1),
    )

    merged_df = feed.merge_feed(
        spark,
        chain_dir,
        frame(to_ddl(TABLE_SCHEMAS["sales_feed"]), [report]),
        table.path,
    )

    saturday = date(2013, 10, 5)
    assert collect_sorted_rows(
        merged_df.where("revenue != -1").select("week_start").distinct()
    ) == [(saturday,)]
    changed_df = merged_df.where("change_kind != 'units_same'")
    assert collect_ordered_by_week(changed_df, "dept_id", "store_id", "week_start") == [
        ("FOODS_A", "CA_1", saturday)
    ]


def test_merge_reads_and_writes_only_affected_week(
    spark, frame, chain_dir, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    plans = []
    original_rebuild = corrections.rebuild_weeks
    initial_files = set(build_panel(spark, chain_dir, table.path).inputFiles())

    def spy_rebuild_weeks(*args):
        plans.append(get_physical_plan(original_rebuild(*args)))
        return original_rebuild(*args)

    monkeypatch.setattr(corrections, "rebuild_weeks", spy_rebuild_weeks)
    for n in (1, 2):
        report = (
            n,
            "FOODS_A-0",
            None,
            None,
            "CA_1",
            "CA",
            "d_400",
            n,
            datetime(2014, 1, 1),
        )
        feed.merge_feed(
            spark,
            chain_dir,
            frame(to_ddl(TABLE_SCHEMAS["sales_feed"]), [report]),
            table.path,
        )

    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.live_folders()) == 2
    )
    written_df = spark.read.parquet(table.current_folder())
    assert collect_sorted_rows(written_df.select("week_start").distinct()) == [
        (date(2013, 10, 1),)
    ]
    assert "sell_prices" not in plans[1] and re.search(
        "PartitionFilters: .*2013-10-01", plans[1]
    )
    assert [version_dir.name for version_dir in (tmp_path / "prices").iterdir()] == [
        "v000001"
    ]


@pytest.mark.parametrize("rules", [PriceRules(), PriceRules(lookback=20, fan_out=True)])
def test_per_period_price_features_match_full_history_after_long_gap(
    spark, chain_dir, rules
):
    data = load_retail_data(spark, chain_dir)
    prices_df = data.prices.where("wm_yr_wk NOT BETWEEN 110 AND 150")
    histories_df = price_histories(prices_df, data.calendar, rules)
    weekly_df = explode_price_histories(
        split_price_periods(histories_df, data.calendar, rules), data.calendar, rules
    )
    in_period_df = weekly_df.where("week_start BETWEEN first_week AND last_week")
    expected = explode_price_histories(histories_df, data.calendar, rules).drop(
        "position"
    )
    assert_same_rows(in_period_df.select(expected.columns), expected, 0)


def test_merge_reuses_prices_persisted_by_build(
    spark, chain_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    reports_df = read_table(spark, chain_dir, "sales_feed")
    panel_df = build_panel(spark, chain_dir, path, keep_prices=True)
    assert_same_rows(panel_df, run_sql(WEEKLY_PANEL_BUILD, chain_dir))
    n_prices = made_up_chain.tables()["sell_prices"].num_rows
    assert SnapshotTable(spark, f"{path}/prices").read().count() < n_prices / 8

    monkeypatch.delattr("shelfcast.operators.prices.slotted_prices")
    merged_df = feed.merge_feed(spark, chain_dir, reports_df, path)
    assert_same_rows(merged_df, run_sql(PANEL_FEED_MERGE, chain_dir))
