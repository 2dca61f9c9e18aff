"""Tests for the CSV readers. All file contents are synthetic, and many are deliberately corrupt."""

from datetime import date

import pytest
from pyarrow.csv import write_csv

from shelfcast.errors import MissingColumnError, MissingInputError
from shelfcast.operators.panel import build_weekly_panel
from shelfcast.plans import ingest
from shelfcast.plans.inputs import load_calendar, load_retail_data
from shelfcast.queries.panel_sql import WEEKLY_PANEL_BUILD
from shelfcast.queries.raw_sql import DAILY_SALES
from shelfcast.queries.sql_parts import build_statement
from shelfcast.runtime.scratch import materialize
from shelfcast.sources.csv_files import read_csv_table, write_csv_table
from shelfcast.sources.price_files import parse_price_lines
from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfcast.sources.snapshots import SnapshotTable
from shelfcast.sources.tables import read_table
from tests import made_up_chain
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

CALENDAR_HEADER = (
    "snap_WI,snap_TX,snap_CA,date,wm_yr_wk,weekday,wday,month,year,d,"
    "event_name_1,event_type_1,event_name_2,event_type_2"
)
CALENDAR_LINE = '0,1,0,2011-01-31,11101,Monday,3,1,2011,d_3,"",,"Cup, ""Final""",Sport'


def ingest_calendar_text(spark, base_dir, *lines):
    (base_dir / "calendar.csv").write_text("\r\n".join(lines) + "\r\n")
    return ingest.ingest_calendar(
        spark, str(base_dir / "calendar.csv"), str(base_dir / "out")
    )


def test_reads_calendar_by_column_name(spark, tmp_path):
    (day,) = ingest_calendar_text(
        spark, tmp_path, CALENDAR_HEADER, CALENDAR_LINE
    ).collect()
    assert (day.cal_date, day.cal_month, day.snap_tx) == (date(2011, 1, 31), 1, 1)
    assert (day.event_name_1, day.event_name_2, day.event_type_2) == (
        None,
        'Cup, "Final"',
        "Sport",
    )
    assert (day.week_start, day.has_event) == (date(2011, 1, 25), 1)


@pytest.mark.parametrize(
    ("good", "bad"), [("2011-01-31", "31/01/2011"), ("11101", "eleven")]
)
def test_malformed_value_fails_calendar_ingest(spark, tmp_path, good, bad):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest_calendar_text(
            spark, tmp_path, CALENDAR_HEADER, CALENDAR_LINE.replace(good, bad)
        )
    assert not SnapshotTable(spark, str(tmp_path / "out")).exists()


def test_error_names_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="sales_wide file"):
        read_csv_table(spark, str(tmp_path / "absent.csv"), "sales_wide")
    with pytest.raises(MissingColumnError, match="wm_yr_wk"):
        ingest_calendar_text(
            spark, tmp_path, CALENDAR_HEADER.replace("wm_yr_wk", "week")
        )


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    texts = [" ", "\t a ", "a\nb", "a\r\nb", "\r", "#a", "null", "é,𝄞"]
    texts += ['"', '""', 'a"', '"a', "\\", '\\"']
    rows = [(text, text, text, None, "s", text, -n) for n, text in enumerate(texts)]
    sales_df = frame(to_ddl(TABLE_SCHEMAS["sales_wide"] | {"d_1": "bigint"}), rows)
    write_csv_table(sales_df.repartition(2), str(tmp_path / "csv"))
    assert_same_rows(
        read_csv_table(spark, str(tmp_path / "csv"), "sales_wide"), sales_df
    )


@pytest.mark.parametrize("with_line_break", [False, True])
def test_only_multiline_files_are_reread_without_splitting(
    spark, configure, tmp_path, monkeypatch, with_line_break
):
    header = "store_id,item_id,wm_yr_wk,sell_price"
    scans = []
    items = [f"item {n}" for n in range(3000)] + ['PIZZA 12"']
    (tmp_path / "big.csv").write_text(
        "\n".join([header, *(f"S,{item},1,2" for item in items)])
    )
    if with_line_break:
        (tmp_path / "odd [1] 5%.csv").write_text(
            f'{header}\nT,"two\nlines",1,2\nT,one,1,2\n'
        )
        items += ["two\nlines", "one"]

    def materialize_spy(df, label):
        scans.append((len(df.inputFiles()), df.rdd.getNumPartitions() > 5))
        return materialize(df, label)

    monkeypatch.setattr("shelfcast.sources.csv_files.materialize", materialize_spy)
    monkeypatch.delattr("pyspark.sql.DataFrameReader.text")
    configure("spark.sql.files.maxPartitionBytes", "5000")
    prices_df = read_csv_table(spark, str(tmp_path), "sell_prices")
    assert sorted(row.item_id for row in prices_df.collect()) == sorted(items)
    assert scans == ([(2, True), (1, False)] if with_line_break else [(1, True)])


def test_preserves_multiline_last_field_when_both_lines_resemble_records(
    spark, tmp_path
):
    (tmp_path / "p.csv").write_text(
        'wm_yr_wk,sell_price,store_id,item_id\n1,2,S,"a\n3,4,T,b"\n'
    )
    prices_df = read_csv_table(spark, str(tmp_path), "sell_prices")
    assert collect_sorted_rows(prices_df) == [(1, 2, "S", "a\n3,4,T,b")]


def test_ingest_unpivots_wide_sales_to_daily_rows(spark, chain_dir, tmp_path):
    csv_path = str(tmp_path / "csv")
    calendar_df = load_calendar(spark, chain_dir)
    write_csv_table(read_table(spark, chain_dir, "sales_wide").repartition(3), csv_path)
    long_df = ingest.ingest_sales(spark, csv_path, calendar_df, str(tmp_path / "long"))
    assert_same_rows(
        long_df, run_sql(build_statement("FROM daily_sales", DAILY_SALES), chain_dir)
    )


@pytest.mark.parametrize("odd_item", ['PIZZA 12"', "two\nlines", "two\r\nlines", "\r"])
@pytest.mark.parametrize("n_files", [1, 3])
def test_ingests_sales_without_intermediate_materialization(
    spark, frame, chain_dir, tmp_path, monkeypatch, odd_item, n_files
):
    rows = [
        (str(n), item, "D", None, "S", "CA", n)
        for n, item in enumerate([odd_item, *"IJKLM"])
    ]
    sales_df = frame(to_ddl(TABLE_SCHEMAS["sales_wide"] | {"d_1": "bigint"}), rows)
    csv_path = f"{tmp_path}/5% csv"
    write_csv_table(sales_df.repartition(n_files), csv_path)
    monkeypatch.delattr("shelfcast.sources.csv_files.materialize")

    long_df = ingest.ingest_sales(
        spark, csv_path, load_calendar(spark, chain_dir), str(tmp_path)
    )

    assert collect_sorted_rows(
        long_df.select("item_id", "units")
    ) == collect_sorted_rows(sales_df.select("item_id", "d_1"))
    assert_same_rows(read_table(spark, str(tmp_path), "sales_wide"), sales_df)
    assert long_df.filter("item_id = 'J' AND cat_id IS NULL AND units > 0").count() == 1


def test_malformed_units_fail_sales_ingest(spark, chain_dir, tmp_path):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(
        ",".join([*TABLE_SCHEMAS["sales_wide"], "d_1"]) + "\n1,I,D,C,S,CA,three\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest.ingest_sales(
            spark, str(csv_path), load_calendar(spark, chain_dir), str(tmp_path)
        )
    assert not SnapshotTable(spark, str(tmp_path / "sales_wide")).exists()


def test_csv_and_parquet_inputs_produce_same_panel(spark, tmp_path):
    tables = {
        name: made_up_chain.tables()[name]
        for name in ("retail_calendar", "sales_wide", "sell_prices")
    }
    for name, table in tables.items():
        write_csv(table, tmp_path / f"{name}.csv")
    expected = run_sql(
        WEEKLY_PANEL_BUILD, made_up_chain.write(tmp_path / "parquet", tables)
    )
    assert_same_rows(
        build_weekly_panel(load_retail_data(spark, str(tmp_path))), expected
    )


def test_parses_valid_and_malformed_price_lines(frame):
    expected = {
        '2.49,7,"a ""b"", c",S\r': ("ok", "S", 'a "b", c', 7, 2.49),
        "NaN,7,I,S": ("ok", "S", "I", 7, None),
        "-1,007, I,S": ("ok", "S", " I", 7, -1.0),
        "$2,7,I,S": ("bad_price", None, None, None, None),
        "$2,x,I,S": ("bad_key", None, None, None, None),
        '2,7,"I,S': ("bad_shape", None, None, None, None),
        "2,49,7,I,S": ("bad_shape", None, None, None, None),
    }
    texts = ["sell_price,wm_yr_wk,item_id,store_id", *expected]
    lines_df = frame(
        to_ddl(TABLE_SCHEMAS["price_file_lines"]),
        [(n, "f", n, t) for n, t in enumerate(texts, 1)],
    )
    assert {
        row.line_text: row[4:] for row in parse_price_lines(lines_df).collect()
    } == expected


def test_preserves_line_numbers_across_file_splits(spark, configure, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"S,item {n},101,{'?' if n % 700 == 0 else 1.5}" for n in range(2, 3000)]
    (tmp_path / "in/big.csv").write_text(
        "\n".join(["store_id,item_id,wm_yr_wk,sell_price", *lines])
    )
    (tmp_path / "in/small.csv").write_text(
        "item_id,store_id,wm_yr_wk,sell_price\r\nI,T,102,2\r\n"
    )
    configure("spark.sql.files.maxPartitionBytes", "5000")
    ingest.ingest_price_files(spark, str(tmp_path / "in"), str(tmp_path))
    prices_df = read_table(spark, str(tmp_path), "sell_prices")
    rejected_df = SnapshotTable(spark, str(tmp_path / "rejected_price_lines")).read()
    assert collect_sorted_rows(prices_df.groupBy("store_id", "sell_price").count()) == [
        ("S", 1.5, 2994),
        ("T", 2, 1),
    ]
    assert collect_sorted_rows(rejected_df.drop("file_name")) == [
        (n, f"S,item {n},101,?", "bad_price") for n in (700, 1400, 2100, 2800)
    ]
