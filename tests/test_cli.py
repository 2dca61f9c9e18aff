"""Tests for the CLI commands, which share intermediate results through the work directory."""

import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv

from shelfcast.cli import main
from tests import made_up_chain


@pytest.fixture
def run(spark, chain_dir, tmp_path, capsys):
    """Return a helper that runs a CLI command on the synthetic dataset and returns its stdout."""

    def run_command(*args: str, data_dir: str = chain_dir) -> str:
        main([*args, "--data", data_dir, "--work", str(tmp_path / "work")])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_tables_to_forecast(run, chain_dir):
    assert "repeated_price_key" in run("check-inputs")
    assert "n_short_series" in run(
        "build-panel", "--threshold", "0.1", "--first-weekday", "SAT"
    )
    assert "inserted" in run("merge-feed", f"{chain_dir}/sales_feed.parquet")
    assert "promo_lift" in run("explore")
    assert "poly_ridge" in run("train", "regularized")
    assert "pct_better_than_linear" in run("compare")
    assert "upper_50" in run(
        "forecast", f"{chain_dir}/discount_scenarios.parquet", "--levels", "50"
    )


def test_ingested_csvs_support_panel_build_input_checks_and_feed_merge(
    run, chain_dir, tmp_path
):
    data_dir = str(tmp_path / "data")
    table_names = {
        "calendar": "retail_calendar",
        "sales": "sales_wide",
        "prices": "sell_prices",
    }
    for source, table_name in table_names.items():
        write_csv(made_up_chain.tables()[table_name], tmp_path / f"{source}.csv")
        run("ingest", source, str(tmp_path / f"{source}.csv"), data_dir=data_dir)
    assert "2012-08-28" in run("build-panel", data_dir=data_dir)
    assert "null_day_value" in run("check-inputs", data_dir=data_dir)
    assert "inserted" in run(
        "merge-feed", f"{chain_dir}/sales_feed.parquet", data_dir=data_dir
    )


def test_what_if_reports_missing_params_and_reuses_fitted_model(
    run, chain_dir, capsys, monkeypatch
):
    with pytest.raises(SystemExit, match="1"):
        run("what-if", "FOODS_A", "TX_1", "0.1")
    assert "no parameters for poly_ridge" in capsys.readouterr().err
    run("use-defaults")
    assert run("what-if", "FOODS_A", "TX_1", "0", "0.2").count("TX_1") == 2
    run("deploy", "lasso")

    monkeypatch.delattr("shelfcast.models.encoding.FeatureEncoder.fit")
    for model in ("poly_ridge", "lasso"):
        assert (
            run("what-if", "FOODS_A", "TX_1", "0.1", "--model", model).count("TX_1")
            == 1
        )
    assert "top_term" in run("explain", f"{chain_dir}/discount_scenarios.parquet")


def test_stream_processes_available_files_and_terminates(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        made_up_chain.tables()["sales_feed"], tmp_path / "inbox/reports.parquet"
    )
    assert "FOODS" in run("stream", "stockouts", str(tmp_path / "inbox"))
