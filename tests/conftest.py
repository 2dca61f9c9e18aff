"""Shared Spark session and test data fixtures."""

import contextlib
import os
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.queries.features_sql import FEATURE_TABLE_BUILD
from shelfcast.runtime.bounded import create_small_dataframe
from shelfcast.runtime.session import build_session
from tests import made_up_chain
from tests.comparing import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session whose workers cannot import the package, as on a cluster."""
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    with contextlib.chdir(work_dir):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Return a function that sets a Spark config value for the duration of the test."""
    with contextlib.ExitStack() as exit_stack:

        def set_conf(name: str, value: str) -> None:
            spark.conf.set(name, value)
            exit_stack.callback(spark.conf.unset, name)

        yield set_conf


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and auto-broadcast joins so tiny data shuffles as at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def chain_dir(tmp_path_factory) -> str:
    """Write a synthetic retail chain dataset that covers edge cases, and return its directory."""
    return made_up_chain.write(tmp_path_factory.mktemp("chain"), made_up_chain.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty versions of the synthetic chain's tables, and return their directory."""
    tables = {name: table.slice(0, 0) for name, table in made_up_chain.tables().items()}
    return made_up_chain.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def chain_features(chain_dir) -> pd.DataFrame:
    """Compute the synthetic chain's feature table with DuckDB, independently of Spark."""
    features = run_sql(FEATURE_TABLE_BUILD, chain_dir).to_pandas()
    return features.sort_values(
        ["dept_id", "store_id", "week_start"], ignore_index=True
    )
