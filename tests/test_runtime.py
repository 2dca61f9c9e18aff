"""Tests for the Spark session helpers and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from shelfcast.runtime import scratch
from shelfcast.runtime.bounded import broadcast_if_small
from shelfcast.runtime.session import DEFAULT_SETTINGS, build_session, run_concurrently
from tests.comparing import get_physical_plan


def test_defaults_do_not_override_existing_config(spark):
    config_key = "spark.sql.files.openCostInBytes"
    assert {key: spark.conf.get(key) for key in DEFAULT_SETTINGS} == DEFAULT_SETTINGS
    spark.conf.set(config_key, "12345")
    try:
        assert build_session().conf.get(config_key) == "12345"
    finally:
        spark.conf.set(config_key, DEFAULT_SETTINGS[config_key])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(1000).count, lambda: "quick") == [
        1000,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_directory(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_oversized_row_prevents_broadcast(frame):
    lookup_df = broadcast_if_small(
        frame("k int, v string", [(1, "narrow"), (2, "wide" * 1000)])
    )
    assert "SortMergeJoin" in get_physical_plan(
        frame("k int", [(1,)]).join(lookup_df, "k")
    )
