"""Spark session defaults and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that must be applied before the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Generated code for a thousand day columns is slow to compile, so cache it across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults applied only if not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prices compress to about two bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Streaming state is never evicted, so use RocksDB to let it grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to spark-submit's."""
    startup_conf = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("shelfcast").config(map=startup_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the jobs that run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in a thread pool so that short jobs share the cluster.

    Results are returned in input order. The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
