"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A result that is reused by several steps is written here once. This truncates its lineage, gives
the optimizer accurate size statistics, and protects it from executor loss.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_directory(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_session_directory(spark: SparkSession, parent: str) -> str:
    return filesystem.create_session_directory(spark, parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the Spark application exits."""
    return f"{_get_session_directory(spark, get_shared_directory(spark))}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
