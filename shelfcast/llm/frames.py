"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.literals import quoted
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.runtime.session import setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with writing_table(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def writing_table(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark configuration for writing a corpus table.

    The written table survives executor loss, so its shuffle files are cleaned up immediately.
    Arrow batches sent to Python workers are limited to a few megabytes.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "7m"
    ):
        yield


def summary(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by key so that the result can be joined back to rows with skewed keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. Grouping by a struct of the keys forces the join to shuffle this side too.
    """
    grouped = df.groupBy(F.struct(*keys).alias("key")).agg(*aggregates)
    return grouped.select("key.*", *grouped.columns[1:])


def compute_num_groups(spark: SparkSession, total: int, per_group: int) -> int:
    """Return enough groups to cap each at ``per_group``, and at least one per shuffle partition."""
    return max(
        math.ceil(total / per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


def row_key() -> Column:
    """Build a key from id and text hash that distinguishes documents with null or duplicate ids.

    Only duplicate rows share a key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is among the distinct ``row`` values of ``keys``.

    Duplicate rows are returned once, and are reduced to one per partition before the shuffle.
    """
    # A string key has the same type on both sides, so the join reuses the window's partitioning.
    row_num = F.row_number().over(Window.partitionBy("key").orderBy(F.to_json("rest")))
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    keyed_df = docs.select(
        F.to_json(row_key()).alias("key"), "text", F.struct(*other_cols).alias("rest")
    )
    join_keys_df = keys.select(F.to_json("row").alias("key")).hint("merge")
    matched_df = (
        keyed_df.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(join_keys_df, "key")
    )
    return matched_df.select(
        *(
            F.col("text") if name == "text" else matched_df.rest[name].alias(name)
            for name in docs.columns
        )
    )


class WorkerSingleton:
    """An object that each Python worker lazily builds from broadcast plain data and then caches."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]
