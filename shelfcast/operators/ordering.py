"""Distributed ranking and exact quantiles that avoid moving a whole table or group to one task.

Both range-partition the rows. A row's global position is its position within its partition plus
the row counts of all preceding partitions, which requires only one count per partition.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.literals import literal_array
from shelfcast.runtime.bounded import broadcast_if_small
from shelfcast.runtime.scratch import materialize


def add_row_number(
    df: DataFrame, *order_by: Column | str, data_type: str = "int"
) -> DataFrame:
    """Add a 1-based row number as ``place``. The ordering must have no ties."""
    indexed_df = df.orderBy(*order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "ranked")
    partition_stats = sorted(
        indexed_df.groupBy("_slice").agg(F.count("*"), F.max("_id")).collect()
    )
    cumulative_counts = accumulate(size for _, size, _ in partition_stats)
    offsets = {
        partition_id: row_number - max_id
        for (partition_id, _, max_id), row_number in zip(
            partition_stats, cumulative_counts
        )
    }
    offset_array = literal_array(
        map(offsets.get, range(max(offsets, default=0) + 1)), "bigint"
    )
    row_number = (F.col("_id") + offset_array[F.col("_slice")]).cast(data_type)
    return indexed_df.withColumn("place", row_number).drop("_slice", "_id")


def get_top_k_rows(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits only its local top ``k``."""
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, with one output column per quantile.

    Nulls are ignored. Returns one row per ``by`` group with non-null values, or exactly one row
    if ``by`` is empty. Spark's ``percentile`` gives the same results, but holds all of a group's
    distinct values in the memory of one task.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_count"))
        .repartitionByRange(*by, "_value")
        .select(
            # Wrap the keys in a struct to make the join null-safe.
            (F.struct(*by) if by else F.lit(0)).alias("group"),
            F.spark_partition_id().alias("slice"),
            F.col("_value").alias("value"),
            F.col("_count").alias("n"),
        )
    )
    counts_df = materialize(counts_df, "value-counts")

    group_window = Window.partitionBy("group")
    positions = {name: q * (F.col("total") - 1) for name, q in quantiles.items()}
    contains_quantile = [
        (F.ceil(position) >= F.col("before"))
        & (position < F.col("before") + F.col("size"))
        for position in positions.values()
    ]
    target_partitions_df = (
        counts_df.groupBy("group", "slice")
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("slice")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(reduce(or_, contains_quantile))
    )
    partition_window = Window.partitionBy("group", "slice").orderBy("value")
    ranked_df = counts_df.join(
        broadcast_if_small(target_partitions_df), ["group", "slice"]
    ).withColumn("reached", F.col("before") + F.sum("n").over(partition_window))

    def interpolate(position: Column) -> Column:
        low, high = (
            F.min(F.when(F.col("reached") > rank, F.col("value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return low + (high - low) * F.min(position - F.floor(position))

    quantile_cols = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    if not by:
        return ranked_df.agg(*quantile_cols)
    return ranked_df.groupBy("group").agg(*quantile_cols).select("group.*", *quantiles)
