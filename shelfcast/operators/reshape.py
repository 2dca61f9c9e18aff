"""Helpers to union, repartition, merge and pivot DataFrames."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import sql_array, literal_array

# Number of array elements aggregated in one row, so that they share one copy of the grouping keys.
_PIVOT_CHUNK_SIZE = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, such as partial panels, by column name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``n_partitions``, or let Spark choose the count if None."""
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have at most one row per key; missing values are null."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned_df.groupBy(*by).agg(
        *[F.max(c).alias(c) for c in unioned_df.columns if c not in by]
    )


def pivot_report(
    frame: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    members: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per member, in the order given.

    Spark column names are case-insensitive, so members that differ only in case are suffixed
    with their position.
    """
    name_counts = Counter(
        name.lower() for name in (*index, *(prefix + member for member in members))
    )
    pivot_cols = []
    for position, member in enumerate(members, 1):
        name = prefix + member
        pivot_col = F.max(F.when(F.col(column) == member, F.col(value)))
        pivot_cols.append(
            pivot_col.alias(
                name if name_counts[name.lower()] == 1 else f"{name}_{position}"
            )
        )
    return (
        frame.groupBy(*index).agg(*pivot_cols)
        if pivot_cols
        else frame.select(*index).distinct()
    )


def pivot_to_array(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: str,
    agg_func: str,
    length: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Pivot to one array per key, with ``agg_func`` of ``value`` at each position or null if none.

    Rows are partially aggregated before the shuffle in fixed-size chunks of positions. This keeps
    per-row work and per-group state constant however many rows a key has, and avoids a sort.
    """
    offset = f"{position_col} % {_PIVOT_CHUNK_SIZE}"
    null_chunk = F.array_repeat(F.lit(None), _PIVOT_CHUNK_SIZE)
    chunk_start = F.expr(f"{position_col} - {offset}").alias("start")
    agg_exprs = [
        f"{agg_func}(if({offset} = {i}, {value}, NULL))"
        for i in range(_PIVOT_CHUNK_SIZE)
    ]
    chunk = sql_array(agg_exprs, df.schema[value].dataType.simpleString()).alias(
        "stretch"
    )
    chunks_by_start = F.map_from_entries(
        F.collect_list(F.struct("start", "stretch"))
    ).alias("stretches")
    ordered_chunks = F.transform(
        literal_array(range(0, length, _PIVOT_CHUNK_SIZE), "int"),
        lambda start: F.coalesce(F.try_element_at("stretches", start), null_chunk),
    )
    chunks_df = (
        # A struct key bypasses Spark's first-level hash map, which is too small for these groups.
        df.withColumn("key", F.struct(*keys))
        .groupBy("key", chunk_start)
        .agg(chunk)
        .select("key.*", "start", "stretch")
    )
    return (
        repartition_by_keys(chunks_df, keys, n_partitions)
        .groupBy(*keys)
        .agg(chunks_by_start)
        .select(*keys, F.slice(F.flatten(ordered_chunks), 1, length).alias(value))
    )


def preview_rows(
    frame: DataFrame, key: str, n_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the first ``n_rows`` rows by ``key``; other columns are pruned."""
    return frame.select(*columns).orderBy(key).limit(n_rows)
