"""Helpers for collecting, broadcasting and creating small DataFrames, with size limits."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import SizeLimitError

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROW_BYTES = 1_024


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Above ``max_rows``, raise instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitError(f"Expected at most {max_rows:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast the lookup side of a join if it is small, otherwise hint a sort-merge join.

    Oversized rows are collected as null and disable the broadcast, which bounds the memory used
    by the size check. In the sort-merge join, adaptive query execution splits skewed partitions.
    """
    row = F.struct("*")
    row_or_null = F.when(F.octet_length(F.to_json(row)) <= MAX_BROADCAST_ROW_BYTES, row)
    head = df.select(row_or_null.alias("row")).limit(max_rows + 1).toArrow()["row"]
    if len(head) > max_rows or head.null_count or head.nbytes > MAX_BROADCAST_BYTES:
        return df.hint("merge")
    arrow_table = pa.table(head.flatten(), df.columns)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so the optimizer knows its size."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
