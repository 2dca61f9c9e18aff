"""Helpers for distributed model fitting: repartition rows and aggregate per-partition arrays."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PartialKey = tuple[int, int]
PartialSums = Mapping[PartialKey, np.ndarray]

# Approximate bounds on rows per task. The minimum limits how far data is split to use idle cores.
MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000

# Maximum number of partial results merged per key in one aggregation step.
FAN_IN = 16

_PARTIAL_SCHEMA = "major int, minor int, payload binary"
_TASK_PARTIAL_SCHEMA = f"{_PARTIAL_SCHEMA}, task int"


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix; null entries become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def upper_triangle(values: np.ndarray) -> np.ndarray:
    """Return the upper triangle of a symmetric matrix. The input may be flattened."""
    width = math.isqrt(values.size)
    return values.reshape(width, width)[np.triu_indices(width)]


def from_upper_triangle(triangles: np.ndarray) -> np.ndarray:
    """Rebuild symmetric matrices from :func:`upper_triangle` output along the last axis."""
    width = math.isqrt(2 * triangles.shape[-1])
    rows, columns = np.triu_indices(width)
    matrices = np.empty((*triangles.shape[:-1], width, width))
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def spread(
    rows: DataFrame, n_rows: int, key: Column, min_rows: float = MIN_TASK_ROWS
) -> tuple[DataFrame, int]:
    """Repartition by ``key`` to bound partition size; return the DataFrame and partition count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(min(n_cores, n_rows / min_rows), n_rows / _MAX_TASK_ROWS, 1)
    )
    return rows.repartition(n_partitions, key), n_partitions


def group_batches_by_store(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each store with an iterator over its batches. The input must be sorted by store."""

    def iter_store_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            store_runs = pc.run_end_encode(batch["store_id"])
            ends = store_runs.run_ends.to_pylist()
            for store, start, end in zip(
                store_runs.values.to_pylist(), [0, *ends], ends
            ):
                yield store, batch.slice(start, end - start)

    for store, slices in groupby(iter_store_slices(), key=lambda pair: pair[0]):
        yield store, (batch_slice for _, batch_slice in slices)


def block_gram_matrices(
    columns: np.ndarray, blocks: pa.Array, n_blocks: int
) -> np.ndarray:
    """Return the Gram matrix of ``columns`` for each of the first ``n_blocks`` blocks."""
    block_ids = blocks.to_numpy()
    return np.array(
        [(rows := columns[block_ids == block]).T @ rows for block in range(n_blocks)]
    )


def tree_aggregate(
    rows: DataFrame,
    n_partitions: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], PartialSums],
    finalize: Callable[[PartialKey, np.ndarray], np.ndarray] | None = None,
) -> dict[PartialKey, np.ndarray]:
    """Run ``summarize`` on each partition and sum the resulting arrays, flattened, by key.

    Partial sums are tree-reduced on the executors in a fixed order, so results are deterministic.
    ``finalize`` reduces each total to a smaller result before it is collected to the driver.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, values in summarize(batches).items():
            yield from _serialize_partial(key, values).to_batches()

    def merge_partials(table: pa.Table) -> pa.Table:
        ((key, total),) = _sum_partials(table).items()
        return _serialize_partial(key, total).append_column("task", table["branch"][:1])

    def merge_and_finalize(table: pa.Table) -> pa.Table:
        ((key, total),) = _sum_partials(table).items()
        return _serialize_partial(key, finalize(key, total)).append_column(
            "task", table["task"][:1]
        )

    partials_df = rows.mapInArrow(summarize_partition, _PARTIAL_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )
    while n_partitions > FAN_IN:
        branches_df = partials_df.withColumn(
            "branch", F.expr(f"int(task div {FAN_IN})")
        )
        groups = branches_df.groupBy("major", "minor", "branch")
        partials_df = groups.applyInArrow(merge_partials, _TASK_PARTIAL_SCHEMA)
        n_partitions = math.ceil(n_partitions / FAN_IN)
    if finalize is not None:
        partials_df = partials_df.groupBy("major", "minor").applyInArrow(
            merge_and_finalize, _TASK_PARTIAL_SCHEMA
        )
    return _sum_partials(partials_df.toArrow())


def _serialize_partial(key: PartialKey, values: np.ndarray) -> pa.Table:
    major, minor = (pa.array([part], pa.int32()) for part in key)
    payload = [np.asarray(values, dtype=np.float64).tobytes()]
    return pa.table({"major": major, "minor": minor, "payload": payload})


def _sum_partials(partials: pa.Table) -> dict[PartialKey, np.ndarray]:
    totals = {}
    for row in sorted(partials.to_pylist(), key=lambda row: row["task"]):
        key = row["major"], row["minor"]
        totals[key] = totals.get(key, 0) + np.frombuffer(row["payload"])
    return totals
