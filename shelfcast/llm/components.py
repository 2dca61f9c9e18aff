"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every task computes local components for a bounded partition of the edges, and
each node is merged into the lowest-ranked node that any task connected it to. Ranks are randomised
per iteration, so on average at most three quarters of the nodes remain, regardless of graph
topology. The edges of a high-degree node are spread across many tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import materialize, summary
from shelfcast.llm.texts import mix64
from shelfcast.runtime.bounded import create_small_dataframe

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between long ids ``a`` and ``b``.

    A component's id is the id of one of its nodes. Nodes with no edge to another node are omitted.
    """
    mappings = []
    edges = materialize(edges.filter("a != b").select("a", "b"), "edges")
    while n_tasks := -(-edges.count() // edges_per_task):
        star_edges = edges.repartitionByRange(n_tasks, "a", "b").mapInArrow(
            partial(_contract_to_stars, seed=len(mappings)), "a long, b long, rank long"
        )
        star_edges = materialize(star_edges, "stars")
        min_rank_node = F.min_by("b", "rank").alias("component")
        mappings.append(
            summary(star_edges.withColumnRenamed("a", "node"), ["node"], min_rank_node)
        )
        if star_edges.groupBy("a").count().filter("count > 1").isEmpty():
            break
        contracted = map_to_components(
            map_to_components(star_edges, mappings[-1], "a"), mappings[-1], "b"
        )
        edges = materialize(
            contracted.filter("a != b").select("a", "b").distinct(), "edges"
        )

    if not mappings:
        return create_small_dataframe(
            edges.sparkSession, [], "node long, component long"
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(
            map_to_components(mapping, labels, "component"), "components"
        )
    return labels


def map_to_components(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmatched ids unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node index in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge per node to its lowest-ranked reachable node."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        ranks, first_idx, node_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = min_component_labels(node_idx[::2], node_idx[1::2], len(ranks))
        yield pa.record_batch(
            {
                "a": endpoints[first_idx],
                "b": endpoints[first_idx[roots]],
                "rank": ranks[roots],
            }
        )
