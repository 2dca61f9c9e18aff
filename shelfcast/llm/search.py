"""Exact top-k inner product search using an M-tree whose pages are stored as table rows.

The top level is a small directory of cells, each with a routing vector and a covering radius. Cells
are split into shards of bounded size, so duplicate vectors cannot overload a task, and each shard
is a tree of pages. A query first searches its home shard: one shard of its nearest cell. The k-th
best result from that pass is the threshold used to skip other cells and to prune within the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm import mtree
from shelfcast.llm.frames import compute_num_groups, materialize
from shelfcast.llm.manifests import read_manifest, write_manifest
from shelfcast.llm.ragged import RaggedArray, lengths_to_offsets, iter_chunk_ranges
from shelfcast.llm.texts import mix64
from shelfcast.runtime.bounded import collect_bounded

# Maximum number of vector components in a shard, in a query block, and in the directory.
VALUES_PER_BLOCK = 2**21
MAX_CELLS = 1024
QUERY_BATCH_SIZE = 2048

_PAGE_SCHEMA = (
    "shard long, page long, is_leaf boolean, targets array<long>, vectors array<double>,"
    " covering_radii array<double>, parent_distances array<double>"
)
_ROUTED_QUERY_SCHEMA = (
    "id long, vector array<double>, bar_score double, bar_id long, shard long"
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree: a DataFrame of pages and a directory of per-cell NumPy arrays."""

    pages: DataFrame
    directory: dict
    block_rows: int

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int | None = None) -> VectorIndex:
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        Rows are dropped if the id or the vector is null, or a component is null or not finite.
        Shorter vectors are zero-padded. A shard holds at most about ``block_rows`` vectors.
        Routing vectors are a sample of at most ``MAX_CELLS`` rows, and affect only performance.
        """
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        stats = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(_squared_norm())
        )
        n_vectors, dim, squared_radius = stats.fillna(0).first()
        radius = math.sqrt(squared_radius)
        max_rows = max(VALUES_PER_BLOCK // (dim + 1), 1)
        block_rows = block_rows or max_rows
        n_leaves = math.ceil(n_vectors / min(mtree.LEAF_ENTRIES, block_rows))
        n_cells = min(
            compute_num_groups(spark, n_vectors, block_rows),
            n_leaves,
            max_rows,
            MAX_CELLS,
        )
        fraction = min((2 * n_cells + 64) / max(n_vectors, 1), 1.0)
        sample = (
            valid_vectors.sample(fraction, seed=0)
            .orderBy(F.xxhash64("id"))
            .limit(n_cells)
            .toArrow()
        )
        n_cells = len(sample)
        routers = mtree.lift_to_sphere(
            _to_padded_matrix(sample["vector"].combine_chunks(), dim), radius
        )

        assign = partial(
            _assign_cells, routers=spark.sparkContext.broadcast(routers), radius=radius
        )
        schema = "id long, vector array<double>, cell long, distance double"
        row_id = F.monotonically_increasing_id()
        assigned = materialize(
            valid_vectors.mapInArrow(assign, schema).withColumn("row", row_id),
            "vectors",
        )
        radii = np.zeros(n_cells)
        n_shards = np.zeros(n_cells, np.int64)
        cell_stats = assigned.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, max_distance in collect_bounded(cell_stats, n_cells, "cells"):
            radii[cell], n_shards[cell] = max_distance, math.ceil(count / block_rows)

        def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
            lifted = mtree.lift_to_sphere(
                _to_padded_matrix(rows["vector"].combine_chunks(), dim), radius
            )
            return _serialize_pages(key[0], mtree.build(rows["id"].to_numpy(), lifted))

        shard_offsets = F.lit(lengths_to_offsets(n_shards))
        start, end = (
            F.get(shard_offsets, (F.col("cell") + step).cast("int")) for step in (0, 1)
        )
        sharded = assigned.withColumn(
            "shard", start + F.pmod(F.xxhash64("row"), end - start)
        )
        shards = sharded.select("shard", "id", "vector").groupBy("shard")
        non_empty = n_shards > 0
        directory = {
            "radius": radius,
            "routers": routers[non_empty],
            "covering_radii": radii[non_empty],
            "first_shards": lengths_to_offsets(n_shards[non_empty]),
        }
        return cls(
            materialize(shards.applyInArrow(build_shard, _PAGE_SCHEMA), "pages"),
            directory,
            block_rows,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. ``index.json`` is written last as the commit marker."""
        self.pages.write.parquet(f"{path}/pages", compression="zstd")
        manifest = {"directory": self.directory, "block_rows": self.block_rows}
        manifest["width"] = self.directory["routers"].shape[1]
        write_manifest(self.pages.sparkSession, f"{path}/index.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by :meth:`save`."""
        manifest = read_manifest(spark, f"{path}/index.json", "a finished vector index")
        directory = manifest["directory"]
        directory |= {
            name: np.array(directory[name]) for name in directory.keys() - {"radius"}
        }
        directory["routers"] = directory["routers"].reshape(-1, manifest["width"])
        pages = spark.read.schema(_PAGE_SCHEMA).parquet(f"{path}/pages")
        return cls(pages, directory, manifest["block_rows"])

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` neighbors: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries use the same schema and validity rules as indexed rows. A query never matches rows
        with its own id, and ties are broken by the smaller id. Duplicate indexed rows can each be
        returned; queries are deduplicated by id, keeping the smallest vector. Scores are inner
        products as doubles, exact for integer vectors as long as sums of products stay below 2**53.
        """
        if k < 1:
            raise ValueError("Ask for at least one result")
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        defaults = {"bar_score": -math.inf, "bar_id": mtree.NO_ID}
        initial_queries = unique_queries.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
        home_results = materialize(
            self._visit(initial_queries, k, home=True), "nearest"
        )
        thresholds = _rank_neighbors(home_results).filter(F.col("rank") == k)
        thresholds = thresholds.selectExpr(
            "query_id as id", "score as bar_score", "vec_id as bar_id"
        )
        bounded_queries = unique_queries.join(thresholds, "id", "left").withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
        candidates = home_results.unionByName(
            self._visit(bounded_queries, k, home=False)
        )
        top_k = _rank_neighbors(candidates).filter(F.col("rank") <= k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visit(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Route queries to shards, cogroup each query block with its shard's pages, and search."""
        radius = self.directory["radius"]
        dim = self.directory["routers"].shape[1] - 1
        directory = queries.sparkSession.sparkContext.broadcast(self.directory)
        routed = queries.mapInArrow(
            partial(_route_queries, directory=directory, home=home),
            _ROUTED_QUERY_SCHEMA,
        )
        block_counts = routed.groupBy("shard").agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        block_counts = materialize(block_counts, "crowds")
        block_id = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("visited_block")
        salted_queries = routed.join(block_counts, "shard").select(
            F.col("shard").alias("visited_shard"),
            block_id,
            "id",
            "vector",
            "bar_score",
            "bar_id",
        )
        all_block_ids = F.expr("explode(sequence(0L, blocks - 1))")
        replicated_pages = self.pages.join(block_counts, "shard").withColumn(
            "block", all_block_ids
        )

        def search_block(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            tree, results = _deserialize_pages(pages, dim), []
            for batch in _split_batches(query_block.combine_chunks().to_batches()):
                top_k = mtree.BestFirstSearch(_queries(batch, dim, radius), k).run(tree)
                row, col = np.nonzero(top_k.scores > -np.inf)
                columns = [
                    batch["id"].take(row),
                    top_k.ids[row, col],
                    top_k.scores[row, col],
                ]
                results.append(pa.table(columns, ["query_id", "vec_id", "score"]))
            return pa.concat_tables(results)

        cogrouped = replicated_pages.groupBy("shard", "block").cogroup(
            salted_queries.groupBy("visited_shard", "visited_block")
        )
        return cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) as id", "cast(embedding as array<double>) as vector"
    )
    return df.filter(F.col("id").isNotNull() & (_squared_norm() < math.inf))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)


def _rank_neighbors(candidates: DataFrame) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window))


def _to_padded_matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    vectors = RaggedArray(
        lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )
    col_indices = np.arange(len(vectors.values)) - vectors.spread(vectors.offsets[:-1])
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values[
        col_indices < dim
    ]
    return matrix


def _split_batches(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), QUERY_BATCH_SIZE):
            yield batch[start : start + QUERY_BATCH_SIZE]


def _queries(batch: pa.RecordBatch, dim: int, radius: float) -> mtree.QueryBatch:
    ids, threshold_scores, threshold_ids = (
        batch[name].to_numpy() for name in ("id", "bar_score", "bar_id")
    )
    return mtree.QueryBatch(
        ids,
        _to_padded_matrix(batch["vector"], dim),
        radius,
        threshold_scores,
        threshold_ids,
    )


def _assign_cells(batches, routers, radius: float) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        lifted = mtree.lift_to_sphere(
            _to_padded_matrix(batch["vector"], routers.value.shape[1] - 1), radius
        )
        cell, distance = mtree.nearest_router(lifted, routers.value)
        yield batch.append_column("cell", cell).append_column("distance", distance)


def _route_queries(batches, directory, home: bool) -> Iterator[pa.RecordBatch]:
    """Route each query to its home shard, or to all other shards whose cells cannot be pruned."""
    cells = directory.value
    shards = RaggedArray(np.arange(cells["first_shards"][-1]), cells["first_shards"])
    for batch in _split_batches(batches if len(shards) else []):
        queries = _queries(batch, cells["routers"].shape[1] - 1, cells["radius"])
        all_rows = np.arange(len(batch))
        scores = queries.repeatable_scores(cells["routers"])
        nearest_cell = scores.argmax(axis=1)
        home_shard = (
            shards.offsets[nearest_cell]
            + _hash_ids(queries.ids) % shards.lengths[nearest_cell]
        )
        if home:
            yield batch.append_column("shard", home_shard)
            continue
        lower_bounds = queries.distances(all_rows, scores) - cells["covering_radii"]
        query_idx, cell_idx = np.nonzero(lower_bounds <= queries.reach(all_rows))
        for start, end in iter_chunk_ranges(
            lengths_to_offsets(shards.lengths[cell_idx]), QUERY_BATCH_SIZE
        ):
            target_shards = shards.take(cell_idx[start:end])
            query_rows = target_shards.spread(query_idx[start:end])
            not_home = target_shards.values != home_shard[query_rows]
            yield batch.take(query_rows[not_home]).append_column(
                "shard", target_shards.values[not_home]
            )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids.view(np.uint64)).view(np.int64)


def _serialize_pages(shard: pa.Scalar, pages: list[mtree.Page]) -> pa.Table:
    columns = {"shard": pa.repeat(shard, len(pages)), "page": np.arange(len(pages))}
    columns["is_leaf"] = [page.is_leaf for page in pages]
    for name in mtree.Page._fields[1:]:
        columns[name] = [getattr(page, name).ravel() for page in pages]
    return pa.table(columns)


def _deserialize_pages(table: pa.Table, dim: int) -> list[mtree.Page]:
    pages = []
    table = table.sort_by("page").select(mtree.Page._fields)
    for is_leaf, *list_fields in zip(*table.columns, strict=True):
        targets, vectors, *bounds = (field.values.to_numpy() for field in list_fields)
        pages.append(
            mtree.Page(is_leaf.as_py(), targets, vectors.reshape(-1, dim + 1), *bounds)
        )
    return pages
