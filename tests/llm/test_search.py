"""Tests that M-tree search matches brute-force search and prunes distance computations."""

import math

import numpy as np
import pytest

from shelfcast.llm import mtree, queries, queries_sql
from shelfcast.llm.search import VectorIndex
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(ids, vectors, query_indices, k: int) -> list[tuple]:
    rows = []
    for index in query_indices:
        candidates = zip((-vectors @ vectors[index]).tolist(), ids, strict=True)
        top_k = sorted(pair for pair in candidates if pair[1] != ids[index])[:k]
        rows += [
            (ids[index], rank, neighbor_id, -neg_score)
            for rank, (neg_score, neighbor_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def clustered(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12))
    centroids *= 100 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.floor(
        centroids[rng.integers(0, 40, n_points)] + rng.normal(size=(n_points, 12))
    )


def test_mtree_is_exact_and_prunes_distance_computations_on_clustered_data():
    vectors = clustered(4000)
    query_indices = np.arange(0, 4000, 40)
    radius = np.linalg.norm(vectors, axis=1).max()
    pages = mtree.build(
        np.arange(4000), mtree.lift_to_sphere(vectors, radius), leaf_entries=32
    )
    thresholds = np.full(100, -np.inf), np.full(100, mtree.NO_ID)
    search = mtree.BestFirstSearch(
        mtree.QueryBatch(query_indices, vectors[query_indices], radius, *thresholds), 5
    ).run(pages)
    expected = brute_force_top_k(range(4000), vectors, query_indices, 5)
    assert search.ids.ravel().tolist() == [row[2] for row in expected]
    assert search.n_computed < 0.25 * 100 * 4000
    assert max(len(page.targets) for page in pages) <= 32


@pytest.mark.parametrize("kind", ["clustered", "ties", "uneven lengths"])
def test_sharded_search_matches_brute_force(frame, many_partitions, kind):
    rng = np.random.default_rng(1)
    vectors = {
        "clustered": clustered(900),
        "ties": rng.integers(-1, 2, (900, 3)).astype(float),
        "uneven lengths": np.floor(
            rng.normal(size=(900, 6)) * rng.lognormal(2, 2, (900, 1))
        ),
    }[kind]
    vectors[::3], vectors[7] = vectors[0], 0
    ids = rng.permutation(900).tolist()
    query_indices = range(0, 900, 7)
    rows = list(zip(ids, vectors.tolist(), strict=True))
    index = VectorIndex.build(frame(VECTORS_SCHEMA, rows), block_rows=40)
    neighbors_df = index.search(
        frame(VECTORS_SCHEMA, [rows[i] for i in query_indices]), k=6
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(
        ids, vectors, query_indices, 6
    )
    assert index.pages.selectExpr("max(size(targets))").first()[0] < 80


def test_search_handles_invalid_duplicate_and_ragged_vectors(frame):
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    rows = invalid_rows + [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (3, [])]
    df = frame(
        f"{VECTORS_SCHEMA}, score string, id int", [(*row, "x", 0) for row in rows]
    )
    assert collect_sorted_rows(VectorIndex.build(df).search(df, k=20)) == [
        *[(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0)],
        *[(2, 1, 1, 3), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]
    assert VectorIndex.build(df.limit(0)).search(df, k=1).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAREST_NEIGHBORS_SQL, sample_dir)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
