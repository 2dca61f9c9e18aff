"""Per-shard M-tree (Ciaccia, Patella and Zezula, 1997) with bulk loading and best-first search.

The inner product is not a metric, so each vector gets an extra coordinate that lifts it onto a
common sphere. Queries get 0 there, so a higher inner product means a smaller Euclidean distance.
"""

from __future__ import annotations

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 256
FAN_OUT = 16
NO_ID = np.iinfo(np.int64).max

# Bounds are widened by this fraction of the sphere's radius, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Internal entries point to child pages; leaf entries hold a vector and its id."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    covering_radii: np.ndarray
    parent_distances: np.ndarray


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Append a coordinate that puts vectors with norm at most ``radius`` on that sphere."""
    height = np.sqrt(np.maximum(radius**2 - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, height])


def nearest_router(
    points: np.ndarray, routers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of, and distance to, the nearest router for each lifted point."""
    nearest = (points @ routers.T).argmax(axis=1)
    return nearest, np.linalg.norm(points - routers[nearest], axis=1)


def build(
    ids: np.ndarray, points: np.ndarray, leaf_entries: int = LEAF_ENTRIES
) -> list[Page]:
    """Bulk load a tree by splitting lifted points around sampled routers. The root is page 0."""
    pages = []
    queue = deque([(np.argsort(ids, kind="stable"), None)])
    rng = np.random.default_rng(0)
    while queue:
        members, parent = queue.popleft()
        is_leaf = len(members) <= leaf_entries
        if is_leaf:
            targets = ids[members]
            vectors = points[members]
            radii = np.zeros(len(members))
        else:
            n_children = min(FAN_OUT, len(members), 2 * len(members) // leaf_entries)
            routers, groups = _split_node(points, members, n_children, rng)
            targets = len(pages) + len(queue) + 1 + np.arange(len(groups))
            vectors = points[routers]
            children = list(zip(groups, vectors, strict=True))
            radii = np.array(
                [_distances(points[rows], router).max() for rows, router in children]
            )
            queue.extend(children)
        parent_dists = (
            np.zeros(len(vectors)) if parent is None else _distances(vectors, parent)
        )
        pages.append(Page(is_leaf, targets, vectors, radii, parent_dists))
    return pages


def _split_node(
    points: np.ndarray, members: np.ndarray, n_children: int, rng
) -> tuple[list, list]:
    routers = rng.choice(members, n_children, replace=False)
    nearest, distances = nearest_router(points[members], points[routers])
    if np.bincount(nearest).max() > 0.9 * len(members):
        # Duplicate vectors share a nearest router, so split evenly to keep the tree shallow.
        groups = np.array_split(members[np.lexsort([distances, nearest])], n_children)
        return [group[0] for group in groups], groups
    used = np.unique(nearest)
    return list(routers[used]), [members[nearest == index] for index in used]


def _distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - other, axis=1)


class QueryBatch:
    """Query vectors, each with the threshold score and tie-break id that a candidate must beat."""

    def __init__(self, ids, vectors: np.ndarray, radius: float, bar_scores, bar_ids):
        self.ids = ids
        self.bar_scores = np.array(bar_scores)
        self.bar_ids = np.array(bar_ids)
        self._vectors = np.column_stack([vectors, np.zeros(len(vectors))])
        # Scaling a query onto the sphere preserves its ranking and gives the tightest bounds.
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = np.divide(
            radius, norms, out=np.ones(len(norms)), where=norms * radius > 0
        )
        self._base = radius**2 + np.square(self._scale * norms)
        self._slack = _BOUND_TOLERANCE * np.sqrt(self._base)

    def scores(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the inner products of the selected queries with lifted points."""
        return self._vectors[query_idx] @ points.T

    def repeatable_scores(self, points: np.ndarray) -> np.ndarray:
        """Return inner products for all queries, with rounding independent of how they are batched."""
        return np.einsum("qd,pd->qp", self._vectors, points)

    def distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner products to Euclidean distances."""
        return np.sqrt(
            np.maximum(
                self._base[query_idx, None] - 2 * self._scale[query_idx, None] * scores,
                0,
            )
        )

    def reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return a column of search radii: the largest distances that still tie the threshold."""
        return (
            self.distances(query_idx, self.bar_scores[query_idx, None])
            + self._slack[query_idx, None]
        )


class BestFirstSearch:
    """Top-k search for a batch of queries that visits the page with the lowest bound first.

    Each page is queued with the queries whose results it could improve. Before a page is scored,
    its stored parent distances and covering radii prune queries and entries by the triangle
    inequality. ``scores`` and ``ids`` hold each query's top ``k``; empty slots score -inf.
    """

    def __init__(self, queries: QueryBatch, k: int):
        self._queries, self.n_computed = queries, 0
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), NO_ID)

    def run(self, pages: list[Page]) -> BestFirstSearch:
        queries = self._queries
        all_query_idx = np.arange(len(self.ids))
        queue = [(0.0, 0, 0.0, all_query_idx, np.zeros((len(all_query_idx), 1)))]
        while queue:
            _, page_idx, radius, query_idx, parent_dists = heapq.heappop(queue)
            page = pages[page_idx]
            search_radii = queries.reach(query_idx)
            in_range = np.flatnonzero(parent_dists - radius <= search_radii)
            lower_bounds = (
                np.abs(parent_dists[in_range] - page.parent_distances)
                - page.covering_radii
            )
            is_candidate = lower_bounds <= search_radii[in_range]
            query_idx = query_idx[in_range[is_candidate.any(axis=1)]]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = queries.scores(query_idx, page.vectors[entries])
            self.n_computed += scores.size
            if page.is_leaf:
                self._offer(query_idx, scores, page.targets[entries])
                continue
            distances = queries.distances(query_idx, scores)
            radii = page.covering_radii[entries]
            should_visit = distances - radii <= queries.reach(query_idx)
            for column in np.flatnonzero(should_visit.any(axis=0)):
                rows = should_visit[:, column]
                child = page.targets[entries[column]]
                child_dists = distances[rows, column, None]
                bound = child_dists.min() - radii[column]
                heapq.heappush(
                    queue, (bound, child, radii[column], query_idx[rows], child_dists)
                )
        return self

    def _offer(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates that beat a query's threshold into its top k, and update the threshold."""
        queries, k = self._queries, self.ids.shape[1]
        row, column = np.nonzero(scores >= queries.bar_scores[query_idx, None])
        hit_queries = query_idx[row]
        hit_scores = scores[row, column]
        hit_ids = ids[column]
        is_better = (hit_scores > queries.bar_scores[hit_queries]) | (
            hit_ids < queries.bar_ids[hit_queries]
        )
        is_better &= hit_ids != queries.ids[hit_queries]
        updated = np.unique(hit_queries[is_better])
        hit_queries = np.concatenate([hit_queries[is_better], np.repeat(updated, k)])
        hit_scores = np.concatenate(
            [hit_scores[is_better], self.scores[updated].ravel()]
        )
        hit_ids = np.concatenate([hit_ids[is_better], self.ids[updated].ravel()])
        order = np.lexsort([hit_ids, -hit_scores, hit_queries])
        top_k = order[
            np.searchsorted(hit_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = hit_scores[top_k], hit_ids[top_k]
        full = updated[self.scores[updated, -1] > -np.inf]
        queries.bar_scores[full], queries.bar_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )
