"""Maximum inner product search (MIPS) using random projections, based on the SRS method of Sun et al.

An extra coordinate maps all vectors onto a sphere, reducing MIPS to nearest neighbour search.
A Gaussian projection scales each squared distance by a chi-square random variable. Each query
visits candidates in order of projected distance and rescores them on the original vectors,
stopping early once the remaining candidates are very unlikely to improve its top-k results.
"""

from dataclasses import dataclass

import numpy as np

from effortbook.llm.arrays import lengths_to_offsets, run_ranks, run_starts
from effortbook.llm.kd_tree import KdTree

_LEAF_SIZE = 128
_PAIR_BATCH_SIZE = 1_024

# Tolerance that prevents rounding errors from pruning points exactly on a bound.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Projection:
    """A Gaussian projection `matrix`, with the maximum norm (`longest`) and chi-square stopping quantile (`stop_at`)."""

    matrix: np.ndarray
    longest: float
    stop_at: float

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        """Map the vectors to be indexed onto the unit sphere and project them."""
        scaled = vectors / self.longest
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors, whose extra coordinate is zero."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for inner products of at least `scores`."""
        cosines = scores / np.linalg.norm(queries, axis=1) / self.longest
        return self.stop_at * (np.maximum(2 - 2 * cosines, 0) + _EPSILON)


class ShardIndex:
    """A kd-tree index over one shard's projected vectors, with the vectors and ids sorted by leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.of_points(vectors)
        self.projection = projection
        self.tree = KdTree.fit(points, len(points) / _LEAF_SIZE)
        leaves = self.tree.locate(points)
        order = np.lexsort([ids, leaves])
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.offsets = lengths_to_offsets(
            np.bincount(leaves, minlength=1 << self.tree.depth)
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `count` matches as arrays of query row, neighbour id and inner product.

        Self-matches and scores below `min_scores` are excluded. Queries scan leaves together, in rounds that double in size.
        """
        state = _SearchState(self, ids, queries, min_scores, count)
        rows, leaves, sq_distances = self.tree.within(state.points, state.reach)
        rounds = np.frexp(run_ranks(rows))[1]
        for round_no in np.unique(rounds):
            pending = np.flatnonzero(
                (rounds == round_no) & (sq_distances <= state.reach[rows])
            )
            pending = pending[np.argsort(leaves[pending], kind="stable")]
            for leaf_group in np.split(pending, run_starts(leaves[pending]))[1:]:
                start, end = self.offsets[
                    leaves[leaf_group[0]] : leaves[leaf_group[0]] + 2
                ]
                for chunk_start in range(start, end, _LEAF_SIZE):
                    state.verify(
                        rows[leaf_group],
                        slice(chunk_start, min(chunk_start + _LEAF_SIZE, end)),
                    )
            state.settle()
        return state.found[0]


class _SearchState:
    """The running top-k results and search radius of each query in a batch."""

    def __init__(
        self,
        index: ShardIndex,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        count: int,
    ):
        self.index = index
        self.ids = ids
        self.queries = queries
        self.count = count
        self.points = index.projection.of_queries(queries)
        self.margins = (
            _EPSILON * index.projection.longest * np.linalg.norm(queries, axis=1)
        )
        self.floors = min_scores.copy()
        self.floor_ids = np.full(len(ids), np.iinfo(np.int64).max)
        self.found = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]
        self.settle()

    def verify(self, rows: np.ndarray, leaf: slice) -> None:
        """Score the points in `leaf` that are within the search radius of the queries in `rows`.

        A matrix product prunes candidates clearly below the minimum score. Its rounding depends on row
        position, so the rest are rescored pairwise to give identical vectors identical scores.
        """
        query_points = self.points[rows]
        leaf_points = self.index.points[leaf]
        sq_distances = (
            (query_points**2).sum(axis=1)[:, None]
            + (leaf_points**2).sum(axis=1)
            - 2 * query_points @ leaf_points.T
        )
        is_candidate = (
            self.queries[rows] @ self.index.vectors[leaf].T
            >= (self.floors[rows] - self.margins[rows])[:, None]
        )
        query_idx, point_idx = np.nonzero(
            is_candidate & (sq_distances <= self.reach[rows, None])
        )
        for start in range(0, len(point_idx), _PAIR_BATCH_SIZE):
            batch_rows = rows[query_idx[start : start + _PAIR_BATCH_SIZE]]
            positions = point_idx[start : start + _PAIR_BATCH_SIZE]
            scores = np.einsum(
                "ij,ij->i",
                self.queries.take(batch_rows, axis=0),
                self.index.vectors[leaf].take(positions, axis=0),
            )
            ids = self.index.ids[leaf][positions]
            min_scores = self.floors[batch_rows]
            is_better = (
                (scores > min_scores)
                | (scores == min_scores) & (ids <= self.floor_ids[batch_rows])
            ) & (ids != self.ids[batch_rows])
            self.found.append(
                (batch_rows[is_better], ids[is_better], scores[is_better])
            )
            self.unsettled += np.count_nonzero(is_better)
        if self.unsettled > 4 * self.count * len(self.ids):
            self.settle()

    def settle(self) -> None:
        """Merge buffered candidates into each query's top k and shrink its search radius using the k-th best score."""
        rows, ids, scores = map(np.concatenate, zip(*self.found))
        order = np.lexsort([ids, -scores, rows])
        ranks = run_ranks(rows[order])
        top_k = order[ranks < self.count]
        kth_best = order[ranks == self.count - 1]
        self.floors[rows[kth_best]], self.floor_ids[rows[kth_best]] = (
            scores[kth_best],
            ids[kth_best],
        )
        self.found, self.unsettled = [(rows[top_k], ids[top_k], scores[top_k])], 0
        self.reach = self.index.projection.reach(self.queries, self.floors)
