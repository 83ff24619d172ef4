"""A balanced, array-backed kd-tree with vectorized queries."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree rooted at node 1, where node n has children 2n and 2n + 1. `low` and `high` bound each node's cell."""

    depth: int
    low: np.ndarray
    high: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Split at the median of the highest-variance axis until the tree has at least `min_leaves` leaves."""
        depth = math.ceil(math.log2(max(min_leaves, 1)))
        low = np.full((2 << depth, points.shape[1]), -np.inf)
        high = -low
        axes = np.zeros(1 << depth, int)
        subsets = {1: points}
        for node in range(1, 1 << depth):
            subset, split = subsets.pop(node), 0.0
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                split = np.median(subset[:, axes[node]])
            axis = axes[node]
            left = 2 * node
            right = 2 * node + 1
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = np.clip(
                split, low[node, axis], high[node, axis]
            )
            subsets[left], subsets[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
        return cls(depth, low, high, axes)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            nodes = 2 * nodes + (points[rows, axes] > self.high[2 * nodes, axes])
        return nodes - (1 << self.depth)

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, leaves and squared distances within each point's squared radius, nearest first."""
        rows, nodes, sq_dists = (
            np.arange(len(points)),
            np.ones(len(points), int),
            np.zeros(len(points)),
        )
        for _ in range(self.depth):
            rows, parents = np.repeat(rows, 2), np.repeat(nodes, 2)
            nodes, axes = 2 * parents + np.arange(len(rows)) % 2, self.axes[parents]
            x = points[rows, axes]
            parent_sq, child_sq = (
                (x - x.clip(self.low[n, axes], self.high[n, axes])) ** 2
                for n in (parents, nodes)
            )
            sq_dists = np.repeat(sq_dists, 2) + (child_sq - parent_sq)
            in_range = sq_dists <= sq_radii[rows]
            rows, nodes, sq_dists = rows[in_range], nodes[in_range], sq_dists[in_range]
        order = np.lexsort([sq_dists, rows])
        return rows[order], nodes[order] - (1 << self.depth), sq_dists[order]
