"""An array-backed forest of balanced random-projection trees with best-first traversal."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class ProjectionForest(NamedTuple):
    """Complete binary trees stored as unit normals (trees, nodes, dimensions) and thresholds (trees, nodes).

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. Leaves are numbered consecutively
    across the forest, in tree order.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    @property
    def n_leaves(self) -> int:
        return self.thresholds.size

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point in each tree, with shape (points, trees)."""
        n_trees, leaves_per_tree = self.thresholds.shape
        leaves = np.empty((len(points), n_trees), np.int32)
        for tree, (normals, thresholds) in enumerate(zip(*self)):
            node = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                node = 2 * node + (
                    np.einsum("ij,ij->i", points, normals[node]) > thresholds[node]
                )
            leaves[:, tree] = (tree - 1) * leaves_per_tree + node
        return leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of the squared distances to the hyperplanes that must be crossed to reach it.
        """
        n_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node] @ point - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def build_projection_forest(
    sample: np.ndarray, n_trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Build a forest by recursively splitting the sample at the median of a random projection.

    Each direction is a random Gaussian combination of the node's centred points, so it follows their covariance.
    The sample needs at least ``2 ** depth`` points.
    """
    rng = np.random.default_rng(seed)
    normals = np.zeros((n_trees, 1 << depth, sample.shape[1]), np.float32)
    thresholds = np.zeros((n_trees, 1 << depth))
    for tree in range(n_trees):
        order = np.arange(len(sample))
        for level in range(depth):
            bounds = (len(sample) * i >> level for i in range((1 << level) + 1))
            for node, (start, stop) in enumerate(pairwise(bounds), 1 << level):
                points = sample[order[start:stop]]
                weights = rng.standard_normal(stop - start)
                direction = weights @ (points - points[0]) - weights.sum() * (
                    points - points[0]
                ).mean(axis=0)
                if not direction.any():
                    direction = rng.standard_normal(len(direction))
                normals[tree, node] = direction / math.hypot(*direction)
                projected = points @ normals[tree, node]
                order[start:stop] = order[start:stop][np.argsort(projected)]
                thresholds[tree, node] = np.median(projected)
    return ProjectionForest(normals, thresholds)
