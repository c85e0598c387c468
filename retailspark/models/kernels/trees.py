"""Shared components for forests and boosting: hyperparameters, feature binning and array-based trees."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DEFAULT_BINS, MAX_BINS = 32, 256
UNLIMITED_DEPTH = 30
# Approximate number of (tree, row) pairs per batch, chosen so that the arrays fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 15


class TreeParams(NamedTuple):
    """Hyperparameters of a tree ensemble."""

    n_trees: int
    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    # For forests only.
    min_split: int = 2
    max_features: str | float = 1.0
    # For boosting only.
    max_leaves: int = 1 << UNLIMITED_DEPTH
    learning_rate: float = 0.1
    subsample: float = 1.0
    l2: float = 0.0

    def features_per_split(self, n_features: int) -> int:
        """Resolve ``max_features`` ('sqrt', 'log2' or a fraction) to a feature count."""
        presets = {"sqrt": np.sqrt(n_features), "log2": np.log2(n_features)}
        return max(
            1,
            int(
                presets[self.max_features]
                if self.max_features in presets
                else self.max_features * n_features
            ),
        )


class TreeNodes(NamedTuple):
    """Nodes of trees being grown. Rows with a bin <= ``cut`` go to node ``left``, the rest to ``left + 1``."""

    is_root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray

    @classmethod
    def level(
        cls, offset: int, feature: np.ndarray, split_bin: np.ndarray, gain: np.ndarray
    ) -> TreeNodes:
        """Build a level with node IDs starting at ``offset``. Nodes with positive gain get children on the next."""
        is_split = gain > 0
        node_ids = offset + np.arange(len(gain))
        left = np.where(
            is_split, offset + len(gain) + 2 * (is_split.cumsum() - 1), node_ids
        )
        return cls(
            np.full(len(gain), offset == 0),
            feature,
            np.where(is_split, split_bin, MAX_BINS - 1),
            gain,
            left,
        )

    @classmethod
    def chain(cls, parts: Sequence[TreeNodes]) -> TreeNodes:
        """Concatenate the nodes of all parts in order."""
        return cls(*map(np.concatenate, zip(*parts)))

    def step(self, bins: np.ndarray, node: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Route each row to its child node. Rows already in a leaf stay there."""
        return self.left[node] + (
            bins.ravel()[(self.feature * bins.shape[1])[node] + row] > self.cut[node]
        )


class TreeEnsemble(NamedTuple):
    """An ensemble that predicts the sum of its trees' leaf values. A leaf is stored as its own left child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    importance: np.ndarray

    @classmethod
    def assemble(
        cls,
        batches: Sequence[tuple[TreeNodes, np.ndarray]],
        edges: np.ndarray,
        mask: np.ndarray | None = None,
    ) -> TreeEnsemble:
        """Merge independently indexed (nodes, values) batches. ``mask``, if given, must select whole trees."""
        offsets = itertools.accumulate((len(value) for _, value in batches), initial=0)
        nodes = TreeNodes.chain(
            [
                part._replace(left=part.left + offset)
                for (part, _), offset in zip(batches, offsets)
            ]
        )
        mask = np.ones(len(nodes.left), bool) if mask is None else mask
        is_root, feature, split_bin, gain, left = (column[mask] for column in nodes)
        value = np.concatenate([value for _, value in batches])[mask]
        importance = np.bincount(feature, gain, len(edges))
        threshold = edges[feature, np.minimum(split_bin, edges.shape[1] - 1)]
        return cls(
            np.flatnonzero(is_root),
            feature,
            threshold,
            (mask.cumsum() - 1)[left],
            value,
            importance,
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        predictions = np.zeros(len(features))
        batch_size = max(1, PAIR_BATCH_SIZE // 2 // len(self.roots))
        for start in range(0, len(features), batch_size):
            batch = np.ascontiguousarray(features[start : start + batch_size])
            row_offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
            node = np.tile(self.roots, (len(batch), 1))
            while not np.array_equal(left := self.left[node], node):
                node = left + (
                    batch.ravel()[row_offsets + self.feature[node]]
                    > self.threshold[node]
                )
            predictions[start : start + batch_size] = self.value[node].sum(axis=1)
        return predictions


def bin_features(features: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin each feature by quantile and return each row's bin index and each bin's upper edge.

    Summation order can change the low-order bits of a feature. To keep trees reproducible, values are compared
    in float32, and each edge lies just past the midpoint of two adjacent values, avoiding round numbers.
    """
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(f"The number of bins must be from 2 to {MAX_BINS}.")
    features = features.astype(np.float32).astype(np.float64)
    edges = np.full((features.shape[1], n_bins), np.inf)
    for column, upper in zip(features.T, edges):
        values, counts = np.unique(column, return_counts=True)
        bin_ends = np.arange(len(values) - 1)
        if len(values) > n_bins:
            bin_ends = np.unique(
                np.searchsorted(
                    counts.cumsum()[:-2], np.arange(1, n_bins) * len(column) / n_bins
                )
            )
        upper[: len(bin_ends)] = 0.499 * values[bin_ends] + 0.501 * values[bin_ends + 1]
    return (
        np.array(
            [
                np.searchsorted(upper, column)
                for column, upper in zip(features.T, edges)
            ],
            np.uint8,
        ),
        edges,
    )
