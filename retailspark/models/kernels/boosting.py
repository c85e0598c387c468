"""Histogram-based gradient boosting that grows the trees of all trials together, level by level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from retailspark.models.kernels.trees import (
    DEFAULT_BINS,
    TreeNodes,
    TreeEnsemble,
    TreeParams,
    bin_features,
)


def fit_boosted(
    features: np.ndarray,
    target: np.ndarray,
    trials: Sequence[Mapping],
    seed: int = 0,
    n_bins: int = DEFAULT_BINS,
) -> list[TreeEnsemble]:
    """Fit gradient-boosted trees with squared error loss, using at most ``n_bins`` quantile bins per feature."""
    grower = _TreeGrower(*bin_features(features, n_bins))
    rng = np.random.default_rng(seed)
    param_arrays = [
        np.array(values) for values in zip(*[TreeParams(**trial) for trial in trials])
    ]
    n_trees = TreeParams(*param_arrays).n_trees
    base_score = target.mean()
    predictions = np.full((len(trials), len(target)), base_score)
    stages, trial_ids = [], []
    for stage in range(n_trees.max()):
        active_trials = np.flatnonzero(stage < n_trees)
        params = TreeParams(*[values[active_trials] for values in param_arrays])
        sample_mask = (
            rng.random((len(active_trials), len(target))) < params.subsample[:, None]
        )
        residuals = sample_mask * (target - predictions[active_trials])
        nodes, tree, leaf = grower.grow(residuals, sample_mask, params)

        residual_sum = np.bincount(leaf.ravel(), residuals.ravel(), len(tree))
        n_rows = np.bincount(leaf.ravel(), sample_mask.ravel(), len(tree))
        leaf_values = params.learning_rate[tree] * (
            residual_sum / np.maximum(n_rows + params.l2[tree], 1e-12)
        )
        predictions[active_trials] += leaf_values[leaf]
        stages.append((nodes, leaf_values + (base_score if stage == 0 else 0.0)))
        trial_ids.append(active_trials[tree])
    return [
        TreeEnsemble.assemble(stages, grower.edges, np.concatenate(trial_ids) == trial)
        for trial in range(len(trials))
    ]


class _TreeGrower:
    """Grows least-squares regression trees on pre-binned features.

    Each row is packed into one integer value: ``unit`` plus its scaled residual. A single histogram then
    holds both the row count and the residual sum, and histogram subtraction is exact.
    """

    def __init__(self, bins: np.ndarray, edges: np.ndarray):
        self.bins = bins
        self.edges = edges
        self.n_bins = edges.shape[1]
        # The flat histogram index of each (row, feature) pair, and the indices of the candidate splits.
        self.cells = np.ascontiguousarray(bins.T + self.n_bins * np.arange(len(bins)))
        self.cuts = np.flatnonzero(np.isfinite(edges) | (np.arange(self.n_bins) == 0))
        # As large as possible while keeping the sum over all rows exact in float64.
        self.unit = 2.0 ** (52 - bins.shape[1].bit_length())

    def grow(
        self, residuals: np.ndarray, sample_mask: np.ndarray, params: TreeParams
    ) -> tuple[TreeNodes, np.ndarray, np.ndarray]:
        """Grow one tree per row of ``residuals``; return the nodes, each node's tree and each sample's leaf."""
        n_trees, n_rows = residuals.shape
        scale = self.unit / (4 * n_rows * np.abs(residuals).max(axis=1).clip(min=1e-12))
        packed = (self.unit + np.rint(residuals * scale[:, None])).ravel()
        # node and row have an element per (tree, row) pair; tree has one per node of the current level.
        node = np.arange(n_trees).repeat(n_rows)
        row = np.tile(np.arange(n_rows), n_trees)
        tree = np.arange(n_trees)
        split_budget = params.max_leaves - 1
        sums = self._left_sums(node, row, packed, np.flatnonzero(sample_mask), n_trees)
        levels, trees, offset = [], [], 0
        while True:
            feature, split_bin, gain, right_is_smaller = self._best_splits(
                sums, params.min_leaf[tree]
            )
            # If a tree would exceed max_leaves, keep only its highest-gain splits.
            gain_order = np.lexsort((-gain, tree))
            gain[
                gain_order[
                    np.arange(len(tree)) - np.searchsorted(tree, tree)
                    >= split_budget[tree]
                ]
            ] = 0.0
            levels.append(
                TreeNodes.level(offset, feature, split_bin, gain / scale[tree] ** 2)
            )
            trees.append(tree)
            node = TreeNodes.chain(levels).step(self.bins, node, row)

            parents = np.flatnonzero(gain)
            split_budget -= np.bincount(tree[parents], minlength=n_trees)
            split_budget[len(levels) >= params.max_depth] = 0
            offset = offset + len(tree)
            tree = tree[parents].repeat(2)
            if not split_budget[tree].any():
                levels.append(
                    TreeNodes.level(
                        offset,
                        np.zeros_like(tree),
                        np.zeros_like(tree),
                        gain=np.zeros(len(tree)),
                    )
                )
                return (
                    TreeNodes.chain(levels),
                    np.concatenate([*trees, tree]),
                    node.reshape(n_trees, n_rows),
                )

            # Build only the smaller child's histogram; subtract it from the parent's to get the sibling's.
            smaller_child = 2 * np.arange(len(parents)) + right_is_smaller[parents]
            needs_histogram = np.zeros(offset + len(tree), bool)
            needs_histogram[offset + smaller_child] = (
                split_budget[tree[smaller_child]] > 0
            )
            indices = np.flatnonzero(needs_histogram[node] & sample_mask.ravel())
            child_sums = self._left_sums(
                (node - offset) // 2, row, packed, indices, len(parents)
            )
            sibling_sums = sums[parents] - child_sums
            sums = np.empty((len(tree), sums.shape[1]))
            sums[smaller_child], sums[smaller_child ^ 1] = child_sums, sibling_sums

    def _left_sums(
        self,
        slot: np.ndarray,
        row: np.ndarray,
        packed: np.ndarray,
        indices: np.ndarray,
        n_slots: int,
    ) -> np.ndarray:
        """Sum ``packed[indices]`` to the left of each candidate split, per slot. The last column is the total."""
        histogram_size = self.edges.size
        bin_index = self.cells.take(row[indices], axis=0)
        bin_index += (slot[indices] * histogram_size)[:, None]
        histograms = np.bincount(
            bin_index.ravel(),
            packed[indices].repeat(len(self.bins)),
            n_slots * histogram_size,
        )
        cumulative = histograms.reshape(-1, self.n_bins) @ np.tri(self.n_bins).T
        return cumulative.reshape(n_slots, histogram_size).take(
            np.append(self.cuts, self.n_bins - 1), axis=1
        )

    def _best_splits(
        self, sums: np.ndarray, min_leaf: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, split bin and gain, and whether the right child has fewer rows."""
        counts = np.rint(sums * (1 / self.unit))
        residual_sums = (sums - counts * self.unit).astype(np.float32)
        counts = counts.astype(np.float32)
        n_left = counts[:, :-1]
        n_total = counts[:, -1:].clip(min=1)
        centered_sums = residual_sums[:, :-1] - n_left * (
            residual_sums[:, -1:] / n_total
        )
        centered_sums *= np.minimum(n_left, n_total - n_left) >= min_leaf[
            :, None
        ].astype(np.float32)
        gains = (
            centered_sums * centered_sums / np.maximum(n_left * (n_total - n_left), 1)
        )
        nodes = np.arange(len(sums))
        best = gains.argmax(axis=1)
        feature, split_bin = np.divmod(self.cuts[best], self.n_bins)
        return (
            feature,
            split_bin,
            gains[nodes, best] * n_total[:, 0],
            2 * n_left[nodes, best] > n_total[:, 0],
        )
