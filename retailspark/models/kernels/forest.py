"""Random forest and extra trees regressors, with batches of trees grown level by level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from retailspark.models.kernels.trees import (
    DEFAULT_BINS,
    PAIR_BATCH_SIZE,
    TreeNodes,
    TreeEnsemble,
    TreeParams,
    bin_features,
)


def fit_forests(
    features: np.ndarray,
    target: np.ndarray,
    trials: Sequence[Mapping],
    seed: int = 0,
    extra_random: bool = False,
    n_bins: int = DEFAULT_BINS,
) -> list[TreeEnsemble]:
    """Fit one random forest per trial. ``extra_random`` selects extra trees: no bootstrap, random thresholds."""
    bins, edges = bin_features(features, n_bins)
    n_rows = len(target)
    batch_size = max(1, PAIR_BATCH_SIZE // n_rows)
    forests = []
    for trial in trials:
        params = TreeParams(**trial)
        rng = np.random.default_rng(seed)
        batches = []
        for start in range(0, params.n_trees, batch_size):
            n_trees = min(batch_size, params.n_trees - start)
            sample_indices = (
                np.arange(n_rows)
                if extra_random
                else rng.integers(n_rows, size=(n_trees, n_rows))
            )
            counts = np.bincount(
                (sample_indices + n_rows * np.arange(n_trees)[:, None]).ravel()
            )
            tree, row = np.divmod(np.flatnonzero(counts), n_rows)
            nodes, means = _grow_trees(
                bins,
                n_bins,
                target,
                tree,
                row,
                1.0 * counts[counts > 0],
                params,
                extra_random,
                rng,
            )
            batches.append((nodes, means / params.n_trees))
        forests.append(TreeEnsemble.assemble(batches, edges))
    return forests


def _grow_trees(
    bins: np.ndarray,
    n_bins: int,
    target: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    params: TreeParams,
    extra_random: bool,
    rng: np.random.Generator,
) -> tuple[TreeNodes, np.ndarray]:
    """Grow trees from weighted (root, row) pairs and return their nodes and each node's mean target."""
    levels, means, offset = [], [], 0
    while len(node):
        value = target[row]
        mean = np.bincount(node, weight * value) / np.bincount(node, weight)
        reference_value = np.zeros(len(mean))
        reference_value[node] = value
        can_split = (np.bincount(node, value != reference_value[node]) > 0) & (
            len(levels) < params.max_depth
        )
        can_split &= np.bincount(node) >= max(params.min_split, 2 * params.min_leaf)

        feature = np.zeros(len(mean), int)
        split_bin = np.zeros(len(mean), int)
        gain = np.zeros(len(mean))
        active_indices = np.flatnonzero(can_split[node])
        node = node[active_indices]
        row = row[active_indices]
        weight = weight[active_indices]
        if len(node):
            residuals = weight * (value[active_indices] - mean[node])
            slot = (can_split.cumsum() - 1)[node]
            best = _best_splits(
                bins, n_bins, slot, row, weight, residuals, params, extra_random, rng
            )
            feature[can_split], split_bin[can_split], gain[can_split] = best
        levels.append(TreeNodes.level(offset, feature, split_bin, gain))
        means.append(mean)
        offset += len(mean)
        non_leaf_indices = np.flatnonzero((gain > 0)[node])
        row = row[non_leaf_indices]
        weight = weight[non_leaf_indices]
        node = levels[-1].step(bins, node[non_leaf_indices], row) - offset
    return TreeNodes.chain(levels), np.concatenate(means)


def _best_splits(
    bins: np.ndarray,
    n_bins: int,
    node: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    residuals: np.ndarray,
    params: TreeParams,
    extra_random: bool,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best (feature, split bin, squared error reduction) over a random feature subset.

    ``residuals`` holds weighted deviations from the node mean, so the left child alone determines the gain.
    """
    nodes = np.arange(node.max() + 1)
    candidates = (
        rng.random((len(nodes), len(bins)))
        .argsort(axis=1)[:, : params.features_per_split(len(bins))]
        .T
    )
    bin_offset = node * n_bins
    cumsum_matrix = np.tri(n_bins, dtype=np.float32)
    split_bins = np.empty(candidates.shape, int)
    gains = np.empty(candidates.shape)
    for feature, split_bin, gain in zip(candidates, split_bins, gains):
        bin_index = bin_offset + bins.ravel()[(feature * bins.shape[1])[node] + row]
        histograms = [
            np.bincount(bin_index, w, len(nodes) * n_bins).astype(np.float32)
            for w in (None, weight, residuals)
        ]
        n_left, left_weight, left_sum = (
            cumsum_matrix @ sums.reshape(-1, n_bins).T for sums in histograms
        )
        n_total = n_left[-1]
        total_weight = left_weight[-1]
        if extra_random:
            min_bin = (n_left == 0).sum(axis=0)
            max_bin = (n_left < n_total).sum(axis=0)
            split_bin[:] = min_bin + rng.random(len(nodes)) * (max_bin - min_bin)
            n_left, left_weight, left_sum = (
                sums[None, split_bin, nodes] for sums in (n_left, left_weight, left_sum)
            )
        left_sum *= np.minimum(n_left, n_total - n_left) >= params.min_leaf
        split_gains = (
            left_sum
            * left_sum
            / np.maximum(left_weight * (1 - left_weight / total_weight), 1e-6)
        )
        gain[:] = split_gains.max(axis=0)
        if not extra_random:
            split_bin[:] = split_gains.argmax(axis=0)
    best = gains.argmax(axis=0)
    return candidates[best, nodes], split_bins[best, nodes], gains[best, nodes]
