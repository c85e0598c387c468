"""Segmentation lattices over batches of words, with forward-backward marginalisation."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np
import pandas as pd

from retailspark.llm.arrays import RaggedArray, run_offsets


class PieceTrie:
    """A trie of byte-string pieces. The 256 single bytes come first, so every word can be segmented.

    Words begin with a space; pieces with a space anywhere else can never match and are dropped.
    """

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = [bytes([byte]) for byte in range(256)]
        self.pieces = single_bytes + sorted(
            {piece for piece in pieces if len(piece) > 1 and b" " not in piece[1:]}
        )
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(2, len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(single_bytes + prefixes)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes],
            dtype=np.int64,
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start position, inclusive end position and id of every piece occurrence in ``data``."""
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int64)
        matches = []
        for length in count(1):
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + (length - 1),
                    piece_ids[is_terminal],
                )
            )
            transitions = self._steps.get_indexer(nodes << 8 | padded[starts + length])
            starts = starts[transitions >= 0]
            nodes = transitions[transitions >= 0] + 256
            if not len(starts):
                return tuple(np.concatenate(parts) for parts in zip(*matches))


class Lattice:
    """The segmentation lattice of a batch of words, with one edge per piece occurrence.

    The sum over segmentations factorises wherever no piece spans two adjacent bytes. The runs
    between these boundaries are short, so computation is vectorised across runs, one byte per step.
    """

    def __init__(self, trie: PieceTrie, words: RaggedArray):
        self._words = words
        self._first, self._last, self._piece = trie.occurrences(words.values)
        positions = np.arange(len(words.values), dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends, self._first, self._last)
        is_run_end = np.maximum.accumulate(max_ends) == positions
        self._run_last = positions[is_run_end]
        self._run_first = positions[np.roll(is_run_end, 1)]
        self._run = (np.cumsum(is_run_end, dtype=np.int32) - is_run_end)[self._first]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return (words, models) marginal log-likelihoods, given (pieces, models) log probabilities."""
        run_log_likelihoods = self._forward(log_probabilities)[0][self._run_last]
        return RaggedArray(
            run_log_likelihoods, np.searchsorted(self._run_first, self._words.offsets)
        ).sums()

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations under a single model."""
        forward, prev_positions = self._forward(log_probabilities)
        run_ends = self._run_last[self._run]
        next_positions = np.where(self._last == run_ends, -1, self._last + 1)
        backward = self._sweep(
            next_positions, self._first, run_ends - self._first, log_probabilities
        )
        posteriors = np.exp(
            forward[prev_positions]
            + log_probabilities[self._piece]
            + backward[next_positions]
            - forward[run_ends]
        )
        weights = np.repeat(word_counts, self._words.lengths)[self._first]
        return np.bincount(self._piece, posteriors * weights, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_starts = self._run_first[self._run]
        prev_positions = np.where(self._first == run_starts, -1, self._first - 1)
        return (
            self._sweep(
                prev_positions, self._last, self._last - run_starts, log_probabilities
            ),
            prev_positions,
        )

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp the path scores into each position. Source -1 (a run boundary) reads the trailing sentinel."""
        order = np.argsort(depth.astype(np.int64) << 32 | target)
        source = source[order]
        target = target[order]
        piece_ids = self._piece[order]
        target_offsets = run_offsets(target)
        totals = np.zeros((len(self._words.values) + 1, *weights.shape[1:]))
        for begin, end in pairwise(
            run_offsets(depth[order[target_offsets[:-1]]]).tolist()
        ):
            starts = target_offsets[begin:end]
            edges = slice(target_offsets[begin], target_offsets[end])
            path_scores = totals.take(source[edges], axis=0) + weights.take(
                piece_ids[edges], axis=0
            )
            totals[target[starts]] = np.logaddexp.reduceat(
                path_scores, starts - edges.start
            )
        return totals
