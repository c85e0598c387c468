"""Bin packing on a histogram of item lengths: dominance reduction, then best fit decreasing.

Items of equal length are interchangeable, as are bins with the same free space. The plan is therefore
run-length encoded; its size and runtime depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of ``n_items`` equal-length items, starting at ``first_rank``, to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class BinPlan:
    """Assignment of items to bins. The first ``n_fixed_bins`` of the ``n_bins`` belong to an optimal packing."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.n_bins = 0
        self._capacity = capacity
        self._histogram = histogram
        self._left = np.array(
            [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        while self._fix_dominant_bins():
            pass
        self.n_fixed_bins = self.n_bins
        self._best_fit()

    def _fix_dominant_bins(self) -> bool:
        """Run one pass of the Martello and Toth (1990) reduction. Return True if it fixed any bins."""
        initial_n_bins = self.n_bins
        for length in np.flatnonzero(self._left)[::-1].tolist():
            while self._left[length] and (lengths := self._dominant_set(length)):
                # Removing items only removes alternatives, so the set stays dominant while it can be formed.
                length_counts = Counter(lengths)
                n_bins = min(
                    int(self._left[item_length]) // per_bin
                    for item_length, per_bin in length_counts.items()
                )
                first_bin, offset = self._open(n_bins), 0
                for item_length, per_bin in length_counts.items():
                    self._place(item_length, first_bin, n_bins, per_bin, offset)
                    offset += item_length * per_bin
        return self.n_bins > initial_n_bins

    def _dominant_set(self, length: int) -> list[int]:
        """Return a dominant feasible set of up to three lengths, ``length`` first, or an empty list if none is found."""
        free_space = self._capacity - length
        other_counts = self._left[: free_space + 1] - (
            np.arange(free_space + 1) == length
        )
        candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
        if not len(candidates):
            return [length]
        largest = int(candidates[-1])
        if (
            largest == free_space
            or len(candidates) == 1
            or candidates[:2].sum() > free_space
        ):
            return [length, largest]
        if len(candidates) > 2 and candidates[:3].sum() <= free_space:
            return []

        # Exactly two more items fit. Pair each candidate with the largest preceding one that still fits.
        partner_idx = (
            np.minimum(
                np.searchsorted(candidates, free_space - candidates, "right"),
                np.arange(len(candidates)),
            )
            - 1
        )
        larger = candidates[partner_idx >= 0]
        smaller = candidates[partner_idx[partner_idx >= 0]]
        if (larger + smaller).max() <= largest:
            return [length, largest]
        if larger[-1] == largest and smaller[-1] == smaller.max():
            return [length, largest, int(smaller[-1])]
        return []

    def _best_fit(self) -> None:
        """Place each remaining item, longest first, in the fullest bin that has space for it."""
        runs: list[tuple[int, int, int]] = []
        for length in np.flatnonzero(self._left)[::-1].tolist():
            while n_remaining := int(self._left[length]):
                best_fit_idx = bisect_left(runs, (length,))
                if best_fit_idx < len(runs):
                    free_space, first_bin, n_bins = runs.pop(best_fit_idx)
                else:
                    n_bins = max(1, n_remaining // (self._capacity // length))
                    free_space = self._capacity
                    first_bin = self._open(n_bins)
                # Once a bin receives an item, it stays the best fit until no more items of this length fit.
                per_bin = min(free_space // length, n_remaining)
                n_filled = min(n_bins, n_remaining // per_bin)
                self._place(
                    length, first_bin, n_filled, per_bin, self._capacity - free_space
                )
                insort(runs, (free_space - per_bin * length, first_bin, n_filled))
                if n_filled < n_bins:
                    insort(runs, (free_space, first_bin + n_filled, n_bins - n_filled))

    def _open(self, n_bins: int) -> int:
        self.n_bins += n_bins
        return self.n_bins - n_bins

    def _place(
        self, length: int, first_bin: int, n_bins: int, per_bin: int, offset: int
    ) -> None:
        first_rank = self._histogram[length] - int(self._left[length])
        self.placements.append(
            Placement(length, first_rank, n_bins * per_bin, first_bin, per_bin, offset)
        )
        self._left[length] -= n_bins * per_bin
