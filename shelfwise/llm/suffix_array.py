"""Suffix array for a single text shard, with vectorized binary search for multiple patterns."""

from __future__ import annotations

import numpy as np

from shelfwise.llm.arrays import is_in_duplicate_run, is_run_start


class SuffixArray:
    """Suffix array over non-negative symbols; ``order`` holds the start offsets in suffix order.

    The first ``head_size`` symbols of each suffix are packed into an integer for fast comparison.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._bits = (int(symbols.max(initial=0)) + 1).bit_length()
        self.head_size = 63 // self._bits
        self._symbols = np.append(symbols, np.full(self.head_size, -1))
        prefix_keys = self._packed(
            self._symbols, np.arange(len(symbols)), self.head_size
        )
        self.order = _sort_suffixes(prefix_keys, self.head_size)
        self._heads = prefix_keys[self.order]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching suffix range for the ``length``-symbol pattern at each start offset.

        ``length`` must be at most ``head_size``, and no symbol may exceed the largest one indexed.
        """
        min_keys = self._packed(symbols, starts, length)
        wildcard_mask = (1 << self._bits * (self.head_size - length)) - 1
        # Search in ascending order so that most of each search path is still in the CPU cache.
        order = np.argsort(min_keys)
        min_keys, (low, high) = min_keys[order], np.empty((2, len(starts)), np.int64)
        low[order] = np.searchsorted(self._heads, min_keys)
        high[order] = np.searchsorted(self._heads, min_keys | wildcard_mask, "right")
        return low, high

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range with a common ``depth``-symbol prefix to the next symbol ``wanted``."""
        lower_bound = self._first_at_least(low, high, depth, wanted)
        return lower_bound, self._first_at_least(lower_bound, high, depth, wanted + 1)

    def _packed(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        prefix_keys = np.zeros(len(starts), np.int64)
        for offset in range(length):
            prefix_keys |= (symbols[starts + offset] + 1) << self._bits * (
                self.head_size - 1 - offset
            )
        return prefix_keys

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self.order[middle] + depth] < wanted[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(keys: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only those still tied.

    ``keys`` orders the suffixes by their first ``depth`` symbols.
    """
    size = len(keys)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_first = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first) + 1
        tied = tied[is_in_duplicate_run(is_first)]
        suffixes = order[tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order
