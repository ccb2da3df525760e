"""A suffix array over the words of one shard, with vectorized search for all suffixes of a set of patterns."""

from typing import NamedTuple

import numpy as np

from loadloom.llm.arrays import find_runs


class Matches(NamedTuple):
    """The match length and the matching suffix array interval ``[low, high)`` for each pattern suffix."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over positive symbols. The sentinel 0 terminates a suffix, and the input must end with it."""

    def __init__(self, symbols: np.ndarray):
        self.positions = _sort_suffixes(symbols)
        self.initials = symbols[self.positions]
        self.slots = np.full(len(symbols), -1, np.int32)
        self.slots[self.positions] = np.arange(len(self.positions))

    def first_going_on_from(
        self, rank: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Binary search each interval for the first suffix whose remainder ranks at or after ``rank``.

        Suffixes in an interval must share a prefix of ``depth`` symbols. The remainder is what follows that prefix.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_before = (
                self.slots[self.positions[middle] + depth[active]] < rank[active]
            )
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
            active = active[low[active] < high[active]]
        return low


class PatternSearch:
    """Searches a suffix array for all suffixes of a set of 0-terminated patterns.

    Intervals for all substrings of length 1, 2, 4, ... are precomputed, each from its two halves. A match combines
    a logarithmic number of them, which keeps even very long matches cheap, such as a book present in both tables.
    """

    def __init__(self, index: SuffixArray, patterns: np.ndarray):
        self._index = index
        self._levels = [
            np.int32(
                [
                    np.searchsorted(index.initials, patterns, side)
                    for side in ("left", "right")
                ]
            )
        ]
        while len(found := np.flatnonzero(np.less(*self._levels[-1]))):
            prev_level = self._levels[-1]
            depth = np.full(len(found), 1 << len(self._levels) - 1)
            self._levels.append(np.zeros_like(prev_level))
            self._levels[-1][:, found] = self._narrowed(
                prev_level[:, found], depth, prev_level[:, found + depth]
            )

    def longest(self, max_lengths: np.ndarray | float = np.inf) -> Matches:
        """Return the longest match for each pattern suffix, capped at ``max_lengths`` symbols."""
        bounds = np.zeros_like(self._levels[0])
        lengths = np.zeros(self._levels[0].shape[1], np.int64)
        bounds[1] = len(self._index.positions)
        for level, level_bounds in reversed(list(enumerate(self._levels))):
            active = np.flatnonzero(lengths + (1 << level) <= max_lengths)
            narrowed = self._narrowed(
                bounds[:, active],
                lengths[active],
                level_bounds[:, active + lengths[active]],
            )
            is_match = np.less(*narrowed)
            bounds[:, active[is_match]] = narrowed[:, is_match]
            lengths[active[is_match]] += 1 << level
        return Matches(lengths, *bounds.astype(np.int64))

    def _narrowed(
        self, bounds: np.ndarray, depth: np.ndarray, next_bounds: np.ndarray
    ) -> np.ndarray:
        """Narrow each interval to the suffixes whose remainder after ``depth`` symbols lies in ``next_bounds``."""
        low = bounds[0]
        high = np.where(np.less(*next_bounds), bounds[1], bounds[0])
        low = self._index.first_going_on_from(next_bounds[0], low, high, depth)
        return np.array(
            [low, self._index.first_going_on_from(next_bounds[1], low, high, depth)]
        )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied and have not reached a sentinel."""
    sentinels = np.flatnonzero(symbols == 0)
    suffix_lengths = np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(
        len(symbols)
    )
    positions = np.flatnonzero(symbols)
    ranks = np.zeros(len(symbols), np.int64)
    slots = np.arange(len(positions))
    tied = positions.copy()
    keys = symbols[positions]
    depth = 1
    while len(slots):
        order = np.argsort(keys)
        positions[slots] = tied = tied[order]
        starts, sizes = find_runs(keys[order])
        ranks[tied] = np.repeat(slots[starts], sizes) + 1
        needs_sort = np.repeat(sizes > 1, sizes) & (suffix_lengths[tied] >= depth)
        slots, tied = slots[needs_sort], tied[needs_sort]
        keys = ranks[tied] << 32 | ranks[tied + depth]
        depth *= 2
    return positions
