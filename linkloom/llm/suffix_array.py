"""A suffix array for finding all occurrences of many short patterns in one text."""

from __future__ import annotations

import numpy as np

from linkloom.llm.blocks import concat_ranges


class SuffixArray:
    """The suffixes of a code point sequence, sorted by at least their first ``depth`` characters."""

    def __init__(self, code_points: np.ndarray, depth: int) -> None:
        # Add one to each code point to reserve zero as the end-of-text sentinel.
        self._text = np.concatenate(
            [code_points + 1, np.zeros(2 * depth, code_points.dtype)]
        )
        keys = (np.cumsum(np.bincount(self._text) > 0) - 1)[self._text]
        prefix_len = 1
        while prefix_len < depth:
            if keys.max() >= 1 << 31:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << int(keys.max()).bit_length() | np.pad(
                keys[prefix_len:], (0, prefix_len)
            )
            prefix_len *= 2
        self._starts = np.argsort(keys[: len(code_points)])

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match.

        ``patterns`` has one row of code points per pattern, padded with -1. Empty patterns never
        match. Each character narrows a pattern's range of suffixes with two binary searches.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.where(patterns[:, 0] >= 0, len(self._starts), 0)
        for depth, characters in enumerate(patterns.T):
            active = np.flatnonzero((characters >= 0) & (low < high))
            targets = characters[active] + 1
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        pattern_ids = np.arange(len(patterns), dtype=np.int32)
        return self._starts[concat_ranges(low, high - low)], np.repeat(
            pattern_ids, high - low
        )

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (active := low < high).any():
            middle = (low + high) // 2
            below = self._text[self._starts.take(middle, mode="clip") + depth] < targets
            low = np.where(active & below, middle + 1, low)
            high = np.where(below, high, middle)
        return low
