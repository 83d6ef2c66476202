"""Word-level FM-index, built per shard within a task (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform as a wavelet tree (Grossi, Gupta and Vitter, 2003)
along with a sampled suffix array. A row is the rank of a suffix in sorted order. All operations are
vectorised, so phrases are searched and occurrences located in batches.
"""

from __future__ import annotations

import numpy as np

from skillsift.llm.arrays import sizes_to_offsets
from skillsift.llm.ranked_bits import RankedBits
from skillsift.llm.suffix_array import suffix_array

# End-of-text sentinel. All other symbols must be greater.
END = 1

_SUFFIX_SAMPLE_INTERVAL = 16


class WaveletTree:
    """Wavelet tree that concatenates each level's nodes into a single bit vector.

    A position maps to the next level at the rank of its bit plus a fixed offset per child node.
    """

    def __init__(self, symbols: np.ndarray):
        depth = int(symbols.max()).bit_length()
        leaf_starts = sizes_to_offsets(np.bincount(symbols, minlength=1 << depth))
        self._levels = []
        for shift in reversed(range(depth)):
            starts = leaf_starts[:: 1 << shift]
            sizes = np.diff(starts).reshape(-1, 2)
            start_ranks = (sizes.cumsum(axis=0) - sizes).ravel()
            bits = symbols & 1 << shift != 0
            self._levels.append((shift, RankedBits(bits), starts[:-1] - start_ranks))
            is_right = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
            next_level = np.empty_like(symbols)
            next_level[is_right], next_level[~is_right] = symbols.compress(
                bits
            ), symbols.compress(~bits)
            symbols = next_level

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal symbols before its position.

        If `symbols` is omitted, use the symbols at `positions`, decoded while descending the tree.
        """
        node = np.zeros_like(positions)
        for shift, bits, child_offsets in self._levels:
            node = 2 * node + bits[positions] if symbols is None else symbols >> shift
            ones = bits.rank(positions)
            positions = child_offsets[node] + np.where(node & 1, ones, positions - ones)
        return positions


class FmIndex:
    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(symbols, int(symbols.max()).bit_length())
        is_sampled = suffixes % _SUFFIX_SAMPLE_INTERVAL == 0
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]
        self._rows = len(symbols)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each phrase sliced from `symbols`."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, self._rows)
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            for bound in (low, high):
                bound[active] = self._transform.sorted_rank(bound[active], symbol)
            active = active[
                (low[active] < high[active]) & (lengths[active] > matched_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SUFFIX_SAMPLE_INTERVAL):
            has_sample = self._is_sampled[rows]
            sampled = self._samples[self._is_sampled.rank(rows[has_sample])]
            positions[pending[has_sample]] = sampled + steps
            pending = pending[~has_sample]
            rows = self._transform.sorted_rank(rows[~has_sample])
        return positions
