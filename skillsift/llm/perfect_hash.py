"""Minimal perfect hashing of 64-bit keys using a cascade of bitmaps.

Keys that hash into the first bitmap without a collision set their bit, and colliding keys move to
the next, smaller bitmap. A key's slot is the rank of its bit (Limasset, Rizk, Chikhi and
Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from skillsift.llm.arrays import mix64, sizes_to_offsets
from skillsift.llm.ranked_bits import RankedBits

_POSITIONS_PER_KEY = 2


class PerfectHash:
    """Maps `n` distinct keys to slots 0 to `n - 1`. The `keys` attribute is in slot order."""

    def __init__(self, keys: np.ndarray):
        levels, pending = [], keys
        while len(pending):
            size = _POSITIONS_PER_KEY * len(pending)
            positions = _hash_positions(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        self._starts = sizes_to_offsets(list(map(len, levels))).tolist()
        self._bits = RankedBits(np.concatenate([np.zeros(0, bool), *levels]))
        self.keys = np.empty_like(keys)
        self.keys[self._unverified(keys)] = keys

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or -1 for unknown keys."""
        slots = self._unverified(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = -1
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self._starts)):
            positions = start + _hash_positions(keys[pending], level, end - start)
            is_set = self._bits[positions]
            slots[pending[is_set]] = self._bits.rank(positions[is_set])
            pending = pending[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys.view(np.uint64)) + level) % size).view(np.int64)
