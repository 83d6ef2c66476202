"""A packed bit vector with constant-time rank queries."""

from __future__ import annotations

import numpy as np

from skillsift.llm.arrays import sizes_to_offsets


class RankedBits:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> _bit_offsets(positions) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        word_index = positions >> 6
        lower_bits = self._words[word_index] & (1 << _bit_offsets(positions)) - 1
        return self._ones_before[word_index] + np.bitwise_count(lower_bits)


def _bit_offsets(positions: np.ndarray) -> np.ndarray:
    return (positions & 63).astype(np.uint64)
