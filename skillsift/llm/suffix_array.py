"""Suffix array construction for task-local shard indexes."""

from __future__ import annotations

import numpy as np

from skillsift.llm.arrays import run_offsets


def suffix_array(symbols: np.ndarray, symbol_bits: int) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling, re-sorting only ties."""
    size = len(symbols)
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = np.arange(size, dtype=np.int32)
    tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        rank[tied] = new_ranks = np.repeat(rows[group_offsets[:-1]] + 1, sizes)
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = (
            new_ranks[unresolved].astype(np.int64) << 32
            | rank[np.minimum(tied + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes
