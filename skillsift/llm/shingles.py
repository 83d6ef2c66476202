"""Task-local word shingle operations: build sets, compute MinHash sketches and compare tiles."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skillsift.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    to_list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_struct_array,
    window_hashes,
)

_COMPARE_BATCH_SIZE = 8192


class Tensoring(NamedTuple):
    """Tensored LSH parameters: two collections of `parts` hashes, each of `minhashes` MinHashes.

    Each pair of hashes, one from each collection, is the key of an LSH table. The defaults produce
    576 tables of 8 MinHashes from 192 MinHashes instead of 4,608.
    """

    parts: int = 24
    minhashes: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets collide in any table (default: 0.9998 at 0.75)."""
        return (1 - (1 - similarity**self.minhashes) ** self.parts) ** 2


def shingle_sets(texts: pa.Array, length: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes. Fewer than `length` words form one shingle."""
    lowercased = TextBatch.of(pc.ascii_lower(texts))
    words = lowercased.words()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    hashes = np.insert(
        lowercased.hashes(words), np.repeat(words.offsets[1:], length), 0
    )
    sizes = np.maximum(word_counts - length + 1, word_counts > 0)
    starts = words.offsets[:-1] + length * np.arange(len(word_counts))
    shingles = window_hashes(hashes, length)[concat_ranges(starts, sizes)].view(
        np.int64
    )
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = run_offsets(shingles, segment_ids(sizes))[:-1]
    return to_list_array(shingles[distinct_idx], np.searchsorted(distinct_idx, offsets))


def compute_sketches(sets: pa.ListArray, tensoring: Tensoring) -> pa.StructArray:
    """Compute each set's `size`, 128-bit `digest` and hashed `parts`. Sets must be non-empty."""
    shingles = sets.values.to_numpy().view(np.uint64)
    starts = sets.offsets.to_numpy()[:-1]
    high_bits = (shingles >> 32).astype(np.uint32)
    seeds = mix64(
        np.arange(1, 2 * tensoring.parts * tensoring.minhashes + 1, dtype=np.uint64)
    )
    permuted = np.empty_like(high_bits)
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(
                np.multiply(high_bits, multiplier, out=permuted), starts
            )
            for multiplier in seeds.astype(np.uint32) | 1
        ]
    )
    parts = mix64(minhashes + seeds).reshape(-1, tensoring.minhashes).sum(axis=1)
    checksums = [
        np.add.reduceat(values, starts)
        for values in (shingles, mix64(shingles + GOLDEN_RATIO_64))
    ]
    row_offsets = np.arange(len(sets) + 1)
    return to_struct_array(
        size=sets.value_lengths().cast(pa.int64()),
        digest=TextBatch(
            np.column_stack(checksums).view(np.uint8).ravel(), 16 * row_offsets
        ).to_arrow(),
        parts=to_list_array(parts.view(np.int64), 2 * tensoring.parts * row_offsets),
    )


def find_tile_roots(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's connected component (edges: Jaccard >= `threshold`)."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlap = _pairwise_overlaps(sets.flatten().to_numpy(), sizes)
    union = sizes[:, None] + sizes - overlap
    adjacency = overlap * threshold.denominator >= union * threshold.numerator
    roots = np.arange(len(sizes))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    row_idx = segment_ids(sizes)[order[np.repeat(counts > 1, counts)]]
    batch_idx, col_idx = np.divmod(segment_ids(counts[counts > 1]), _COMPARE_BATCH_SIZE)
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(run_offsets(batch_idx).tolist()):
        incidence = np.zeros((len(sizes), col_idx[end - 1] + 1), np.float32)
        incidence[row_idx[start:end], col_idx[start:end]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
