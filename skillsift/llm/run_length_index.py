"""Task-local index over a single shard of repetitive text.

The index is a run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled
only at run boundaries (Gagie, Navarro and Prezza, "Fully functional suffix trees ...", 2020).
Matching statistics are streamed by direct comparison at those boundaries (Boucher et al., "PHONI",
2021).
"""

from __future__ import annotations

import numpy as np

from skillsift.llm.arrays import (
    TextBatch,
    sliding_uint64,
    order_by_length_desc,
    sizes_to_offsets,
    run_offsets,
)
from skillsift.llm.suffix_array import suffix_array

_SYMBOL_BITS = 9


class RunLengthIndex:
    """An index of concatenated texts, each followed by a terminator that matches nothing.

    Positions include the terminators. A row is the rank of a suffix.
    """

    def __init__(self, texts: TextBatch):
        self.data = np.insert(texts.data, texts.offsets[1:], 0)
        self.offsets = texts.offsets + np.arange(len(texts.offsets))
        symbols = self.data.astype(np.int16) + 2
        symbols[self.offsets[1:] - 1] = 1
        suffixes = suffix_array(symbols, _SYMBOL_BITS)
        bwt = symbols[suffixes - 1]
        bounds = run_offsets(bwt)

        self.run_rows = bounds[:-1]
        self.first_samples = suffixes[bounds[:-1]]
        self.last_samples = suffixes[bounds[1:] - 1]
        self.end_marks = suffixes[: len(texts.offsets) - 1].copy()
        # The LF mapping (one position left) maps each run to consecutive rows, ordered by symbol.
        self.by_symbol = np.argsort(bwt[self.run_rows], kind="stable")
        self.next_rows = np.empty_like(self.run_rows)
        self.next_rows[self.by_symbol] = sizes_to_offsets(
            np.diff(bounds)[self.by_symbol]
        )[:-1]

    def matching_statistics(self, cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each suffix's longest match among lower-ranked ones.

        Lengths are limited to `cap`. All texts are scanned in lockstep from right to left. Within a
        run, a match extends by one byte; at the start of a run, it is reset from the samples.
        """
        run_pointers, run_match_lengths = self._matches_at_run_starts(cap)
        text_idx = np.searchsorted(self.offsets, self.end_marks, "right") - 1
        row, active_counts = order_by_length_desc(
            self.end_marks - self.offsets[text_idx]
        )
        position = self.end_marks[row]
        pointer = self.end_marks[row - 1]
        length = np.zeros_like(row)
        pointers = np.arange(len(self.data))
        lengths = np.zeros(len(self.data), np.int32)
        for count in active_counts.tolist():
            run_idx = np.searchsorted(self.run_rows, row[:count], "right") - 1
            offset_in_run = row[:count] - self.run_rows[run_idx]
            pointer = np.where(
                offset_in_run, pointer[:count] - 1, run_pointers[run_idx]
            )
            length = np.where(
                offset_in_run, length[:count] + 1, run_match_lengths[run_idx]
            )
            row = self.next_rows[run_idx] + offset_in_run
            position = position[:count] - 1
            pointers[position], lengths[position] = pointer, length
        return pointers, np.minimum(lengths, cap)

    def _matches_at_run_starts(self, cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Match each run's LF-mapped first row against the LF-mapped last row that precedes it."""
        pointers = np.empty_like(self.last_samples)
        pointers[self.by_symbol] = np.roll(self.last_samples[self.by_symbol], 1) - 1
        # The scan never steps onto a terminator, so the row after the last one is a special case.
        pointers[self.next_rows == len(self.end_marks)] = self.end_marks[-1]
        positions = (self.first_samples - 1) % len(self.data)
        pointers = pointers % len(self.data)
        remaining = np.repeat(self.offsets[1:] - 1, np.diff(self.offsets)) - np.arange(
            len(self.data)
        )
        max_lengths = np.minimum(
            np.minimum(remaining[positions], remaining[pointers]), cap
        )

        chunks = np.ascontiguousarray(sliding_uint64(self.data))
        lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        for offset in range(0, cap, 8):
            diff_bits = (
                chunks[positions[active] + offset] ^ chunks[pointers[active] + offset]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[(diff_bits == 0) & (max_lengths[active] > offset + 8)]
        return pointers, np.minimum(lengths, max_lengths)
