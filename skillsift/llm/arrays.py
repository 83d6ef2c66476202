"""Vectorized operations on text batches as flat numpy arrays, avoiding byte and word loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# The 64-bit golden ratio constant and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling polynomial hash over windows of `length` values, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    terms = padded * np.cumprod(np.full(len(padded), GOLDEN_RATIO_64))
    prefix_sums = np.cumsum(terms) - terms
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return mix64(
        (prefix_sums[length:] - prefix_sums[:-length])
        * np.cumprod(np.full(len(hashes), inverse))
    )


class Spans(NamedTuple):
    """Half-open ranges of positions, each within one row of a batch, in row order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.ListArray) -> Spans:
        """Merge overlapping or adjacent (start, end) ranges within each row."""
        row = segment_ids(span_lists.value_lengths().fill_null(0).to_numpy())
        start, end = (
            np.sort((row << 32) + bounds.to_numpy())
            for bounds in span_lists.flatten().flatten()
        )
        is_start = np.ones(len(row), bool)
        is_start[1:] = start[1:] > end[:-1]
        row = row[is_start]
        return cls(
            row, start[is_start] - (row << 32), end[np.roll(is_start, -1)] - (row << 32)
        )

    def where(self, mask: np.ndarray) -> Spans:
        return Spans(*(column[mask] for column in self))

    def to_arrow(self, num_rows: int, **extra_fields: pa.Array) -> pa.ListArray:
        fields = {
            "start": self.start.astype(np.int32),
            "end": self.end.astype(np.int32),
            **extra_fields,
        }
        return to_list_array(
            to_struct_array(**fields),
            sizes_to_offsets(np.bincount(self.row, minlength=num_rows)),
        )


def compute_minimizers(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, Spans]:
    """Return the minimizers of each row's sliding windows and the window ranges sharing each one.

    `hashes` holds the hash of the `ngram_size` units starting at each position. Identical windows
    have the same minimum hash regardless of position, and adjacent windows usually share one
    (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    min_hashes = hashes
    width = 1
    ngrams_per_window = window_size - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : max(len(min_hashes), 1)] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row = segment_ids(np.diff(np.searchsorted(boundaries, offsets)))
    in_bounds = boundaries[:-1] < window_ends[row]
    runs = Spans(row, boundaries[:-1] - offsets[row], boundaries[1:] - offsets[row])
    return mix64(min_hashes[boundaries[:-1][in_bounds]]), runs.where(in_bounds)


class WordOffsets(NamedTuple):
    """Start and end byte offsets of a batch's words, and the index of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """A batch of texts stored as a flat byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def translated(self, table: bytes) -> TextBatch:
        """Return the texts with each byte mapped through a translation table."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def excerpts(self, start: np.ndarray, end: np.ndarray) -> TextBatch:
        return TextBatch(
            self.data[concat_ranges(start, end - start)], sizes_to_offsets(end - start)
        )

    def without(self, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> TextBatch:
        """Return the texts without the sorted, disjoint `data` ranges, each within its `row`."""
        boundaries = np.concatenate(
            [[0], np.column_stack([start, end]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_sizes = np.bincount(row, end - start, len(self.offsets) - 1).astype(
            np.int64
        )
        return TextBatch(
            self.data[keep_mask], self.offsets - sizes_to_offsets(removed_sizes)
        )

    def words(self) -> WordOffsets:
        """Return the offsets of the words delimited by ASCII whitespace."""
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        start = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        end = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordOffsets(start, end, np.searchsorted(start, self.offsets))

    def hashes(self, words: WordOffsets, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        chunks = sliding_uint64(self.data)

        def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = (end - start).view(np.uint64)
            word_bytes = chunks[start] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(word_bytes + (remaining + (seed << 32)) * GOLDEN_RATIO_64)

        hashes = hash_chunks(words.start, words.end)
        long_words = np.flatnonzero(words.end - words.start > 8)
        extra_chunk_counts = (words.end[long_words] - words.start[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunk_counts)
        chunk_starts = words.start[word_ids] + 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(hashes, word_ids, hash_chunks(chunk_starts, words.end[word_ids]))
        return hashes


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and each string's length. Strings must not be null."""
    utf32_bytes = TextBatch.of(strings).data.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def order_by_length_desc(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices, longest first, and the number of active sequences per time step."""
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    return np.argsort(-sizes, kind="stable"), active_counts


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_slices(
    values: pa.Array | pa.ChunkedArray, slice_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about `slice_size` bytes or list elements, without splitting any row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // slice_size).tolist())
    )


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[column], slice_size)
    )


def release_freed_memory() -> None:
    """Release memory freed by Arrow and numpy so idle workers don't hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes each batch in slices sized by its first argument."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(columns[0], slice_size):
                yield function(*(column[rows] for column in columns))
        release_freed_memory()

    return arrow_udf(apply_in_slices, return_type)
