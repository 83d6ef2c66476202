"""Fingerprint documents with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a chunk boundary about every `block size` bytes, and
each chunk contributes one signature character. An edit changes only the characters of the chunks it
touches, so the edit distance between two signatures measures the similarity of their texts.

Only the first occurrence of a hash triggers a boundary. Otherwise, a line repeated many times would
increase the block size until the text became a single chunk, making all such texts look alike.
"""

from __future__ import annotations

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split, when

from skillsift.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, sliced_udf
from skillsift.llm.columns import null_to_empty
from skillsift.session import ship_package

SIGNATURE_LENGTH = 64

_MIN_BLOCK_SIZE = 3
_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    signature_length: int = SIGNATURE_LENGTH,
) -> DataFrame:
    """Add `output`, the fingerprint `<block size>:<signature>:<signature at twice that size>`.

    The block size is the smallest of 3, 6, 12, ... that splits the full text into at most
    `signature_length` chunks, regardless of text length. Null is treated as empty text, whose
    fingerprint is `3::`. Rows are processed independently, so identical texts and duplicate rows
    get the same fingerprint, and empty input gives empty output. Other columns are preserved unless
    they share a name with the output column.
    """
    ship_package(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data, signature_length) for data in texts.to_pylist()]
        )

    text_bytes = null_to_empty(text).cast("binary")
    return docs.withColumn(output, sliced_udf(fingerprint_batch, "string")(text_bytes))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints as 1 minus the normalised edit distance between their signatures.

    Signatures are compared at the smallest shared block size, and the score is 0 if there is none.
    Identical fingerprints score 1, including those of empty texts. Returns null if either is null.
    """
    a, b = split(left, ":"), split(right, ":")
    size_a = a[0].cast("bigint")
    size_b = b[0].cast("bigint")

    def similarity(x: Column, y: Column) -> Column:
        return 1 - levenshtein(x, y) / greatest(length(x), length(y), lit(1))

    return (
        when(size_a == size_b, similarity(a[1], b[1]))
        .when(size_a == 2 * size_b, similarity(a[1], b[2]))
        .when(2 * size_a == size_b, similarity(a[2], b[1]))
        .when(size_a != size_b, 0.0)
    )


def _compute_fingerprint(data: bytes, signature_length: int) -> str:
    hashes, positions = _bottom_k_hashes(_rolling_hashes(data), signature_length)
    block_size = _MIN_BLOCK_SIZE
    while len(hashes) == signature_length and hashes[-1] < (1 << 32) // block_size:
        block_size *= 2

    def build_signature(size: int) -> str:
        boundaries = sorted((positions[hashes < (1 << 32) // size] + 1).tolist())
        chunks = (
            data[start:end] for start, end in pairwise([0, *boundaries, len(data)])
        )
        return "".join(
            [_BASE64_ALPHABET[zlib.crc32(chunk) % 64] for chunk in chunks if chunk]
        )

    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def _bottom_k_hashes(hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` smallest distinct hashes, sorted, and the first position of each."""
    num_candidates = 2 * k
    while True:
        threshold = (
            np.partition(hashes, num_candidates)[num_candidates]
            if num_candidates < len(hashes)
            else np.inf
        )
        positions = np.flatnonzero(hashes <= threshold)
        unique_hashes, first_idx = np.unique(hashes[positions], return_index=True)
        if len(unique_hashes) >= k or len(positions) == len(hashes):
            return unique_hashes[:k], positions[first_idx[:k]]
        num_candidates = 8 * len(positions)


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Return a 32-bit hash of the seven-byte window ending at each position."""
    windows = (
        sliding_uint64(np.frombuffer(bytes(7) + data, np.uint8))[: len(data)] | 0xFF
    )
    windows *= GOLDEN_RATIO_64
    windows ^= windows >> 32
    windows *= GOLDEN_RATIO_64
    return (windows >> 32).astype(np.uint32)
