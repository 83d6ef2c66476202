"""Approximate Jaccard similarity search using MinHash with LSH banding.

Sets that agree on all hashes of some band are compared exactly, so there are no false positives,
but pairs can be missed. The hashes depend only on the tokens, so results are deterministic.

Inputs have a unique numeric `id` and distinct, non-empty `tokens`. Deduplicate equal sets first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    struct,
    transform,
    xxhash64,
)

from skillsift.operators.buckets import (
    BLOCK_SIZE,
    find_skewed_buckets,
    fingerprint,
    look_up,
    self_join_buckets,
    passes_fingerprint_filter,
    verify_candidates,
)
from skillsift.operators.ranking import first_per_group
from skillsift.operators.staging import stage

_TOKENS_PER_FINGERPRINT_WORD = 24
_MAX_FINGERPRINT_WORDS = 8

# In an all-pairs search, random collisions grow faster than the input, so a wider fingerprint is
# worth its cost.
_TOKENS_PER_FINE_FINGERPRINT_WORD = 10


class Banding(NamedTuple):
    """LSH parameters. Longer bands reduce random collisions, and more bands increase recall."""

    bands: int = 40
    hashes_per_band: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability of finding a pair with the given similarity.

        It is independent of the other rows. The defaults give 0.996 at a similarity of 0.6.
        """
        return 1 - (1 - similarity**self.hashes_per_band) ** self.bands


def approx_similar_pairs(
    sets: DataFrame,
    threshold: Fraction,
    block_size: int = BLOCK_SIZE,
    banding: Banding = Banding(),
    spelling: str | None = None,
) -> DataFrame:
    """Return (id_a, id_b, similarity) for nearly all pairs of sets that meet the threshold.

    `spelling` names a column of space-separated tokens, which is returned for both sides.
    """
    sets = sets.withColumn("size", array_size("tokens"))
    entries, fingerprint_filter = _band_keys(
        sets, threshold, banding, (), per_word=_TOKENS_PER_FINE_FINGERPRINT_WORD
    )
    pair_filter = (col("id_a") < col("id_b")) & fingerprint_filter
    candidates = self_join_buckets(
        entries, find_skewed_buckets(entries, block_size), pair_filter
    )
    return verify_candidates(candidates, sets, threshold, spelling)


def find_earlier_matches(
    sets: DataFrame,
    threshold: Fraction,
    scope_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
    banding: Banding = Banding(),
) -> DataFrame:
    """Match each set (id_a) to at most one similar set (id_b) with an earlier `arrival`.

    Both sets must agree on `scope_cols`. The search is approximate, so a few matches can be missed.

    A set that matches the earliest sampled set of a skewed bucket skips the full lookup, so a large
    group of near-duplicates costs one comparison per set. The remaining sets are compared with
    every earlier set that shares a bucket.
    """
    sets = sets.withColumn("size", array_size("tokens"))
    entries, fingerprint_filter = _band_keys(
        sets, threshold, banding, scope_cols, "arrival"
    )
    skewed_buckets = find_skewed_buckets(
        entries, block_size, F.min(struct("arrival", "id")).alias("early")
    )
    probes, fast_path_matches = entries, []
    if skewed_buckets is not None:
        later_entries = entries.join(skewed_buckets, "bucket").where(
            col("early.arrival") < col("arrival")
        )
        fast_path_candidates = (
            later_entries.select("id", "early.id").toDF("id_a", "id_b").distinct()
        )
        fast_path_matches.append(
            stage(verify_candidates(fast_path_candidates, sets, threshold))
        )
        probes = entries.join(
            fast_path_matches[0].select(col("id_a").alias("id")), "id", "left_anti"
        )
    pair_filter = fingerprint_filter & (col("arrival_b") < col("arrival_a"))
    lookup_matches = verify_candidates(
        look_up(probes, entries, skewed_buckets, pair_filter), sets, threshold
    )
    matches = reduce(DataFrame.union, fast_path_matches, lookup_matches)
    return first_per_group(matches, ["id_a"], [desc("similarity"), "id_b"])


def _band_keys(
    sets: DataFrame,
    threshold: Fraction,
    banding: Banding,
    scope_cols: Sequence[str],
    *passthrough_cols: str,
    per_word: int = _TOKENS_PER_FINGERPRINT_WORD,
) -> tuple[DataFrame, Column]:
    """Return one row per set and band, and the fingerprint filter for pairs of those rows."""
    (mean_size,) = sets.agg(avg("size")).first()
    num_words = min(math.ceil((mean_size or 1) / per_word), _MAX_FINGERPRINT_WORDS)
    hashed = sets.withColumn(
        "tokens", transform("tokens", lambda token: xxhash64(token, *scope_cols))
    )
    buckets = _band_hashes(col("tokens"), banding).alias("bucket")
    banded = stage(
        hashed.select(
            "id", "size", *passthrough_cols, fingerprint("tokens", num_words), buckets
        )
    )
    return banded.withColumn("bucket", explode("bucket")), passes_fingerprint_filter(
        threshold, num_words
    )


def _band_hashes(token_hashes: Column, banding: Banding) -> Column:
    """Compute one bucket key per band from a set's token hashes."""
    shape = (banding.bands, banding.hashes_per_band)
    multipliers = np.random.default_rng(0).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def compute_band_hashes(batch: pa.Array) -> pa.Array:
        hashes = batch.flatten().to_numpy().view(np.uint64)
        offsets = batch.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(multipliers), len(batch)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key *= multiplier
                key += np.minimum.reduceat(hashes * multiplier, starts)
        output_offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(multipliers)
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    return compute_band_hashes(token_hashes)
