"""Generate candidate pairs from sets that share a bucket, and compute their exact similarity.

Buckets are the join keys that a similarity search derives from each set. The query side of the
join is called probes (`id_a`) and the indexed side entries (`id_b`).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    xxhash64,
)

from skillsift.operators.staging import stage_with_count

BLOCK_SIZE = 200

_SAMPLES_PER_BLOCK = 10
_BLOCKS_PER_TILE = 16


def find_skewed_buckets(
    entries: DataFrame, block_size: int, *aggregates: Column
) -> DataFrame | None:
    """Return (bucket, blocks, aggregates) for buckets larger than one block, or None if none are.

    Sizes are estimated from a sample, since they only affect partitioning, never the results.
    """
    sample_fraction = min(_SAMPLES_PER_BLOCK / block_size, 1.0)
    num_blocks = ceil(count("*") / (sample_fraction * block_size)).alias("blocks")
    bucket_sizes = (
        entries.sample(sample_fraction, seed=0)
        .groupBy("bucket")
        .agg(num_blocks, *aggregates)
    )
    skewed_buckets, skewed_count = stage_with_count(
        bucket_sizes.where(col("blocks") > 1)
    )
    return skewed_buckets if skewed_count else None


def look_up(
    probes: DataFrame,
    entries: DataFrame,
    skewed_buckets: DataFrame | None,
    pair_filter: Column,
) -> DataFrame:
    """Return the distinct (id_a, id_b) pairs that share a bucket and pass `pair_filter`.

    Entries in a skewed bucket are salted into blocks to spread them across tasks.
    """
    join_keys = ["bucket"]
    if skewed_buckets is not None:
        bucket_sizes = skewed_buckets.select("bucket", "blocks")
        num_blocks = coalesce("blocks", lit(1))
        probes = probes.join(bucket_sizes, "bucket", "left").withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        )
        entries = entries.join(bucket_sizes, "bucket", "left").withColumn(
            "block", pmod(xxhash64("id"), num_blocks)
        )
        join_keys.append("block")

    # Force a sort-merge join: the keys come from far smaller tables, so Spark would broadcast them.
    pairs = _suffix_columns(probes, "_a", join_keys).join(
        _suffix_columns(entries, "_b", join_keys).hint("merge"), join_keys
    )
    return pairs.where(pair_filter).select("id_a", "id_b").distinct()


def self_join_buckets(
    df: DataFrame, skewed_buckets: DataFrame | None, pair_filter: Column
) -> DataFrame:
    """Self-join `df` on bucket, like `look_up` but with far less row replication.

    Both sides of an ordinary bucket reuse one shuffle. The pairs of a skewed bucket are split into
    square tiles, so row replication grows only with the square root of the bucket size.
    """

    def join_candidates(
        probes: DataFrame, entries: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        pairs = _suffix_columns(probes, "_a", join_keys).join(
            _suffix_columns(entries, "_b", join_keys).hint("merge"), join_keys
        )
        return pairs.where(pair_filter).select("id_a", "id_b")

    if (
        skewed_buckets is None
        or (
            large_buckets := skewed_buckets.where(col("blocks") > _BLOCKS_PER_TILE)
        ).isEmpty()
    ):
        return join_candidates(df, df, ["bucket"]).distinct()
    split_counts = large_buckets.select(
        "bucket", ceil(sqrt(col("blocks") / _BLOCKS_PER_TILE)).alias("cuts")
    )
    regular_rows = df.join(split_counts, "bucket", "left_anti")
    skewed_rows = df.join(split_counts, "bucket")
    salt = pmod(xxhash64("id"), "cuts")
    all_salts = explode(sequence(lit(0), col("cuts") - 1))
    tiled_pairs = join_candidates(
        skewed_rows.withColumns({"down": salt, "across": all_salts}),
        skewed_rows.withColumns({"down": all_salts, "across": salt}),
        ["bucket", "down", "across"],
    )
    return (
        join_candidates(regular_rows, regular_rows, ["bucket"])
        .union(tiled_pairs)
        .distinct()
    )


def meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets of `size_a` and `size_b` with this overlap meet the Jaccard threshold."""
    min_overlap_ratio = threshold / (1 + threshold)
    total_size = col("size_a").cast("bigint") + col("size_b")
    return (
        overlap.cast("bigint") * min_overlap_ratio.denominator
        >= total_size * min_overlap_ratio.numerator
    )


def fingerprint(tokens_col: str, num_words: int = 1) -> Column:
    """Return the token count and a bitmap of `num_words` 64-bit words; each token flips one bit.

    Two sets differ in at least as many tokens as their fingerprints do in bits (Sandes, Teodoro and
    Melo, "Bitmap filter", 2020). This prunes most false positives before they are shuffled.
    """

    def build_word(index: int) -> Column:
        def flip_bit(acc: Column, token: Column) -> Column:
            # The low six bits of the hash select the bit, and the remaining bits select the word.
            is_in_word = pmod(shiftright(F.hash(token), 6), lit(num_words)) == index
            mask = call_function("shiftleft", is_in_word.cast("bigint"), F.hash(token))
            return acc.bitwiseXOR(mask)

        return aggregate(tokens_col, lit(0).cast("bigint"), flip_bit).alias(
            f"word{index}"
        )

    return struct(
        array_size(tokens_col).alias("tokens"), *map(build_word, range(num_words))
    ).alias("print")


def passes_fingerprint_filter(threshold: Fraction, num_words: int = 1) -> Column:
    """Check whether the similarity upper bound from a pair's fingerprints meets the threshold."""
    a, b = col("print_a"), col("print_b")
    hamming_distance = sum(
        bit_count(a[f"word{n}"].bitwiseXOR(b[f"word{n}"])) for n in range(num_words)
    )
    return meets_jaccard_threshold(
        shiftright(a["tokens"] + b["tokens"] - hamming_distance, 1), threshold
    )


def verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    spelling: str | None = None,
) -> DataFrame:
    """Return the candidates (id_a, id_b) that meet the threshold, with their exact `similarity`.

    `sets` has an id, a size and tokens. Tokens that occur in no other set may be omitted.
    `spelling` names a column of space-separated tokens. It is shuffled instead of the much larger
    token array, and returned for both sides.
    """
    sets = sets.select("id", "size", spelling or "tokens")
    col_a, col_b = (f"{spelling or 'tokens'}_{side}" for side in "ab")
    tokens = (split(side, " ") if spelling else side for side in (col_a, col_b))
    overlap = array_size(array_intersect(*tokens))
    similarity = overlap / (col("size_a") + col("size_b") - overlap)
    return (
        candidates.join(sets.toDF("id_a", "size_a", col_a), "id_a")
        .join(sets.toDF("id_b", "size_b", col_b), "id_b")
        .where(meets_jaccard_threshold(overlap, threshold))
        .select(
            "id_a",
            "id_b",
            similarity.alias("similarity"),
            *([col_a, col_b] if spelling else []),
        )
    )


def _suffix_columns(df: DataFrame, suffix: str, join_keys: list[str]) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else name + suffix for name in df.columns)
    )
