"""Exact Jaccard similarity joins over sets of tokens.

When each set's tokens are sorted by ascending frequency, two similar sets must share two tokens in
their prefixes (prefix and position filtering: Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008; Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
Only sets that share a prefix key are compared. There are no false negatives, and frequent tokens
count fully toward the similarity but rarely form a key.

Inputs must have a unique numeric `id` and distinct `tokens`, and are read twice. Sets are compared
only if their `scope` columns are equal. Deduplicate identical sets first.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skillsift.operators.buckets import (
    BLOCK_SIZE,
    find_skewed_buckets,
    fingerprint,
    look_up,
    passes_fingerprint_filter,
    meets_jaccard_threshold,
    verify_candidates,
)
from skillsift.operators.staging import stage

# The number of two-token keys is quadratic in the set size, so larger sets use single-token keys.
MAX_SIZE_FOR_DOUBLE_KEYS = 64


def assign_set_ids(sets: DataFrame) -> DataFrame:
    """Add a unique `id` to each set and stage the result."""
    return stage(sets.withColumn("id", monotonically_increasing_id()))


def similar_pairs(
    sets: DataFrame,
    threshold: Fraction,
    scope: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (id_a, id_b, similarity) once for each pair of sets that meets the threshold."""
    ordered = _order_tokens_by_frequency(sets, threshold, scope)
    probes = _prefix_keys(ordered, threshold)
    index_entries = probes.where(_in_index_prefix(threshold))
    skewed_buckets = find_skewed_buckets(index_entries, block_size)
    return verify_candidates(
        look_up(probes, index_entries, skewed_buckets, _is_candidate_pair(threshold)),
        ordered,
        threshold,
    )


def similar_pairs_across(
    sets: DataFrame,
    is_query_col: str,
    threshold: Fraction,
    scope: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like `similar_pairs`, but match sets where `is_query_col` is true (a) to the rest (b)."""
    ordered = _order_tokens_by_frequency(sets, threshold, scope, is_query_col)
    keys = _prefix_keys(ordered, threshold, is_query_col)
    probes = keys.where(col(is_query_col))
    index_entries = keys.where(~col(is_query_col))
    skewed_buckets = find_skewed_buckets(index_entries, block_size)
    return verify_candidates(
        look_up(probes, index_entries, skewed_buckets, _can_reach_threshold(threshold)),
        ordered,
        threshold,
    )


def spanning_links(
    sets: DataFrame,
    threshold: Fraction,
    scope: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return a subset (id_a, id_b) of `similar_pairs` with the same connected components.

    A large cluster of near-duplicates has far more pairs than members. In a skewed bucket, each set
    is first compared with one leader. Sets that match it (followers) are connected through the
    leader, so they are not compared with each other.
    """
    ordered = _order_tokens_by_frequency(sets, threshold, scope)
    probes = _prefix_keys(ordered, threshold)
    is_index_entry = _in_index_prefix(threshold)
    leader = min_by("id", xxhash64("id")).alias("leader")
    skewed_buckets = find_skewed_buckets(
        probes.where(is_index_entry), block_size, leader
    )
    if skewed_buckets is None:
        candidates = look_up(
            probes, probes.where(is_index_entry), None, _is_candidate_pair(threshold)
        )
        return verify_candidates(candidates, ordered, threshold).drop("similarity")

    probes_with_leader = probes.join(skewed_buckets.drop("blocks"), "bucket", "left")
    leader_pairs = (
        probes_with_leader.select("id", "leader")
        .dropna()
        .distinct()
        .toDF("id_a", "id_b")
    )
    follower_links = stage(
        verify_candidates(leader_pairs, ordered, threshold).drop("similarity")
    )
    members = probes_with_leader.join(
        follower_links.toDF("id", "leader").withColumn("follows", lit(True)),
        ["id", "leader"],
        "left",
    )
    # Non-followers are also indexed in a secondary bucket, the only one that followers probe.
    secondary_bucket = xxhash64("bucket")
    is_non_follower = col("leader").isNotNull() & col("follows").isNull()
    index_buckets = when(is_non_follower, array("bucket", secondary_bucket)).otherwise(
        array("bucket")
    )
    index_entries = members.where(is_index_entry).withColumn(
        "bucket", explode(index_buckets)
    )
    probes = members.withColumn(
        "bucket", when(col("follows"), secondary_bucket).otherwise(col("bucket"))
    )
    candidates = look_up(
        probes,
        index_entries,
        find_skewed_buckets(index_entries, block_size),
        _is_candidate_pair(threshold),
    )
    return (
        verify_candidates(candidates, ordered, threshold)
        .drop("similarity")
        .union(follower_links)
    )


def _order_tokens_by_frequency(
    sets: DataFrame, threshold: Fraction, scope: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return (id, size, tokens, print) with tokens encoded as integers, least frequent first.

    Tokens unique to one set only count toward `size`. Sets with too many of them cannot meet the
    threshold and are dropped.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 1/2 and not above 1, not at {threshold}"
        )
    occurrences = sets.select(
        "id",
        *passthrough_cols,
        *scope,
        array_size("tokens").alias("size"),
        explode("tokens").alias("token"),
    )
    shared_tokens = stage(
        occurrences.groupBy(*scope, "token")
        .count()
        .where(col("count") > 1)
        .withColumn("token_no", monotonically_increasing_id())
    )
    return stage(
        occurrences.join(shared_tokens, [*scope, "token"])
        .groupBy("id", *passthrough_cols, "size")
        .agg(
            sort_array(collect_list(struct("count", "token_no")))["token_no"].alias(
                "tokens"
            )
        )
        .where(_meets_size_fraction(array_size("tokens"), threshold))
        .select("*", fingerprint("tokens"))
    )


def _prefix_keys(
    ordered: DataFrame, threshold: Fraction, *passthrough_cols: str
) -> DataFrame:
    """Return (bucket, id, size, print, reach) for each prefix key.

    `reach` is an upper bound on an overlap that starts at the key.
    """
    size, tokens = col("size"), col("tokens")
    min_overlap = ceil(
        size.cast("bigint") * threshold.numerator / threshold.denominator
    )
    slack = (array_size(tokens) - min_overlap).cast("int")
    # A key hashes the tokens at `first` and `last`, which are equal for a single-token key. The
    # smaller set of a pair determines the key type, so sets near the size limit emit both types.
    first, last = col("first"), col("last")
    use_double_keys = min_overlap <= MAX_SIZE_FOR_DOUBLE_KEYS
    use_single_keys = (size == 1) | (size > MAX_SIZE_FOR_DOUBLE_KEYS)
    max_overlap = array_size(tokens) - last + (first < last).cast("int")
    return (
        ordered.withColumn("first", explode(sequence(lit(0), slack)))
        .withColumn(
            "last",
            explode(sequence(first, when(use_double_keys, slack + 1).otherwise(first))),
        )
        .where((last < array_size(tokens)) & ((first < last) | use_single_keys))
        .select(
            xxhash64(tokens[first], tokens[last]).alias("bucket"),
            "id",
            *passthrough_cols,
            "size",
            "print",
            max_overlap.alias("reach"),
        )
    )


def _meets_size_fraction(count: Column, fraction: Fraction) -> Column:
    return (
        count.cast("bigint") * fraction.denominator
        >= col("size").cast("bigint") * fraction.numerator
    )


def _in_index_prefix(threshold: Fraction) -> Column:
    """Check whether a key is in the index prefix.

    The smaller set of a pair must share a larger fraction of its tokens, so it needs fewer keys.
    """
    return _meets_size_fraction(col("reach"), 2 * threshold / (1 + threshold))


def _can_reach_threshold(threshold: Fraction) -> Column:
    return meets_jaccard_threshold(
        least("reach_a", "reach_b"), threshold
    ) & passes_fingerprint_filter(threshold)


def _is_candidate_pair(threshold: Fraction) -> Column:
    entry_is_smaller = (col("size_b") < col("size_a")) | (
        (col("size_b") == col("size_a")) & (col("id_b") < col("id_a"))
    )
    return entry_is_smaller & _can_reach_threshold(threshold)
