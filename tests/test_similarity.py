"""Similarity searches checked against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col

from skillsift.analysis.intents import find_similar_intents_approx
from skillsift.operators.buckets import BLOCK_SIZE
from skillsift.operators.minhash import (
    Banding,
    find_earlier_matches,
    approx_similar_pairs,
)
from skillsift.operators.similarity import (
    similar_pairs_across,
    similar_pairs,
    spanning_links,
)
from tests.support import (
    find_connected_components,
    create_df,
    jaccard,
    get_shuffled_columns,
    get_query_plan,
    collect_sorted_tuples,
)

THRESHOLD = Fraction(3, 5)


def generate_set_families():
    """Return (scope, set) variants, sized from one token to well above the limit for token-pair keys."""
    rng = Random(0)
    sets = set()
    for size in [1, 2, 3, 4, 5, 8, 15, 40, 60, 66, 90, 110, 200]:
        vocabulary = [f"t{i}" for i in range(3 * size)]
        base_tokens = rng.sample(vocabulary, size)
        for variant in range(25):
            retained_tokens = rng.sample(
                base_tokens, rng.randint((size + 1) // 2, size)
            )
            added_tokens = rng.sample(
                [*vocabulary, f"only{size}-{variant}"], rng.randint(0, size // 4 + 1)
            )
            sets.add(
                (rng.choice("xxy"), tuple(sorted({*retained_tokens, *added_tokens})))
            )
    return [(scope, frozenset(tokens)) for scope, tokens in sorted(sets)]


def generate_near_duplicates(count):
    common_tokens = "please rebuild the nightly release bundle for".split()
    return [
        ("x", frozenset([*common_tokens, f"a{i // 2}", f"b{(i + 1) // 2}"]))
        for i in range(count)
    ]


def create_sets_df(spark, sets):
    rows = [
        (set_id, scope, sorted(tokens)) for set_id, (scope, tokens) in enumerate(sets)
    ]
    return create_df(spark, "id bigint, scope string, tokens array<string>", rows)


def brute_force_similar_pairs(sets, threshold, scoped=True):
    return {
        (a, b): jaccard(tokens_a, tokens_b)
        for (a, (scope_a, tokens_a)), (b, (scope_b, tokens_b)) in combinations(
            enumerate(sets), 2
        )
        if (scope_a == scope_b or not scoped)
        and len(tokens_a & tokens_b) >= threshold * len(tokens_a | tokens_b)
    }


def collect_pairs(pairs_df):
    rows = collect_sorted_tuples(pairs_df, "id_a", "id_b", "similarity")
    pairs = {(min(a, b), max(a, b)): similarity for a, b, similarity in rows}
    assert len(pairs) == len(rows)
    return pairs


@pytest.mark.parametrize(
    ("threshold", "block_size"),
    [(THRESHOLD, BLOCK_SIZE), (Fraction(51, 100), 3), (Fraction(9, 10), 3)],
)
def test_exact_search_finds_every_pair_once(spark, threshold, block_size):
    sets = generate_set_families()
    pairs_df = similar_pairs(
        create_sets_df(spark, sets), threshold, ["scope"], block_size
    )
    assert collect_pairs(pairs_df) == brute_force_similar_pairs(sets, threshold)


def test_cross_dataset_search_includes_identical_sets(spark):
    sets = generate_set_families()
    combined_df = create_sets_df(spark, sets + sets).withColumn(
        "is_query", col("id") < len(sets)
    )
    threshold = Fraction(7, 10)
    expected = {
        (a, b): similarity
        for (a, b), similarity in brute_force_similar_pairs(
            sets + sets, threshold
        ).items()
        if a < len(sets) <= b
    }
    assert (
        collect_pairs(
            similar_pairs_across(
                combined_df, "is_query", threshold, ["scope"], block_size=4
            )
        )
        == expected
    )


def test_rejects_low_thresholds(spark):
    with pytest.raises(ValueError, match="above 1/2"):
        similar_pairs(
            create_sets_df(spark, generate_near_duplicates(2)), Fraction(1, 2)
        )


@pytest.mark.parametrize("block_size", [2, BLOCK_SIZE])
def test_spanning_links_preserve_connected_components(spark, block_size):
    sets = generate_set_families()
    edges = collect_sorted_tuples(
        spanning_links(create_sets_df(spark, sets), THRESHOLD, ["scope"], block_size)
    )
    assert find_connected_components(edges) == find_connected_components(
        brute_force_similar_pairs(sets, THRESHOLD)
    )


def test_edge_count_is_linear_for_near_duplicates(spark):
    edges = collect_sorted_tuples(
        spanning_links(
            create_sets_df(spark, generate_near_duplicates(5_000)), THRESHOLD
        )
    )
    assert find_connected_components(edges) == {frozenset(range(5_000))}
    assert len(edges) < 5 * 5_000


@pytest.mark.parametrize("block_size", [3, BLOCK_SIZE])
def test_minhash_has_high_recall_and_no_false_positives(spark, block_size):
    sets = generate_set_families()
    actual = collect_pairs(
        approx_similar_pairs(create_sets_df(spark, sets), THRESHOLD, block_size)
    )
    expected = brute_force_similar_pairs(sets, THRESHOLD, scoped=False)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected)


def test_tiling_skewed_buckets_preserves_all_pairs(spark):
    sets_df = create_sets_df(
        spark, generate_set_families() + generate_near_duplicates(300)
    )
    banding = Banding(bands=3)
    tiled, untiled = (
        collect_pairs(approx_similar_pairs(sets_df, THRESHOLD, n, banding))
        for n in (1, 10**6)
    )
    assert tiled == untiled and len(untiled) > 1_000


def test_bucket_shuffle_is_reused_and_tokens_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [(" ".join(tokens),) for _, tokens in generate_near_duplicates(20)]
    pairs_df = find_similar_intents_approx(
        create_df(spark, "intent_text string", texts)
    )
    assert len(pairs_df.collect()) >= 0.9 * 190
    plan = get_query_plan(pairs_df)
    assert re.search(r"\) ReusedExchange .*\nOutput .*bucket#", plan)
    assert not any(
        columns & {"tokens_a", "tokens_b"} for columns in get_shuffled_columns([plan])
    )


def test_unrelated_rows_do_not_change_which_pairs_are_found(spark):
    assert Banding().recall(THRESHOLD) >= 0.99
    sets_df = create_sets_df(spark, generate_set_families()).select("id", "tokens")
    low_recall_banding = Banding(bands=2)
    unrelated_df = spark.range(10**6, 10**6 + 31_000).select(
        "id", array(col("id").cast("string"))
    )
    baseline, with_unrelated = (
        collect_pairs(approx_similar_pairs(df, THRESHOLD, banding=low_recall_banding))
        for df in (sets_df, sets_df.union(unrelated_df))
    )
    assert baseline == with_unrelated and 0 < len(baseline) < len(
        brute_force_similar_pairs(generate_set_families(), THRESHOLD, False)
    )


def test_earlier_matches_with_skewed_buckets(spark):
    sets = generate_set_families() + generate_near_duplicates(300)
    arrivals_df = create_sets_df(spark, sets).withColumn("arrival", col("id"))
    rows = collect_sorted_tuples(
        find_earlier_matches(arrivals_df, THRESHOLD, ["scope"], block_size=3)
    )
    expected = brute_force_similar_pairs(sets, THRESHOLD)
    assert all(
        expected[earlier, later] == similarity for later, earlier, similarity in rows
    )
    assert (
        len(rows)
        == len({row[0] for row in rows})
        >= 0.95 * len({later for _, later in expected})
    )
