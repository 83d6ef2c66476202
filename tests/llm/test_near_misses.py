import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from skillsift.llm.near_duplicates import group_near_duplicates
from skillsift.llm.near_misses import assign_near_miss_tiles
from tests.llm.corpus import make_documents_df
from tests.llm.test_near_duplicates import (
    RESULT_COLUMNS,
    brute_force_group_near_duplicates,
)
from tests.support import collect_sorted_tuples


def get_tiles_by_node(spark, shingle_sets, components, threshold, block_sets):
    rows = [
        (node, len(shingles), components[node], list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    df = spark.createDataFrame(
        rows, "node bigint, size bigint, component bigint, shingles array<bigint>"
    )
    nodes_df = df.drop("shingles")
    shingles_df = df.select("node", "shingles")
    tiles = defaultdict(set)
    for tile, node in assign_near_miss_tiles(
        nodes_df, shingles_df, threshold, block_sets
    ).collect():
        tiles[node].add(tile)
    return tiles


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_similar_pairs_across_components_share_a_tile(spark, threshold):
    rng = random.Random(5)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(400)]
    components = [rng.choice([0, 0, 1, node]) for node in range(len(shingle_sets))]
    tiles = get_tiles_by_node(spark, shingle_sets, components, threshold, block_sets=8)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if components[a] != components[b]
        and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert len(edges) > 500
    assert [(a, b) for a, b in edges if not tiles[a] & tiles[b]] == []


@pytest.mark.parametrize("count", [500, 4000])
def test_tiles_per_templated_page_are_bounded_regardless_of_page_count(spark, count):
    rng = random.Random(6)

    def make_page_shingles():
        value_starts = [
            1000 + 10 * (slot * count + rng.randrange(count // 8)) for slot in range(2)
        ]
        return {*range(110), *(start + i for start in value_starts for i in range(10))}

    shingle_sets = [make_page_shingles() for _ in range(count)]
    tiles = get_tiles_by_node(
        spark, shingle_sets, range(count), Fraction(3, 4), block_sets=64
    )
    # One candidate group per slot value, plus one for the last shingle of the rarer value, which indexes fewer pages.
    assert max(map(len, tiles.values())) <= 3


def test_templated_page_groups_match_brute_force(spark):
    rng = random.Random(7)

    def make_page():
        words = []
        for slot in range(5):
            value = rng.randrange(400)
            words += [f"fixed{slot}-{i}" for i in range(34)]
            words += [f"value{slot}-{value}-{i}" for i in range(3 + value % 3)]
        return " ".join(words)

    rows = [(doc_id, make_page()) for doc_id in range(500)]
    expected = brute_force_group_near_duplicates(rows)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 490
    assert (
        collect_sorted_tuples(
            group_near_duplicates(make_documents_df(spark, rows), block_sets=2),
            *RESULT_COLUMNS,
        )
        == expected
    )
