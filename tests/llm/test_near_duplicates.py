import random
from itertools import combinations

import pyarrow as pa
import pytest

from skillsift.llm import queries, sql
from skillsift.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from skillsift.llm.shingles import Tensoring, shingle_sets, compute_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    random_text,
    perturb_text,
    split_words,
    run_duckdb_query,
)
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_dicts,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_group_near_duplicates(rows):
    shingles_by_id = {id_: get_shingles(text) for id_, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles_by_id.items(), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    component_ids = {
        id_: min(component)
        for component in find_connected_components(edges)
        for id_ in component
    }
    results = [
        (
            i,
            len(shingles_by_id[i]),
            component_ids.get(i, i),
            component_ids.get(i, i) == i,
        )
        for i in shingles_by_id
    ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("block_sets", [64, 3])
def test_groups_match_brute_force(spark, block_sets):
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    footer = random_text(rng, 60)
    revisions = [random_text(rng, 100)]
    for _ in range(60):
        revisions.append(perturb_text(rng, revisions[-1], 2))
    rows = assign_random_ids(
        [
            *(perturb_text(rng, base_text, rng.randint(0, 9)) for _ in range(150)),
            *(f"{random_text(rng, rng.randint(5, 60))} {footer}" for _ in range(60)),
            *revisions,
            *EDGE_CASE_TEXTS * 2,
            *[
                "Two Words",
                "two\nwords",
                "two words more",
                "É a b",
                "é a b",
                "la " * 50,
                "la " * 9,
            ],
        ]
    )
    grouped_df = group_near_duplicates(
        make_documents_df(spark, rows), block_sets=block_sets
    )
    assert collect_sorted_tuples(
        grouped_df, *RESULT_COLUMNS
    ) == brute_force_group_near_duplicates(rows)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    long_text = make_text("w", 200_000)
    texts = [
        make_text("a", 75),
        make_text("a", 100),
        make_text("b", 74),
        make_text("b", 100),
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                f"{long_text} end",
                f"{long_text} {make_text('z', 70_000)}",
            ]
        )
    )
    actual = dict(
        collect_sorted_tuples(
            group_near_duplicates(make_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
    )
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}


def test_drop_keeps_one_row_per_group_and_rows_with_null_id_or_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    expected = [(1, "a b"), (2, "c d"), (3, None), (4, None), (None, "a b")]
    assert (
        collect_sorted_tuples(drop_near_duplicates(make_documents_df(spark, rows)))
        == expected
    )


def test_sketch_collision_rate_matches_recall_formula():
    def make_text(pair_id, n_shingles):
        return " ".join(f"{pair_id}-{n}" for n in range(n_shingles + 4))

    texts = pa.array(
        [
            make_text(pair_id, n_shingles)
            for pair_id in range(1000)
            for n_shingles in (75, 100)
        ]
    )
    parts = (
        compute_sketches(shingle_sets(texts, 5), Tensoring())
        .field("parts")
        .flatten()
        .to_numpy()
    )
    left, right = parts.reshape(1000, 2, 2, 24).swapaxes(0, 1)
    assert (left == right).mean() == pytest.approx(0.75**4, abs=0.01)
    assert (left == right).any(axis=2).all(axis=1).mean() >= 0.998
    assert Tensoring().recall(0.75) > 0.9997


def test_query_matches_reference_sql(spark, sample_data):
    actual = collect_dicts(queries.near_duplicate_groups(spark, sample_data))
    assert_same_rows(actual, run_duckdb_query(sample_data, sql.NEAR_DUPLICATE_GROUPS))
