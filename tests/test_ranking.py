from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor

from skillsift.operators.ranking import rank_all, running_totals
from tests.support import create_df, collect_sorted_tuples


def test_running_totals_accumulate_across_chunks(spark):
    rng = Random(0)
    rows = [
        (rng.choice("aaab"), position, rng.randint(-2, 5))
        for position in rng.sample(range(-50, 900), 400)
    ]
    totals, expected = Counter(), []
    for key, position, amount in sorted(rows):
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))

    amounts_df = create_df(spark, "key string, at bigint, amount bigint", rows)
    result_df = running_totals(
        amounts_df, ["key"], floor(col("at") / 7), ["at"], total=col("amount")
    )
    assert sorted(collect_sorted_tuples(result_df)) == expected


@pytest.mark.parametrize("single_sort_rows", [10, 10_000])
def test_ranks_are_consecutive_for_either_sort_strategy(
    spark, settings, single_sort_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i % 3, f"name{i}") for i in range(500)]
    ranked_df = rank_all(
        create_df(spark, "score bigint, name string", rows),
        [desc("score"), "name"],
        single_sort_rows,
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert sorted(collect_sorted_tuples(ranked_df)) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]
