import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from skillsift.llm.curriculum import (
    sample_documents,
    expand_in_training_order,
    mix_documents,
    with_sequence_no,
)
from skillsift.llm.queries import ramped_schedules, source_mix
from tests.support import (
    create_df,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def make_corpus_df(spark, sizes_by_source):
    """Build a documents DataFrame from a mapping of source to per-document word counts."""
    texts = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return create_df(spark, "doc_id bigint, text string, source string", rows)


def make_schedules_df(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    docs_df = make_corpus_df(
        spark, {"B": [10] * 85, "a": [10] * 9, "é": [10], None: [10] * 5}
    )
    rows = collect_dicts(sample_documents(docs_df, ramped_schedules(docs_df)))
    # The weights are 1, 2, 3 and 1. "é" and "a" are capped first, followed by the null source.
    targets = {"B": 550, "a": 270, "é": 30, None: 150}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row["taken"] for row in rows if row["source"] == source) == target


def test_order_follows_schedules_throughout_training(spark):
    docs_df = make_corpus_df(
        spark, {"fading": [1] * 400, "rising": [1] * 400, "late": [1] * 400}
    )
    weights = {"fading": [2.0, 0.0], "rising": [0.0, 2.0], "late": [0.0, 0.0, 4.0]}
    ordered = collect_dicts(
        expand_in_training_order(
            sample_documents(docs_df, make_schedules_df(spark, weights))
        )
    )
    positions = [row["position"] for row in ordered]
    assert len(ordered) == 1200 and positions == sorted(positions)
    for t in (0.1, 0.5, 0.75, 1.0):
        counts = Counter(row["source"] for row in ordered if row["position"] <= t)
        expected_shares = {
            "fading": 2 * t - t * t,
            "rising": t * t,
            "late": max(2 * t - 1, 0) ** 2,
        }
        assert all(
            abs(counts[source] - 400 * share) <= 1
            for source, share in expected_shares.items()
        )


def test_sampling_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z " * 10**5, "a"),
    ]
    rows += [(4, "x", "unscheduled"), (5, "x", "negative"), (6, None, "wordless")]
    docs_df = create_df(spark, "doc_id bigint, text string, source string", rows)
    weights = {"a": [1.0], "negative": [-1.0, None], "wordless": [1.0], "absent": [9.0]}
    sampled_df = sample_documents(
        docs_df, make_schedules_df(spark, weights), budget_share=5, max_epochs=2
    )
    assert collect_sorted_tuples(
        sampled_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 100_004, 200_008.0, 0),
        (2, 0, 100_004, 200_008.0, 0),
        (3, 2, 100_004, 200_008.0, 4),
        (3, 2, 100_004, 200_008.0, 4),
        (4, 1, 1, 0.0, 0),
        (5, 1, 1, 0.0, 0),
        (6, 0, 0, 0.0, 0),
        (None, 100_000, 100_004, 200_008.0, 200_000),
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, sample_data, settings):
    rows = collect_dicts(source_mix(spark, sample_data))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_dicts(source_mix(spark, sample_data)) == rows
    source_by_id = {
        row["doc_id"]: row["source"]
        for row in read_table_rows(sample_data, "documents")
    }
    for source in set(source_by_id.values()):
        source_rows = [row for row in rows if source_by_id[row["doc_id"]] == source]
        abs_error = abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        )
        assert abs_error <= max(row["size"] for row in source_rows) / 2
    assert len(rows) == len(source_by_id) and all(
        row["taken"] <= 3 * row["size"] for row in rows
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_mix_matches_samples_sorted_by_position(spark, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        (n, "w " * (n % 9), ["hot", "hot", "a", None][n % 4], -n, "x")
        for n in range(300)
    ]
    rows += [(n, "tied", f"single {n}", None, None) for n in range(300, 306)]
    rows += [rows[5], (None, "no id", "a", 0, ""), (7, None, "a", 2, "")]
    rows += [(5, "z " * 500, "a", 1, "")]
    docs_df = create_df(
        spark, "doc_id bigint, text string, source string, lot bigint, row string", rows
    )
    weights = {"hot": [1.0, 0.0], "a": [0.0, 9.0], None: [2.0]}
    schedules_df = make_schedules_df(
        spark, weights | {f"single {n}": [1.0] for n in range(300, 306)}
    )

    sampled_df = sample_documents(docs_df, schedules_df).withColumn(
        "tie", xxhash64(lit(0), "doc_id", "text")
    )
    samples = [
        (position, row.tie, row[:5])
        for row in sampled_df.collect()
        for position in row.positions
    ]
    expected = [row for *_, row in sorted(samples, key=lambda sample: sample[:2])]
    mixed_df = mix_documents(docs_df, schedules_df)
    assert (
        mixed_df.columns == docs_df.columns
        and list(map(tuple, mixed_df.collect())) == expected
    )
    assert {Counter(expected)[row] for row in rows} >= {0, 1, 3}


def test_mix_shuffles_text_only_once(spark, capsys):
    docs_df = make_corpus_df(spark, {"a": [3] * 50, "b": [5] * 50})
    mix_documents(docs_df, ramped_schedules(docs_df)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_mix_is_empty_for_corpus_without_words(spark, sizes):
    docs_df = make_corpus_df(spark, sizes)
    assert mix_documents(docs_df, ramped_schedules(docs_df)).collect() == []


def test_sequence_no_restores_write_order_regardless_of_file_sizes(spark, tmp_path):
    skewed_df = spark.range(0, 500, 1, 12).selectExpr(
        "id",
        "repeat(sha(string(id)), id) as file",
        "'mine' as _metadata",
        "-1 as count",
    )
    skewed_df.write.option("maxRecordsPerFile", 15).parquet(str(tmp_path / "mix"))
    stored_df = spark.read.parquet(str(tmp_path / "mix"))
    assert [row.id for row in stored_df.collect()] != list(range(500))

    rows = (
        with_sequence_no(stored_df)
        .select("id", "sequence_no", "_metadata", "count")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(n, n, "mine", -1) for n in range(500)]


@pytest.mark.parametrize("texts", [[], ["b", None, "b", "", "a"]])
def test_in_memory_rows_are_numbered_in_input_order(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    numbered_rows = with_sequence_no(df).select("sequence_no", "text").collect()
    assert sorted(map(tuple, numbered_rows)) == list(enumerate(texts))


def test_positions_match_numerical_integration_of_schedules(spark):
    weights = {"a": [1.0, 5.0, 0.5], None: [3.0, 1.0]}
    grid = np.linspace(0, 1, 200_001)
    docs_df = make_corpus_df(
        spark, {"a": [3, 0, 8, 8, 1, 20], None: [5, 40, 2, 2, 9, 30]}
    )
    sampled_df = sample_documents(docs_df, make_schedules_df(spark, weights))
    rows = collect_dicts(sampled_df.orderBy(xxhash64(lit(0), "doc_id", "text")))
    cumulative_weights = {
        source: np.interp(grid, np.linspace(0, 1, len(schedule)), schedule).cumsum()
        for source, schedule in weights.items()
    }
    words_per_unit = sum(row["size"] for row in rows) / sum(
        curve[-1] for curve in cumulative_weights.values()
    )
    for source, weight_curve in cumulative_weights.items():
        source_rows = [row for row in rows if row["source"] == source]
        cumulative_target = weight_curve * words_per_unit
        word_offset = 0
        expected = {row["doc_id"]: [] for row in source_rows}
        for row in source_rows * 3:
            if (
                row["size"]
                and (midpoint := word_offset + row["size"] / 2) < cumulative_target[-1]
            ):
                expected[row["doc_id"]].append(
                    grid[cumulative_target.searchsorted(midpoint)]
                )
            word_offset += row["size"]
        assert all(
            r["positions"] == pytest.approx(expected[r["doc_id"]], abs=1e-3)
            for r in source_rows
        )
