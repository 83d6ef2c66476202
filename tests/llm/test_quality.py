import random
from collections import Counter
from itertools import pairwise

import pytest
import regex
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64

from skillsift.llm import queries, sql
from skillsift.llm.quality import (
    QualityMetrics,
    Rule,
    RuleEstimate,
    apply_cascade,
    order_rules_by_efficiency,
    estimate_rules,
    standard_rules,
    with_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
    run_duckdb_query,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)


def test_quality_metrics_match_expected_values(spark):
    eight_words = "1 2 3 4 5 6 7 8"
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a\U0001f600 <b>\u00a0#": (2, 7, 3, 0, 0),
        "x\nx\n\n\nx \nx": (4, 4, 0, 2, 0),
        f"{eight_words} and {eight_words}": (17, 19, 0, 0, 16),
        f"{eight_words[2:]} and {eight_words[2:]}": (15, 17, 0, 0, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9 + "b": (10, 10, 0, 0, 9),
        "a b\n" * 100_000: (200_000, 200_000, 0, 99_999, 200_000),
    }
    metrics_df = with_quality_metrics(make_documents_df(spark, enumerate(expected)))
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(metrics_df, "text", *QualityMetrics._fields)
    } == expected


@pytest.mark.parametrize("measured_first", [False, True])
def test_low_quality_texts_are_rejected_by_expected_rule(spark, measured_first):
    # Synthetic text with one quality defect injected at a time.
    words = random_text(random.Random(13), 60).split()
    expected = {
        " ".join(words): None,
        None: "too_short",
        " ".join(words[:19]): "too_short",
        " ".join(words * 2): "repeated_passages",
        "# ".join(words): "symbols",
        " ".join(words) + "\nmenu" * 4: "repeated_lines",
        " ".join(word * 9 for word in words): "overlong_words",
        " ".join(words).upper(): "capitals",
        " ".join(f"{word} {n}" for n, word in enumerate(words)): "few_letters",
        " ".join(f"{word} {word}" for word in words): "doubled_words",
    }
    docs = make_documents_df(spark, enumerate(expected))
    if measured_first:
        result_df = apply_cascade(
            with_quality_metrics(docs), standard_rules("text", QualityMetrics.stored())
        )
    else:
        result_df = apply_cascade(docs, standard_rules())
    actual = {
        text: (name, is_kept)
        for text, name, is_kept in collect_sorted_tuples(
            result_df, "text", "rejected_by", "kept"
        )
    }
    assert actual == {text: (name, name is None) for text, name in expected.items()}


def test_rules_are_ordered_by_rejection_per_cost(spark):
    rule_stats = {
        "slow": (0.9, 100),
        "idle": (0.0, 1),
        "quick": (0.1, 2),
        "strict": (0.5, 20),
    }
    estimates = [
        RuleEstimate(Rule(name, lit(True)), *stats)
        for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules_by_efficiency(estimates)] == [
        "quick",
        "strict",
        "slow",
        "idle",
    ]


def test_estimates_rule_costs_and_rejection_rates(spark):
    docs = make_documents_df(
        spark, [(n, f"{n} " * 5000) for n in range(100)]
    ).repartition(2)
    expensive_predicate = QualityMetrics.of("text").n_repeat_words > 0
    expensive, cheap = estimate_rules(
        docs, [Rule("dear", expensive_predicate), Rule("cheap", col("doc_id") < 25)]
    )
    assert (expensive.rejection_rate, cheap.rejection_rate) == (1.0, 0.25)
    assert expensive.nanoseconds > cheap.nanoseconds


def test_cascade_short_circuits_after_first_rejection(spark):
    ids_df = spark.range(1000).toDF("doc_id")
    is_unsampled = pmod(xxhash64("doc_id"), lit(100)) != 0
    raising_predicate = when(is_unsampled, raise_error("reached").cast("boolean"))
    rules = [Rule("trap", raising_predicate), Rule("all", col("doc_id") >= 0)]
    assert set(
        collect_sorted_tuples(
            apply_cascade(ids_df, rules, sample_rows=10), "rejected_by"
        )
    ) == {("all",)}


def test_only_sampled_rows_are_evaluated_when_row_count_is_provided(spark):
    is_unsampled = pmod(xxhash64("doc_id"), lit(100)) != 0
    text = when(is_unsampled, raise_error("measured").cast("string")).otherwise(
        "too short"
    )
    metrics_df = with_quality_metrics(
        spark.range(1000).toDF("doc_id").withColumn("text", text)
    )
    rules = [Rule("too_short", QualityMetrics.stored().n_words < 20)]
    (estimate,) = estimate_rules(metrics_df, rules, sample_rows=10, row_count=1000)
    assert estimate.rejection_rate == 1.0


def test_query_matches_reference_sql_and_quality_labels(spark, sample_data):
    rows = collect_dicts(queries.quality_verdicts(spark, sample_data))
    is_kept_by_id = {row["doc_id"]: row.pop("kept") for row in rows}
    assert_same_rows(rows, run_duckdb_query(sample_data, sql.QUALITY_MEASURES))
    failed_ids = {row["doc_id"] for row in rows if row["base_failed"]}
    assert not any(is_kept_by_id[id_] for id_ in failed_ids)
    labels = [
        row
        for row in read_table_rows(sample_data, "labels")
        if row["doc_id"] not in failed_ids
    ]
    assert sum(
        is_kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def broken_rules(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    word_chars = "".join(words)
    repeated_indices = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    violations = {
        "too_short": len(words) < 20,
        "repeated_passages": 10 * len(repeated_indices) > 3 * len(words),
        "symbols": 5 * sum(map(word_chars.count, "#*$%&|<>")) > len(words),
        "repeated_lines": 2 * (len(lines) - len(set(lines))) > len(lines),
        "overlong_words": len(word_chars) > 20 * len(words),
        "capitals": 5 * len(regex.findall(r"\p{Lu}", word_chars)) > 2 * len(word_chars),
        "few_letters": 5 * sum(not any(map(str.isalpha, word)) for word in words)
        > 2 * len(words),
        "doubled_words": 10 * sum(a == b for a, b in pairwise(words)) > 3 * len(words),
    }
    return {name for name, is_violated in violations.items() if is_violated}


def test_cascade_matches_brute_force(spark):
    rng = random.Random(25)
    noise_suffixes = [
        " #a",
        " 12",
        " LOUDLY",
        " " + "long" * 15,
        " same",
        "\nthe same line",
    ]
    texts = [
        random_text(rng, 30) + suffix * n_repeats
        for suffix in noise_suffixes
        for n_repeats in range(0, 45, 2)
    ]
    texts += EDGE_CASE_TEXTS
    result_df = apply_cascade(
        make_documents_df(spark, enumerate(texts)), standard_rules()
    )
    for text, is_kept, rejected_by in collect_sorted_tuples(
        result_df, "text", "kept", "rejected_by"
    ):
        assert rejected_by in (broken_rules(text) or {None}) and is_kept == (
            rejected_by is None
        )
    assert set().union(*map(broken_rules, texts)) == {
        rule.name for rule in standard_rules()
    }
