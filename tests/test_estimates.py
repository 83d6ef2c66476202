"""Test that approximate queries match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
import regex

from skillsift.queries import intents, patterns, skills
from tests.support import (
    jaccard,
    collect_dicts,
    run_named_query_sql,
    read_table_rows,
    collect_sorted_tuples,
    word_set,
    write_tables,
)


@pytest.fixture(params=["awkward_data", "sample_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_rolling_summary(spark, data):
    sessions_by_day = defaultdict(list)
    for row in read_table_rows(data, "agent_sessions"):
        if row["started_at"]:
            sessions_by_day[row["started_at"].date()].append(row)
    result = collect_dicts(patterns.approx_rolling_summary(spark, data))

    assert sorted(row["end_date"] for row in result) == sorted(sessions_by_day)
    for row in result:
        window = [
            s
            for days_ago in range(30)
            for s in sessions_by_day.get(row["end_date"] - timedelta(days_ago), [])
        ]
        assert row["total_sessions"] == len(window)
        for column in ("project", "machine"):
            exact_count = len({session[column] for session in window} - {None})
            assert row[f"approx_{column}s"] == pytest.approx(exact_count, rel=0.03)


def test_turn_quantiles(spark, data):
    turns_by_skill = defaultdict(list)
    for name in ("recent_skill_uses", "recent_skillless_sessions"):
        for row in run_named_query_sql(data, name).to_pylist():
            turns_by_skill[row.get("skill_name")].append(row["turn_count"])
    result = collect_dicts(skills.approx_turn_quantiles(spark, data))

    assert Counter(row["skill_name"] for row in result) == Counter(
        turns_by_skill.keys()
    )
    for row in result:
        values = sorted(turns_by_skill[row["skill_name"]])
        assert row["session_count"] == len(values)
        for percentile in (50, 90, 99):
            min_rank = max((percentile - 1) * len(values) // 100, 1)
            max_rank = math.ceil((percentile + 1) * len(values) / 100)
            assert row[f"p{percentile}_turns"] in values[min_rank - 1 : max_rank]


@pytest.mark.parametrize(
    "data", ["awkward_data", "larger_data", "empty_data"], indirect=True
)
def test_frequent_intents(spark, data):
    texts = (row["intent_text"] or "" for row in read_table_rows(data, "user_intents"))
    counts = Counter(
        " ".join(regex.findall(r"[\p{L}\p{N}]+", text.lower())) for text in texts
    )
    del counts[""]
    error_bound = counts.total() / 1000
    estimates = dict(
        collect_sorted_tuples(intents.approx_frequent_intents(spark, data))
    )

    assert {
        phrase for phrase, count in counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    for phrase, estimate in estimates.items():
        assert (
            counts[phrase] >= error_bound
            and abs(estimate - counts[phrase]) <= error_bound
        )


def test_similar_intents(spark, data):
    texts = (row["intent_text"] or "" for row in read_table_rows(data, "user_intents"))
    word_sets = {
        " ".join(sorted(word_set(text))): word_set(text)
        for text in texts
        if len(text.strip(" ")) > 10
    }
    signatures = sorted(filter(None, word_sets))
    vocabulary = {
        word: index for index, word in enumerate(frozenset().union(*word_sets.values()))
    }
    term_matrix = np.zeros((len(signatures), len(vocabulary)), np.float32)
    for row, signature in zip(term_matrix, signatures):
        row[[vocabulary[word] for word in word_sets[signature]]] = 1
    intersection_sizes = term_matrix @ term_matrix.T
    union_sizes = (
        np.add.outer(intersection_sizes.diagonal(), intersection_sizes.diagonal())
        - intersection_sizes
    )
    expected = {
        (signatures[a], signatures[b])
        for a, b in np.argwhere(np.triu(5 * intersection_sizes >= 3 * union_sizes, 1))
    }

    result = collect_sorted_tuples(intents.similar_intents_approx(spark, data))
    assert all(
        (a, b) in expected and similarity == jaccard(word_sets[a], word_sets[b])
        for a, b, similarity in result
    )
    assert len(result) == len(set(result)) >= 0.9 * len(expected)


def test_similar_intents_ignore_row_order(spark, awkward_data, tmp_path):
    reversed_rows = [
        tuple(row.values())
        for row in reversed(read_table_rows(awkward_data, "user_intents"))
    ]
    reordered_df = intents.similar_intents_approx(
        spark, write_tables(tmp_path, user_intents=reversed_rows)
    )
    assert collect_sorted_tuples(reordered_df) == collect_sorted_tuples(
        intents.similar_intents_approx(spark, awkward_data)
    )


@pytest.mark.parametrize(
    "data", ["awkward_data", "larger_data", "empty_data"], indirect=True
)
def test_earlier_request_matches(spark, data):
    opening_intents = {
        row["session_id"]: row["intent_text"]
        for row in run_named_query_sql(data, "opening_intents").to_pylist()
    }
    sessions = run_named_query_sql(data, "qualifying_sessions").to_pylist()
    earlier_trigrams = defaultdict(dict)
    expected = set()
    for row in sorted(sessions, key=lambda row: (row["started_at"], row["session_id"])):
        session_id, project = row["session_id"], row["project_name"]
        text = "".join(opening_intents.get(session_id, "").lower().split())
        trigrams = frozenset(text[i : i + 3] for i in range(len(text) - 2))
        if project is not None and len(trigrams) >= 10:
            matches = (
                (session_id, project, other_id, jaccard(trigrams, other_trigrams))
                for other_id, other_trigrams in earlier_trigrams[project].items()
            )
            expected.update(match for match in matches if match[3] >= 0.6)
            earlier_trigrams[project][session_id] = trigrams

    result = collect_sorted_tuples(intents.earlier_request_matches(spark, data))
    assert set(result) <= expected
    assert (
        len(result)
        == len({row[0] for row in result})
        >= 0.9 * len({row[0] for row in expected})
    )
