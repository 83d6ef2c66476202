"""Tests that splitting a long transcript into chunks does not change query results."""

from random import Random

import pytest

from skillsift.queries.registry import all_queries
from skillsift.transcripts.behaviour import CALLS_PER_CHUNK
from tests.support import (
    assert_same_rows,
    call,
    build_log_tables,
    collect_dicts,
    run_named_query_sql,
    user_entry,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write synthetic sessions, including two very long ones and a copy with a different ending."""
    entries = [user_entry("go on"), user_entry("<system>"), *map(call, "ABCDEF")]
    body = Random(0).choices(entries, k=3 * CALLS_PER_CHUNK // 2)
    files = {
        "m/plain.jsonl": [{"sessionId": "a"}, *body],
        "m/edited.jsonl": [{"sessionId": "a"}, *body[:-100], {}],
        "m/short.jsonl": [{"sessionId": "b"}, *body[:4000]],
        "m/skilled.jsonl": [
            {"sessionId": "c"},
            *body[:-50],
            call("Skill", "late"),
            *body[-50:],
        ],
    }
    return write_tables(tmp_path_factory.mktemp("long"), **build_log_tables(files))


@pytest.mark.parametrize(
    "name",
    [
        "extract_user_intents",
        "redundant_snapshots",
        "turns_after_skill",
        "tool_call_sequences",
    ],
)
def test_positions_continue_across_chunks(spark, data, name):
    expected = run_named_query_sql(data, name).to_pylist()
    assert expected
    assert_same_rows(collect_dicts(all_queries()[name](spark, data)), expected)
