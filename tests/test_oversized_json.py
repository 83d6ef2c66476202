"""Tests for lines exceeding Spark's JSON parser limits, using valid and malformed synthetic data."""

import json

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skillsift.functions import oversized_json
from skillsift.functions.oversized_json import MAX_RETAINED_DEPTH, parse_deep
from skillsift.queries import store, transcripts
from skillsift.transcripts.entries import decode_lines
from tests.support import (
    create_df,
    build_log_tables,
    raw,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

LONG_KEY = "k" * 60_000


def make_nested_json(depth, leaf=b"1"):
    return b'{"a":[' * (depth // 2) + leaf + b"]}" * (depth // 2)


def make_entry_with_extra(value, **fields):
    return raw(user_entry("dig deep", **fields))[:-1] + b', "extra": ' + value + b"}"


def classify_lines(spark, lines):
    lines_df = create_df(
        spark, "log_lines", build_log_tables({"m/a.jsonl": lines})["log_lines"]
    )
    decoded = (
        decode_lines(lines_df)
        .orderBy("line_no")
        .select("line_kind", "problem")
        .collect()
    )
    return [problem or kind for kind, problem in decoded]


def test_long_keys_and_deep_nesting_are_parsed_profiled_and_imported(spark, tmp_path):
    lines = [
        user_entry("wide", sessionId="s", **{LONG_KEY: 1}),
        make_entry_with_extra(make_nested_json(1_100), cwd="/deep"),
        make_entry_with_extra(make_nested_json(200_000)),
    ]
    data_dir = write_tables(tmp_path, **build_log_tables({"m/a.jsonl": lines}))
    assert collect_sorted_tuples(
        transcripts.parse_log_entries(spark, data_dir), "line_no", "cwd", "block_count"
    ) == [
        (1, None, 1),
        (2, "/deep", 1),
        (3, None, 1),
    ]
    profile = collect_sorted_tuples(
        transcripts.entry_schema_profile(spark, data_dir), "key_name", "json_type"
    )
    assert {(LONG_KEY, "number"), ("extra", "object")} <= set(profile)
    imported_df = store.import_logs(spark, data_dir)
    assert collect_sorted_tuples(
        imported_df, "session_id", "project", "intent_count"
    ) == [("s", "/deep", 3)]


def test_fallback_parser_is_as_strict_as_spark_parser(spark):
    leaves = [
        b"1,",
        b"NaN",
        b"01",
        b"'a'",
        b'"\x01"',
        b'"]"',
        b'"\\ud800"',
        b"7" * 5000,
        b"1e999",
    ]
    shallow_lines, deep_lines = (
        [make_entry_with_extra(make_nested_json(n, leaf)) for leaf in leaves]
        for n in (2, 1_100)
    )
    long_key_lines = [
        make_entry_with_extra(make_nested_json(2, leaf), **{LONG_KEY: 1})
        for leaf in leaves
    ]
    assert (
        classify_lines(spark, shallow_lines + deep_lines + long_key_lines)
        == (["broken"] * 5 + ["entry"] * 4) * 3
    )


def test_parses_lines_at_depth_and_key_length_boundaries(spark):
    nested_entries = [
        make_entry_with_extra(b"[" * n + b"]" * n) for n in range(996, 1_002)
    ]
    nested_objects = [b'{"a":%s}' % (b"[" * n + b"]" * n) for n in range(996, 1_002)]
    long_key_objects = [
        {letter * n: 1} for letter in "k語" for n in (16_667, 50_000, 50_001)
    ]
    assert set(
        classify_lines(spark, nested_entries + nested_objects + long_key_objects)
    ) == {"entry"}


def test_invalid_lines_report_failure_reason(spark):
    deep_line = make_entry_with_extra(make_nested_json(1_100))
    lines = [
        b"[%s]" % deep_line,
        deep_line + deep_line,
        deep_line[:-1],
        {LONG_KEY: "x" * (17 << 20)},
    ]
    assert classify_lines(spark, lines) == [
        "not_object",
        "broken",
        "broken",
        "too_large",
    ]


def test_only_lines_over_parser_limits_use_python_fallback(spark, monkeypatch):
    def mark_all_too_large(texts: pa.Array) -> pa.Array:
        result_type = oversized_json.to_arrow_type(oversized_json._PARSE_RESULT_SCHEMA)
        results = [
            text and {"value": None, "too_large": True} for text in texts.to_pylist()
        ]
        assert all(len(text) > 60_000 for text in texts.drop_null().to_pylist())
        return pa.array(results, result_type)

    monkeypatch.setattr(oversized_json, "_parse_refused", mark_all_too_large)
    lines = [
        user_entry("x" * 55_000),
        user_entry("[" * 2_000),
        b"{broken}",
        raw(user_entry("x" * 55_000))[:-9],
    ]
    actual = classify_lines(spark, [*lines, {LONG_KEY: 1}])
    assert actual == ["entry", "entry", "broken", "broken", "too_large"]


@given(
    st.lists(
        st.sampled_from(["[", "]", "{", "}", '"a":', '"]"', '"\\""', '"', "1", ","])
    ),
    st.integers(MAX_RETAINED_DEPTH - 3, 2 * MAX_RETAINED_DEPTH + 1),
)
def test_parse_deep_accepts_same_inputs_as_json_loads(tokens, depth):
    def accepts(parse):
        try:
            parse("[" * depth + "".join(tokens) + "]" * depth)
        except ValueError:
            return False
        return True

    assert accepts(parse_deep) == accepts(json.loads)
