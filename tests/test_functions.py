"""Test column expressions against Python's own text, JSON and datetime handling."""

import json
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json, to_json

from skillsift.functions import text
from skillsift.functions.instants import parse_instant
from skillsift.functions.json_values import (
    json_string,
    json_type,
    string_at,
    with_json_value,
)
from tests.support import create_df, collect_dicts, word_set

SAMPLE_TEXTS = [
    "",
    " ",
    "\x1c\u3000a b\x85\n",
    "\u200bx\u200b",
    "İSTANBUL ΟΔΟΣ",
    "½ x_y-z 42!",
    "a😀b😀",
    "修正 して\t",
]


def evaluate_expression(spark, expression, values):
    df = create_df(spark, "text string", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_dicts(df.select(expression(col("text")).alias("result")))
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.strip, str.strip),
        (text.squeezed, lambda value: "".join(value.lower().split())),
        (text.signature, lambda value: " ".join(sorted(word_set(value)))),
        (
            text.trigrams,
            lambda value: list({value[i : i + 3]: 0 for i in range(len(value) - 2)}),
        ),
    ],
)
def test_text_expressions(spark, expression, expected):
    assert evaluate_expression(spark, expression, SAMPLE_TEXTS) == list(
        map(expected, SAMPLE_TEXTS)
    )


def test_terms_tokenizes_cjk_text_into_bigrams(spark):
    assert evaluate_expression(
        spark, text.terms, ["Fix APIを修正して, fix!", "語"]
    ) == [
        ["fix", "api", "を修", "修正", "正し", "して"],
        [],
    ]


def test_json_string_round_trips(spark):
    values = [*SAMPLE_TEXTS, 'say "\\"']
    assert (
        list(map(json.loads, evaluate_expression(spark, json_string, values))) == values
    )


def test_json_parsing_matches_python(spark):
    # Fuzz the parser with random mutations of synthetic JSON.
    rng = Random(0)
    valid_documents = [
        '{"a":[1,{"b":"x","b":null}],"a2":true}',
        '"s"',
        "[]",
        "17",
        '{"k":1,"k":{"k":2}}',
    ]
    texts = [
        "{},1]",
        "{}]",
        "1,2",
        "[1",
        "NaN",
        "{'a':1}",
        "01",
        "/**/1",
        '"\t"',
        "\ufeff1",
        None,
    ]
    for _ in range(3000):
        characters = list(rng.choice(valid_documents))
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(characters))
            characters[offset : offset + rng.randint(0, 2)] = rng.choice(
                ['"', *",:[]{}\\ 1x", ""]
            )
        texts.append("".join(characters))

    def parse_with_python(value):
        try:
            return [json.loads(value, parse_constant=int)]
        except (TypeError, ValueError):
            return None

    parsed_df = with_json_value(
        create_df(spark, "text string", [(value,) for value in texts]), "text", "value"
    )
    for row in collect_dicts(parsed_df.select("text", to_json("value").alias("json"))):
        assert parse_with_python(row["json"]) == parse_with_python(row["text"]), row


def test_distinguishes_json_strings_from_other_types(spark):
    values = ['"1"', "1", "1e3", "true", "null", '["a"]', "{}"]
    assert (
        evaluate_expression(spark, lambda value: string_at(parse_json(value)), values)
        == ["1"] + [None] * 6
    )
    types = evaluate_expression(
        spark, lambda value: json_type(parse_json(value)), values
    )
    assert types == ["string", "number", "number", "boolean", "null", "array", "object"]


def test_parse_instant_requires_date_time_and_timezone(spark):
    valid_timestamps = [
        "2025-07-01T03:00Z",
        "2025-07-01T12:00:00+09",
        "2025-06-30T23:30:00.0000001-0330",
    ]
    assert set(evaluate_expression(spark, parse_instant, valid_timestamps)) == {
        datetime(2025, 7, 1, 3, tzinfo=UTC)
    }
    invalid_timestamps = [
        "2025-07-01T03:00:00",
        "2025-07-01",
        "2025-02-30T03:00:00Z",
        "2025-07-01T03:00:00Z\n",
        "now",
    ]
    assert set(evaluate_expression(spark, parse_instant, invalid_timestamps)) == {None}
