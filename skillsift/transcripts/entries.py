"""Decode raw transcript lines. Each line is processed independently.

An entry is a line that contains exactly one UTF-8 JSON object after trimming whitespace. Its blocks
are the objects in its `message.content` array. Values of the wrong type are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    get,
    is_valid_utf8,
    is_variant_null,
    lit,
    struct,
    substring,
    transform,
    try_variant_get,
    when,
)

from skillsift.functions.instants import parse_instant
from skillsift.functions.json_values import (
    is_container,
    is_object,
    variant_at,
    string_at,
    strip_json_whitespace,
    with_json_value,
)
from skillsift.functions.oversized_json import with_json_of_any_size
from skillsift.functions.text import non_empty, strip
from skillsift.transcripts.listing import is_pending

# Entry types, and the mapping from output columns to an entry's top-level JSON keys.
USER = "user"
ASSISTANT = "assistant"
TITLE = "ai-title"
ENTRY_KEYS = {
    "entry_type": "type",
    "session_id": "sessionId",
    "cwd": "cwd",
    "entrypoint": "entrypoint",
    "git_branch": "gitBranch",
    "timestamp_text": "timestamp",
}

# Text with these prefixes was inserted by the editor or the agent, not entered by the user.
NOTICE_PREFIXES = ("<ide_", "<system")

# The tool the agent uses to invoke a skill.
SKILL_TOOL = "Skill"

# Maximum stored lengths of a user request and a title, in code points.
INTENT_LENGTH = 300
TITLE_LENGTH = 200

LINE_KINDS = ("entry", "other_json", "broken", "blank", "bad_encoding")

_BLOCKS_SCHEMA = "array<struct<type:binary,text:variant,name:variant,input:variant>>"


def decode_lines(lines: DataFrame, second_pass: bool = True) -> DataFrame:
    """Parse the lines of pending files and add derived columns. Supports batch and streaming input.

    Adds the `ENTRY_KEYS` columns and those below. Spark prunes any that are unused.

    - `line_kind`: one of `LINE_KINDS`
    - `value`: the parsed JSON value
    - `instant`: the timestamp, if it can be parsed
    - `block_count`: the number of blocks
    - `intent_text`: the text the user entered, in a user entry
    - `calls`: the (tool_name, skill_name) of each tool call, in an assistant entry
    - `title`: the title, in a title entry
    - `problem`: the validation error that prevents this line from being imported
    - `title_problem`: a validation error that applies only to the file's first title entry

    Disable `second_pass` only for lines known to be within the limits of the JVM's parser.
    """
    line = col("raw_line").cast("string")
    text = when(is_valid_utf8(line), strip_json_whitespace(line))
    pending_df = lines.where(is_pending()).withColumn("_text", text)
    if second_pass:
        parsed_df = with_json_of_any_size(pending_df, "_text", "value")
    else:
        parsed_df = with_json_value(pending_df, "_text", "value").withColumn(
            "too_large", lit(False)
        )
    fields_df = parsed_df.withColumns(
        {name: string_at("value", f"$.{key}") for name, key in ENTRY_KEYS.items()}
        | {
            "line_kind": _line_kind(),
            "_blocks": try_variant_get("value", "$.message.content", _BLOCKS_SCHEMA),
        }
    )
    selected_text_df = fields_df.withColumn(
        "_chosen",
        when(has_type(USER), _typed_text()).when(has_type(TITLE), _first_text()),
    )
    decoded_df = selected_text_df.withColumns(
        {
            "instant": parse_instant(col("timestamp_text")),
            "block_count": _block_count(),
            "intent_text": when(has_type(USER), _intent()),
            "calls": when(has_type(ASSISTANT), _tool_calls()),
            "title": when(has_type(TITLE), _title()),
            "problem": _validation_error(),
            "title_problem": when(has_type(TITLE), _message_error()),
        }
    )
    return decoded_df.drop("_text", "_blocks", "_chosen", "too_large")


def has_type(*entry_types: str) -> Column:
    return col("entry_type").isin(*entry_types)


def is_entry() -> Column:
    return col("line_kind") == "entry"


def _line_kind() -> Column:
    return (
        when(col("value").isNotNull() & col("_text").startswith("{"), "entry")
        .when(col("value").isNotNull(), "other_json")
        .when(col("_text").isNull(), "bad_encoding")
        .when(col("_text") == "", "blank")
        .otherwise("broken")
    )


def _block_count() -> Column:
    return coalesce(array_size(array_compact("_blocks")), lit(0)).cast("bigint")


def _first_text() -> Column:
    """Return the `text` value of the first text block."""
    return get(F.filter("_blocks", lambda block: block["type"] == b"text"), 0)["text"]


def _typed_text() -> Column:
    """Return the `text` value of the first text block that isn't an editor or agent notice."""

    def is_user_text(block: Column) -> Column:
        text = strip(coalesce(string_at(block["text"]), lit("")))
        return (block["type"] == b"text") & ~text.rlike(
            f"^(?:{'|'.join(NOTICE_PREFIXES)})"
        )

    return get(F.filter("_blocks", is_user_text), 0)["text"]


def _intent() -> Column:
    return non_empty(substring(strip(string_at("_chosen")), 1, INTENT_LENGTH))


def _title() -> Column:
    candidates = (string_at("_chosen"), string_at("value", "$.message.title"))
    return substring(coalesce(*map(non_empty, candidates)), 1, TITLE_LENGTH)


def _tool_calls() -> Column:
    def parse_call(block: Column) -> Column:
        tool = when(block["type"] == b"tool_use", string_at(block["name"]))
        skill = when(
            tool == SKILL_TOOL, non_empty(string_at(block["input"], "$.skill"))
        )
        return struct(tool.alias("tool_name"), skill.alias("skill_name"))

    return F.filter(
        transform("_blocks", parse_call), lambda call: call["tool_name"] != ""
    )


def _is_non_string(value: Column) -> Column:
    """Check whether a value is present but is not a string."""
    return value.isNotNull() & string_at(value).isNull()


def _is_invalid_tool_call(block: Column) -> Column:
    arguments = block["input"]
    has_bad_arguments = arguments.isNotNull() & (
        ~is_object(arguments) | is_container(variant_at(arguments, "$.skill"))
    )
    return (block["type"] == b"tool_use") & (
        is_container(block["name"])
        | ((string_at(block["name"]) == SKILL_TOOL) & has_bad_arguments)
    )


def _message_error() -> Column:
    content = variant_at("value", "$.message.content")
    is_bad_content = (
        col("_blocks").isNull() & _is_non_string(content) & ~is_object(content)
    )
    return (
        when(is_bad_content, "bad_content")
        .when(_is_non_string(col("_chosen")), "bad_text")
        .when(
            has_type(ASSISTANT) & exists("_blocks", _is_invalid_tool_call), "bad_call"
        )
    )


def _validation_error() -> Column:
    timestamp = variant_at("value", "$.timestamp")
    is_bad_timestamp = (
        col("timestamp_text").isNull()
        & timestamp.isNotNull()
        & ~is_variant_null(timestamp)
    )
    return (
        when(col("line_kind") == "other_json", "not_object")
        .when(col("too_large"), "too_large")
        .when(is_bad_timestamp, "bad_timestamp")
        .when(has_type(USER, ASSISTANT), _message_error())
    )
