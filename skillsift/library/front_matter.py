"""Render, parse and validate the front matter of skill definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    btrim,
    col,
    format_string,
    get,
    lit,
    regexp_replace,
    split,
    substr,
    when,
)

from skillsift.functions.text import non_empty, normalize_newlines

FRONT_MATTER_DELIMITER = "---"

# A skill definition with placeholders for the name, description and instructions.
SKILL_TEMPLATE = "---\nname: %s\ndescription: %s\n---\n\n%s\n"


def render_skill_definition(
    name: Column, description: Column, instructions: Column
) -> Column:
    """Render a skill definition from `SKILL_TEMPLATE`."""
    return format_string(SKILL_TEMPLATE, name, description, instructions)


def with_lines(df: DataFrame) -> DataFrame:
    """Split `content` into `lines` and add `header_end`, the closing delimiter's line number.

    `header_end` is null if the text has no front matter, and 1 if the front matter is unclosed.
    """
    lines = col("lines")
    closing_line_no = (
        array_position(F.slice(lines, 2, array_size(lines)), FRONT_MATTER_DELIMITER) + 1
    )
    return df.withColumn(
        "lines", split(normalize_newlines("content"), "\n")
    ).withColumn(
        "header_end",
        when(lines[0] == FRONT_MATTER_DELIMITER, closing_line_no.cast("int")),
    )


def check_front_matter(df: DataFrame) -> DataFrame:
    """Replace `content` with its parsed `declared_name`, `description` and validation `status`."""
    header_end = col("header_end")
    status = (
        when(header_end.isNull(), "no_front_matter")
        .when(header_end == 1, "unclosed")
        .when(col("declared_name").isNull(), "no_name")
        .when(col("description").isNull(), "no_description")
        .otherwise("ok")
    )
    return (
        with_lines(df)
        .withColumn("header", when(header_end > 1, F.slice("lines", 2, header_end - 2)))
        .withColumns(
            {
                "declared_name": _extract_field("name:"),
                "description": _extract_field("description:"),
            }
        )
        .withColumn("status", status)
        .drop("content", "lines", "header_end", "header")
    )


def _extract_field(prefix: str) -> Column:
    line = get(F.filter("header", lambda candidate: candidate.startswith(prefix)), 0)
    value = btrim(substr(line, lit(len(prefix) + 1)), lit(" \t"))
    return non_empty(regexp_replace(value, r'(?s)^"(.*)"\z', "$1"))
