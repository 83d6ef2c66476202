"""Strict JSON parsing and typed accessors for VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from skillsift.functions.text import strip

# Spark's hard size limit for a single VARIANT value.
MAX_VALUE_BYTES = 128 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def strip_json_whitespace(text: Column) -> Column:
    """Trim whitespace, skipping the scan if the text already starts and ends with braces."""
    return when(text.startswith("{") & text.endswith("}"), text).otherwise(strip(text))


def with_json_value(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Add `output_column` as a VARIANT that is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel, which parses as the second element only if
    the text is a single value. For duplicate keys the last value is kept. This requires
    `session.INPUT_SETTINGS`, which is applied whenever an input is opened.
    """
    sentinel = xxhash64(text_column)
    wrapped_json = concat(
        lit("["), text_column, lit(","), sentinel.cast("string"), lit("]")
    )
    value = when(get("_pair", 1).try_cast("bigint") == sentinel, get("_pair", 0))
    # The explode blocks predicate pushdown, which would otherwise parse the JSON repeatedly.
    return (
        df.withColumn(
            "_pair", from_json(wrapped_json, "array<variant>", _STRICT_JSON_OPTIONS)
        )
        .withColumn(output_column, explode(array(value)))
        .drop("_pair")
    )


def variant_at(value: Column | str, path: str) -> Column:
    """Return the VARIANT at `path`, or SQL null if missing. A JSON null is returned as a value."""
    return try_variant_get(value, path, "variant")


def string_at(value: Column | str, path: str = "$") -> Column:
    """Return the string at `path`, or null for other types, since only strings cast to binary."""
    return try_variant_get(value, path, "binary").cast("string")


def is_object(value: Column | str) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_array(value: Column | str) -> Column:
    return try_variant_get(value, "$", "array<struct<>>").isNotNull()


def is_container(value: Column) -> Column:
    return is_object(value) | is_array(value)


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'object', 'array', 'null', 'boolean' or 'number'."""
    return (
        when(string_at(value).isNotNull(), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(is_variant_null(value), "null")
        .when(schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_string(text: Column) -> Column:
    """Serialize the text as a quoted JSON string."""
    return to_json(text.cast("variant"))
