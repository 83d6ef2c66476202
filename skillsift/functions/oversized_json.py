"""Fallback parser for valid JSON that exceeds Spark's parser limits.

Spark rejects keys longer than 50,000 characters (not configurable) and nesting deeper than 1,000
levels (which would overflow its stack). Only rejected text that is large enough to have hit one of
these limits is passed to Python. The UDF receives null for all other rows, so ordinary lines never
leave the JVM and the input is scanned only once.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructType, VariantType, VariantVal

from skillsift.functions.json_values import (
    MAX_VALUE_BYTES,
    strip_json_whitespace,
    with_json_value,
)
from skillsift.session import ship_package

# The limits of Spark's JSON parser.
MAX_KEY_LENGTH = 50_000
MAX_DEPTH = 1_000

# The fallback parser validates all levels, but empties containers nested deeper than this.
MAX_RETAINED_DEPTH = 64

_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opens>[\[{])|(?P<closes>[\]}])'
)
_PARSE_RESULT_SCHEMA = (
    StructType().add("value", VariantType()).add("too_large", BooleanType())
)


def with_json_of_any_size(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Parse JSON like `with_json_value`, without key length or depth limits. Supports streaming.

    Also adds `too_large`, which is true where the value is null because it exceeds VARIANT limits.
    """
    ship_package(df.sparkSession)
    text, value = col(text_column), col(name)
    within_size_limit = octet_length(text) <= MAX_VALUE_BYTES
    rejected_text = when(
        value.isNull() & within_size_limit & _may_exceed_limits(text), text
    )
    fallback = col("_second")
    return (
        with_json_value(df, text_column, name)
        .withColumn(
            "_second", arrow_udf(_parse_refused, _PARSE_RESULT_SCHEMA)(rejected_text)
        )
        # The explode blocks predicate pushdown, which would otherwise evaluate the UDF repeatedly.
        .withColumn(name, explode(array(coalesce(value, fallback["value"]))))
        .withColumn(
            "too_large",
            value.isNull() & coalesce(fallback["too_large"], ~within_size_limit),
        )
        .drop("_second")
    )


def has_oversized_json(df: DataFrame, content: str) -> bool:
    """Return whether any value in the binary column `content` may need `with_json_of_any_size`."""
    text = strip_json_whitespace(col(content).cast("string"))
    long_texts = df.where(octet_length(content) >= MAX_DEPTH).select(text.alias("text"))
    exceeds_size_limit = octet_length("text") > MAX_VALUE_BYTES
    candidates = long_texts.where(exceeds_size_limit | _may_exceed_limits(col("text")))
    return (
        not with_json_value(candidates, "text", "value")
        .where("value IS NULL")
        .isEmpty()
    )


def parse_deep(text: str) -> Any:
    """Parse strict JSON of any depth in linear time, truncating it at `MAX_RETAINED_DEPTH`.

    To bound recursion, a container nested at a multiple of `MAX_RETAINED_DEPTH` is validated
    separately when it closes, then replaced with an empty one. Raises ValueError for invalid JSON.
    """
    fragment_stack: list[list[str]] = [[]]
    depth = offset = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token["opens"]:
            if depth and depth % MAX_RETAINED_DEPTH == 0:
                fragment_stack[-1].append(text[offset : token.start()])
                fragment_stack.append([])
                offset = token.start()
            depth += 1
        elif token["closes"]:
            depth -= 1
            if depth < 0:
                break
            if depth and depth % MAX_RETAINED_DEPTH == 0:
                container = "".join([*fragment_stack.pop(), text[offset : token.end()]])
                _parse_strict_json(container)
                fragment_stack[-1].append(container[0] + container[-1])
                offset = token.end()
    if depth:
        raise ValueError("The brackets don't pair up.")
    return _parse_strict_json("".join([*fragment_stack[0], text[offset:]]))


def _may_exceed_limits(text: Column) -> Column:
    is_container = (text.startswith("{") & text.endswith("}")) | (
        text.startswith("[") & text.endswith("]")
    )
    may_exceed_key_limit = octet_length(text) > MAX_KEY_LENGTH
    return is_container & (
        may_exceed_key_limit | (regexp_count(text, lit(r"[\[{]")) >= MAX_DEPTH)
    )


def _parse_refused(texts: pa.Array) -> pa.Array:
    """Parse each non-null text, passing nulls through without creating Python objects for them."""
    results = pa.array(
        map(_parse_to_variant, texts.drop_null().to_pylist()),
        to_arrow_type(_PARSE_RESULT_SCHEMA),
    )
    indices = pc.cumulative_sum(
        pc.if_else(texts.is_valid(), 1, None), start=-1, skip_nulls=True
    )
    return results.take(indices)


def _parse_to_variant(text: str) -> dict[str, Any]:
    try:
        truncated_json = json.dumps(parse_deep(text), ensure_ascii=False)
    except ValueError:
        return {"value": None, "too_large": False}
    try:
        # Replace unpaired surrogates with a question mark to match the JVM.
        variant = VariantVal.parseJson(truncated_json.encode(errors="replace").decode())
    except (ValueError, OverflowError):
        return {"value": None, "too_large": True}
    return {
        "value": {"value": variant.value, "metadata": variant.metadata},
        "too_large": False,
    }


def _parse_strict_json(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 18 else float(digits)

    return json.loads(text, parse_constant=reject_constant, parse_int=parse_integer)
