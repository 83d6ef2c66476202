"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows with the same id but different texts.
ROW_KEY = ["doc_id", "text_hash"]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def match_count(text: Column | str, pattern: str) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("bigint")


def digest(content: Column | str) -> Column:
    """Return the SHA-256 digest of a string or binary column, truncated to 128 bits."""
    return unhex(substring(sha2(content, 256), 1, 32))


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(array(value), body)[0]


def row_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text_hash, text), dropping rows with a null id or text."""
    key_columns = (column.alias(name) for name, column in row_key().items())
    return docs.select(*key_columns, "text").dropna()


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    temp_name = _unique_column_prefix(df)
    df = df.withColumn(temp_name, explode(array(struct_column)))
    fields = df.schema[temp_name].dataType.fieldNames()
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    derive: Callable[[Column], Column],
    join_key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join `lookup_df` and add the fields of `derive(match)` to every row of `df`.

    `match` is the matching lookup row as a struct, or null if there is none. `join_key` maps the
    key columns of `lookup_df` to expressions over `df` and defaults to the row key.
    """
    join_key = join_key or row_key()
    temp_name = _unique_column_prefix(df)
    key_aliases = {f"{temp_name}_{name}": name for name in join_key}
    left = df.withColumns(
        {alias: join_key[name] for alias, name in key_aliases.items()}
    )
    right = lookup_df.select(
        struct("*").alias(temp_name),
        *(col(name).alias(alias) for alias, name in key_aliases.items()),
    )
    joined = left.join(right, list(key_aliases), "left")
    return with_struct_fields(joined, derive(col(temp_name))).drop(
        temp_name, *key_aliases
    )


def apply_preserving_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to `input_columns` and return the resulting rows with the columns of `df`.

    The other columns are temporarily renamed so outputs with the same name can't overwrite them.
    """
    prefix = _unique_column_prefix(df)
    aliases = [
        name if name in input_columns else f"{prefix}{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def _unique_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in `df` starts with."""
    prefix = "_step"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "x"
    return prefix
