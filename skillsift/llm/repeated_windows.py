"""Deduplicate verbatim passages across documents by iteratively doubling the window length.

A window can repeat only if its sub-windows do. Short windows are therefore counted across the whole
corpus first, and only passages around the repeated ones are rechecked at twice the length, until
the full length is reached or no candidates remain.

Below the full length, each candidate is represented by its minimizer, the sub-window with the
smallest hash. Identical candidates have the same minimizer, so no duplicates are missed, and
adjacent candidates tend to share one, so few rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from skillsift.llm.arrays import (
    Spans,
    TextBatch,
    compute_minimizers,
    iter_sliced_batches,
    sliced_udf,
    to_struct_array,
    window_hashes,
)
from skillsift.llm.columns import (
    ROW_KEY,
    SPANS_TYPE,
    attach,
    digest,
    select_keyed_texts,
    span,
)
from skillsift.llm.steps import settled
from skillsift.operators.staging import stage, stage_with_count
from skillsift.session import ship_package
from skillsift.sources.tables import empty_dataframe

# A passage is `size` consecutive words of a document, starting at word index `offset`.
_PASSAGE_KEY = [*ROW_KEY, "offset"]
_PASSAGE_KEY_SCHEMA = "doc_id bigint, text_hash int, offset int"


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Add `kept_text`, `n_words`, `n_removed` and `removed_spans` (word index ranges).

    A word and its trailing whitespace are removed if it is among `window` consecutive words that
    also occur in a document with a smaller id. Windows are taken from the original input and
    compared by 128-bit hash. `first_length` is the initial window length for doubling; it affects
    performance but not the result.

    Null is treated as empty text. Texts are never truncated, and those shorter than a window are
    unchanged. Duplicates within a document, or among rows with the same id, are ignored. Rows with
    a null id are left intact and do not affect other rows. Empty input gives empty output. Other
    columns are preserved unless their names collide with an output column.
    """
    ship_package(docs.sparkSession)
    spans = _find_repeated_spans(select_keyed_texts(docs), window, first_length)
    schema = f"kept_text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    remove_spans = sliced_udf(_remove_word_spans, schema)
    return attach(
        docs,
        spans,
        lambda match: remove_spans(col("text").cast("binary"), match["spans"]),
    )


@settled
def _find_repeated_spans(texts: DataFrame, window: int, first_length: int) -> DataFrame:
    """Return (doc_id, text_hash, spans) with word ranges that also occur in an earlier document."""
    passages = texts.select(
        *ROW_KEY, lit(0).alias("offset"), col("text").cast("binary").alias("data")
    )
    span_dfs = [
        empty_dataframe(
            texts.sparkSession, f"{_PASSAGE_KEY_SCHEMA}, start int, end int"
        )
    ]
    length = min(first_length, window)
    while True:
        anchors = stage(_compute_anchors(passages, length, window))
        first_docs, n_shared = stage_with_count(
            _first_doc_per_shared_key(anchors, "anchor", "check")
        )
        if not n_shared:
            break
        candidates = anchors.join(first_docs, ["anchor", "check"])
        if length == window:
            repeats = candidates.where(col("doc_id") > col("first_id"))
            span_dfs.append(
                repeats.select(*_PASSAGE_KEY, "start", col("end") + (window - 1))
            )
            break
        passages, duplicates = _split_off_duplicates(
            stage(_trim_passages(passages, candidates, window))
        )
        span_dfs.append(duplicates.select(*_PASSAGE_KEY, lit(0), "size"))
        length = min(2 * length, window)

    removed = span(col("offset") + col("start"), col("offset") + col("end"))
    per_document = reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY)
    return per_document.agg(collect_list(removed).alias("spans"))


def _compute_anchors(passages: DataFrame, length: int, window: int) -> DataFrame:
    """Compute `anchor`, the `length`-word minimizer hash shared by windows `start` to `end`.

    At the full window length, `check` is a second, independent hash of the same words.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "data"):
            texts = TextBatch.of(batch["data"])
            words = texts.words()
            hashes = window_hashes(texts.hashes(words), length)
            anchor, runs = compute_minimizers(hashes, words.offsets, length, window)
            check = np.zeros_like(anchor)
            if length == window:
                check_hashes = window_hashes(texts.hashes(words, seed=1), length)
                check = check_hashes[words.offsets[runs.row] + runs.start]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(runs.row) for name in _PASSAGE_KEY},
                    "start": runs.start.astype(np.int32),
                    "end": runs.end.astype(np.int32),
                    "anchor": anchor.view(np.int64),
                    "check": check.view(np.int64),
                }
            )

    schema = f"{_PASSAGE_KEY_SCHEMA}, start int, end int, anchor bigint, check bigint"
    return passages.select(*_PASSAGE_KEY, "data").mapInArrow(hash_batches, schema)


def _first_doc_per_shared_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys shared by multiple documents, with the smallest `doc_id` as `first_id`."""
    id_bounds = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")
    )
    return id_bounds.where(col("first_id") < col("last")).drop("last")


def _trim_passages(
    passages: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Trim passages to the ranges covered by contiguous runs of candidate windows."""

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "data"):
            texts, runs = TextBatch.of(batch["data"]), Spans.merged(batch["runs"])
            words = texts.words()
            first = words.offsets[runs.row] + runs.start
            size = runs.end - runs.start + window - 1
            trimmed = texts.excerpts(words.start[first], words.end[first + size - 1])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(runs.row) for name in ROW_KEY},
                    "offset": (
                        batch["offset"].to_numpy()[runs.row] + runs.start
                    ).astype(np.int32),
                    "size": size.astype(np.int32),
                    "data": trimmed.to_arrow(),
                }
            )

    runs = candidates.groupBy(*_PASSAGE_KEY).agg(
        collect_list(struct("start", "end")).alias("runs")
    )
    return (
        passages.select(*_PASSAGE_KEY, "data")
        .join(runs, _PASSAGE_KEY)
        .mapInArrow(trim_batches, f"{_PASSAGE_KEY_SCHEMA}, size int, data binary")
        .withColumn("digest", digest("data"))
    )


def _split_off_duplicates(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages to check at the next level and their duplicates in later documents.

    Exact duplicates would match at every level, so they need no further checks.
    """
    first_docs = stage(_first_doc_per_shared_key(passages, "digest"))
    joined = passages.join(first_docs, "digest", "left")
    is_duplicate = col("doc_id") > col("first_id")
    return joined.where(~is_duplicate.eqNullSafe(True)), joined.where(is_duplicate)


def _remove_word_spans(content: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = TextBatch.of(content)
    removed = Spans.merged(spans)
    words = texts.words()
    first_word = words.offsets[removed.row]
    next_word_start = np.append(words.start, len(texts.data))[first_word + removed.end]
    end = np.minimum(next_word_start, texts.offsets[removed.row + 1])
    remaining = texts.without(removed.row, words.start[first_word + removed.start], end)
    return to_struct_array(
        kept_text=remaining.to_arrow().view(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(
            removed.row, removed.end - removed.start, len(content)
        ).astype(np.int64),
        removed_spans=removed.to_arrow(len(content)),
    )
