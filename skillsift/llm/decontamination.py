"""Detect and remove test set passages from training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. It runs a
backward search for every word n-gram (window) of the test items, locates the matches and merges
their spans. Test items are broadcast in blocks of bounded size. With one block, the corpus is read
once and never shuffled. Each additional block needs another pass, which stores only its matches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skillsift.functions.text import ascii_lower
from skillsift.llm.arrays import (
    Spans,
    TextBatch,
    WordOffsets,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    sliced_udf,
    to_struct_array,
)
from skillsift.llm.columns import (
    SPANS_TYPE,
    attach,
    digest,
    let,
    null_to_empty,
    with_struct_fields,
)
from skillsift.llm.fm_index import END, FmIndex
from skillsift.operators.staging import stage, stage_with_metrics
from skillsift.session import ship_package

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

# A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALISE_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()

_WINDOWS_PER_PASSAGE = 1_000
_TEXT_SEPARATOR_ID = END + 1
_FIRST_WORD_ID = END + 2


class _Passages(NamedTuple):
    """Dictionary-encoded test passages: word indices into `vocabulary` and an item index each."""

    vocabulary: pa.BinaryArray
    words: np.ndarray
    offsets: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> _Passages:
        words, encoded = _dictionary_encode_words(table["passage"])
        ids = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        word_ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            word_ids,
            words.offsets,
            ids.indices.to_numpy(),
            ids.dictionary,
        )

    def windows(self, window_words: int) -> Spans:
        """Return each sliding window's passage index and its range in `words`."""
        sizes = np.diff(self.offsets)
        counts = np.maximum(sizes - window_words + 1, 1)
        passage_idx = segment_ids(counts)
        start = concat_ranges(self.offsets[:-1], counts)
        return Spans(
            passage_idx, start, start + np.minimum(sizes, window_words)[passage_idx]
        )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `kept_text` for `items` (item_id, text).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it falls within a window match, ignoring ASCII case and punctuation.
    `hit_spans` holds the maximal runs of hits as half-open word and byte ranges, and `kept_text` is
    the text with those spans removed. `item_ids` is the sorted list of matched items. `shard_bytes`
    and `block_bytes` only control how the work is split and do not affect the result.

    Null or empty texts have no words and are returned unchanged in `kept_text`. Items without words
    never match, items that share an id are listed once, and items with a null id match but are not
    listed. Texts are never truncated, and matches never cross document boundaries. Duplicate rows
    get identical results, empty input gives empty output, and empty `items` gives no hits. Other
    columns are preserved unless they share a name with an output column.
    """
    ship_package(docs.sparkSession)
    spans_type = "array<struct<start: int, end: int, byte_start: int, byte_end: int>>"
    ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    result_schema = (
        f"n_words bigint, n_hit bigint, hit_spans {spans_type}, item_ids {ids_type}"
    )
    null_spans = lit(None).cast(SPANS_TYPE)
    join_key = {"text_digest": digest(null_to_empty("text"))}

    def search(block: Broadcast[_Passages], prior_spans: Column) -> Column:
        def search_batch(
            texts: pa.Array, batch_prior_spans: pa.ListArray
        ) -> pa.StructArray:
            return _search_shard(texts, batch_prior_spans, block.value, window_words)

        text_bytes = col("text").cast("binary")
        return sliced_udf(search_batch, result_schema, shard_bytes)(
            text_bytes, prior_spans
        )

    hit_dfs, hit_cols = [], ["hit_spans", "item_ids"]
    for block, is_last in _broadcast_item_blocks(items, window_words, block_bytes):
        if not is_last:
            block_result = with_struct_fields(
                docs.select("text").withColumns(join_key), search(block, null_spans)
            )
            hit_dfs.append(
                stage(block_result.where("n_hit > 0").select(*join_key, *hit_cols))
            )
            block.destroy()

    def search_and_merge(prior: Column) -> Column:
        current = search(block, prior["hit_spans"])
        ids = array_union(current["item_ids"], coalesce(prior["item_ids"], array()))
        return current.withField("item_ids", ids)

    if hit_dfs:
        agg_exprs = (flatten(collect_set(name)).alias(name) for name in hit_cols)
        prior_hits = stage(
            reduce(DataFrame.union, hit_dfs).groupBy(*join_key).agg(*agg_exprs)
        )
        result = attach(docs, prior_hits, search_and_merge, join_key)
    else:
        result = with_struct_fields(docs, search(block, null_spans))
    item_ids = sort_array(array_compact("item_ids"))
    return result.withColumns(
        {"item_ids": item_ids, "kept_text": _without(col("hit_spans"))}
    )


def _broadcast_item_blocks(
    items: DataFrame, window_words: int, block_bytes: int
) -> Iterator[tuple[Broadcast[_Passages], bool]]:
    """Broadcast the items one block at a time, yielding (broadcast, is_last).

    Long items are split into passages that overlap by `window_words - 1` words.
    """

    def split_passages(words: Column) -> Column:
        last_start = greatest(array_size(words) - window_words + 1, lit(1))
        starts = sequence(lit(1), last_start, lit(_WINDOWS_PER_PASSAGE))
        length = _WINDOWS_PER_PASSAGE + window_words - 1
        return transform(
            starts, lambda start: array_join(F.slice(words, start, length), " ")
        )

    words = regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0)
    passages = items.select(
        "item_id", explode(let(words, split_passages)).alias("passage")
    )
    passages, metrics = stage_with_metrics(
        passages.where(col("passage") != "").distinct(),
        size=zeroifnull(F.sum(octet_length("passage"))),
    )
    num_blocks = metrics["size"] // block_bytes + 1
    for i in range(num_blocks):
        block = passages.where(
            pmod(xxhash64(*passages.columns), lit(num_blocks)) == i
        ).toArrow()
        yield items.sparkSession.sparkContext.broadcast(
            _Passages.of(block)
        ), i == num_blocks - 1


def _without(spans: Column) -> Column:
    def extract_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["byte_end"], 0)
        ends = array_append(spans["byte_start"], F.length(text_bytes))
        return zip_with(
            starts, ends, lambda start, end: substr(text_bytes, start + 1, end - start)
        )

    cleaned_text = array_join(
        let(col("text").cast("binary"), extract_gaps).cast("array<string>"), ""
    )
    return when(array_size(spans) > 0, cleaned_text).otherwise(col("text"))


def _dictionary_encode_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[WordOffsets, pa.DictionaryArray]:
    batch = TextBatch.of(texts).translated(_NORMALISE_TABLE)
    words = batch.words()
    word_batch = TextBatch(
        batch.data[batch.data != 0x20], sizes_to_offsets(words.end - words.start)
    )
    return words, word_batch.to_arrow().dictionary_encode()


def _search_shard(
    texts: pa.Array, prior_spans: pa.ListArray, passages: _Passages, window_words: int
) -> pa.StructArray:
    words, encoded = _dictionary_encode_words(texts)
    symbols = encoded.indices.to_numpy() + _FIRST_WORD_ID
    index = FmIndex(np.insert(symbols, words.offsets[1:], _TEXT_SEPARATOR_ID))
    text_starts = words.offsets + np.arange(len(words.offsets))

    shard_word_ids = (
        pc.index_in(passages.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    query_word_ids = shard_word_ids[passages.words]
    windows = passages.windows(window_words)
    missing_cumsum = sizes_to_offsets(query_word_ids < 0)
    windows = windows.where(
        missing_cumsum[windows.end] == missing_cumsum[windows.start]
    )
    lengths = windows.end - windows.start
    first_rows, counts = index.search(
        query_word_ids + _FIRST_WORD_ID, windows.start, lengths
    )

    # Identical windows match the same index rows, so deduplicate them and locate each phrase once.
    matches = np.column_stack([first_rows, counts, lengths])[counts > 0]
    items = passages.item[windows.row[counts > 0]]
    phrases, match_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, lengths = phrases.T
    phrase_idx = segment_ids(counts)
    position = index.locate(concat_ranges(first_rows, counts))
    text_idx = np.searchsorted(text_starts, position, "right") - 1
    start = position - text_starts[text_idx]

    hits = _merge_spans(
        Spans(text_idx, start, start + lengths[phrase_idx]), prior_spans
    )
    first_word = words.offsets[hits.row]
    first_byte = TextBatch.of(texts).offsets[hits.row]
    byte_start = words.start[first_word + hits.start] - first_byte
    byte_end = words.end[first_word + hits.end - 1] - first_byte
    text_idx, item_idx = _join_on_phrase(
        _distinct_pairs(text_idx, phrase_idx),
        _distinct_pairs(match_to_phrase.ravel(), items),
    )
    item_offsets = np.searchsorted(text_idx, range(len(texts) + 1))
    return to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.bincount(hits.row, hits.end - hits.start, len(texts)).astype(np.int64),
        hit_spans=hits.to_arrow(
            len(texts),
            byte_start=byte_start.astype(np.int32),
            byte_end=byte_end.astype(np.int32),
        ),
        item_ids=to_list_array(passages.item_ids.take(item_idx), item_offsets),
    )


def _merge_spans(new_spans: Spans, prior_spans: pa.ListArray) -> Spans:
    prior_arrays = [
        pc.list_parent_indices(prior_spans),
        *prior_spans.flatten().flatten()[:2],
    ]
    spans = Spans(
        *(np.append(new, old.to_numpy()) for new, old in zip(new_spans, prior_arrays))
    )
    return Spans.merged(spans.where(np.argsort(spans.row)).to_arrow(len(prior_spans)))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 32-bit values."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _join_on_phrase(
    text_phrases: tuple[np.ndarray, np.ndarray],
    phrase_items: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Join on the phrase index and return the distinct (text, item) pairs."""
    (text_idx, left_keys), (right_keys, item_idx) = text_phrases, phrase_items
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, "right") - starts
    return _distinct_pairs(
        np.repeat(text_idx, counts), item_idx[concat_ranges(starts, counts)]
    )
