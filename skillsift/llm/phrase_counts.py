"""Find frequent phrases with the two-pass algorithm of Savasere, Omiecinski and Navathe (1995).

A phrase that reaches a minimum count in the corpus reaches a proportional share of that count in at
least one shard. Each shard is therefore mined exhaustively at its scaled threshold, and the union
of the resulting candidates is then counted exactly over the whole corpus.

With many shards the scaled threshold would be 1 and prune nothing, so only a few are used. The
whole cluster mines them sequentially, so only one shard's shuffle data is on disk at a time. The
first pass identifies phrases only by short hashes, and the union is a fixed-size Bloom filter. Both
can only add false positives, which the second pass counts by their text and then drops.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from skillsift.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    to_list_array,
    mix64,
    sizes_to_offsets,
    run_offsets,
    iter_sliced_batches,
)
from skillsift.llm.columns import null_to_empty
from skillsift.llm.steps import group_count, settled
from skillsift.operators.staging import stage
from skillsift.session import ship_package

SHARDS = 3
FILTER_BYTES = 32 << 20
UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALISE_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"\n" * len(_PHRASE_DELIMITERS) + b" "
).lower()

_SLICE_BYTES = 4 << 20

# Input text bytes per hash bucket, which bounds how many phrases a task holds in memory at once.
_BUCKET_BYTES = 4 << 20

_FILTER_WORDS_PER_TASK = 1 << 16
_MAX_LOCAL_COUNT = np.iinfo(np.uint8).max


class _CountConfig(NamedTuple):
    """Settings that must be identical in both passes."""

    max_words: int
    buckets: int
    filter_words: int

    def filter_bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's Bloom filter word index and the mask of its three bits."""
        hashes = mix64(keys)
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return ((hashes >> 32) * self.filter_words >> 32).view(np.int64), masks.view(
            np.int64
        )


class _PhraseBatch:
    """The phrases in a batch of (lang, text) rows."""

    def __init__(self, batch: pa.RecordBatch):
        self._texts = texts = TextBatch.of(batch["text"]).translated(_NORMALISE_TABLE)
        self._words = words = texts.words()
        encoded_langs = batch["lang"].dictionary_encode()
        self.languages = encoded_langs.dictionary
        self.language = np.repeat(
            encoded_langs.indices.to_numpy(), np.diff(words.offsets)
        )
        self._opens_piece = np.zeros(len(words.start) + 1, bool)
        self._opens_piece[
            np.searchsorted(words.start, np.flatnonzero(texts.data == 0x0A))
        ] = True
        self._opens_piece[words.offsets] = True

    def keys(self, plan: _CountConfig) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield first-word indices and `bucket << 32 | hash` keys for each phrase length from 1."""
        seeds = np.uint64(
            [zlib.crc32(lang.encode()) for lang in self.languages.to_pylist()]
        )
        word_hashes = self._texts.hashes(self._words)
        starts = np.arange(len(word_hashes))
        hashes = seeds[self.language]
        for offset in range(plan.max_words):
            if offset:
                extendable = np.flatnonzero(~self._opens_piece[starts + offset])
                starts = starts[extendable]
                hashes = hashes[extendable]
            hashes = mix64(hashes * GOLDEN_RATIO_64 + word_hashes[starts + offset])
            yield starts, (
                hashes >> 32
            ) * plan.buckets >> 32 << 32 | hashes & 0xFFFFFFFF

    def spellings(self) -> pa.BinaryArray:
        data = self._texts.data
        sizes = self._words.end - self._words.start
        return TextBatch(
            data[(data != 0x20) & (data != 0x0A)], sizes_to_offsets(sizes)
        ).to_arrow()


@settled
def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = SHARDS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return (lang, phrase, count) for phrases that occur at least `min_count` times.

    Phrases have 1 to `max_words` words. Texts have A-Z lowercased and are split into segments at
    punctuation and line breaks, then into words at spaces and tabs. Occurrences may overlap and are
    counted per `lang`. The empty phrase holds the total word count. `shards` and `filter_bytes`
    only affect performance.

    Null text is treated as empty, a null language becomes `und`, and invalid UTF-8 is replaced.
    Texts are never truncated, and duplicate rows are each counted. Other columns are ignored, and
    empty input gives no phrases.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("lang"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
        pmod(xxhash64("text"), lit(shards)).alias("shard"),
        zeroifnull(octet_length("text")).alias("size"),
    )
    shard_sizes = {
        shard: size
        for shard, size in texts.groupBy("shard").sum("size").collect()
        if size
    }
    total_bytes = sum(shard_sizes.values())
    plan = _CountConfig(
        max_words, group_count(docs, total_bytes, _BUCKET_BYTES), filter_bytes // 8
    )
    shard_filters = [
        stage(
            _mine_frequent_phrases(
                texts.where(col("shard") == shard),
                -(-min_count * size // total_bytes),
                plan,
            )
        )
        for shard, size in shard_sizes.items()
    ]
    candidates = docs.sparkSession.sparkContext.broadcast(_union(shard_filters, plan))
    return _count_candidates(texts, candidates, min_count, plan)


def _mine_frequent_phrases(
    shard: DataFrame, local_min_count: int, plan: _CountConfig
) -> DataFrame:
    """Return Bloom filter (word, bits) rows for phrases that reach `local_min_count` in a shard."""
    local_min_count = min(local_min_count, _MAX_LOCAL_COUNT)

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text", _SLICE_BYTES):
            keys = np.concatenate([keys for _, keys in _PhraseBatch(batch).keys(plan)])
            keys.sort()
            key_offsets = run_offsets(keys)
            keys, counts = keys[key_offsets[:-1]], np.minimum(
                np.diff(key_offsets), local_min_count
            )
            bucket_offsets = run_offsets(keys >> 32)
            yield pa.record_batch(
                {
                    "bucket": (keys[bucket_offsets[:-1]] >> 32).view(np.int64),
                    "hashes": TextBatch(
                        keys.astype("<u4").view(np.uint8), 4 * bucket_offsets
                    ).to_arrow(),
                    "counts": TextBatch(
                        counts.astype(np.uint8), bucket_offsets
                    ).to_arrow(),
                }
            )

    def select_frequent_hashes(bucket: pa.Table) -> pa.Table:
        hashes = TextBatch.of(bucket["hashes"]).data.view("<u4").astype(np.uint64)
        entries = np.sort(hashes << 8 | TextBatch.of(bucket["counts"]).data)
        run_starts = run_offsets(entries >> 8)[:-1]
        frequent_hashes = (
            entries[
                run_starts[
                    np.add.reduceat(entries & 0xFF, run_starts) >= local_min_count
                ]
            ]
            >> 8
        )
        word_indices, masks = plan.filter_bits(
            frequent_hashes | bucket["bucket"][0].as_py() << 32
        )
        return pa.table({"word": word_indices, "bits": masks})

    packed_counts = shard.select("lang", "text").mapInArrow(
        count_slices, "bucket bigint, hashes binary, counts binary"
    )
    return packed_counts.groupBy("bucket").applyInArrow(
        select_frequent_hashes, "word bigint, bits bigint"
    )


def _union(found: list[DataFrame], plan: _CountConfig) -> np.ndarray:
    """Merge all shards' candidates into one Bloom filter, assembled from chunks built by tasks."""

    def build_chunk(words: pa.Table) -> pa.Table:
        chunk = np.zeros(_FILTER_WORDS_PER_TASK, np.int64)
        chunk[words["word"].to_numpy() % _FILTER_WORDS_PER_TASK] = words["bits"]
        return pa.table({"stretch": words["stretch"][:1], "content": [chunk.tobytes()]})

    shape = (
        math.ceil(plan.filter_words / _FILTER_WORDS_PER_TASK),
        _FILTER_WORDS_PER_TASK,
    )
    bloom_filter = np.zeros(shape, np.int64)
    if found:
        chunks = (
            reduce(DataFrame.union, found)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .withColumn("stretch", floor(col("word") / _FILTER_WORDS_PER_TASK))
            .groupBy("stretch")
            .applyInArrow(build_chunk, "stretch bigint, content binary")
        )
        for chunk_index, content in chunks.collect():
            bloom_filter[chunk_index] = np.frombuffer(content, np.int64)
    return bloom_filter.ravel()


def _count_candidates(
    texts: DataFrame,
    candidates: Broadcast[np.ndarray],
    min_count: int,
    plan: _CountConfig,
) -> DataFrame:
    """Count candidates by their text, pre-aggregating per slice and then summing per bucket."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text", _SLICE_BYTES):
            phrases = _PhraseBatch(batch)
            batch_counts = pa.concat_tables(
                _count_batch_candidates(phrases, candidates.value, plan)
            )
            order = np.argsort(group_ids := batch_counts["group"].to_numpy())
            group_offsets = run_offsets(group_ids[order])
            bucket, language = np.divmod(
                group_ids[order[group_offsets[:-1]]], len(phrases.languages)
            )
            phrase_lists = to_list_array(
                batch_counts["phrase"].take(order).combine_chunks(), group_offsets
            )
            counts = batch_counts["count_all"].to_numpy()[order].astype(np.int32)
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "lang": phrases.languages.take(language),
                    "phrases": pc.binary_join(phrase_lists, b"\n"),
                    "counts": to_list_array(counts, group_offsets),
                }
            )

    def select_frequent_phrases(bucket: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            {
                "lang": bucket["lang"].take(pc.list_parent_indices(bucket["counts"])),
                "phrase": pc.list_flatten(pc.split_pattern(bucket["phrases"], b"\n")),
                "count": pc.list_flatten(bucket["counts"]),
            }
        )
        by_phrase = partial_counts.group_by(["lang", "phrase"], use_threads=False)
        totals = by_phrase.aggregate([("count", "sum")]).rename_columns(
            partial_counts.column_names
        )
        return totals.filter(pc.greater_equal(totals["count"], min_count))

    packed_counts = texts.select("lang", "text").mapInArrow(
        count_slices, "bucket bigint, lang string, phrases binary, counts array<int>"
    )
    counts = packed_counts.groupBy("bucket").applyInArrow(
        select_frequent_phrases, "lang string, phrase binary, count bigint"
    )
    return counts.withColumn("phrase", col("phrase").cast("string"))


def _count_batch_candidates(
    phrases: _PhraseBatch, candidates: np.ndarray, plan: _CountConfig
) -> Iterator[pa.Table]:
    """Yield (group, phrase, count_all) per length from 0; `group` encodes bucket and language."""
    num_languages = len(phrases.languages)
    words = phrases.spellings()
    word_totals = np.bincount(phrases.language, minlength=num_languages)
    columns = ["group", "phrase", "count_all"]
    yield pa.table(
        [np.arange(num_languages), [b""] * num_languages, word_totals], columns
    )
    for length, (starts, keys) in enumerate(phrases.keys(plan), 1):
        word_indices, masks = plan.filter_bits(keys)
        hits = np.flatnonzero(candidates[word_indices] & masks == masks)
        starts, bucket = starts[hits], (keys[hits] >> 32).view(np.int64)
        phrase_words = (words.take(starts + offset) for offset in range(length))
        phrase = pc.binary_join_element_wise(*phrase_words, b" ")
        occurrences = pa.table(
            {
                "group": bucket * num_languages + phrases.language[starts],
                "phrase": phrase,
            }
        )
        by_phrase = occurrences.group_by(occurrences.column_names, use_threads=False)
        yield pa.table(by_phrase.aggregate([([], "count_all")]).columns, columns)
