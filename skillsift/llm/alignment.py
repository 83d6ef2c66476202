"""Align the tokens of two tokenizers by byte offset and count the linked token id pairs.

The first pass aligns every text and counts the linked id pairs in each batch. A minimal perfect
hash maps the distinct pairs to consecutive slots, so each task accumulates its counts in one dense
vector and the vectors are summed by tree aggregation. The second pass realigns the texts and looks
up their link counts. Texts and tokens are never shuffled or persisted.

The hash is broadcast, so it holds only a bounded number of the most frequent pairs. It verifies its
keys, and any pairs it doesn't contain fall back to shuffle-based aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    sha2,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from skillsift.llm.arrays import iter_sliced_batches, sliced_udf, to_struct_array
from skillsift.llm.columns import attach, null_to_empty, with_struct_fields
from skillsift.llm.perfect_hash import PerfectHash
from skillsift.llm.pieces import read_model_file
from skillsift.llm.tokenizer_pair import TokenizerFiles, tokenizer_pair
from skillsift.operators.staging import stage
from skillsift.session import ship_package

MAX_HASHED_PAIRS = 1 << 21

_SLICE_BYTES = 4 << 20
_PAIR_COUNTS_SCHEMA = "pair bigint, count bigint"
_B_ID_MASK = (1 << 32) - 1


class HashedCounts(NamedTuple):
    """Pair counts indexed by perfect hash slot, and the maximum count for each B id."""

    index: PerfectHash
    counts: np.ndarray
    highest: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and whether it is its B id's maximum; (0, False) if unknown."""
        counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        slots = self.index.slots(pairs)
        known = np.flatnonzero(slots >= 0)
        counts[known] = self.counts[slots[known]]
        is_best[known] = counts[known] == self.highest[pairs[known] & _B_ID_MASK]
        return counts, is_best


class LinkCounts(NamedTuple):
    """Link counts per id pair. `rare` holds (pair, count, is_best) for any unhashed pairs."""

    hashed: Broadcast[HashedCounts]
    rare: DataFrame | None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return (a_id, b_id, count, is_best) for all pairs, mapping vocabulary A to B."""
        pairs = self.hashed.value.index.keys
        arrow_table = pa.table(
            [pairs, *self.hashed.value.look_up(pairs)], ["pair", "count", "is_best"]
        )
        counts_df = spark.createDataFrame(arrow_table)
        counts_df = counts_df if self.rare is None else counts_df.unionByName(self.rare)
        a_id = shiftright("pair", 32).cast("int").alias("a_id")
        return counts_df.select(a_id, _b_id(), "count", "is_best")


def load_tokenizers(
    spark: SparkSession, byte_level_path: str, sentence_piece_path: str
) -> Broadcast[TokenizerFiles]:
    """Broadcast tokenizers A (a `tokenizers` byte-level BPE file) and B (a SentencePiece model)."""
    ship_package(spark)
    files = TokenizerFiles(
        read_model_file(byte_level_path), read_model_file(sentence_piece_path)
    )
    return spark.sparkContext.broadcast(files)


def count_links(
    docs: DataFrame,
    tokenizers: Broadcast[TokenizerFiles],
    max_hashed: int = MAX_HASHED_PAIRS,
) -> LinkCounts:
    """Count the links in the full `text` of every row, including duplicate rows.

    `max_hashed` only limits the broadcast size (17 bytes per pair). It doesn't affect the counts.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text", _SLICE_BYTES):
            aligned = tokenizer_pair(tokenizers.value).align(batch["text"])
            yield from aligned.pair_counts().to_batches()

    sc = docs.sparkSession.sparkContext
    batch_counts = stage(
        docs.select(_space_prefixed_text()).mapInArrow(
            count_batch_pairs, _PAIR_COUNTS_SCHEMA
        )
    )
    pairs, all_hashed = _collect_top_pairs(batch_counts, max_hashed)
    index = sc.broadcast(PerfectHash(pairs))
    counts = _tree_sum(batch_counts, index)
    rare_df = None if all_hashed else _count_unhashed_pairs(batch_counts, index)

    b_ids = index.value.keys & _B_ID_MASK
    candidate_counts = counts
    if rare_df is not None:
        # Only one row per B id is collected here and joined below.
        rare_max = rare_df.groupBy(_b_id()).agg(F.max("count").alias("count")).toArrow()
        b_ids = np.append(b_ids, rare_max["b_id"])
        candidate_counts = np.append(candidate_counts, rare_max["count"])
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, candidate_counts)
    if rare_df is not None:
        max_by_id = pa.table(
            {"b_id": np.arange(len(max_counts)), "highest": max_counts}
        )
        rare_df = rare_df.join(
            docs.sparkSession.createDataFrame(max_by_id), _b_id() == col("b_id")
        )
        rare_df = rare_df.select(
            "pair", "count", (col("count") == col("highest")).alias("is_best")
        )
    return LinkCounts(
        sc.broadcast(HashedCounts(index.value, counts, max_counts)), rare_df
    )


def align_tokens(
    docs: DataFrame, tokenizers: Broadcast[TokenizerFiles], counts: LinkCounts
) -> DataFrame:
    """Add `groups`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` and `count_sum` for each `text`.

    Both tokenizers encode the text with a leading space and no special tokens. `groups` holds all
    token ids, split at shared token boundaries, as `a1,a2|b1;a3|b2,b3` (see `parse_groups`). A link
    is an A token and a B token that share a byte. `count_sum` sums the `counts` of the links' pairs,
    and `n_best` is the number of links whose count is the maximum for their B id, including ties.

    A text that is null or empty, or that either tokenizer fails to round-trip, gets zero counts and
    an empty `groups`. Invalid UTF-8 is replaced first, and texts are never truncated. Duplicate rows
    get identical results, and empty input gives empty output. Other columns pass through unless
    their name collides with an output column.
    """
    hashed = counts.hashed

    def compute_stats(texts: pa.Array) -> pa.StructArray:
        aligned = tokenizer_pair(tokenizers.value).align(texts)
        link_counts, is_best = hashed.value.look_up(aligned.links.values.to_numpy())
        return to_struct_array(
            groups=aligned.written_groups(),
            n_a=aligned.totals(aligned.a_ids),
            n_b=aligned.totals(aligned.b_ids),
            n_groups=aligned.totals(aligned.groups),
            n_links=aligned.totals(aligned.links),
            n_best=aligned.totals(aligned.links, is_best),
            count_sum=aligned.totals(aligned.links, link_counts),
        )

    count_fields = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return_type = ", ".join(
        ["groups string", *(f"{name} bigint" for name in count_fields)]
    )
    stats = sliced_udf(compute_stats, return_type, _SLICE_BYTES)(_space_prefixed_text())
    if counts.rare is None:
        return with_struct_fields(docs, stats)

    def add_rare_counts(rare_counts: Column) -> Column:
        result = stats
        for name in ("n_best", "count_sum"):
            result = result.withField(name, stats[name] + zeroifnull(rare_counts[name]))
        return result

    join_key = {"text_digest": sha2(_space_prefixed_text(), 256)}
    return attach(
        docs,
        _sum_unhashed_links(docs, join_key, tokenizers, counts),
        add_rare_counts,
        join_key,
    )


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse `groups` into an array of structs with token id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (split(substring_index(group, "|", side), ",") for side in (1, -1))
        return struct(a.cast("array<int>").alias("a"), b.cast("array<int>").alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _space_prefixed_text() -> Column:
    text = make_valid_utf8(null_to_empty("text"))
    return when(text == "", "").otherwise(concat(lit(" "), text)).alias("text")


def _b_id() -> Column:
    return col("pair").bitwiseAND(_B_ID_MASK).cast("int").alias("b_id")


def _collect_top_pairs(batch_counts: DataFrame, limit: int) -> tuple[np.ndarray, bool]:
    """Return up to `limit` distinct pairs by maximum per-batch count, and whether all pairs fit."""
    pairs = stage(
        batch_counts.groupBy("pair").agg(floor(log2(F.max("count"))).alias("grade"))
    )
    selected_buckets, remaining = [], limit
    for bucket, size in sorted(pairs.groupBy("grade").count().collect(), reverse=True):
        if (remaining := remaining - size) >= 0:
            selected_buckets.append(bucket)
    top_pairs = (
        pairs.where(col("grade").isin(selected_buckets)).select("pair").toArrow()
    )
    return top_pairs["pair"].to_numpy(), remaining >= 0


def _tree_sum(batch_counts: DataFrame, index: Broadcast[PerfectHash]) -> np.ndarray:
    """Sum the counts for each hash slot using tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(index.value.keys), np.int64)
        for batch in batches:
            slots = index.value.slots(batch["pair"].to_numpy())
            np.add.at(vector, slots[slots >= 0], batch["count"].to_numpy()[slots >= 0])
        yield pa.record_batch({"vector": [vector.tobytes()]})

    rows = batch_counts.mapInArrow(sum_partition, "vector binary").rdd
    vectors = rows.map(lambda row: np.frombuffer(row.vector, np.int64))
    return np.zeros(len(index.value.keys), np.int64) + vectors.treeAggregate(
        0, add, add, depth=4
    )


def _count_unhashed_pairs(
    batch_counts: DataFrame, index: Broadcast[PerfectHash]
) -> DataFrame:
    @arrow_udf("boolean")
    def is_unhashed(pairs: pa.Array) -> pa.Array:
        return pa.array(index.value.slots(pairs.to_numpy()) < 0)

    unhashed_df = batch_counts.where(is_unhashed("pair"))
    return stage(unhashed_df.groupBy("pair").agg(F.sum("count").alias("count")))


def _sum_unhashed_links(
    docs: DataFrame,
    join_key: dict[str, Column],
    tokenizers: Broadcast[TokenizerFiles],
    counts: LinkCounts,
) -> DataFrame:
    """Compute `n_best` and `count_sum` over the unhashed links of each distinct text."""
    hashed = counts.hashed

    def find_unhashed_links(texts: pa.Array) -> pa.ListArray:
        aligned = tokenizer_pair(tokenizers.value).align(texts)
        return aligned.links_by_text(
            hashed.value.index.slots(aligned.links.values.to_numpy()) < 0
        )

    pairs = sliced_udf(find_unhashed_links, "array<bigint>", _SLICE_BYTES)(
        _space_prefixed_text()
    )
    pairs_by_text = stage(
        docs.select(*join_key.values(), pairs).toDF(*join_key, "pairs")
    ).distinct()
    return stage(
        pairs_by_text.select(*join_key, explode("pairs").alias("pair"))
        .join(counts.rare, "pair")
        .groupBy(*join_key)
        .agg(count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
