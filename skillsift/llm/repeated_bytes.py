"""Deduplicate byte substrings across documents using run-length compressed suffix indexes.

A corpus-wide index would not fit on one machine, so candidate fragments are partitioned into small
shards that colocate all occurrences of a substring. These shards are highly repetitive, which suits
a run-length index. Each task indexes a shard, streams its matching statistics, and marks the long
matches that also occur in a document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skillsift.llm.arrays import (
    Spans,
    TextBatch,
    segment_ids,
    run_offsets,
    sliced_udf,
    to_struct_array,
)
from skillsift.llm.columns import (
    SPANS_TYPE,
    attach,
    digest,
    select_keyed_texts,
    let,
    span,
)
from skillsift.llm.routing import route_fragments
from skillsift.llm.run_length_index import RunLengthIndex
from skillsift.llm.steps import group_count, settled
from skillsift.operators.staging import stage, stage_with_count, stage_with_metrics
from skillsift.session import ship_package

SHARD_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Add `kept_bytes`, `n_bytes`, `n_removed` and `removed_spans` (maximal byte ranges).

    A byte of UTF-8 text is removed if it is part of a `length`-byte substring that also occurs in a
    document with a smaller id. Matches are computed on the original input and never span documents.
    A removal may split a character, so the output is binary. `shard_bytes` is the target size of
    one index, and long texts are split into overlapping segments of `segment_bytes`; neither
    affects the result.

    Null is treated as empty text, and texts shorter than `length` bytes are unchanged. Duplicates
    within a document, or among rows with the same id, are ignored. Rows with a null id are left
    intact and do not affect other rows. Empty input gives empty output. Other columns are preserved
    unless their names collide with an output column.
    """
    ship_package(docs.sparkSession)
    segments = _split_into_segments(select_keyed_texts(docs), length, segment_bytes)
    spans = _find_repeated_spans(segments, length, (length + 1) // 2, shard_bytes)
    schema = f"kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    remove_spans = sliced_udf(_remove_byte_spans, schema)
    return attach(
        docs,
        spans.withColumnRenamed("owner", "text_hash"),
        lambda match: remove_spans(col("text").cast("binary"), match["spans"]),
    )


def _split_into_segments(texts: DataFrame, length: int, step: int) -> DataFrame:
    """Split texts into overlapping (owner, doc_id, offset, data) segments.

    Every window of `length` bytes is contained in exactly one segment.
    """

    def build_segments(data: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            chunk = substring(data, offset + 1, step + length - 1)
            return struct(offset.alias("offset"), chunk.alias("data"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(step)), build_segment
        )

    segments = let(col("text").cast("binary"), build_segments)
    return texts.where(octet_length("text") >= length).select(
        col("text_hash").alias("owner"), "doc_id", inline(segments)
    )


@settled
def _find_repeated_spans(
    pieces: DataFrame, length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return (owner, doc_id, spans) with the byte ranges that also occur in an earlier document.

    Identical fragments are deduplicated and indexed under their smallest document id. A common
    passage in many different contexts can still skew a route. Those fragments are rerouted with
    full-length anchors, which limits each route to a few hundred distinct substrings.
    """
    fragments = stage(
        route_fragments(pieces, length, anchor_length).withColumns(
            {"digest": digest("data"), "size": F.length("data")}
        )
    )
    distinct, metrics = stage_with_metrics(
        fragments.groupBy("route", col("digest").alias("owner"), "data").agg(
            F.min("doc_id").alias("doc_id")
        ),
        size=F.sum(F.length("data")),
    )
    rerouted = None
    if anchor_length < length:
        route_sizes = distinct.groupBy("route").agg(
            F.sum(F.length("data")).alias("load")
        )
        skewed_routes, n_skewed = stage_with_count(
            route_sizes.where(col("load") > 4 * shard_bytes)
        )
        if n_skewed:
            to_reroute = distinct.join(skewed_routes, "route", "left_semi")
            to_reroute = stage(
                to_reroute.select("owner", "doc_id", lit(0).alias("offset"), "data")
            )
            rerouted_spans = _find_repeated_spans(
                to_reroute, length, length, shard_bytes
            )
            rerouted = to_reroute.select("owner", "doc_id").join(
                rerouted_spans, ["owner", "doc_id"], "left"
            )
            distinct = distinct.join(skewed_routes, "route", "left_anti")
    matches = _match_fragments_by_shard(
        distinct, length, group_count(distinct, metrics["size"], shard_bytes)
    )
    matches = stage(matches if rerouted is None else matches.unionByName(rerouted))

    full_span = array(span(lit(0), col("size")))
    spans = when(col("doc_id") > col("first_id"), full_span).otherwise(col("spans"))
    offset = col("offset")
    absolute_spans = transform(
        spans, lambda s: span(offset + s["start"], offset + s["end"])
    )
    return (
        fragments.join(matches.toDF("digest", "first_id", "spans"), "digest")
        .groupBy("owner", "doc_id")
        .agg(flatten(collect_list(absolute_spans)).alias("spans"))
    )


def _match_fragments_by_shard(
    fragments: DataFrame, length: int, n_shards: int
) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        spans = _find_long_matches(
            TextBatch.of(shard["data"]), shard["doc_id"].to_numpy(), length
        )
        return shard.select(["owner", "doc_id"]).append_column(
            "spans", spans.to_arrow(len(shard))
        )

    return (
        fragments.withColumn("shard", pmod(xxhash64("route"), lit(n_shards)))
        .drop("route")
        .groupBy("shard")
        .applyInArrow(match_shard, f"owner binary, doc_id bigint, spans {SPANS_TYPE}")
    )


def _find_long_matches(texts: TextBatch, doc_ids: np.ndarray, length: int) -> Spans:
    """Return the spans of `length`-byte substrings that also occur in a text with a smaller id.

    Match pointers link all occurrences of a substring. Pointer jumping resolves them to a common
    root, which is used to find the smallest document id.
    """
    index = RunLengthIndex(texts)
    pointers, lengths = index.matching_statistics(cap=length)
    linked = np.flatnonzero(lengths == length)
    root = np.arange(len(pointers))
    root[linked], active = pointers[linked], linked
    while len(active := active[root[root[active]] != root[active]]):
        root[active] = root[root[active]]
    row = segment_ids(np.diff(index.offsets))
    doc_id, first_id = doc_ids[row], doc_ids[row]
    np.minimum.at(first_id, root[linked], doc_id[linked])
    is_repeat = doc_id > first_id[root]
    bounds = run_offsets(is_repeat)
    start = bounds[:-1]
    end = bounds[1:] + length - 1
    row = row[bounds[:-1]]
    return Spans(row, start - index.offsets[row], end - index.offsets[row]).where(
        is_repeat[start]
    )


def _remove_byte_spans(content: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = TextBatch.of(content)
    removed = Spans.merged(spans)
    text_start = texts.offsets[removed.row]
    remaining = texts.without(
        removed.row, text_start + removed.start, text_start + removed.end
    )
    return to_struct_array(
        kept_bytes=remaining.to_arrow(),
        n_bytes=np.diff(texts.offsets),
        n_removed=np.diff(texts.offsets - remaining.offsets),
        removed_spans=removed.to_arrow(len(content)),
    )
