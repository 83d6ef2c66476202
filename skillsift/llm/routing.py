"""Split texts into fragments and assign routing keys so that equal byte strings share a route.

Each window of the requested length has an anchor (minimizer): its shorter substring with the
minimum hash. Windows whose anchor occurs in no other document are dropped. The rest are routed by
their anchor's first occurrence, which keeps a copied passage intact and co-located with its source.

There are too many anchors to shuffle as individual rows. Texts are hash-partitioned into groups of
bounded size, and each group packs its distinct anchors into one row per bucket. Regardless of an
anchor's frequency, a bucket receives it at most twice from each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from skillsift.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    TextBatch,
    sliding_uint64,
    compute_minimizers,
    segment_ids,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from skillsift.llm.steps import group_count
from skillsift.operators.staging import stage

_ANCHORS_PER_GROUP = 500_000
_ROUTE_BYTES = 256
_STRINGS_PER_FRAGMENT = 2 * _ROUTE_BYTES
_HASH_BATCH_SIZE = 1 << 16

_ROUTE_REQUEST_DTYPE = np.dtype([("anchor", "<u8"), ("cell", "<u2")])
_ROUTE_RESPONSE_DTYPE = np.dtype([("anchor", "<u8"), ("route", "<i8")])


def route_fragments(chunks_df: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split `chunks_df` (owner, doc_id, offset, data) into fragments and add a `route` column.

    If two documents share a string of `length` bytes, all of its occurrences fall in fragments
    with the same route. A route covers the anchors of about 256 bytes of one text.
    """
    total_bytes = chunks_df.agg(F.sum(octet_length("data"))).first()[0]
    num_groups = group_count(
        chunks_df, total_bytes, _ANCHORS_PER_GROUP * (length - anchor_length + 2) // 2
    )
    group_id = pmod(xxhash64("owner", "doc_id", "offset"), lit(num_groups))
    grouped_df = chunks_df.withColumn("group", group_id)

    def request_routes(rows: pa.Table) -> pa.Table:
        return _build_route_requests(
            rows,
            *_compute_anchors(rows["data"], length, anchor_length),
            buckets=num_groups,
        )

    def split_into_fragments(rows: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return rows.drop_columns("group")[:0].append_column(
                "route", pa.array([], pa.int64())
            )
        return _build_fragments(
            rows,
            *_compute_anchors(rows["data"], length, anchor_length),
            responses,
            length,
        )

    responses_df = stage(
        grouped_df.groupBy("group")
        .applyInArrow(request_routes, "bucket bigint, packed binary, group bigint")
        .groupBy("bucket")
        .applyInArrow(_resolve_routes, "group bigint, packed binary")
    )
    schema = f"{chunks_df.schema.toDDL()}, route bigint"
    return (
        grouped_df.groupBy("group")
        .cogroup(responses_df.groupBy("group"))
        .applyInArrow(split_into_fragments, schema)
    )


def _compute_anchors(
    data: pa.ChunkedArray, length: int, anchor_length: int
) -> tuple[np.ndarray, Spans]:
    """Return the anchors of all texts and, for each anchor, the range of its windows' starts."""
    batch_results = []
    for row_slice in iter_slices(data, _HASH_BATCH_SIZE):
        texts = TextBatch.of(data[row_slice])
        hashes = _substring_hashes(texts.data, anchor_length)
        anchors, spans = compute_minimizers(
            hashes, texts.offsets, anchor_length, length
        )
        batch_results.append(
            (anchors, spans.row + row_slice.start, spans.start, spans.end)
        )
    anchors, *spans = map(np.concatenate, zip(*batch_results))
    return anchors, Spans(*spans)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    chunks = sliding_uint64(data) << 8 * max(8 - length, 0)
    chunks *= GOLDEN_RATIO_64
    chunks ^= chunks >> 32
    count = max(len(data) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += chunks[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _build_route_requests(
    rows: pa.Table, anchors: np.ndarray, spans: Spans, buckets: int
) -> pa.Table:
    """Emit each anchor in a group with its first position, twice if multiple documents have it."""
    order = np.argsort(anchors)
    run_starts = run_offsets(anchors[order])[:-1]
    doc_ids = rows["doc_id"].to_numpy()[spans.row[order]]
    copies = 1 + (
        np.minimum.reduceat(doc_ids, run_starts)
        < np.maximum.reduceat(doc_ids, run_starts)
    )
    positions = TextBatch.of(rows["data"]).offsets[spans.row] + spans.start
    selected = np.repeat(np.minimum.reduceat(order, run_starts), copies)
    requests = np.rec.fromarrays(
        [anchors[selected], positions[selected] // _ROUTE_BYTES],
        dtype=_ROUTE_REQUEST_DTYPE,
    )
    packed = _pack_records(
        "bucket", (requests["anchor"] >> 32) * buckets >> 32, requests
    )
    return packed.append_column("group", pa.repeat(rows["group"][0], packed.num_rows))


def _resolve_routes(rows: pa.Table) -> pa.Table:
    """Assign routes to anchors requested more than once, packed by requesting group."""
    requests, row_idx = _unpack_records(rows, _ROUTE_REQUEST_DTYPE)
    order = np.argsort(requests["anchor"].copy())
    sizes = np.diff(run_offsets(requests["anchor"][order]))
    shared_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    group_ids = rows["group"].to_numpy()[row_idx[shared_idx]]
    routes = np.minimum.reduceat(
        group_ids << 16 | requests["cell"][shared_idx], np.cumsum(sizes) - sizes
    )
    responses = np.rec.fromarrays(
        [requests["anchor"][shared_idx], np.repeat(routes, sizes)],
        dtype=_ROUTE_RESPONSE_DTYPE,
    )
    group_order = np.argsort(group_ids, kind="stable")
    return _pack_records("group", group_ids[group_order], responses[group_order])


def _build_fragments(
    rows: pa.Table,
    anchors: np.ndarray,
    spans: Spans,
    packed_responses: pa.Table,
    length: int,
) -> pa.Table:
    """Merge adjacent windows with the same route into fragments of bounded length."""
    responses, _ = _unpack_records(packed_responses, _ROUTE_RESPONSE_DTYPE)
    shared_anchors, first_idx = np.unique(responses["anchor"], return_index=True)
    anchor_idx = np.searchsorted(shared_anchors, anchors) % len(shared_anchors)
    is_shared = shared_anchors[anchor_idx] == anchors
    spans = spans.where(is_shared)
    routes = responses["route"][first_idx][anchor_idx[is_shared]]

    bounds = run_offsets(spans.row, routes, np.cumsum(~is_shared)[is_shared])
    start = spans.start[bounds[:-1]]
    end = spans.end[bounds[1:] - 1]
    fragment_counts = -(-(end - start) // _STRINGS_PER_FRAGMENT)
    run_idx = segment_ids(fragment_counts)
    start = start[run_idx] + concat_ranges(0, fragment_counts) * _STRINGS_PER_FRAGMENT
    end = np.minimum(start + _STRINGS_PER_FRAGMENT, end[run_idx]) + length - 1
    row_idx = spans.row[bounds[run_idx]]
    texts = TextBatch.of(rows["data"])
    return pa.table(
        {
            "owner": rows["owner"].take(row_idx),
            "doc_id": rows["doc_id"].take(row_idx),
            "offset": (rows["offset"].to_numpy()[row_idx] + start).astype(np.int32),
            "data": texts.excerpts(
                texts.offsets[row_idx] + start, texts.offsets[row_idx] + end
            ).to_arrow(),
            "route": routes[bounds[run_idx]],
        }
    )


def _pack_records(
    key_column: str, sorted_keys: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialize records into one binary row per key."""
    bounds = run_offsets(sorted_keys)
    packed = TextBatch(
        np.frombuffer(records.tobytes(), np.uint8), bounds * records.itemsize
    )
    return pa.table(
        {
            key_column: sorted_keys[bounds[:-1]].astype(np.int64),
            "packed": packed.to_arrow(),
        }
    )


def _unpack_records(rows: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the deserialized records and the source row index of each."""
    packed = TextBatch.of(rows["packed"])
    return packed.data.view(dtype), segment_ids(
        np.diff(packed.offsets) // dtype.itemsize
    )
