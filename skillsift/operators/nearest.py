"""Approximate nearest neighbour search by dot product, among points with low word overlap.

The index has about sqrt(n) cells for n points. Each point is assigned to its closest centre and
probes the cells of its few closest centres (Chierichetti et al., "Finding near neighbors through
cluster pruning", 2007). The number of probes is tuned on a sample against exact search. Points are
compared in tiles of bounded size, so a skewed cell is spread across tasks. Queries that find too
few neighbours fall back to exact search.

Each cell is split into blocks with global IDs (the `places` column), and nearby cells get
consecutive IDs. A range of IDs forms a block group (the `district` column). A vector is shuffled
once per block group that it probes, rather than once per cell.

Points have a unique numeric `id`, a unit `vector`, and a non-empty array of distinct `words`.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from skillsift.operators.ranking import top_per_group
from skillsift.operators.sieve import semi_join
from skillsift.operators.staging import stage, stage_with_count
from skillsift.session import ship_package

TARGET_RECALL = 0.97
BLOCK_POINTS = 1_024

# Capped because the centres are broadcast. Beyond _MAX_CELLS ** 2 points, the cells grow instead.
_MAX_CELLS = 1 << 16

_INITIAL_PROBES = 8
_ATTRACTION_DECAY = 0.8
_RECALL_SAMPLE_QUERIES = 200
_SCORE_BATCH_SIZE = 1 << 22
_TOLERANCE = 1e-6
_POINT_COLUMNS = ["id", "vector", "words", "places"]
_PAIR_SCHEMA = "id bigint, neighbour bigint, score double"
_PAIR_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour": pa.int64(), "score": pa.float64()}
)

# The number of block groups exceeds this only once each group reaches a tile's per-side block limit.
_BLOCK_GROUPS = 24
_BLOCKS_PER_TILE = 128


class NeighbourResult(NamedTuple):
    """Neighbour pairs (id, neighbour, score, rank_no) and their recall, measured on a sample."""

    pairs: DataFrame
    recall: float


class _SearchConfig(NamedTuple):
    count: int
    max_overlap: Fraction
    block_points: int


def nearest_neighbours(
    points: DataFrame,
    count: int,
    max_overlap: Fraction,
    target_recall: float = TARGET_RECALL,
    block_points: int = BLOCK_POINTS,
) -> NeighbourResult:
    """Find up to `count` nearest neighbours for each point.

    Only pairs whose words have a Jaccard similarity below `max_overlap` are considered.
    `points` is read many times, so it should be staged.
    """
    config = _SearchConfig(count, max_overlap, block_points)
    num_points = points.count()
    centres = sample_vectors(points, min(math.isqrt(num_points) + 1, _MAX_CELLS))
    assigned = stage(
        points.withColumn("cell", closest_centres(points, centres, 1)["cells"][0])
    )
    block_counts = np.zeros(len(centres), np.int64)
    for cell, cell_size in assigned.groupBy("cell").count().collect():
        block_counts[cell] = math.ceil(cell_size / block_points)
    cell_order = _order_cells_by_proximity(centres)
    block_offsets = np.zeros_like(block_counts)
    block_offsets[cell_order] = (
        np.cumsum(block_counts[cell_order]) - block_counts[cell_order]
    )
    entries = assigned.withColumn(
        "places",
        _select_probe_blocks(array("cell"), "block", 1, block_offsets, block_counts),
    )
    avg_blocks_per_cell = math.ceil(num_points / max(len(centres), 1) / block_points)

    def find_top_k(
        queries: DataFrame, num_queries: int, candidates: DataFrame, num_blocks: int
    ) -> DataFrame:
        if num_queries <= _RECALL_SAMPLE_QUERIES:
            pairs = _compare_in_scan(queries, candidates, config)
        else:
            pairs = _compare_in_tiles(queries, candidates, num_blocks, config)
        return top_per_group(pairs, ["id"], [desc("score"), "neighbour"], count)

    def search_approx(
        queries: DataFrame, num_queries: int, probe_factor: int
    ) -> DataFrame:
        """Probe the closest cells. Oversized cells hold near-duplicates, so a subset is enough."""
        cells = closest_centres(points, centres, probe_factor * _INITIAL_PROBES)[
            "cells"
        ]
        probe_blocks = _select_probe_blocks(
            cells,
            "visit",
            4 * probe_factor * avg_blocks_per_cell,
            block_offsets,
            block_counts,
        )
        return find_top_k(
            queries.withColumn("places", probe_blocks),
            num_queries,
            entries,
            int(block_counts.sum()),
        )

    def search_exact(queries: DataFrame, num_queries: int) -> DataFrame:
        num_blocks = num_points // block_points + 1
        full_scan_queries = queries.withColumn(
            "places", sequence(lit(0), lit(num_blocks - 1))
        )
        candidates = points.withColumn(
            "places", array(pmod(_sampling_hash("block"), lit(num_blocks)))
        )
        return find_top_k(full_scan_queries, num_queries, candidates, num_blocks)

    sample_queries, sample_size = stage_with_count(
        points.orderBy(_sampling_hash("test")).limit(_RECALL_SAMPLE_QUERIES)
    )
    ground_truth, probe_factor = (
        _scores_by_id(search_exact(sample_queries, sample_size)),
        1,
    )
    while _compute_recall(
        search_approx(sample_queries, sample_size, probe_factor), ground_truth
    ) < target_recall and probe_factor < len(centres):
        probe_factor *= 2

    neighbours = stage(search_approx(points, num_points, probe_factor))
    kth_neighbours = neighbours.where(col("rank_no") == count)
    incomplete_ids, incomplete_count = stage_with_count(
        points.select("id").join(kth_neighbours, "id", "left_anti")
    )
    if incomplete_count:
        fallback_queries = stage(semi_join(points, incomplete_ids, ["id"]))
        neighbours = stage(
            neighbours.join(fallback_queries, "id", "left_anti").unionByName(
                search_exact(fallback_queries, incomplete_count)
            )
        )
    return NeighbourResult(
        neighbours,
        _compute_recall(
            neighbours.join(sample_queries, "id", "left_semi"), ground_truth
        ),
    )


def sample_vectors(points: DataFrame, count: int) -> np.ndarray:
    """Return the vectors of at most `count` points, sampled by a hash of their content."""
    return as_matrix(
        points.orderBy(_sampling_hash("sample"))
        .limit(count)
        .select("vector")
        .toArrow()[0]
    )


def closest_centres(points: DataFrame, centres: np.ndarray, count: int) -> Column:
    """Return the `count` closest `cells`, best first, and the `top` score for each `vector`."""
    ship_package(points.sparkSession)
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)
    count, batch_size = (
        min(count, len(centres)),
        _SCORE_BATCH_SIZE // max(len(centres), 1) + 1,
    )

    @arrow_udf("cells array<bigint>, top double")
    def find_closest_cells(vectors: pa.Array) -> pa.Array:
        cells, top_scores = [], []
        for start in range(0, len(vectors), batch_size):
            # Round so that identical vectors get the same scores in every batch.
            scores = (
                as_matrix(vectors[start : start + batch_size])
                @ broadcast_centres.value.T
            ).round(9)
            top_cells = np.argpartition(-scores, count - 1)[:, :count]
            order = np.argsort(-np.take_along_axis(scores, top_cells, 1), kind="stable")
            cells.append(np.take_along_axis(top_cells, order, 1))
            top_scores.append(scores.max(axis=1))
        fields = [as_lists(np.concatenate(cells)), np.concatenate(top_scores)]
        return pa.StructArray.from_arrays(fields, ["cells", "top"])

    return find_closest_cells("vector")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sampling_hash(seed: str) -> Column:
    return xxhash64(lit(seed), "words")


def _order_cells_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order cells greedily, always picking the unvisited cell closest to the last few picked."""
    cell_order = np.zeros(len(centres), np.int64)
    affinity = np.zeros(len(centres))
    for step in range(len(centres)):
        cell_order[step] = cell = affinity.argmax()
        affinity = _ATTRACTION_DECAY * affinity + centres @ centres[cell]
        affinity[cell] = -np.inf
    return cell_order


def _select_probe_blocks(
    cells: Column,
    lot: str,
    max_blocks: int,
    block_offsets: np.ndarray,
    block_counts: np.ndarray,
) -> Column:
    """Return up to `max_blocks` block IDs per cell. A hash seeded with `lot` picks the first."""

    @arrow_udf("array<int>")
    def select_blocks(cell_lists: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = as_matrix(cell_lists)
        probe_counts = np.minimum(block_counts[cell_ids], max_blocks)
        cell_ids = np.repeat(cell_ids, probe_counts.ravel())
        start_hashes = np.repeat(hashes, probe_counts.sum(axis=1))
        steps = np.arange(len(cell_ids)) - np.repeat(
            probe_counts.cumsum() - probe_counts.ravel(), probe_counts.ravel()
        )
        block_ids = (
            block_offsets[cell_ids]
            + (start_hashes % block_counts[cell_ids] + steps) % block_counts[cell_ids]
        )
        output_offsets = np.append(0, probe_counts.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            output_offsets.astype(np.int32), block_ids.astype(np.int32)
        )

    return select_blocks(cells, _sampling_hash(lot))


def _compare_in_scan(
    queries: DataFrame, entries: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Compare a small query set with each partition of `entries`, to avoid shuffling them."""
    query_table = queries.select(*_POINT_COLUMNS).toArrow()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_by_block(
                query_table, pa.table(batch), config
            ).to_batches()

    return entries.select(*_POINT_COLUMNS).mapInArrow(compare_batches, _PAIR_SCHEMA)


def _compare_in_tiles(
    queries: DataFrame, entries: DataFrame, num_blocks: int, config: _SearchConfig
) -> DataFrame:
    """Compare each block group's queries with its entries, salting queries to bound tile size."""
    blocks_per_group = min(num_blocks // _BLOCK_GROUPS + 1, _BLOCKS_PER_TILE)

    def get_block_group(block_id: Column) -> Column:
        return floor(block_id / blocks_per_group)

    def explode_block_groups(df: DataFrame) -> DataFrame:
        block_groups = explode_outer(
            array_distinct(transform("places", get_block_group))
        )
        blocks_in_group = F.filter(
            "places", lambda block_id: get_block_group(block_id) == col("district")
        )
        return df.withColumn("district", block_groups).withColumn(
            "places", blocks_in_group
        )

    salt_counts = ceil(F.count("*") / (_BLOCKS_PER_TILE * config.block_points)).alias(
        "lots"
    )
    salt_counts = broadcast(
        stage(explode_block_groups(queries).groupBy("district").agg(salt_counts))
    )

    def assign_tiles(df: DataFrame, lot: Column, is_query: bool) -> DataFrame:
        tag_cols = lot.alias("lot"), lit(is_query).alias("is_query")
        return (
            explode_block_groups(df)
            .join(salt_counts, "district")
            .select("district", *tag_cols, *_POINT_COLUMNS)
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_query = pc.field("is_query")
        return _compare_by_block(tile.filter(is_query), tile.filter(~is_query), config)

    tiles = assign_tiles(queries, pmod(_sampling_hash("lot"), "lots"), True).union(
        assign_tiles(entries, explode(sequence(lit(0), col("lots") - 1)), False)
    )
    return tiles.groupBy("district", "lot").applyInArrow(compare_tile, _PAIR_SCHEMA)


def _compare_by_block(
    queries: pa.Table, entries: pa.Table, config: _SearchConfig
) -> pa.Table:
    """Return each query's top neighbours among the entries in the blocks it probes (`places`)."""
    queries = queries.combine_chunks()
    entries = entries.sort_by("id").combine_chunks()
    queries_by_block = _group_rows_by_block(queries)
    entries_by_block = _group_rows_by_block(entries)
    results = [_PAIR_ARROW_SCHEMA.empty_table()]
    for block_id in queries_by_block.keys() & entries_by_block.keys():
        block_entries = entries.take(entries_by_block[block_id])
        for start in range(0, len(queries_by_block[block_id]), config.block_points):
            query_batch = queries.take(
                queries_by_block[block_id][start : start + config.block_points]
            )
            results.append(
                _score_neighbours(query_batch, block_entries, config).cast(
                    _PAIR_ARROW_SCHEMA
                )
            )
    order = [("id", "ascending"), ("score", "descending"), ("neighbour", "ascending")]
    pairs = pa.concat_tables(results).sort_by(order)
    ids = pairs["id"].to_numpy()
    return pairs.filter(np.arange(len(ids)) - np.searchsorted(ids, ids) < config.count)


def _group_rows_by_block(points: pa.Table) -> dict[int, np.ndarray]:
    block_lists = points["places"].combine_chunks()
    block_ids = block_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(block_lists).to_numpy()
    order = np.argsort(block_ids, kind="stable")
    unique_block_ids, starts = np.unique(block_ids[order], return_index=True)
    return dict(
        zip(unique_block_ids.tolist(), np.split(row_indices[order], starts[1:]))
    )


def _score_neighbours(
    queries: pa.Table, entries: pa.Table, config: _SearchConfig
) -> pa.Table:
    query_words, entry_words = (
        table["words"].combine_chunks() for table in (queries, entries)
    )
    encoded_words = entry_words.flatten().dictionary_encode()
    unknown_word_id = len(encoded_words.dictionary)
    has_word = np.zeros((unknown_word_id + 1, len(entries)), np.uint8)
    has_word[encoded_words.indices, pc.list_parent_indices(entry_words)] = 1
    query_word_ids = (
        pc.index_in(query_words.flatten(), encoded_words.dictionary)
        .fill_null(unknown_word_id)
        .to_numpy()
    )
    query_sizes = query_words.value_lengths().to_numpy()
    word_ids_by_query = np.split(query_word_ids, np.cumsum(query_sizes)[:-1])
    intersection_sizes = np.array(
        [
            has_word[word_ids].sum(axis=0, dtype=np.int64)
            for word_ids in word_ids_by_query
        ]
    )
    union_sizes = (
        query_sizes[:, None]
        + entry_words.value_lengths().to_numpy()
        - intersection_sizes
    )

    scores = as_matrix(queries["vector"]) @ as_matrix(entries["vector"]).T
    scores[
        intersection_sizes * config.max_overlap.denominator
        >= union_sizes * config.max_overlap.numerator
    ] = -np.inf
    top_indices = np.argsort(-scores, kind="stable")[:, : config.count]
    query_indices, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, 1))
    )
    entry_indices = top_indices[query_indices, ranks]
    columns = [
        queries["id"].take(query_indices),
        entries["id"].take(entry_indices),
        scores[query_indices, entry_indices],
    ]
    return pa.table(columns, ["id", "neighbour", "score"])


def _scores_by_id(pairs: DataFrame) -> dict[int, list[float]]:
    scores = defaultdict(list)
    for id_, score in pairs.select("id", "score").collect():
        scores[id_].append(score)
    return scores


def _compute_recall(pairs: DataFrame, ground_truth: dict[int, list[float]]) -> float:
    """Compute recall, where a hit scores at least as high as the query's worst true neighbour."""
    retrieved_scores = _scores_by_id(pairs)
    hits = sum(
        score >= min(ground_truth[id_]) - _TOLERANCE
        for id_ in ground_truth
        for score in retrieved_scores[id_]
    )
    return hits / sum(map(len, ground_truth.values())) if ground_truth else 1.0
