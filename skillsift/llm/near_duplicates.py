"""Group near-duplicate documents using MinHash LSH with tensored banding.

Each shingle set is sketched as two small collections of partial hashes (parts), and every pair of
one part from each collection is the key of one hash table (Christiani, "Fast locality-sensitive
hashing frameworks", 2019). Sets that share a bucket are candidates, and matches among them are
verified on the full sets.

Candidate pairs are never materialized. The smallest node id in a bucket is its leader, and all
buckets with the same leader form one candidate group. Sets are compared in tiles of bounded size,
and each tile returns only a spanning forest. The first pass puts each candidate in a tile with its
most likely matches, which resolves small groups and connects the bulk of large ones. In unresolved
groups, sets that share too few shingles with other components are pruned, and the rest are compared
wherever the exact filters in `near_misses` allow a match. No match within a bucket is lost.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skillsift.llm.arrays import SLICE_BYTES, release_freed_memory, sliced_udf
from skillsift.llm.columns import (
    ROW_KEY,
    WORD_PATTERN,
    attach,
    apply_preserving_columns,
    select_keyed_texts,
    row_key,
    with_struct_fields,
)
from skillsift.llm.near_misses import assign_blocks, assign_near_miss_tiles
from skillsift.llm.shingles import (
    Tensoring,
    shingle_sets,
    compute_sketches,
    find_tile_roots,
)
from skillsift.llm.steps import settled, keep_duplicate_keys
from skillsift.operators.components import connected_components
from skillsift.operators.ranking import first_per_group
from skillsift.operators.sieve import bitmap_prefilter, bitmap_anti_filter
from skillsift.operators.staging import allow_skew_join, stage, stage_with_count
from skillsift.session import ship_package

BLOCK_SETS = 64

# When blocks are compared pairwise, each set is shuffled once per block, so larger blocks cost less.
_PAIRED_BLOCK_FACTOR = 8


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(3, 4),
    tensoring: Tensoring = Tensoring(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest document id in the connected component, and `kept` marks the
    document with that id.

    Two documents match if their word shingle sets, with A-Z lowercased, have a Jaccard similarity
    of at least `threshold`. There are no false positives, and a true match is found with
    probability `tensoring.recall`. `block_sets` only affects how the work is partitioned.

    Texts are never truncated, and one with fewer than `shingle_words` words has a single shingle. A
    row with no words, text or id has no shingles, matches nothing and is kept. Rows with duplicate
    ids are each evaluated on their own text, so identical rows get identical results. Empty input
    gives empty output. Other columns pass through unless they share a name with an output column.
    """
    ship_package(docs.sparkSession)
    texts = select_keyed_texts(docs).where(col("text").rlike(WORD_PATTERN))
    return attach(
        docs,
        _group_texts(texts, shingle_words, threshold, tensoring, block_sets),
        _dedup_result,
    )


def drop_near_duplicates(docs: DataFrame, **options: Any) -> DataFrame:
    """Return one unchanged row per group found by `group_near_duplicates` with these options.

    The rows to keep are chosen on a narrow projection, so retained texts are rarely shuffled.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.withColumns(row_key())
        key_counts = (
            group_near_duplicates(df, **options).groupBy(*ROW_KEY, "kept").count()
        )
        duplicate_keys = stage(key_counts.where(~col("kept") | (col("count") > 1)))
        dropped_keys = duplicate_keys.where(~col("kept"))
        possible_duplicates = bitmap_prefilter(df, duplicate_keys, ROW_KEY).join(
            dropped_keys, ROW_KEY, "left_anti"
        )
        deduplicated = first_per_group(possible_duplicates, ROW_KEY, ["doc_id"])
        return bitmap_anti_filter(df, duplicate_keys, ROW_KEY).unionByName(deduplicated)

    return apply_preserving_columns(docs, ["doc_id", "text"], deduplicate)


@settled
def _group_texts(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    tensoring: Tensoring,
    block_sets: int,
) -> DataFrame:
    """Return (doc_id, text_hash, size, component_id) for texts with at least one word."""
    sketch_udf = sliced_udf(
        lambda batch: compute_sketches(shingle_sets(batch, shingle_words), tensoring),
        "size bigint, digest binary, parts array<bigint>",
    )
    sketches = stage(with_struct_fields(texts, sketch_udf("text")).drop("text"))
    nodes = stage(_deduplicate_sets(sketches))
    candidates = stage(_find_candidates(nodes, tensoring))
    shingle_udf = sliced_udf(
        lambda batch: shingle_sets(batch, shingle_words), "array<bigint>"
    )
    sets = stage(
        bitmap_prefilter(texts, candidates, ROW_KEY)
        .join(candidates, ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
        .select("node", shingle_udf("text").alias("shingles"))
    )
    labels = _find_components(candidates, sets, threshold, block_sets)

    matched_nodes = nodes.join(labels, "node")
    min_doc_ids = matched_nodes.groupBy("component").agg(
        F.min("doc_id").alias("smallest")
    )
    digest_components = nodes.join(
        labels.join(allow_skew_join(min_doc_ids), "component"), "node", "left"
    ).select("digest", coalesce("smallest", "doc_id").alias("component_id"))
    return (
        sketches.join(digest_components, "digest")
        .select(*ROW_KEY, "size", "component_id")
        .distinct()
    )


def _dedup_result(fact: Column) -> Column:
    doc_id = col("doc_id").cast("bigint")
    component_id = coalesce(fact["component_id"], doc_id)
    return struct(
        zeroifnull(fact["size"]).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set, keeping its first document."""
    first_doc = F.min(struct(*ROW_KEY, "size", "parts")).alias("first")
    node = monotonically_increasing_id().alias("node")
    return sketches.groupBy("digest").agg(first_doc).select(node, "digest", "first.*")


def _find_candidates(nodes: DataFrame, tensoring: Tensoring) -> DataFrame:
    """Return nodes that share a bucket, with their `leaders` and the most frequent one (`closest`).

    A bucket key is shared only if both its parts are, so keys are built from shared parts only.
    """
    parts = nodes.select("node", posexplode("parts").alias("at", "part")).select(
        "node", "part", (col("at") < tensoring.parts).alias("is_left")
    )
    shared_parts = stage(
        keep_duplicate_keys(parts, "part")
        .groupBy("node")
        .agg(
            collect_list(when(col("is_left"), col("part"))).alias("left"),
            collect_list(when(~col("is_left"), col("part"))).alias("right"),
        )
    )
    bucket_keys = (
        shared_parts.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(xxhash64("left", "right").alias("bucket"), "node")
    )
    bucket_bounds = bucket_keys.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = bucket_bounds.where(col("leader") < col("last")).drop("last")
    # Force a sort-merge join: the keys are exploded from a much smaller table, so Spark would
    # underestimate their size and broadcast them.
    return (
        bucket_keys.join(allow_skew_join(leaders).hint("merge"), "bucket")
        .groupBy("node")
        .agg(
            collect_set("leader").alias("leaders"),
            mode("leader", deterministic=True).alias("closest"),
        )
        .join(nodes.select("node", "size", *ROW_KEY), "node")
    )


def _explode_leaders(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("leader", explode("leaders")).drop("leaders")


def _find_components(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return (node, component) for nodes with at least one verified match."""
    # A large group shares its smallest leader, and the closest leader is a node's most likely match.
    selected_leaders = array_distinct(array(array_min("leaders"), "closest"))
    leader_assignments = candidates.select(
        "*", posexplode(selected_leaders).alias("choice", "leader")
    )
    blocks = stage(assign_blocks(leader_assignments, block_sets))
    tile_assignments = blocks.select(
        "block", explode(array("node", "leader"))
    ).distinct()
    labels = connected_components(_verify_links(tile_assignments, sets, threshold))

    labeled_nodes = stage(
        blocks.where(col("choice") == 0)
        .join(labels, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    unresolved, count = stage_with_count(_find_unresolved_components(labeled_nodes))
    if count:
        unresolved, count = stage_with_count(
            _filter_by_overlap_bound(unresolved, sets, threshold)
        )
    if not count:
        return labels
    tile_assignments = assign_near_miss_tiles(
        unresolved, sets, threshold, _PAIRED_BLOCK_FACTOR * block_sets
    )
    return connected_components(
        labels.union(_verify_links(tile_assignments, sets, threshold))
    )


def _verify_links(
    tile_assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a spanning forest of the verified matches in each tile, given (tile, node) rows."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = find_tile_roots(tile["shingles"].combine_chunks(), threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        if tile.nbytes > SLICE_BYTES:
            release_freed_memory()
        return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})

    tiles = tile_assignments.toDF("tile", "node").join(sets, "node").groupBy("tile")
    return tiles.applyInArrow(build_spanning_forest, "node bigint, root bigint")


def _find_unresolved_components(labeled_nodes: DataFrame) -> DataFrame:
    """Find components in any candidate group that spans multiple components and multiple blocks.

    Return their nodes with `partner_size`, the size of the smallest set in any such group.
    """
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    members = _explode_leaders(labeled_nodes)
    groups = members.groupBy("leader").agg(
        is_unresolved.alias("is_open"), F.min("size").alias("least")
    )
    components = (
        members.select("leader", "component")
        .distinct()
        .join(allow_skew_join(groups.where("is_open")), "leader")
        .groupBy("component")
        .agg(F.min("least").alias("partner_size"))
    )
    nodes = labeled_nodes.select("node", "size", "component")
    return nodes.join(allow_skew_join(components), "component")


def _filter_by_overlap_bound(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep nodes that share enough shingles with other components for a match to be possible.

    The cross-component shingle count is an upper bound on the overlap with any match, and
    `partner_size` is a lower bound on that match's size.
    """
    shingle = explode("shingles").alias("shingle")
    shingles = nodes.join(sets, "node").select("node", "component", shingle)
    spans_components = (F.min("component") < F.max("component")).alias("is_spread")
    shared_shingles = allow_skew_join(
        shingles.groupBy("shingle").agg(spans_components).where("is_spread")
    ).hint("merge")
    overlaps = (
        shingles.join(shared_shingles, "shingle", "left_semi").groupBy("node").count()
    )
    max_overlap = col("count")
    min_union = col("size") + greatest(col("partner_size") - max_overlap, lit(0))
    can_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    return nodes.join(overlaps, "node").where(can_match).drop("count")
