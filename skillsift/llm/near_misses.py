"""Select the shingle sets that still need comparing when many fall just below the threshold.

Pages built from one template share most of their MinHash buckets whether or not they match. Prefix
and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008) separate them without false negatives. With every set sorted by ascending shingle
frequency, the overlap of two sets is at most the number of shingles from their first shared one
onward. Each prefix shingle of a set therefore has a `reach`: the size of the largest set that could
still match through it.

A set is a host of the shingles whose reach is at least its own size. The smaller set of a matching
pair is always a host of their first shared shingle. Pages that are similar only because of their
template are not hosts of its shingles, so the template never causes them to be compared.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from skillsift.operators.staging import allow_skew_join, stage

# Target shingles per block, which bounds a tile's memory use when its sets are large.
_BLOCK_SHINGLES = 1 << 19


def assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Add `block` to (node, size, leader) rows, hashing each leader's nodes into bounded blocks."""
    block_counts = members.groupBy("leader").agg(
        ceil(_block_count(block_sets)).alias("shares")
    )
    block = xxhash64("leader", pmod(xxhash64("node"), "shares"))
    return (
        members.join(allow_skew_join(block_counts), "leader")
        .withColumn("block", block)
        .drop("shares")
    )


def assign_near_miss_tiles(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return (tile, node) rows so that any two matching nodes in different components share a tile.

    `nodes` has columns (node, size, component), and `sets` has (node, shingles). A tile holds one
    or two blocks of about `block_sets` sets.
    """
    members = stage(
        _build_candidate_groups(stage(_explode_prefix_shingles(nodes, sets, threshold)))
    )
    blocks = stage(assign_blocks(stage(_assign_roles(members, block_sets)), block_sets))
    block_roles = blocks.select("circle", "block", "is_host", "is_outsider").distinct()
    target_role = explode(array_distinct(array(lit(True), ~col("is_host")))).alias(
        "is_host"
    )
    probes = block_roles.where("is_outsider").select(
        "circle", col("block").alias("visitor"), target_role
    )
    block_pair = array_distinct(sort_array(array("block", "visitor"))).alias("pair")
    tiles = (
        block_roles.join(probes, ["circle", "is_host"]).select(block_pair).distinct()
    )
    tile_blocks = tiles.select(
        xxhash64("pair").alias("tile"), explode("pair").alias("block")
    )
    return tile_blocks.join(blocks, "block").select("tile", "node")


def _block_count(block_sets: int) -> Column:
    """Return the fractional number of blocks needed for a group's sets."""
    return greatest(count("*") / block_sets, F.sum("size") / _BLOCK_SHINGLES)


def _explode_prefix_shingles(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row for each shingle that could be the first a node shares with a match.

    Shingles found in no other component, counted in `private`, rank as the rarest and get no row.
    """
    shingle = explode("shingles").alias("shingle")
    shingles = nodes.join(sets, "node").select("node", "component", shingle)
    spans_components = (F.min("component") < F.max("component")).alias("is_spread")
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), spans_components
    )
    sorted_sets = (
        shingles.join(
            allow_skew_join(frequencies.where("is_spread")).hint("merge"), "shingle"
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "order"
            )
        )
        .withColumn("spread", array_size("order").cast("bigint"))
        .join(nodes, "node")
    )
    numerator, denominator = threshold.as_integer_ratio()
    size = col("size")
    shared_count = col("spread")
    min_overlap = call_function(
        "div", size * numerator + denominator - 1, lit(denominator)
    )
    prefix_length = greatest(shared_count - min_overlap + 1, lit(0)).cast("int")
    prefixes = sorted_sets.select(
        "*", posexplode(F.slice("order", 1, prefix_length)).alias("at", "shingle")
    )
    max_match_size = (
        call_function(
            "div",
            (shared_count - col("at")) * (numerator + denominator),
            lit(numerator),
        )
        - size
    )
    private_count = (size - shared_count).alias("private")
    return prefixes.select(
        "node",
        "size",
        "component",
        "shingle",
        private_count,
        max_match_size.alias("reach"),
    )


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return (circle, node, size, component, is_host) for nodes that could match a shingle's host.

    `circle` identifies a shingle's candidate group by its host with the fewest private shingles, so
    similar sets form only a few groups.
    """
    is_host = col("reach") >= col("size")
    representative = min_by("node", struct("private", "node")).alias("circle")
    shingle_groups = (
        prefixes.where(is_host)
        .groupBy("shingle")
        .agg(representative, F.min("size").alias("least"))
    )
    return (
        prefixes.join(allow_skew_join(shingle_groups), "shingle")
        .where(col("reach") >= col("least"))
        .groupBy("circle", "node", "size", "component")
        .agg(bool_or(is_host).alias("is_host"))
    )


def _assign_roles(members: DataFrame, block_sets: int) -> DataFrame:
    """Return members of multi-component candidate groups, with a `leader` key per group and role.

    Two members need comparing only if one is a host and one is outside the largest component. If a
    group fits in one block, all its members get the same role so that it needs only one tile.
    """
    groups = (
        members.groupBy("circle", "component")
        .agg(_block_count(block_sets).alias("load"))
        .groupBy("circle")
        .agg(
            max_by("component", struct("load", "component")).alias("largest"),
            (F.sum("load") <= 1).alias("is_small"),
            (count("*") > 1).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    is_small = col("is_small")
    roles = {
        "is_host": col("is_host") | is_small,
        "is_outsider": (col("component") != col("largest")) | is_small,
    }
    return (
        members.join(allow_skew_join(groups), "circle")
        .withColumns(roles)
        .select(
            "circle", "node", "size", *roles, xxhash64("circle", *roles).alias("leader")
        )
    )
