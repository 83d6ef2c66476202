"""Closely knit communities of a weighted graph, by the constant Potts model.

A division scores, for each pair of nodes in one community, their link's weight less a `resolution`
(Traag, Van Dooren and Nesterov, 2011). What a change gains depends only on the communities that it
touches, so separate regions of the graph are improved by separate tasks without any conflict.

A connected component that fits into one region is done at once. A larger one is cut into regions to
begin with, and then improved in rounds. Joins find every move and merge that would pay, and the
communities concerned form the next regions. There the nodes that want to stay are contracted into
one unit per community, so a region is bounded however large its communities are. Every round raises
the score. Weights are integers and all ties go by node number, so the partitioning has no effect.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from skillsift.operators.components import connected_components
from skillsift.operators.local_search import (
    CommunityPartition,
    split_at_cut_vertices,
    build_adjacency_list,
    sparse_certificate,
)
from skillsift.operators.ranking import rank_within, top_per_group
from skillsift.operators.staging import (
    allow_skew_join,
    stage,
    stage_with_count,
    stage_with_metrics,
)
from skillsift.session import ship_package

REGION_UNITS = 1_000

# From this size on, a community that hangs on one node always gains by splitting.
_MIN_REGION_UNITS = 6

_WEIGHT_SCALE = 10**12
_WEIGHT_TYPE = "decimal(28, 0)"


def find_communities(
    links: DataFrame, resolution: Fraction, region_units: int = REGION_UNITS
) -> DataFrame:
    """(node, community) for links (a, b, weight) between positive numbers, each given once.

    A community is connected and named by its least node. The score can't be raised by moving one
    node, by merging two communities, or by splitting off a part that hangs on one node.
    """
    if region_units < _MIN_REGION_UNITS:
        raise ValueError(f"A region must have room for {_MIN_REGION_UNITS} units.")
    ship_package(links.sparkSession)
    cost = int(resolution * _WEIGHT_SCALE)
    weight = F.round(col("weight") * _WEIGHT_SCALE).cast(_WEIGHT_TYPE)
    links = stage(links.toDF("node", "other", "weight").withColumn("weight", weight))
    is_large = col("size") > region_units
    nodes, counted = stage_with_metrics(
        _with_group_size(connected_components(links.drop("weight")), "component"),
        large=count_if(is_large),
    )
    # Every node is also linked to itself, so that it has a row in its own community.
    arcs = links.union(links.select("other", "node", "weight")).union(
        nodes.select("node", "node", lit(0).cast(_WEIGHT_TYPE))
    )

    def alone(rows: DataFrame, chunk: Column) -> DataFrame:
        seats = rows.select("node", _region_key(chunk), "node", "node")
        return _run_local_search(
            arcs, seats.toDF("node", "region", "unit", "community"), cost
        )

    settled = stage(alone(nodes.where(~is_large), lit(0)))
    if not counted["large"]:
        return settled
    ranked = stage(rank_within(nodes.where(is_large), ["component"], ["node"]))
    arcs = stage(arcs.join(ranked, "node", "left_semi"))
    labels = stage(alone(ranked, ceil(col("rank_no") / region_units)))
    while True:
        placed = stage(
            _with_group_size(labels, "community").select("node", "community", "size")
        )
        wishes, count = stage_with_count(_find_candidate_moves(arcs, placed, cost))
        if count:
            seats = stage(_assign_move_regions(wishes, placed, region_units // 2))
        else:
            seats = stage(_assign_split_regions(arcs, placed, region_units))
        improved = _run_local_search(arcs, seats, cost).toDF("node", "new")
        moved, changed = stage_with_metrics(
            labels.join(improved, "node", "left"),
            nodes=count_if(expr("new != community")),
        )
        labels = moved.select("node", coalesce("new", "community").alias("community"))
        if not changed["nodes"]:
            return settled.union(labels)


def _with_group_size(nodes: DataFrame, group: str) -> DataFrame:
    return nodes.join(
        allow_skew_join(nodes.groupBy(group).agg(F.count("*").alias("size"))), group
    )


def _region_key(chunk: Column) -> Column:
    return concat_ws(" ", "component", chunk).alias("region")


def _run_local_search(arcs: DataFrame, seats: DataFrame, cost: int) -> DataFrame:
    """(node, community) after a local search in each region of (node, region, unit, community)."""

    def search(region: pa.Table) -> pa.Table:
        graph = defaultdict(dict)
        sizes = {}
        homes = {}
        least = {}
        columns = ["unit", "other_unit", "weight", "size", "community", "least"]
        for unit, other, weight, *facts in zip(
            *region.select(columns).to_pydict().values()
        ):
            graph[unit][other] = int(weight)
            if unit == other:
                sizes[unit], homes[unit], least[unit] = facts
        names = {}
        for members in CommunityPartition(graph, sizes, homes, cost).settle():
            names |= dict.fromkeys(members, min(map(least.get, members)))
        return pa.table({"unit": list(names), "community": list(names.values())})

    far_ends = seats.select("node", "region", "unit").toDF(
        "other", "region", "other_unit"
    )
    outcome = (
        arcs.join(seats, "node")
        .join(far_ends, ["other", "region"])
        .groupBy("region", "unit", "community", "other_unit")
        .agg(
            F.sum("weight").alias("weight"),
            count_if(col("node") == col("other")).alias("size"),
            F.min("node").alias("least"),
        )
        .groupBy("region")
        .applyInArrow(search, "unit bigint, community bigint")
    )
    return (
        seats.select("node", "unit").join(outcome, "unit").select("node", "community")
    )


def _find_candidate_moves(arcs: DataFrame, placed: DataFrame, cost: int) -> DataFrame:
    """(loss, community, target, node) of the moves that pay, and without a node of the merges.

    A node whose target is its own community would be better off alone.
    """
    pulls = stage(
        arcs.join(placed.toDF("other", "target", "target_size"), "other")
        .groupBy("node", "target", "target_size")
        .agg(F.sum("weight").alias("weight"))
        .join(placed, "node")
    )
    is_home = col("target") == col("community")
    company = col("target_size") - is_home.cast("int")
    pulls = pulls.withColumn(
        "worth", col("weight") - lit(cost).cast(_WEIGHT_TYPE) * company
    )
    at_home = pulls.where(is_home).select("node", col("worth").alias("home_worth"))
    loss = col("home_worth") - when(is_home, 0).otherwise(col("worth"))
    moves = pulls.join(at_home, "node").select(
        loss.alias("loss"), "community", "target", "node"
    )
    merges = (
        pulls.where(~is_home).groupBy("community", "target").agg(F.sum(-col("worth")))
    )
    merges = merges.toDF("community", "target", "loss")
    return moves.unionByName(merges, allowMissingColumns=True).where(col("loss") < 0)


def _assign_move_regions(wishes: DataFrame, placed: DataFrame, limit: int) -> DataFrame:
    """Regions of up to `limit` communities, each beside its best partner, and `limit` loose nodes.

    The two ends of the best wish rank first, so they always share a region and something improves.
    """
    wish = struct("loss", "community", "target").alias("wish")
    parties = wishes.select(wish, explode(array("community", "target")).alias("node"))
    best = stage(parties.groupBy("node").agg(F.min("wish").alias("wish")))
    circles = connected_components(best.select("wish.community", "wish.target"))
    best = best.join(circles, "node", "left")
    best = best.withColumn("component", coalesce("component", "node"))
    ranked = rank_within(best, ["component"], ["wish", "node"])
    regions = stage(ranked.select("node", _region_key(ceil(col("rank_no") / limit))))
    restless = (
        wishes.dropna(subset="node")
        .join(regions.toDF("community", "region"), "community")
        .join(regions.toDF("target", "region"), ["target", "region"])
        .groupBy("region", "node")
        .agg(F.min(wish).alias("wish"))
    )
    loose = top_per_group(restless, ["region"], ["wish", "node"], limit).select(
        "node", "node"
    )
    return (
        placed.join(regions.toDF("community", "region"), "community")
        .join(loose.toDF("node", "unit"), "node", "left")
        .withColumn("unit", coalesce("unit", -col("community")))
        .select("node", "region", "unit", "community")
    )


def _assign_split_regions(arcs: DataFrame, placed: DataFrame, limit: int) -> DataFrame:
    """Each community as a region, to be split. The units of a large one are its fragile parts.

    To find those, its links are thinned out tile by tile, so that no task gets all of them.
    """

    def pairs(rows: pa.Table) -> zip:
        return zip(rows["node"].to_pylist(), rows["other"].to_pylist())

    def thinned(tile: pa.Table) -> pa.Table:
        kept = sparse_certificate(pairs(tile))
        return tile.select(["community", "node", "other"]).filter(
            [p in kept for p in pairs(tile)]
        )

    def parted(links: pa.Table) -> pa.Table:
        parts = next(split_at_cut_vertices(build_adjacency_list(pairs(links))), [])
        units = {
            node: first for part in parts for first in [min(part)] for node in part
        }
        columns = (
            pa.array(column, pa.int64()) for column in (units.keys(), units.values())
        )
        return pa.table(list(columns), ["node", "unit"])

    is_large = col("size") > limit
    band = pmod(xxhash64("node"), ceil(col("size") / limit)).alias("band")
    large = placed.where(is_large).select("node", "community", band)
    parts = (
        arcs.where(col("node") < col("other"))
        .join(large, "node")
        .join(large.toDF("other", "community", "other_band"), ["other", "community"])
        .groupBy("community", "band", "other_band")
        .applyInArrow(thinned, "community bigint, node bigint, other bigint")
        .groupBy("community")
        .applyInArrow(parted, "node bigint, unit bigint")
    )
    unit = when(is_large, coalesce("unit", -col("community"))).otherwise(col("node"))
    return placed.join(parts, "node", "left").select(
        "node", col("community").alias("region"), unit.alias("unit"), "community"
    )
