"""Connected components by randomised contraction.

In each pass every node merges into the neighbour with the smallest hash, which shrinks any graph,
long chains included, by a constant factor on average (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). A pass is one aggregation and two joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from skillsift.operators.staging import stage, stage_with_count

# Once at most this many edges remain, a single task labels the rest of the graph.
REMAINDER_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Return (node, component) for an undirected graph given as a two-column edge list.

    The label is an arbitrary member of the component. Nodes with only self-loops are omitted.
    """
    edges, edge_count = stage_with_count(_drop_self_loops(edges.toDF("a", "b")))
    merges = []
    while edge_count > max_single_task_edges:
        merges.append(stage(_choose_merge_targets(edges, seed=len(merges))))
        edges, edge_count = stage_with_count(_contract_edges(edges, merges[-1]))
    labels = stage(_label_remainder(edges))
    for targets in reversed(merges):
        resolved = targets.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = stage(
            resolved.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(col("a") != col("b"))


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the smallest seeded hash among itself and its neighbours."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("id")
        )

    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.min(least(hash_priority("a"), hash_priority("b")))["id"].alias("target"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    contracted = (
        edges.join(targets.toDF("a", "new_a"), "a")
        .join(targets.toDF("b", "new_b"), "b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
    )
    return _drop_self_loops(contracted).distinct()


def _label_remainder(edges: DataFrame) -> DataFrame:
    """Label components in a single task using vectorised union-find with path compression."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        )
        nodes = endpoints.dictionary_encode()
        a, b = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
