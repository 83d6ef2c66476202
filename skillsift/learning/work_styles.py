"""Cluster sessions by tool usage into styles such as code fixing, reading, writing or research."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    min_by,
    sqrt,
    struct,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.learning.clustering import build_hashed_vectors, with_cluster
from skillsift.operators.staging import stage

NUM_STYLES = 6


def cluster_work_styles(
    activity: SessionActivity, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Return the style, its main tool and the centroid distance for each session without skills.

    Clustering uses feature-hashed tool shares, so the model doesn't grow with the number of tools.
    Centroids and distances are then computed exactly, over all tools.
    """
    session_totals = (
        activity.tool_uses(activity.skillless.select("session_id"))
        .groupBy("session_id")
        .agg(F.sum("use_count").alias("tool_calls"))
        .where(col("tool_calls") > 0)
    )
    tool_shares = stage(
        activity.tool_uses(session_totals).withColumn(
            "share", expr("use_count / tool_calls")
        )
    )
    features = build_hashed_vectors(tool_shares, "session_id", "tool_name", "share")
    assignments = stage(with_cluster(features, "position", num_styles, "style_id"))
    clustered_shares = tool_shares.join(assignments, "session_id")

    # Both broadcast tables have only one row per style.
    centroids = stage(
        clustered_shares.groupBy("style_id", "tool_name")
        .agg(F.sum("share").alias("total"))
        .join(broadcast(assignments.groupBy("style_id").count()), "style_id")
        .select("style_id", "tool_name", (col("total") / col("count")).alias("centre"))
    )
    share, centroid = col("share"), col("centre")
    style_summaries = centroids.groupBy("style_id").agg(
        min_by("tool_name", struct(-F.round(centroid, 12), "tool_name")).alias(
            "style_tool"
        ),
        F.sum(centroid * centroid).alias("centre_square"),
    )
    # |shares - centroid|^2 = |centroid|^2 + a sum over only the tools that the session used.
    squared_distance = greatest(col("centre_square") + col("own_part"), lit(0))
    return (
        clustered_shares.join(centroids, ["style_id", "tool_name"])
        .groupBy("session_id", "tool_calls", "style_id")
        .agg(F.sum(share * (share - 2 * centroid)).alias("own_part"))
        .join(broadcast(style_summaries), "style_id")
        .select(
            "session_id",
            "tool_calls",
            "style_id",
            "style_tool",
            sqrt(squared_distance).alias("distance"),
        )
    )
