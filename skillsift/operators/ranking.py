"""Ranking and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from skillsift.operators.staging import allow_skew_join, stage, stage_with_count

Order = Sequence[Column | str]

SINGLE_SORT_ROWS = 100_000


def top_ranked(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank_no`. Each task emits only its local top k."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank_no"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return each group's top `limit` rows with `rank_no`. Spark prunes them before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("rank_no", rank).where(col("rank_no") <= limit)
    return top_rows.withColumn("rank_no", col("rank_no").cast("bigint"))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    return top_per_group(df, keys, order_by, 1).drop("rank_no")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Order,
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running total within a group, up to and including the current row.

    `chunk` splits a group into chunks of bounded size and must be non-decreasing in `order_by`
    order. Each chunk is summed independently and then offset by the total of the preceding chunks.
    Keys must not be null. `df` is read twice.
    """
    df = df.withColumns({"_chunk": chunk, **amounts})
    chunk_keys = [*keys, "_chunk"]
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*chunk_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *chunk_keys,
            *(
                F.sum(name).over(prior_chunks_window).alias(f"_{name}")
                for name in amounts
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in amounts])
    )
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + coalesce(f"_{name}", lit(0))
        for name in amounts
    }
    return (
        df.join(offsets, chunk_keys, "left")
        .withColumns(totals)
        .drop("_chunk", *(f"_{name}" for name in amounts))
    )


def rank_all(
    df: DataFrame, order_by: Order, max_single_sort_rows: int = SINGLE_SORT_ROWS
) -> DataFrame:
    """Add a global, 1-based `rank_no` to every row, following the total order `order_by`.

    Inputs with more than `max_single_sort_rows` rows are range-partitioned before ranking.
    """
    df, row_count = stage_with_count(df)
    if row_count <= max_single_sort_rows:
        return top_ranked(df, order_by, row_count)
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    ranked = running_totals(partitioned, [], col("_range"), order_by, rank_no=lit(1))
    return ranked.select("rank_no", *df.columns)


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based `rank_no` within each group, regardless of its size. Keys must not be null."""
    ranked = stage(rank_all(df, [*keys, *order_by]))
    group_offsets = ranked.groupBy(*keys).agg((F.min("rank_no") - 1).alias("_before"))
    rank_in_group = col("rank_no") - col("_before")
    return (
        ranked.join(allow_skew_join(group_offsets), list(keys))
        .withColumn("rank_no", rank_in_group)
        .drop("_before")
    )
