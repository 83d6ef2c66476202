"""Materialize intermediate results as tables in the shared scratch folder."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from skillsift.session import scratch_path
from skillsift.sources.tables import write_with_metrics, write_table


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and return a DataFrame that reads them back.

    The result survives executor loss and has no lineage. Spark also knows its actual size: in a
    join it is broadcast only if it is small and reshuffled otherwise, which lets Spark split skewed
    keys on the other side. Spark cannot do that when joining directly to an aggregate.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "stage"))


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return the aggregate `metrics`, computed in the same pass."""
    return write_with_metrics(rows, scratch_path(rows.sparkSession, "stage"), **metrics)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count."""
    staged, metrics = stage_with_metrics(rows, row_count=count("*"))
    return staged, metrics["row_count"]


def allow_skew_join(rows: DataFrame) -> DataFrame:
    """Let Spark split skewed keys on the other side of a join, without staging `rows`.

    Needed when an aggregate or an earlier join has already partitioned `rows` by the join key.
    """
    return rows.hint("rebalance")


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join with `rows`, so that neither side is broadcast.

    A broadcast passes through the driver and saves little for narrow tables of similar size.
    """
    return rows.hint("merge")
