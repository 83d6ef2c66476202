"""Aggregates that collect a bounded number of rows into an array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct


def collect_list_by_rank(item: Column | str) -> Column:
    """Collect a group's items in `rank_no` order. Intended for groups limited to their top k."""
    item = col(item) if isinstance(item, str) else item
    return sort_array(collect_list(struct("rank_no", item.alias("item"))))["item"]


def coalesce_to_empty(array_col: str) -> Column:
    """Replace nulls in `array_col`, such as those from an outer join, with an empty array."""
    return coalesce(array_col, array()).alias(array_col)
