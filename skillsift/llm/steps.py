"""Building blocks for jobs whose shuffles and intermediate tables are as large as the corpus."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skillsift.operators.staging import allow_skew_join
from skillsift.session import SKEW_SETTINGS, apply_defaults, scratch_path, scratch_scope
from skillsift.sources.tables import write_table

P = ParamSpec("P")
Step = Callable[Concatenate[DataFrame, P], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(step: Step[P]) -> Step[P]:
    """Decorate a step to materialize its result in shared storage and clean up intermediate data.

    Staged tables are deleted when the step finishes, and each table's shuffle files are deleted as
    soon as it is written. By default, Spark would keep those files until garbage collection.
    """

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = df.sparkSession
        apply_defaults(spark, SKEW_SETTINGS)
        path = scratch_path(spark, "result")
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            with scratch_scope(spark):
                return write_table(step(df, *args, **kwargs), path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)

    return wrapper


def keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` occurs more than once. Unlike a window, this splits skewed keys."""
    duplicate_keys_df = df.groupBy(key).count().where(col("count") > 1).select(key)
    return df.join(allow_skew_join(duplicate_keys_df), key, "left_semi")


def group_count(df: DataFrame, total: int | None, per_group: int) -> int:
    """Return the number of groups for `total` units of work, at least one per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, -(-(total or 0) // per_group))
