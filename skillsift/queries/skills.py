"""Queries on skill usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis import co_use, coverage, intents, sketches, skill_use
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_session_tables, read_table


def skill_usage_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank skills by recent invocation count."""
    return skill_use.rank_skills_by_usage(inputs.activity(spark, data_dir, as_of))


def improvement_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank skills by the length of their recent sessions."""
    return skill_use.rank_skills_by_session_length(
        inputs.activity(spark, data_dir, as_of)
    )


def improvement_ranked(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each skill's definition and its session length percentile rank across all skills."""
    activity = inputs.activity(spark, data_dir, as_of)
    return skill_use.compute_length_percentiles(
        activity, inputs.load_catalog(spark, data_dir)
    )


def approx_turn_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate median and tail quantiles of session length per skill and for skillless sessions."""
    return sketches.compute_turn_quantiles(inputs.activity(spark, data_dir, as_of))


def unused_skills(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find library skill names that were not invoked in any recent session."""
    activity = inputs.activity(spark, data_dir, as_of)
    return skill_use.find_unused_skill_names(
        activity, inputs.load_catalog(spark, data_dir)
    )


def deprecate_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find skills with no recent usage under any alias, and report when each was last used."""
    activity = inputs.activity(spark, data_dir, as_of)
    return skill_use.find_deprecation_candidates(
        activity, inputs.load_catalog(spark, data_dir)
    )


def skill_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session length in the 30 days before and after each skill's last edit."""
    tables = read_session_tables(spark, data_dir)
    return skill_use.measure_edit_impact(tables, inputs.load_catalog(spark, data_dir))


def merge_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find co-occurring skill pairs and flag those used together often enough to merge."""
    return co_use.merge_candidates(inputs.activity(spark, data_dir, as_of))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, of any size, of skills used in the same session."""
    return co_use.skill_bundles(read_table(spark, data_dir, "skill_usages"))


def split_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the distinct use cases of each skill."""
    return intents.split_candidates(inputs.activity(spark, data_dir, as_of))


def skill_text_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find keywords that are frequently used with a skill but missing from its text."""
    activity = inputs.activity(spark, data_dir, as_of)
    return coverage.find_keyword_gaps(activity, inputs.load_catalog(spark, data_dir))


def skill_correction_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the fraction of follow-ups that correct the agent in each skill's sessions."""
    return skill_use.compute_correction_rates(inputs.activity(spark, data_dir, as_of))


def misnamed_skill_calls(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find calls whose name differs from a library skill only by case, padding or a slash."""
    activity = inputs.activity(spark, data_dir, as_of)
    return skill_use.find_misnamed_calls(activity, inputs.load_catalog(spark, data_dir))
