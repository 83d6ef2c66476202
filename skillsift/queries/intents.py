"""Queries on user intents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis import coverage, intents, sketches
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_table


def repeated_intents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count repeated intents per project and assign each a priority."""
    return intents.repeated_intents(inputs.activity(spark, data_dir, as_of))


def similar_intents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find all pairs of similar, non-identical intents in skillless sessions."""
    return intents.similar_intents(inputs.activity(spark, data_dir, as_of))


def similar_intents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate similarity join over the full intent history. May miss a few pairs."""
    return intents.find_similar_intents_approx(
        read_table(spark, data_dir, "user_intents")
    )


def earlier_request_matches(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Match skillless sessions to an earlier one in the project by opening request similarity."""
    return intents.match_earlier_requests(inputs.activity(spark, data_dir, as_of))


def intent_groups(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group similar intents into work patterns that recur across sessions."""
    components = intents.build_intent_components(
        inputs.activity(spark, data_dir, as_of)
    )
    return intents.find_work_patterns(components).select(
        "session_id", "turn_index", "group_id", "group_sessions", "priority"
    )


def intent_communities(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect dense communities of similar intents. A single bridging intent does not merge them."""
    return intents.detect_intent_communities(inputs.activity(spark, data_dir, as_of))


def new_skill_placement(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Infer whether the new skill for each work pattern should be namespaced or global."""
    components = intents.build_intent_components(
        inputs.activity(spark, data_dir, as_of)
    )
    checkouts = read_table(spark, data_dir, "project_checkouts")
    return intents.infer_skill_placement(
        intents.find_work_patterns(components), checkouts
    )


def uncovered_intents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find intents in skillless sessions that are not covered by any skill's text."""
    eligible = inputs.activity(spark, data_dir, as_of).eligible_intents.select(
        "session_id", "turn_index", "project", "intent_text"
    )
    return coverage.find_uncovered_intents(
        eligible, inputs.load_catalog(spark, data_dir)
    )


def approx_frequent_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent intents over the full history using bounded memory."""
    return sketches.find_frequent_phrases(read_table(spark, data_dir, "user_intents"))
