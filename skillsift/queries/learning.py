"""Queries that train a model on session data and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis.intents import with_signature
from skillsift.learning.expected_turns import predict_turn_counts
from skillsift.learning.meaning import OpeningRequests, find_nearest_requests
from skillsift.learning.reactions import FollowUpCueModel
from skillsift.learning.recommendations import recommend_skills
from skillsift.learning.suggestions import suggest_skills
from skillsift.learning.templates import assign_request_templates
from skillsift.learning.topics import assign_topics
from skillsift.learning.work_styles import cluster_work_styles
from skillsift.operators.staging import stage
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_table


def mine_request_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's template, identifiers and task, and log task/skill name agreement."""
    tables = (
        read_table(spark, data_dir, table) for table in ("user_intents", "skill_usages")
    )
    return assign_request_templates(*tables).predictions


def nearest_requests_by_meaning(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the five nearest semantic neighbors of each recent session's opening request.

    Only differently worded requests count as neighbors. Logs the recall.
    """
    return find_nearest_requests(
        OpeningRequests(inputs.activity(spark, data_dir, as_of))
    ).predictions


def intent_topics(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group the intents of skillless sessions into at most 20 topics."""
    eligible = with_signature(inputs.activity(spark, data_dir, as_of).eligible_intents)
    topics = assign_topics(
        stage(eligible.select("session_id", "turn_index", "signature"))
    )
    return topics.select(
        "session_id", "turn_index", "topic_id", "topic_size", "topic_words"
    )


def session_work_styles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster skillless sessions into at most six work styles by tool usage."""
    return cluster_work_styles(inputs.activity(spark, data_dir, as_of))


def suggest_skill_for_session(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict a skill from each recent session's opening request and log the held-out accuracy."""
    return suggest_skills(inputs.activity(spark, data_dir, as_of)).predictions


def recommend_project_skills(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recommend five namespaced skills per project using collaborative filtering."""
    activity = inputs.activity(spark, data_dir, as_of)
    return recommend_skills(activity, inputs.load_catalog(spark, data_dir))


def expected_turns_model(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each recent session's actual and predicted turn counts and log the held-out error."""
    return predict_turn_counts(inputs.activity(spark, data_dir, as_of)).predictions


def follow_up_cues(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Learn phrases that signal user reactions to the agent and log their held-out precision."""
    return (
        FollowUpCueModel(inputs.activity(spark, data_dir, as_of))
        .held_out_counts()
        .predictions
    )


def skill_reactions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the per-skill rate of each learned reaction with its baseline rate."""
    return FollowUpCueModel(inputs.activity(spark, data_dir, as_of)).by_skill()
