"""Propose a skill for each recurring semantic cluster of sessions with low skill coverage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    format_string,
    lit,
    sort_array,
    when,
)

from skillsift.analysis.activity import priority
from skillsift.analysis.intents import (
    MIN_PATTERN_SESSIONS,
    namespace_or_global,
    infer_skill_placement,
)
from skillsift.functions.text import collapse_whitespace
from skillsift.learning.meaning import OpeningRequests, cluster_opening_requests
from skillsift.library.front_matter import render_skill_definition
from skillsift.operators.collecting import collect_list_by_rank
from skillsift.operators.ranking import top_per_group
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.proposals.outlines import (
    PLACEHOLDER,
    render_numbered_steps,
    build_group_outlines,
    with_unique_skill_name,
)
from skillsift.proposals.rules import build_proposals

# A cluster counts as covered if at least this fraction of its sessions used a skill.
SKILL_COVERAGE_THRESHOLD = Fraction(1, 4)

EXAMPLES_PER_CLUSTER = 5

# Fallback action and object for clusters whose requests have none in common.
_DEFAULT_NAME_WORDS = ["handle", "requests"]


def cluster_sessions(openings: OpeningRequests) -> DataFrame:
    """Return each session with its opening request and `group_id`, its cluster's min session ID."""
    activity = openings.activity
    assignments = stage(cluster_opening_requests(openings).drop("vector", "words"))

    def flag_sessions(sessions: DataFrame, flag_col: str) -> DataFrame:
        return sessions.select("session_id", lit(True).alias(flag_col))

    session_projects = activity.sessions.select(
        "session_id", "machine", "project", "project_name"
    )
    members = stage(
        openings.sessions.join(assignments, "id")
        .join(session_projects, "session_id")
        .join(flag_sessions(activity.skillless, "is_skillless"), "session_id", "left")
        .join(flag_sessions(activity.qualifying, "qualifies"), "session_id", "left")
    )
    cluster_stats = members.groupBy("kind").agg(
        F.min("session_id").alias("group_id"),
        count("*").alias("group_sessions"),
        count("qualifies").alias("qualifying_sessions"),
        count_if(col("is_skillless").isNull()).alias("served_sessions"),
    )
    return stage(members.join(allow_skew_join(cluster_stats), "kind"))


def draft_cluster_skills(
    members: DataFrame, catalog: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Draft a skill, with a name and namespace, for each recurring cluster that is not covered.

    `members` is the output of `cluster_sessions`.
    """
    members = members.where(
        (col("qualifying_sessions") >= MIN_PATTERN_SESSIONS)
        & (
            col("served_sessions") * SKILL_COVERAGE_THRESHOLD.denominator
            < col("group_sessions") * SKILL_COVERAGE_THRESHOLD.numerator
        )
    )
    clusters = (
        members.select("group_id", "qualifying_sessions")
        .distinct()
        .join(infer_skill_placement(members, checkouts), "group_id")
        .join(_top_examples(members), "group_id")
        .join(build_group_outlines(members), "group_id", "left")
    )
    words = col("name_words")
    name_parts = when(array_size(words) > 1, F.slice(words, 1, 2)).otherwise(
        array(
            lit(_DEFAULT_NAME_WORDS[0]), coalesce(words[0], lit(_DEFAULT_NAME_WORDS[1]))
        )
    )
    return with_unique_skill_name(clusters, name_parts, catalog).select(
        "group_id",
        "group_sessions",
        "qualifying_sessions",
        "examples",
        priority("qualifying_sessions").alias("priority"),
        namespace_or_global().alias("namespace"),
        "skill_name",
        _render_skill_content(array_join(name_parts, " ")).alias("content"),
    )


def build_cluster_proposals(drafts: DataFrame) -> DataFrame:
    """Convert the output of `draft_cluster_skills` to proposals."""
    return build_proposals(
        drafts,
        "new_skill",
        col("group_id"),
        col("qualifying_sessions"),
        title=format_string("Add the skill %s", "skill_name"),
        description=lit(
            "This kind of work recurs in many wordings, and skills hardly serve it."
        ),
        namespace=col("namespace"),
        evidence=format_string(
            "%d sessions open with it, and %d of them ran long without a skill. For example:\n%s",
            "group_sessions",
            "qualifying_sessions",
            array_join("examples", "\n"),
        ),
        suggested_content=col("content"),
    )


def summarize_clusters(members: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return one row per cluster with its draft, if any, and all of its session IDs.

    Row size grows with cluster size. For very large clusters, use `cluster_sessions` instead.
    """
    draft_cols = ["priority", "namespace", "skill_name", "content"]
    return (
        members.groupBy("group_id", "qualifying_sessions")
        .agg(sort_array(collect_list("session_id")).alias("session_ids"))
        .join(drafts.select("group_id", *draft_cols), "group_id", "left")
        .select(
            col("group_id").alias("kind_id"),
            "session_ids",
            "qualifying_sessions",
            col("skill_name").isNotNull().alias("proposed"),
            *draft_cols,
        )
    )


def _top_examples(members: DataFrame) -> DataFrame:
    """Return the most frequent opening requests among each cluster's qualifying sessions."""
    counts = (
        members.where("qualifies")
        .groupBy("group_id", "intent_text")
        .agg(count("*").alias("uses"), F.min("session_id").alias("session_id"))
    )
    ranked = top_per_group(
        counts, ["group_id"], [desc("uses"), "session_id"], EXAMPLES_PER_CLUSTER
    )
    example = format_string(
        "- %s (session %s)", collapse_whitespace("intent_text"), "session_id"
    )
    return ranked.groupBy("group_id").agg(
        collect_list_by_rank(example).alias("examples")
    )


def _render_skill_content(task: Column) -> Column:
    steps = render_numbered_steps(
        format_string("Report what was done to %s, and what is open", task)
    )
    instructions = format_string(
        f"## Steps\n\nEach {PLACEHOLDER} is whatever the request names in that place.\n\n%s",
        steps,
    )
    description = format_string(
        "Use this when asked to %s, and for related work.", task
    )
    return render_skill_definition(col("skill_name"), description, instructions)
