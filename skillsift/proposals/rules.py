"""Generate rule-based proposals of all five types from usage metrics, without a language model."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit

from skillsift.analysis import co_use, intents, skill_use
from skillsift.analysis.activity import SessionActivity, priority
from skillsift.functions.text import collapse_whitespace
from skillsift.proposals.drafting import draft_skills
from skillsift.proposals.replies import PROPOSAL_KEYS
from skillsift.session import run_in_parallel

PROPOSAL_SCHEMA = ", ".join(
    [
        "subject string",
        "evidence_count bigint",
        *(f"{name} string" for name in PROPOSAL_KEYS),
    ]
)


def derive_proposals(
    activity: SessionActivity, catalog: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return one row per proposal with its fields, `subject` and supporting `evidence_count`."""
    rules = {
        "new_skill": lambda: new_skills(draft_skills(activity, catalog, checkouts)),
        "improvement": partial(_propose_improvements, activity, catalog),
        "split": partial(_propose_splits, activity),
        "merge": partial(_merges, activity),
        "deprecate": partial(_propose_deprecations, activity, catalog),
    }
    return reduce(
        DataFrame.union, run_in_parallel(catalog.sparkSession, rules).values()
    )


def build_proposals(
    df: DataFrame,
    proposal_type: str,
    subject: Column,
    evidence_count: Column,
    **fields: Column,
) -> DataFrame:
    """Build one proposal per row, matching `PROPOSAL_SCHEMA`. Omitted fields default to null."""
    fields |= {
        "proposal_type": lit(proposal_type),
        "priority": priority(evidence_count),
    }
    return df.select(
        subject.alias("subject"),
        evidence_count.cast("bigint").alias("evidence_count"),
        *(lit(fields.get(name)).cast("string").alias(name) for name in PROPOSAL_KEYS),
    )


def new_skills(drafts: DataFrame) -> DataFrame:
    """Convert the output of `draft_skills` to proposals."""
    request = collapse_whitespace("typical_request")
    return build_proposals(
        drafts,
        "new_skill",
        col("group_id"),
        col("group_sessions"),
        title=format_string("Add a skill for: %s", request),
        description=lit("This request recurs, and no skill of the library covers it."),
        namespace=col("namespace"),
        evidence=format_string(
            "Asked in %d sessions of %d projects that used no skill, most often as: %s",
            "group_sessions",
            "project_count",
            request,
        ),
        suggested_content=col("content"),
    )


def _propose_improvements(activity: SessionActivity, catalog: DataFrame) -> DataFrame:
    skill = col("skill_name")
    return build_proposals(
        skill_use.find_long_running_skills(activity, catalog),
        "improvement",
        skill,
        col("usage_count"),
        title=format_string("Tighten the instructions of %s", skill),
        target_skill=skill,
        description=lit(
            "Its sessions are among the longest, so people may be correcting it."
        ),
        evidence=format_string(
            "%s turns on average in %d sessions.", "avg_turns", "usage_count"
        ),
    )


def _propose_splits(activity: SessionActivity) -> DataFrame:
    skill = col("skill_name")
    return build_proposals(
        intents.split_candidates(activity).where("is_candidate"),
        "split",
        skill,
        col("purpose_count"),
        title=format_string("Split %s by purpose", skill),
        target_skill=skill,
        description=lit("The requests that lead to it fall into unrelated groups."),
        evidence=format_string(
            "%d purposes in %d sessions.", "purpose_count", "session_count"
        ),
    )


def _merges(activity: SessionActivity) -> DataFrame:
    return build_proposals(
        co_use.merge_candidates(activity).where("always_together"),
        "merge",
        concat_ws(" + ", "skill_a", "skill_b"),
        col("together"),
        title=format_string("Merge %s and %s", "skill_a", "skill_b"),
        target_skill=col("skill_a"),
        description=lit("Hardly anyone uses one of the two without the other."),
        evidence=format_string(
            "Together in %d of their %d and %d sessions.",
            "together",
            "sessions_a",
            "sessions_b",
        ),
    )


def _propose_deprecations(activity: SessionActivity, catalog: DataFrame) -> DataFrame:
    return build_proposals(
        skill_use.find_deprecation_candidates(activity, catalog),
        "deprecate",
        col("file_path"),
        lit(0),
        title=format_string("Retire %s", "file_path"),
        target_skill=col("full_name"),
        description=lit(
            f"No session called it by any name in {activity.period.days} days."
        ),
        evidence=format_string("Used in %d earlier sessions.", "past_sessions"),
    )
