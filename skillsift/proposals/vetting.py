"""Validate proposals against the tracker, skill catalog and usage, and summarize their outcomes."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    substr,
    unix_micros,
    when,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.functions.instants import to_microseconds, floor_to_units
from skillsift.functions.text import word_set
from skillsift.library.catalog import MANAGEMENT_SKILL, explode_skill_aliases
from skillsift.operators.ranking import first_per_group, running_totals
from skillsift.operators.similarity import assign_set_ids, similar_pairs_across
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.proposals.issues import (
    DEFAULT_STYLE,
    ISSUE_KEY,
    IssueStyle,
    get_open_titles,
)
from skillsift.proposals.replies import PRIORITIES, PROPOSAL_KEY, PROPOSAL_TYPES

TITLE_SIMILARITY_THRESHOLD = Fraction(7, 10)


def find_near_duplicate_titles(
    decisions: DataFrame,
    tracker_items: DataFrame,
    style: IssueStyle = DEFAULT_STYLE,
    threshold: Fraction = TITLE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find created proposals whose title nearly duplicates an open title in the same repository."""

    def tokenize_title(col_name: str) -> Column:
        title = col(col_name)
        stripped = substr(title, lit(len(style.title_prefix) + 1))
        return word_set(
            when(title.startswith(style.title_prefix), stripped).otherwise(title)
        )

    token_set_key = ["repo", "tokens"]
    created = stage(
        decisions.where(col("status") == "created").select(
            *PROPOSAL_KEY,
            "repo",
            "issue_title",
            tokenize_title("issue_title").alias("tokens"),
        )
    )
    titles = (
        get_open_titles(tracker_items, style)
        .select(
            "repo",
            tokenize_title("title").alias("tokens"),
            lit(False).alias("is_new"),
            "title",
        )
        .union(created.select(*token_set_key, lit(True), lit(None)))
    )
    token_sets = assign_set_ids(
        titles.groupBy(*token_set_key, "is_new").agg(
            F.min("title").alias("existing_title")
        )
    )
    matches = similar_pairs_across(token_sets, "is_new", threshold, ["repo"]).join(
        token_sets.select(col("id").alias("id_b"), "existing_title"), "id_b"
    )
    best_matches = first_per_group(
        matches, ["id_a"], [desc("similarity"), "existing_title"]
    ).join(token_sets.select(col("id").alias("id_a"), *token_set_key), "id_a")
    return created.join(best_matches, token_set_key).select(
        *PROPOSAL_KEY, "repo", "issue_title", "existing_title", "similarity"
    )


def find_previously_closed(decisions: DataFrame, tracker_items: DataFrame) -> DataFrame:
    """Join created proposals to the latest closed item with the same repository and title.

    Only open items block a proposal, so a declined one would otherwise recur in every nightly run.
    """
    closed_items = tracker_items.where(col("item_state") == "closed").select(
        "repo",
        col("title").alias("issue_title"),
        "item_id",
        "close_reason",
        "closed_at",
    )
    latest_closed = first_per_group(
        closed_items, ISSUE_KEY, [desc("closed_at"), desc("item_id")]
    )
    return (
        decisions.where(col("status") == "created")
        .join(allow_skew_join(latest_closed), ISSUE_KEY)
        .select(*PROPOSAL_KEY, *closed_items.columns)
    )


def verify_proposals(
    proposals: DataFrame, catalog: DataFrame, activity: SessionActivity
) -> DataFrame:
    """Check each valid proposal for an existing skill against the catalog and recent usage."""
    aliases = explode_skill_aliases(catalog).select("file_path", "skill_name")
    alias_pairs = (
        aliases.toDF("file_path", "target_skill")
        .join(aliases, "file_path")
        .drop("file_path")
        .distinct()
    )
    usage_counts = (
        activity.skill_uses.join(alias_pairs, "skill_name")
        .select("target_skill", "session_id")
        .union(aliases.select("skill_name", lit(None)))
        .groupBy("target_skill")
        .agg(count_distinct("session_id").alias("sessions"))
    )
    target = col("target_skill")
    session_count = col("sessions")
    is_deprecation = col("proposal_type") == "deprecate"
    verdict = (
        when(target.isNull() | (target == ""), "no_target")
        .when(target == MANAGEMENT_SKILL, "management_skill")
        .when(session_count.isNull(), "unknown_skill")
        .when(is_deprecation & (session_count > 0), "still_used")
        .when(~is_deprecation & (session_count == 0), "no_recent_use")
        .otherwise("supported")
    )
    return (
        proposals.where(col("proposal_type") != "new_skill")
        .join(stage(usage_counts), "target_skill", "left")
        .select(
            *PROPOSAL_KEY,
            "proposal_type",
            "target_skill",
            coalesce(session_count, lit(0)).alias("recent_sessions"),
            verdict.alias("verdict"),
        )
    )


def summarize_outcomes(
    tracker_items: DataFrame, style: IssueStyle = DEFAULT_STYLE
) -> DataFrame:
    """Aggregate filed items by type and priority into outcome counts and median time to close."""

    def first_matching_label(labels: tuple[str, ...]) -> Column:
        matches = (
            when(array_contains("label_names", label), label) for label in labels
        )
        return coalesce(*matches, lit("unknown"))

    group_cols = ["proposal_type", "priority"]
    is_closed = col("item_state") == "closed"
    duration_micros = unix_micros("closed_at") - unix_micros("created_at")
    items = stage(
        tracker_items.where(array_contains("label_names", style.label))
        .select(
            "item_id",
            first_matching_label(PROPOSAL_TYPES).alias("proposal_type"),
            first_matching_label(PRIORITIES).alias("priority"),
            "item_state",
            when(is_closed, col("close_reason")).alias("close_reason"),
            when(is_closed, duration_micros).alias("took"),
        )
        .distinct()
    )
    counts = items.groupBy(*group_cols).agg(
        count("*").alias("item_count"),
        count_if(col("item_state") == "open").alias("open_count"),
        count_if(col("close_reason") == "accepted").alias("accepted_count"),
        count_if(col("close_reason") == "declined").alias("declined_count"),
        count("took").alias("timed"),
    )
    # Use cumulative counts because the built-in median collects each group in a single task.
    # `counts` has one row per pair of known labels, which bounds the broadcast size.
    duration_counts = (
        items.where(col("took").isNotNull()).groupBy(*group_cols, "took").count()
    )
    minute_bucket = floor_to_units(timedelta(minutes=1), col("took"))
    cumulative_count = col("so_far")
    midpoint = col("timed") / 2
    medians = (
        running_totals(
            duration_counts, group_cols, minute_bucket, ["took"], so_far=col("count")
        )
        .join(broadcast(counts), group_cols)
        .where(midpoint.between(cumulative_count - col("count"), cumulative_count))
        .groupBy(*group_cols)
        .agg(
            (avg("took") / to_microseconds(timedelta(hours=1))).alias(
                "median_hours_to_close"
            )
        )
    )
    return counts.join(medians, group_cols, "left").drop("timed")
