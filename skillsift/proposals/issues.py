"""Convert valid proposals to issues and decide which ones to file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    lit,
    when,
)

from skillsift.operators.ranking import first_per_group
from skillsift.operators.staging import allow_skew_join

# Proposal types that are filed as pull requests when the repository opts in.
PULL_REQUEST_TYPES = ("new_skill", "improvement")

# Markdown templates for the issue body. The three optional sections are omitted when empty.
BODY_FORMAT = (
    "## %s\n\n"
    "**Type**: `%s` | **Priority**: `%s`\n\n"
    "%s%s\n"
    "### Description\n\n%s\n\n"
    "### Evidence\n\n%s\n"
    "%s\n"
    "---\n*Generated by %s*"
)
TARGET_FORMAT = "**Target skill**: `%s`\n"
NAMESPACE_FORMAT = "**Namespace**: `%s`\n"
DRAFT_FORMAT = "\n### Suggested SKILL.md\n\n```markdown\n%s\n```\n"

ISSUE_KEY = ["repo", "issue_title"]


@dataclass(frozen=True)
class IssueStyle:
    """The title prefix and label applied to filed issues."""

    title_prefix: str = "[Advisor] "
    label: str = "advisor"


DEFAULT_STYLE = IssueStyle()


def render_issue_body(style: IssueStyle = DEFAULT_STYLE) -> Column:
    """Render a proposal as a Markdown issue body. Values are not escaped."""

    def format_optional(template: str, column: str) -> Column:
        return when(col(column) != "", format_string(template, column)).otherwise("")

    return format_string(
        BODY_FORMAT,
        "title",
        "proposal_type",
        "priority",
        format_optional(TARGET_FORMAT, "target_skill"),
        format_optional(NAMESPACE_FORMAT, "namespace"),
        format_optional("%s", "description"),
        format_optional("%s", "evidence"),
        format_optional(DRAFT_FORMAT, "suggested_content"),
        lit(style.label),
    )


def get_open_titles(
    tracker_items: DataFrame, style: IssueStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return the titles of open pull requests and open labelled issues, which block refiling."""
    is_issue = (col("kind") == "issue") & array_contains("label_names", style.label)
    is_pull_request = col("kind") == "pr"
    return (
        tracker_items.where(
            (col("item_state") == "open") & (is_issue | is_pull_request)
        )
        .select("item_id", "repo", "title", "kind", "created_at")
        .distinct()
        .groupBy("repo", "title")
        .agg(
            count_if(~is_pull_request).alias("issue_count"),
            count_if(is_pull_request).alias("pr_count"),
            F.min("created_at").alias("first_created_at"),
        )
    )


def decide_filing(
    proposals: DataFrame, tracker_items: DataFrame, style: IssueStyle = DEFAULT_STYLE
) -> DataFrame:
    """Add issue columns to each valid proposal, checking for duplicates in the tracker only.

    `status` is 'skipped' if the title is already open in the repository and 'created' otherwise.
    Created rows also get a `route` of 'pr' or 'issue'.
    """
    open_titles = get_open_titles(tracker_items, style).select(
        "repo", col("title").alias("issue_title"), lit("skipped").alias("status")
    )
    use_pull_request = col("auto_mode").rlike(r"(?i)^true\z") & col(
        "proposal_type"
    ).isin(*PULL_REQUEST_TYPES)
    route = when(use_pull_request, "pr").otherwise("issue")
    return (
        proposals.withColumn("issue_title", concat(lit(style.title_prefix), "title"))
        .join(allow_skew_join(open_titles), ISSUE_KEY, "left")
        .withColumns(
            {
                "issue_labels": concat_ws(
                    ",", lit(style.label), "proposal_type", "priority"
                ),
                "body": render_issue_body(style),
                "status": coalesce("status", lit("created")),
                "route": when(col("status").isNull(), route),
            }
        )
    )


def deduplicate_decisions(decisions: DataFrame, filed_issues: DataFrame) -> DataFrame:
    """Deduplicate `decide_filing` results so only the earliest reply to propose a title files it.

    `status` becomes 'already_open', 'created' or 'filed_earlier'; `filed_by` is that reply's ID.
    """
    is_new = col("status") == "created"
    candidates = decisions.where(is_new).select(*ISSUE_KEY, "reply_id", "replied_at")
    # Null timestamps sort first, so previously filed issues take precedence.
    candidates = candidates.union(
        filed_issues.select(*ISSUE_KEY, "reply_id", lit(None))
    )
    first_replies = first_per_group(
        candidates, ISSUE_KEY, ["replied_at", "reply_id"]
    ).select(*ISSUE_KEY, col("reply_id").alias("filed_by"))
    status = (
        when(~is_new, "already_open")
        .when(col("filed_by") == col("reply_id"), "created")
        .otherwise("filed_earlier")
    )
    return decisions.join(
        allow_skew_join(first_replies), ISSUE_KEY, "left"
    ).withColumns(
        {
            "status": status,
            "filed_by": when(is_new, col("filed_by")),
            "route": when(status == "created", col("route")),
        }
    )


def count_reply_outcomes(parsed_replies: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each reply's outcome and its counts of created, skipped and rejected proposals."""
    counts = decisions.groupBy("reply_id").agg(
        count_if(col("status") == "created").alias("created"),
        count_if(col("status") != "created").alias("skipped"),
        count_if(col("route") == "pr").alias("routed_to_pr"),
    )
    outcome = (
        when(col("reply_form") == "error", "error")
        .when(col("proposal_count") == 0, "nothing_proposed")
        .otherwise("applied")
    )
    return (
        parsed_replies.join(counts, "reply_id", "left")
        .fillna(0, ["proposal_count", "created", "skipped", "routed_to_pr"])
        .select(
            "reply_id",
            "repo",
            outcome.alias("outcome"),
            "created",
            "skipped",
            (col("proposal_count") - col("created") - col("skipped")).alias("rejected"),
            "routed_to_pr",
        )
    )
