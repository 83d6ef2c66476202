"""Queries that generate, parse, validate and file proposals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skillsift.operators.staging import stage
from skillsift.plans import advising, merging
from skillsift.plans.filing import file_proposals, filing_store
from skillsift.proposals import issues, replies, requests, vetting
from skillsift.proposals.language_model import LanguageModel
from skillsift.proposals.replies import PROPOSAL_KEY
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_table, table_path, write_table


def parse_model_replies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each reply's repository, format, summary and proposal count.

    Replies that fail to parse are written to a quarantine table.
    """
    malformed_text = when(col("reply_form") == "error", col("reply_text"))
    parsed = inputs.load_parsed_replies(spark, data_dir).drop("proposals")
    parsed = stage(parsed.withColumn("reply_text", malformed_text))
    quarantine_path = table_path(
        inputs.resolve_output_folder(spark, output), "unreadable_replies"
    )
    write_table(replies.unreadable_replies(parsed), quarantine_path)
    return parsed.select("reply_id", "repo", "reply_form", "summary", "proposal_count")


def validate_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every proposal with its validation error, if any, and quarantine rejected ones."""
    columns = [
        *PROPOSAL_KEY,
        "proposal_type",
        "priority",
        "title",
        "target_skill",
        "namespace",
    ]
    rejected_json = when(col("problem").isNotNull(), col("proposal_json")).alias(
        "proposal_json"
    )
    proposals = replies.split_proposals(inputs.load_parsed_replies(spark, data_dir))
    proposals = stage(proposals.select(*columns, "problem", rejected_json))
    quarantine_path = table_path(
        inputs.resolve_output_folder(spark, output), "rejected_proposals"
    )
    write_table(replies.rejected_proposals(proposals), quarantine_path)
    return proposals.drop("proposal_json")


def existing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open item titles used to deduplicate proposals in each repository."""
    return issues.get_open_titles(read_table(spark, data_dir, "tracker_items"))


def render_issue_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the Markdown issue body for each valid proposal."""
    proposals = replies.valid_proposals(inputs.load_parsed_replies(spark, data_dir))
    return proposals.select(*PROPOSAL_KEY, issues.render_issue_body().alias("body"))


def apply_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """File proposals as issues, skipping titles already open, and return each filing decision."""
    root = f"{inputs.resolve_output_folder(spark, output)}/filing"
    tracker_items = read_table(spark, data_dir, "tracker_items")
    file_proposals(read_table(spark, data_dir, "model_replies"), tracker_items, root)
    return filing_store(spark, root).read("decisions").drop("filed_by")


def proposal_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the proposals created, skipped as duplicates and rejected for each reply."""
    parsed = stage(inputs.load_parsed_replies(spark, data_dir).drop("reply_text"))
    tracker_items = read_table(spark, data_dir, "tracker_items")
    return issues.count_reply_outcomes(
        parsed, issues.decide_filing(replies.valid_proposals(parsed), tracker_items)
    )


def reworded_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposals that pass the exact title check but are near-duplicates of an open item."""
    proposals = replies.valid_proposals(inputs.load_parsed_replies(spark, data_dir))
    tracker_items = read_table(spark, data_dir, "tracker_items")
    return vetting.find_near_duplicate_titles(
        issues.decide_filing(proposals, tracker_items), tracker_items
    )


def refiled_closed_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposals refiled with the same title as a previously closed item."""
    proposals = replies.valid_proposals(inputs.load_parsed_replies(spark, data_dir))
    tracker_items = read_table(spark, data_dir, "tracker_items")
    return vetting.find_previously_closed(
        issues.decide_filing(proposals, tracker_items), tracker_items
    )


def proposal_fact_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check each proposal for an existing skill against the catalog and recent usage."""
    return vetting.verify_proposals(
        replies.valid_proposals(inputs.load_parsed_replies(spark, data_dir)),
        inputs.load_catalog(spark, data_dir),
        inputs.activity(spark, data_dir, as_of),
    )


def proposal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of filed proposals by type and priority."""
    return vetting.summarize_outcomes(read_table(spark, data_dir, "tracker_items"))


def rule_based_proposals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate all five proposal types from metrics and write them as replies ready for filing."""
    proposals = advising.propose_by_rules(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        f"{inputs.resolve_output_folder(spark, output)}/proposals",
    )
    return proposals.select("proposal_type", "subject", "evidence_count", "priority")


def draft_new_skills(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Draft a skill, with a name and placement, for each recurring work pattern no skill covers."""
    drafts = advising.propose_new_skills(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        read_table(spark, data_dir, "project_checkouts"),
        inputs.resolve_output_folder(spark, output),
    )
    return drafts.drop("project_count", "is_stock_reply")


def propose_skills_by_meaning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster recent sessions semantically and draft a skill per cluster with low skill usage."""
    return advising.propose_by_meaning(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        read_table(spark, data_dir, "project_checkouts"),
        inputs.resolve_output_folder(spark, output),
    )


def build_model_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the full language model requests and return a summary of each."""
    model_requests = advising.write_requests(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        f"{inputs.resolve_output_folder(spark, output)}/requests",
    )
    return requests.summarize_requests(model_requests)


def merge_auto_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge drafts marked for auto-merge into each repository's library and return the outcomes."""
    tables = ("model_replies", "tracker_items", "skill_files")
    root = f"{inputs.resolve_output_folder(spark, output)}/merges"
    merging.merge_proposals(
        *(read_table(spark, data_dir, table) for table in tables), root
    )
    return merging.get_proposal_outcomes(merging.merge_store(spark, root).snapshot())


def review_skill_instructions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Find vague, duplicate and missing steps in the skills with the longest sessions.

    Findings are based on wording and recurring requests. If `model` is given, its findings are
    included as well.
    """
    activity = inputs.activity(spark, data_dir, as_of)
    return advising.review_instructions(
        activity, inputs.load_catalog(spark, data_dir), model
    )
