"""File proposals from model replies as issues stored in tables. No remote service is called."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skillsift.operators.staging import stage, stage_with_count
from skillsift.proposals.issues import (
    DEFAULT_STYLE,
    IssueStyle,
    decide_filing,
    deduplicate_decisions,
)
from skillsift.proposals.replies import (
    parse_replies,
    rejected_proposals,
    split_proposals,
    unreadable_replies,
    valid_proposals,
)
from skillsift.session import scratch_scope
from skillsift.sources.store import Transaction, TableStore

log = logging.getLogger(__name__)

_PROPOSAL_KEY_SCHEMA = "reply_id bigint, proposal_no bigint"
_ISSUE_FIELDS = (
    f"{_PROPOSAL_KEY_SCHEMA}, repo string, issue_title string, issue_labels string"
)
FILING_SCHEMAS = {
    "applied_replies": (
        "reply_id bigint, repo string, reply_form string, summary string, proposal_count bigint"
    ),
    "decisions": f"{_ISSUE_FIELDS}, status string, route string, filed_by bigint",
    "issues": f"{_ISSUE_FIELDS}, route string, body string",
    "quarantine": f"{_PROPOSAL_KEY_SCHEMA}, reason string, content string",
}


class FilingCounts(NamedTuple):
    replies: int = 0
    created: int = 0
    skipped: int = 0
    quarantined: int = 0


def filing_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, FILING_SCHEMAS)


def file_proposals(
    replies: DataFrame,
    tracker_items: DataFrame,
    output_root: str,
    style: IssueStyle = DEFAULT_STYLE,
    remember_titles: bool = False,
) -> FilingCounts:
    """Apply the replies not yet recorded in the store at `output_root`, so reruns are idempotent.

    By default, each reply is checked for duplicates against the tracker only. With
    `remember_titles`, titles are also deduplicated against issues filed from earlier replies.
    """
    txn = filing_store(replies.sparkSession, output_root).begin()
    with scratch_scope(replies.sparkSession):
        counts = write_filing(txn, replies, tracker_items, style, remember_titles)
    if counts.replies:
        txn.commit(job="file", **counts._asdict())
    log.info("Filed proposals: %s", counts)
    return counts


def write_filing(
    txn: Transaction,
    replies: DataFrame,
    tracker_items: DataFrame,
    style: IssueStyle,
    remember_titles: bool,
) -> FilingCounts:
    """Append the decisions, issues and quarantined records for new replies within `txn`."""
    new_replies = replies.join(txn.read("applied_replies"), "reply_id", "left_anti")
    parsed, reply_count = stage_with_count(parse_replies(new_replies))
    if not reply_count:
        return FilingCounts()
    is_created = col("status") == "created"
    decisions = stage(decide_filing(valid_proposals(parsed), tracker_items, style))
    if remember_titles:
        decisions = deduplicate_decisions(decisions, txn.read("issues"))
    else:
        decisions = decisions.withColumn("filed_by", when(is_created, col("reply_id")))
    written = txn.append_all(
        {
            "applied_replies": parsed,
            "decisions": decisions,
            "issues": decisions.where(is_created),
            "quarantine": unreadable_replies(parsed).union(
                rejected_proposals(split_proposals(parsed))
            ),
        }
    )
    created_count = written["issues"].row_count
    skipped_count = written["decisions"].row_count - created_count
    return FilingCounts(
        reply_count, created_count, skipped_count, written["quarantine"].row_count
    )
