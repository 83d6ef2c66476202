"""Automatic mode: merge proposed skill drafts into each repository's copy of the library.

Only changes are stored: the version history and current version of each changed file, and the
proposals that were not merged. The actual repositories are never modified.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    sha2,
    when,
    zeroifnull,
)

from skillsift.library.catalog import (
    DEFINITION_FILE,
    get_skill_definitions,
    skill_catalog,
)
from skillsift.library.front_matter import check_front_matter
from skillsift.operators.ranking import first_per_group, rank_within
from skillsift.operators.staging import stage, stage_with_count
from skillsift.proposals.issues import DEFAULT_STYLE, IssueStyle, decide_filing
from skillsift.proposals.replies import PROPOSAL_KEY, parse_replies, valid_proposals
from skillsift.session import scratch_scope
from skillsift.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

_PROPOSAL_FIELDS = "reply_id bigint, proposal_no bigint, repo string, file_path string"
MERGE_SCHEMAS = {
    "versions": f"{_PROPOSAL_FIELDS}, version_no bigint, title string, content string",
    "current_files": f"{_PROPOSAL_FIELDS}, version_no bigint, content string",
    "unmerged": f"{_PROPOSAL_FIELDS}, outcome string",
}

_SKILL_FILE_KEY = ["repo", "file_path"]
_APPLY_ORDER = ["replied_at", *PROPOSAL_KEY]


def merge_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, MERGE_SCHEMAS)


def merge_proposals(
    replies: DataFrame,
    tracker_items: DataFrame,
    skill_files: DataFrame,
    output_root: str,
    style: IssueStyle = DEFAULT_STYLE,
) -> int:
    """Apply unprocessed proposals routed to pull requests, in chronological order.

    A proposal may be rejected as 'bad_draft' (invalid front matter), 'bad_target' (no safe path),
    'exists' (a new skill's path already exists) or 'unchanged'. Returns the number merged.
    """
    txn = merge_store(replies.sparkSession, output_root).begin()
    decisions = decide_filing(
        valid_proposals(parse_replies(replies)), tracker_items, style
    )
    pending = decisions.where(col("route") == "pr").join(
        get_proposal_outcomes(txn), PROPOSAL_KEY, "left_anti"
    )
    with scratch_scope(replies.sparkSession):
        drafts, draft_count = stage_with_count(_with_file_path(pending, skill_files))
        if not draft_count:
            return 0
        current = txn.read("current_files")
        outcomes = stage(
            _with_outcome(drafts.dropna(subset="file_path"), current, skill_files)
        )
        is_merged = col("outcome") == "merged"
        versions = (
            rank_within(outcomes.where(is_merged), _SKILL_FILE_KEY, _APPLY_ORDER)
            .select(
                *PROPOSAL_KEY,
                (col("rank_no") + col("versions_so_far")).alias("version_no"),
            )
            .join(drafts, PROPOSAL_KEY)
        )
        reject_reason = when(col("status") == "ok", "bad_target").otherwise("bad_draft")
        rejected = drafts.where(col("file_path").isNull()).withColumn(
            "outcome", reject_reason
        )
        unmerged = outcomes.where(~is_merged).unionByName(
            rejected, allowMissingColumns=True
        )
        merged = txn.append_all({"versions": versions, "unmerged": unmerged})[
            "versions"
        ]
        candidates = current.union(merged.read().select(*current.columns))
        latest = first_per_group(candidates, _SKILL_FILE_KEY, [desc("version_no")])
        txn.replace_all({"current_files": latest})
    txn.commit(job="merge", proposals=draft_count, merged=merged.row_count)
    log.info("Merged %d of %d proposals", merged.row_count, draft_count)
    return merged.row_count


def get_proposal_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of every processed proposal and whether its version `is_current`."""
    current = snapshot.read("current_files").select(
        *PROPOSAL_KEY, lit(True).alias("is_current")
    )
    return (
        snapshot.read("versions")
        .withColumn("outcome", lit("merged"))
        .unionByName(snapshot.read("unmerged"), allowMissingColumns=True)
        .join(current, PROPOSAL_KEY, "left")
        .fillna({"is_current": False})
        .select(
            *PROPOSAL_KEY, "repo", "outcome", "file_path", "version_no", "is_current"
        )
    )


def _with_file_path(proposals: DataFrame, skill_files: DataFrame) -> DataFrame:
    """Return each draft with its front matter `status` and target `file_path` (null if invalid)."""

    def null_if_unsafe(col_name: str) -> Column:
        return when(col(col_name).rlike(r"^[\p{L}\p{N}_-]+\z"), col(col_name))

    is_global = coalesce("namespace", lit("")).isin("", "global")
    folder = when(is_global, "global").otherwise(
        concat(lit("namespaces/"), null_if_unsafe("namespace"))
    )
    new_path = concat(
        folder, lit("/"), null_if_unsafe("declared_name"), lit(DEFINITION_FILE)
    )
    is_new = col("proposal_type") == "new_skill"
    path = when(
        col("status") == "ok", when(is_new, new_path).otherwise(col("file_path"))
    )
    targets = get_skill_definitions(skill_catalog(skill_files)).select(
        "skill_name", "file_path"
    )
    return (
        check_front_matter(proposals.withColumn("content", col("suggested_content")))
        .join(stage(targets), col("target_skill") == col("skill_name"), "left")
        .withColumns(
            {"file_path": path, "is_new": is_new, "content": col("suggested_content")}
        )
        .select(*_APPLY_ORDER, *_SKILL_FILE_KEY, "is_new", "status", "title", "content")
    )


def _with_outcome(
    drafts: DataFrame, current: DataFrame, skill_files: DataFrame
) -> DataFrame:
    """Compute each draft's `outcome` without applying a file's drafts sequentially.

    A new skill is only accepted as the first draft for an unused path. After that draft, or any
    improvement, the file equals the draft, so each only needs comparing with its predecessor.
    """
    checksum = sha2("content", 256)
    current_checksums = current.select(
        *_SKILL_FILE_KEY, "version_no", checksum.alias("merged")
    )
    checksums = (
        drafts.select(
            *_SKILL_FILE_KEY, *_APPLY_ORDER, "is_new", checksum.alias("checksum")
        )
        .join(current_checksums, _SKILL_FILE_KEY, "left")
        .join(
            skill_files.select("file_path", checksum.alias("given")),
            "file_path",
            "left",
        )
        .withColumn("held", coalesce("merged", "given"))
    )
    inserts = first_per_group(
        checksums.where(col("held").isNull()), _SKILL_FILE_KEY, _APPLY_ORDER
    )
    updates = checksums.where(col("held").isNotNull() & ~col("is_new"))
    upserts = stage(rank_within(inserts.union(updates), _SKILL_FILE_KEY, _APPLY_ORDER))
    previous = upserts.select(*_SKILL_FILE_KEY, col("rank_no") + 1, "checksum").toDF(
        *_SKILL_FILE_KEY, "rank_no", "last"
    )
    is_unchanged = col("checksum") == coalesce("last", "held")
    outcomes = upserts.join(previous, [*_SKILL_FILE_KEY, "rank_no"], "left").select(
        *PROPOSAL_KEY,
        when(is_unchanged, "unchanged").otherwise("merged").alias("outcome"),
        zeroifnull("version_no").alias("versions_so_far"),
    )
    draft_keys = drafts.select(*_SKILL_FILE_KEY, *_APPLY_ORDER)
    return draft_keys.join(outcomes, PROPOSAL_KEY, "left").fillna({"outcome": "exists"})
