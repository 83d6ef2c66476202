"""Parse model replies: `{summary, proposals: [...]}` as bare JSON or in a Markdown code fence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    to_json,
    try_variant_get,
    when,
)

from skillsift.functions.json_values import (
    is_object,
    string_at,
    strip_json_whitespace,
    with_json_value,
)
from skillsift.functions.text import non_empty

# Allowed proposal types and priorities, and the mapping from column name to JSON key.
PROPOSAL_TYPES = ("new_skill", "improvement", "split", "merge", "deprecate")
PRIORITIES = ("high", "medium", "low")
PROPOSAL_KEYS = {
    "proposal_type": "type",
    "priority": "priority",
    "title": "title",
    "description": "description",
    "target_skill": "target_skill",
    "namespace": "namespace",
    "evidence": "evidence",
    "suggested_content": "suggested_content",
}

# Used when a reply has neither a summary nor any proposals.
DEFAULT_SUMMARY = "No proposals generated."

# Capture the trailing owner/name of a git URL and the content of a Markdown code fence.
REPO_PATTERN = r"[:/]([^/]+/[^/]+?)(?:\.git)?$"
FENCE_PATTERN = r"```(?:json)?\s*\n(.*?)\n```"

PROPOSAL_KEY = ["reply_id", "proposal_no"]


def repo_name(url: Column | str) -> Column:
    """Extract `owner/name` from an SSH or HTTPS URL; return other values unchanged."""
    return coalesce(non_empty(regexp_extract(url, f"(?d){REPO_PATTERN}", 1)), url)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add repo, reply_form ('bare', 'fenced' or 'error'), summary, proposal_count and proposals."""
    stripped = replies.withColumn("_text", strip_json_whitespace(col("reply_text")))
    with_bare_json = with_json_value(stripped, "_text", "_bare")
    fenced_text = when(
        col("_bare").isNull(), regexp_extract("_text", f"(?sU){FENCE_PATTERN}", 1)
    )
    parsed = with_json_value(
        with_bare_json.withColumn("_text", fenced_text), "_text", "_fenced"
    )

    document = coalesce("_bare", "_fenced")
    is_valid = is_object(document)
    form = (
        when(~is_valid, "error").when(col("_bare").isNull(), "fenced").otherwise("bare")
    )
    count = coalesce(array_size("proposals"), lit(0)).cast("bigint")
    summary = coalesce(
        string_at(document, "$.summary"),
        when(count == 0, DEFAULT_SUMMARY).otherwise(""),
    )
    return (
        parsed.withColumn(
            "proposals", try_variant_get(document, "$.proposals", "array<variant>")
        )
        .withColumns(
            {
                "repo": repo_name("repo_url"),
                "reply_form": form,
                "summary": when(is_valid, summary),
                "proposal_count": when(is_valid, count),
            }
        )
        .drop("_text", "_bare", "_fenced")
    )


def split_proposals(parsed_replies: DataFrame) -> DataFrame:
    """Explode `parse_replies` output into proposals numbered from 1 and apply `read_proposals`."""
    exploded = parsed_replies.select(
        "reply_id",
        "repo",
        "auto_mode",
        "replied_at",
        posexplode("proposals").alias("index", "proposal"),
    )
    numbered = exploded.withColumn("proposal_no", col("index").cast("bigint") + 1).drop(
        "index"
    )
    return read_proposals(numbered)


def read_proposals(df: DataFrame) -> DataFrame:
    """Replace the VARIANT `proposal` with its fields, JSON text and any validation `problem`."""

    def is_one_of(column: str, allowed: tuple[str, ...]) -> Column:
        return col(column).isin(*allowed).eqNullSafe(True)

    validation_error = (
        when(~is_object("proposal"), "not_object")
        .when(col("title").isNull(), "bad_title")
        .when(~is_one_of("proposal_type", PROPOSAL_TYPES), "bad_type")
        .when(~is_one_of("priority", PRIORITIES), "bad_priority")
    )
    fields = {
        name: string_at("proposal", f"$.{key}") for name, key in PROPOSAL_KEYS.items()
    }
    return (
        df.withColumns(fields)
        .withColumns(
            {"problem": validation_error, "proposal_json": to_json("proposal")}
        )
        .drop("proposal")
    )


def valid_proposals(parsed_replies: DataFrame) -> DataFrame:
    return split_proposals(parsed_replies).where(col("problem").isNull())


def unreadable_replies(parsed_replies: DataFrame) -> DataFrame:
    """Return (reply_id, proposal_no, reason, content) for replies that contain no JSON object."""
    reason = when(col("reply_text").isNull(), "no_text").otherwise("no_json_object")
    return parsed_replies.where(col("reply_form") == "error").select(
        "reply_id",
        lit(None).cast("bigint").alias("proposal_no"),
        reason.alias("reason"),
        col("reply_text").alias("content"),
    )


def rejected_proposals(proposals: DataFrame) -> DataFrame:
    """Return (reply_id, proposal_no, reason, content) for proposals that failed validation."""
    return proposals.where(col("problem").isNotNull()).select(
        *PROPOSAL_KEY,
        col("problem").alias("reason"),
        col("proposal_json").alias("content"),
    )
