"""Queries on the log directory tree and its transcripts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skillsift.operators.staging import stage
from skillsift.plans.upkeep import archive_logs
from skillsift.queries import inputs
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.tables import (
    Logs,
    read_logs,
    read_session_tables,
    read_table,
    table_path,
    write_table,
)
from skillsift.transcripts import (
    behaviour,
    extraction,
    listing,
    outcomes,
    quality,
    resends,
)
from skillsift.transcripts.entries import TITLE, USER, has_type, is_entry

log = logging.getLogger(__name__)


def scan_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and size, and the import order of pending files."""
    logs = Logs(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "log_lines"),
    )
    return listing.describe_tree(logs)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest pending transcript and the local time in its file name."""
    return listing.latest_snapshots(read_table(spark, data_dir, "log_files"))


def parse_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all decodable pending files into typed entries and log the dropped line counts."""
    entries, dropped_counts = quality.readable_entries(
        inputs.load_decoded_lines(spark, data_dir)
    )
    log.info("Dropped %d lines: %s", sum(dropped_counts.values()), dropped_counts)
    return entries


def malformed_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed JSON lines with their raw bytes and return the rejection reasons."""
    decoded = quality.without_bulk(inputs.load_decoded_lines(spark, data_dir))
    lines = stage(
        decoded.select(
            *FILE_KEY, "line_no", "entry_type", "problem", "title_problem", "raw_line"
        )
    )
    path = table_path(inputs.resolve_output_folder(spark, output), "quarantined_lines")
    return write_table(quality.malformed_lines(lines), path).drop("raw_line")


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an import and return the status it would assign to each pending file."""
    count_columns = ["line_count", "broken_lines"]
    files = read_table(spark, data_dir, "log_files")
    assessed = stage(
        outcomes.assess_files(files, inputs.load_decoded_lines(spark, data_dir)).select(
            *FILE_KEY, "source_file", "defect", "session_id", *count_columns
        )
    )
    new_sessions = outcomes.new_sessions(
        assessed, read_table(spark, data_dir, "agent_sessions")
    )
    return outcomes.with_status(assessed, new_sessions).select(
        *FILE_KEY, "status", "session_id", *count_columns
    )


def session_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's session id, project, entry point and branch."""
    files = extraction.summarize_files(inputs.load_decoded_lines(spark, data_dir))
    return files.where(col("session_id").isNotNull()).select(
        *FILE_KEY, "session_id", "project", "entrypoint", "git_branch"
    )


def session_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's title, taken from its first title entry."""
    files = extraction.summarize_files(
        inputs.load_decoded_lines(spark, data_dir).where(has_type(TITLE))
    )
    return files.select(*FILE_KEY, col("title_line_no").alias("line_no"), "title")


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's start and end timestamps, entry count and turn count."""
    files = extraction.summarize_files(
        inputs.load_decoded_lines(spark, data_dir).where(is_entry())
    )
    return files.select(
        *FILE_KEY,
        "entry_count",
        "turn_count",
        "started_raw",
        "ended_raw",
        "started_at",
        "ended_at",
    )


def extract_user_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text the user typed in each turn, excluding editor and system notices."""
    turns = inputs.load_decoded_lines(spark, data_dir).where(has_type(USER))
    return extraction.user_intents(
        stage(
            turns.select(*FILE_KEY, "line_no", "entry_type", "intent_text", "instant")
        )
    )


def extract_tool_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tool calls by transcript and tool."""
    return extraction.tool_usages(inputs.load_decoded_lines(spark, data_dir))


def extract_skill_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skill invocations by transcript and skill."""
    return extraction.skill_usages(inputs.load_decoded_lines(spark, data_dir))


def archive_processed_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive processed transcripts in a copy of the log tree and return its file listing."""
    archived = archive_logs(
        read_logs(spark, data_dir), inputs.resolve_output_folder(spark, output)
    )
    return listing.file_sizes(archived).select(
        *FILE_KEY, "moved", "received_at", "line_count", "byte_count"
    )


def redundant_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resent transcripts as duplicates, prefixes of a more complete one, or divergent."""
    return resends.redundant_snapshots(inputs.load_decoded_lines(spark, data_dir))


def discarded_snapshot_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the turns and skills lost by keeping only the first file of each session."""
    return resends.snapshot_losses(
        read_table(spark, data_dir, "log_files"),
        inputs.load_decoded_lines(spark, data_dir),
        read_session_tables(spark, data_dir),
    )


def resumed_session_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of session ids that share transcripts because one session resumed another."""
    return resends.resumed_chains(inputs.load_decoded_lines(spark, data_dir))


def entry_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of log entries to detect schema drift early."""
    return quality.schema_profile(inputs.load_decoded_lines(spark, data_dir))


def turns_after_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turns and user follow-ups after each skill's first invocation."""
    return behaviour.turns_after_skill(inputs.load_decoded_lines(spark, data_dir))


def tool_call_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring sequences of three tool calls in transcripts that invoke no skill."""
    return behaviour.tool_call_sequences(inputs.load_decoded_lines(spark, data_dir))


def tool_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of each tool's calls."""
    return behaviour.tool_failures(inputs.load_decoded_lines(spark, data_dir))
