"""Queries that replay an input table through a streaming job and return its final output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis.activity import AnalysisWindow
from skillsift.plans.filing import filing_store
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_table
from skillsift.streaming import monitors
from skillsift.streaming.intake import file_arriving_replies
from skillsift.streaming.replay import replay, replay_lines
from skillsift.streaming.runner import bucketed

_IMPORT_ORDER = ["imported_at", "session_id"]


def stream_apply_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """File proposals from streaming replies, deduplicating by title across nightly runs."""
    root = f"{inputs.resolve_output_folder(spark, output)}/filing"
    tracker_items = read_table(spark, data_dir, "tracker_items")
    replay(
        read_table(spark, data_dir, "model_replies"),
        "model_replies",
        lambda replies: file_arriving_replies(replies, tracker_items, root),
        ["replied_at", "reply_id"],
    )
    return filing_store(spark, root).read("decisions").drop("issue_labels", "route")


def stream_session_dedupe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one record per session from streaming lines, deduplicating resent lines."""
    root = f"{inputs.resolve_output_folder(spark, output)}/session_records"
    session_ids = read_table(spark, data_dir, "agent_sessions").select("session_id")
    with bucketed(session_ids, "session_id") as stored_ids:
        replay_lines(
            spark,
            data_dir,
            lambda lines: monitors.track_sessions(lines, stored_ids, root),
        )
    return monitors.SESSION_RECORDS.read(spark, root)


def stream_daily_tool_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count tool calls per day from streaming lines."""
    root = f"{inputs.resolve_output_folder(spark, output)}/daily_tool_calls"
    replay_lines(spark, data_dir, lambda lines: monitors.track_tool_calls(lines, root))
    return monitors.DAILY_TOOL_CALLS.read(spark, root)


def stream_skill_usage_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each skill's trailing 30-day usage and session length as sessions arrive."""
    root = f"{inputs.resolve_output_folder(spark, output)}/skill_windows"
    with bucketed(
        read_table(spark, data_dir, "skill_usages"), "session_id"
    ) as skill_usages:
        replay(
            read_table(spark, data_dir, "agent_sessions"),
            "agent_sessions",
            lambda sessions: monitors.track_skill_windows(sessions, skill_usages, root),
            _IMPORT_ORDER,
        )
    return monitors.SKILL_WINDOWS.read(spark, root)


def stream_candidate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Emit an alert on the second and third occurrence of work without a skill in a project."""
    root = f"{inputs.resolve_output_folder(spark, output)}/alerts"
    with bucketed(
        read_table(spark, data_dir, "skill_usages"), "session_id"
    ) as skill_usages:
        replay(
            read_table(spark, data_dir, "agent_sessions"),
            "agent_sessions",
            lambda sessions: monitors.alert_on_repeats(
                sessions, skill_usages, AnalysisWindow(as_of), root
            ),
            _IMPORT_ORDER,
        )
    return monitors.alert_store(spark, root).read("alerts")
