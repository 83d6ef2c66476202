"""Queries on projects, tool usage and overall session activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis import overview, projects, rolling, sketches
from skillsift.analysis.projects import CandidateProjects
from skillsift.plans import upkeep
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import (
    read_session_tables,
    read_table,
    table_path,
    write_table,
)


def session_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count recent sessions and their distinct projects and machines."""
    return overview.session_summary(inputs.activity(spark, data_dir, as_of))


def recent_skillless_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return recent sessions that used no skill. These are the input for new skill proposals."""
    return inputs.activity(spark, data_dir, as_of).skillless.select(
        "session_id", "machine", "project", "project_name", "started_at", "turn_count"
    )


def recent_session_sample(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 50 latest sessions with their opening request, skills and tools."""
    return overview.get_latest_sessions(inputs.activity(spark, data_dir, as_of))


def data_sufficiency(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report where there are enough recent sessions to generate proposals."""
    return overview.data_sufficiency(inputs.activity(spark, data_dir, as_of))


def tool_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 50 (working directory, tool) pairs by usage in recent skillless sessions."""
    return overview.tool_trends(inputs.activity(spark, data_dir, as_of))


def tool_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Profile each project's tool usage in skillless sessions and flag likely code-fixing work."""
    return projects.tool_profile(inputs.activity(spark, data_dir, as_of))


def project_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 20 projects by number of recent skillless sessions, excluding short ones."""
    return CandidateProjects(inputs.activity(spark, data_dir, as_of)).ranking()


def project_intents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return up to 30 early-turn intents per candidate project, latest session first."""
    return CandidateProjects(inputs.activity(spark, data_dir, as_of)).intents()


def project_top_tools(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most used tools for each candidate project."""
    return CandidateProjects(inputs.activity(spark, data_dir, as_of)).top_tools()


def new_skill_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each candidate project with its intents and tools as evidence for a new skill."""
    return CandidateProjects(inputs.activity(spark, data_dir, as_of)).evidence()


def project_path_matches(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the working directories mapped to each candidate project by name or loose match."""
    return CandidateProjects(inputs.activity(spark, data_dir, as_of)).path_matches()


def project_briefs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the evidence for each recurring project as JSON Lines and read it back."""
    summaries = projects.summarize_projects(inputs.activity(spark, data_dir, as_of))
    path = f"{inputs.resolve_output_folder(spark, output)}/project_briefs"
    summaries.write.json(path, ignoreNullFields=False)
    return spark.read.schema(summaries.schema).json(path)


def rolling_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point-in-time summary for each past run, using only data imported by then."""
    return rolling.summarize_by_run(read_session_tables(spark, data_dir))


def rolling_project_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill candidate projects and rank changes for each past run, partitioned by run date."""
    root = f"{inputs.resolve_output_folder(spark, output)}/candidates"
    return upkeep.backfill_candidates(read_session_tables(spark, data_dir), root)


def approx_rolling_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate rolling 30-day distinct project and machine counts."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "agent_sessions")
    )
    path = table_path(inputs.resolve_output_folder(spark, output), "daily_sketches")
    return sketches.compute_rolling_summaries(write_table(daily_sketches, path))
