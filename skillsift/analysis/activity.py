"""Filtered views of the session tables shared by the analyses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, min_by, trim, when

from skillsift.functions.instants import as_utc, timestamp_literal
from skillsift.functions.text import project_name
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.session import run_in_parallel
from skillsift.sources.session_store import open_session_tables_since
from skillsift.sources.tables import SessionTables

# WINDOW_DAYS is the lookback period. New skills are suggested from sessions with more than
# SHORT_SESSION_TURNS turns, using the intents in the first EARLY_TURNS turns that are
# longer than SHORT_INTENT_LENGTH code points.
WINDOW_DAYS = 30
SHORT_SESSION_TURNS = 3
EARLY_TURNS = 3
SHORT_INTENT_LENGTH = 10

# Minimum number of occurrences for each priority above 'low'.
PRIORITY_REPEATS = {"high": 3, "medium": 2}


def priority(count: Column | str) -> Column:
    count = col(count) if isinstance(count, str) else count
    levels = (
        when(count >= min_count, name) for name, min_count in PRIORITY_REPEATS.items()
    )
    return coalesce(*levels, lit("low"))


def opening_intents(user_intents: DataFrame) -> DataFrame:
    """Return the first non-null `intent_text` of each session."""
    return (
        user_intents.where(col("intent_text").isNotNull())
        .groupBy("session_id")
        .agg(min_by("intent_text", "turn_index").alias("intent_text"))
    )


def filter_sessions_without_skills(
    sessions: DataFrame, skill_usages: DataFrame
) -> DataFrame:
    return sessions.join(skill_usages.select("session_id"), "session_id", "left_anti")


@dataclass(frozen=True)
class AnalysisWindow:
    """Lookback window from `as_of`. It has no upper bound, so clock skew can't exclude sessions."""

    as_of: datetime
    days: int = WINDOW_DAYS

    @property
    def cutoff(self) -> datetime:
        return as_utc(self.as_of) - timedelta(days=self.days)

    @property
    def label(self) -> str:
        return f"{self.cutoff.date()} ~ {as_utc(self.as_of).date()}"

    def is_recent(self) -> Column:
        """Return whether a session started after the cutoff, or null if `started_at` is null."""
        return col("started_at") > timestamp_literal(self.cutoff)


@dataclass(frozen=True)
class SessionActivity:
    """Views of the session tables for one analysis window.

    `pruned` holds the same tables, minus some rows that can't belong to a recent session.
    """

    tables: SessionTables
    period: AnalysisWindow
    pruned: SessionTables | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, period: AnalysisWindow
    ) -> SessionActivity:
        """Load from plain tables or from a store, whose older days are only read on demand."""
        tables, pruned = open_session_tables_since(spark, source, period.cutoff.date())
        return cls(tables, period, pruned)

    def staged(self) -> SessionActivity:
        """Return a copy with the `skillless` and `skill_uses` joins materialized for reuse."""
        columns = [
            "session_id",
            "machine",
            "project",
            "project_name",
            "started_at",
            "turn_count",
        ]
        joins = {
            "skillless": self.skillless.select(*columns),
            "skill_uses": self.skill_uses.select(
                *columns, "skill_name", "invocation_count"
            ),
        }
        write_tasks = {name: partial(stage, df) for name, df in joins.items()}
        staged = SessionActivity(self.tables, self.period, self.pruned)
        vars(staged).update(run_in_parallel(self.sessions.sparkSession, write_tasks))
        return staged

    @property
    def recent(self) -> SessionTables:
        """Tables containing all rows of recent sessions, and possibly older rows."""
        return self.pruned or self.tables

    @cached_property
    def all_sessions(self) -> DataFrame:
        """All sessions regardless of start time, with `project_name` added."""
        return self.tables.agent_sessions.withColumn(
            "project_name", project_name("project")
        )

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions that started within the analysis window."""
        sessions = self.recent.agent_sessions.where(self.period.is_recent())
        return sessions.withColumn("project_name", project_name("project"))

    @cached_property
    def skill_uses(self) -> DataFrame:
        """Skill usage in recent sessions, with one row per (session, skill)."""
        return self.sessions.join(self.recent.skill_usages, "session_id")

    @cached_property
    def skillless(self) -> DataFrame:
        """Recent sessions that used no skills."""
        return filter_sessions_without_skills(self.sessions, self.recent.skill_usages)

    @cached_property
    def qualifying(self) -> DataFrame:
        """Recent sessions with no skill usage and enough turns to suggest a new skill."""
        return self.skillless.where(col("turn_count") > SHORT_SESSION_TURNS)

    @cached_property
    def early_intents(self) -> DataFrame:
        """Intents longer than SHORT_INTENT_LENGTH in the first EARLY_TURNS turns of any session."""
        return self.recent.user_intents.where(
            (col("turn_index") <= EARLY_TURNS)
            & (length(trim("intent_text")) > SHORT_INTENT_LENGTH)
        )

    @cached_property
    def eligible_intents(self) -> DataFrame:
        """Early intents of qualifying sessions, joined with the session columns."""
        return self.qualifying.join(self.early_intents, "session_id")

    @cached_property
    def typed(self) -> DataFrame:
        """All non-null user intents in recent sessions."""
        intents = self.recent.user_intents.where(col("intent_text").isNotNull())
        return intents.join(
            self.sessions.select("session_id"), "session_id", "left_semi"
        )

    @cached_property
    def recent_openings(self) -> DataFrame:
        """The opening intent of each recent session that has one."""
        return opening_intents(self.typed)

    def tool_uses(self, sessions: DataFrame) -> DataFrame:
        """Return tool usage in the given sessions, with one row per (session, tool)."""
        return self.recent.tool_usages.join(allow_skew_join(sessions), "session_id")
