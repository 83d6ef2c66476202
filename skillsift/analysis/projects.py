"""Find projects with repeated sessions that use no skills, and collect supporting evidence."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.functions.text import ascii_lower, matches_folder_suffix
from skillsift.operators.collecting import collect_list_by_rank, coalesce_to_empty
from skillsift.operators.ranking import top_per_group, top_ranked
from skillsift.operators.staging import stage

# Minimum session count for a candidate project, followed by the report's limits on projects and
# on intents and tools per project.
MIN_PROJECT_SESSIONS = 2
CANDIDATE_PROJECTS = 20
INTENTS_PER_PROJECT = 30
TOOLS_PER_PROJECT = 10

# Work is classified as code fixing if these tools account for the majority of tool usage.
CODE_FIXING_TOOLS = ("Bash", "Edit")

_MATCHES_TYPE = "array<struct<rank:bigint,name:string,sessions:bigint,fits:boolean>>"


def session_count_order() -> list[Column | str]:
    return [desc("session_count"), "project_name"]


class CandidateProjects:
    """Top projects by qualifying session count, with their intents and tool usage.

    Sessions are counted by exact folder name. Evidence uses a looser suffix match on the path,
    which ignores ASCII case and treats `_` and `%` in the name as wildcards.
    """

    def __init__(self, activity: SessionActivity, limit: int = CANDIDATE_PROJECTS):
        self._activity = activity
        self._limit = limit
        self._sessions = activity.qualifying.where(col("project").isNotNull())

    def ranking(self) -> DataFrame:
        counts = self._sessions.groupBy("project_name").agg(
            count("*").alias("session_count")
        )
        candidates = counts.where(col("session_count") >= MIN_PROJECT_SESSIONS)
        return top_ranked(candidates, session_count_order(), self._limit)

    def intents(self) -> DataFrame:
        """Return the latest early-turn intents for each candidate."""
        return _get_latest_intents(self._activity, self._matched_sessions).select(
            "project_name",
            "rank_no",
            "session_id",
            "turn_index",
            "intent_text",
            "turn_count",
        )

    def top_tools(self) -> DataFrame:
        """Return the most used tools for each candidate."""
        return _get_top_tools(self._activity, self._matched_sessions).select(
            "project_name", "rank_no", "tool_name", "total_uses"
        )

    def evidence(self) -> DataFrame:
        """Return one row per candidate, dropping those with no intents without re-ranking."""
        intent_struct = struct(col("intent_text").alias("text"), "turn_count")
        intents = (
            _get_latest_intents(self._activity, self._matched_sessions)
            .groupBy("project_name", "project_rank", "session_count")
            .agg(collect_list_by_rank(intent_struct).alias("intents"))
        )
        tools = (
            self.top_tools()
            .groupBy("project_name")
            .agg(
                collect_list_by_rank(struct("tool_name", "total_uses")).alias(
                    "top_tools"
                )
            )
        )
        return intents.join(tools, "project_name", "left").select(
            col("project_rank").alias("rank_no"),
            col("project_name").alias("project"),
            "session_count",
            "intents",
            coalesce_to_empty("top_tools"),
        )

    def path_matches(self) -> DataFrame:
        """Return each candidate's working directories and match type (pattern, name or both)."""
        paths = self._sessions.groupBy("project", "project_name").agg(
            count("*").alias("session_count")
        )
        matches_pattern = col("match.fits")
        matches_name = col("match.name") == col("project_name")
        match_type = (
            when(matches_pattern & matches_name, "both")
            .when(matches_pattern, "pattern_only")
            .otherwise("name_only")
        )
        return (
            self._with_matches(paths)
            .where(matches_pattern | matches_name)
            .select(
                col("match.name").alias("project_name"),
                "project",
                match_type.alias("relation"),
                "session_count",
            )
        )

    @cached_property
    def _matched_sessions(self) -> DataFrame:
        return (
            self._with_matches(self._sessions)
            .where("match.fits")
            .select(
                col("match.name").alias("project_name"),
                col("match.rank").alias("project_rank"),
                col("match.sessions").alias("session_count"),
                "session_id",
                "started_at",
                "turn_count",
            )
        )

    def _with_matches(self, df: DataFrame) -> DataFrame:
        """Match each row's path against every candidate (at most `limit`).

        Candidates are inlined as literals, so each pattern is compiled once and no join is needed.
        """
        matches = [
            struct(
                *map(lit, row), matches_folder_suffix(col("folded"), row.project_name)
            )
            for row in self.ranking().collect()
        ]
        return df.withColumn("folded", ascii_lower("project")).withColumn(
            "match", explode(array(*matches).cast(_MATCHES_TYPE))
        )


def summarize_projects(activity: SessionActivity) -> DataFrame:
    """Summarize intents and tools for all projects with repeated sessions, by exact folder name."""
    sessions = stage(
        activity.qualifying.where(col("project").isNotNull()).select(
            "project_name", "session_id", "machine", "started_at"
        )
    )
    projects = sessions.groupBy("project_name").agg(
        count("*").alias("session_count"),
        count_distinct("machine").alias("machine_count"),
    )
    intents = _get_latest_intents(activity, sessions).groupBy("project_name")
    tools = _get_top_tools(activity, sessions).groupBy("project_name")
    return (
        projects.where(col("session_count") >= MIN_PROJECT_SESSIONS)
        .join(
            intents.agg(collect_list_by_rank("intent_text").alias("intents")),
            "project_name",
            "left",
        )
        .join(
            tools.agg(collect_list_by_rank("tool_name").alias("top_tools")),
            "project_name",
            "left",
        )
        .select(
            *projects.columns,
            coalesce_to_empty("intents"),
            coalesce_to_empty("top_tools"),
        )
    )


def tool_profile(activity: SessionActivity) -> DataFrame:
    """Compute each project's tool usage shares in sessions without skills, and flag code fixing."""
    sessions = activity.skillless.where(col("project").isNotNull())
    tool_totals = stage(_sum_tool_usage(activity, sessions))
    code_fixing_uses = when(
        col("tool_name").isin(*CODE_FIXING_TOOLS), col("total_uses")
    ).otherwise(0)
    project_totals = tool_totals.groupBy("project_name").agg(
        F.sum("total_uses").alias("all_uses"),
        F.sum(code_fixing_uses).alias("fixing_uses"),
    )
    return tool_totals.join(stage(project_totals), "project_name").select(
        *tool_totals.columns,
        try_divide("total_uses", "all_uses").alias("tool_share"),
        (2 * col("fixing_uses") > col("all_uses")).alias("code_fixing"),
    )


def _get_latest_intents(activity: SessionActivity, sessions: DataFrame) -> DataFrame:
    intents = sessions.join(activity.early_intents, "session_id")
    order_by = [desc("started_at"), "session_id", "turn_index"]
    return top_per_group(intents, ["project_name"], order_by, INTENTS_PER_PROJECT)


def _sum_tool_usage(activity: SessionActivity, sessions: DataFrame) -> DataFrame:
    return (
        activity.tool_uses(sessions)
        .groupBy("project_name", "tool_name")
        .agg(F.sum("use_count").alias("total_uses"))
    )


def _get_top_tools(activity: SessionActivity, sessions: DataFrame) -> DataFrame:
    order_by = [desc("total_uses"), "tool_name"]
    totals = _sum_tool_usage(activity, sessions)
    return top_per_group(totals, ["project_name"], order_by, TOOLS_PER_PROJECT)
