"""Summary of the analysis window: session counts, tool usage and latest sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.operators.ranking import top_ranked

# Row limits for the report's tool trends and latest sessions.
TREND_ROWS = 50
SAMPLE_SESSIONS = 50

# Minimum number of recent sessions needed to make recommendations.
MIN_SUFFICIENT_SESSIONS = 10


def session_summary(activity: SessionActivity) -> DataFrame:
    return activity.sessions.agg(
        count("*").alias("total_sessions"),
        count_distinct("project").alias("unique_projects"),
        count_distinct("machine").alias("unique_machines"),
    )


def tool_trends(activity: SessionActivity, limit: int = TREND_ROWS) -> DataFrame:
    """Return the top (working directory, tool) pairs by usage in sessions without skills."""
    totals = (
        activity.tool_uses(activity.skillless)
        .groupBy("project", "tool_name")
        .agg(F.sum("use_count").alias("total_uses"))
    )
    return top_ranked(totals, [desc("total_uses"), "project", "tool_name"], limit)


def get_latest_sessions(
    activity: SessionActivity, limit: int = SAMPLE_SESSIONS
) -> DataFrame:
    """Return the latest sessions with their first-turn intent, skills and tools."""
    columns = ["rank_no", "session_id", "project", "turn_count", "title"]
    latest_sessions = top_ranked(
        activity.sessions, [desc("started_at"), "session_id"], limit
    )
    tables = activity.recent
    first_turns = tables.user_intents.where(col("turn_index") == 1)
    child_rows = first_turns.unionByName(
        tables.skill_usages, allowMissingColumns=True
    ).unionByName(tables.tool_usages, allowMissingColumns=True)
    tool_struct = when(col("tool_name").isNotNull(), struct("tool_name", "use_count"))
    # Safe to broadcast: there are at most `limit` session IDs.
    details = child_rows.join(
        broadcast(latest_sessions.select("session_id")), "session_id", "left_semi"
    )
    return (
        latest_sessions.join(details, "session_id", "left")
        .groupBy(*columns)
        .agg(
            F.max("intent_text").alias("intent"),
            sort_array(collect_list("skill_name")).alias("skills_used"),
            sort_array(collect_list(tool_struct)).alias("tools_used"),
        )
    )


def data_sufficiency(
    activity: SessionActivity, min_sessions: int = MIN_SUFFICIENT_SESSIONS
) -> DataFrame:
    """Check whether there are enough recent sessions overall, per machine and per project."""
    sessions = activity.all_sessions
    recent_count = count_if(activity.period.is_recent()).alias("recent_sessions")

    def make_scope(scope_type: str, name: Column) -> Column:
        return struct(lit(scope_type).alias("scope"), name.alias("scope_name"))

    scopes = array(
        make_scope("machine", col("machine")),
        make_scope("project", col("project_name")),
    )
    scope_counts = (
        sessions.select("started_at", inline(scopes))
        .where(col("scope_name").isNotNull())
        .groupBy("scope", "scope_name")
        .agg(recent_count)
    )
    overall = sessions.agg(lit("all"), lit(""), recent_count)
    return scope_counts.union(overall).withColumn(
        "sufficient", col("recent_sessions") >= min_sessions
    )
