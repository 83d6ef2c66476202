"""Streaming metrics that are updated incrementally as lines and sessions arrive.

None of these streams uses a watermark, so late data always updates the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sha2,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from skillsift.analysis.activity import (
    PRIORITY_REPEATS,
    SHORT_SESSION_TURNS,
    WINDOW_DAYS,
    AnalysisWindow,
    priority,
    filter_sessions_without_skills,
)
from skillsift.analysis.rolling import RUN_TIME
from skillsift.functions.instants import to_microseconds, utc_date
from skillsift.functions.text import project_name
from skillsift.operators.ranking import top_per_group
from skillsift.sources.store import Transaction, TableStore
from skillsift.streaming.runner import UpsertTable, stage_batch, start
from skillsift.transcripts.entries import ASSISTANT, USER, decode_lines, has_type

SESSION_RECORDS = UpsertTable(
    "session_records",
    "session_id string, entry_count bigint, turn_count bigint, started_at timestamp, "
    "ended_at timestamp, already_stored boolean",
    key=["session_id"],
)
DAILY_TOOL_CALLS = UpsertTable(
    "daily_tool_calls",
    "call_date date, tool_name string, call_count bigint, first_call_at timestamp, "
    "last_call_at timestamp",
    key=["call_date", "tool_name"],
)
SKILL_WINDOWS = UpsertTable(
    "skill_windows",
    "window_end timestamp, skill_name string, session_count bigint, total_invocations bigint, "
    "avg_turns double, max_turns bigint",
    key=["window_end", "skill_name"],
)
ALERT_SCHEMAS = {
    "counted_sessions": "project_name string, nth bigint, session_id string, imported_at timestamp",
    "alerts": "project_name string, priority string, session_id string, alerted_at timestamp",
}


def track_sessions(
    lines: DataFrame,
    stored_sessions: DataFrame,
    output_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `SESSION_RECORDS`: running aggregates per session id, over deduplicated lines."""
    spark = lines.sparkSession
    records = (
        decode_lines(lines)
        .where(col("session_id") != "")
        .select(_line_digest(), "session_id", "entry_type", "instant")
        .dropDuplicates(["digest"])
        .groupBy("session_id")
        .agg(
            count("*").alias("entry_count"),
            count_if(has_type(USER)).alias("turn_count"),
            F.min("instant").alias("started_at"),
            F.max("instant").alias("ended_at"),
        )
    )
    stored_ids = stored_sessions.select("session_id", lit(True).alias("already_stored"))

    def write_batch(txn: Transaction, batch: DataFrame) -> dict[str, int]:
        flagged_records = stage_batch(spark, batch).join(
            stored_ids, "session_id", "left"
        )
        return SESSION_RECORDS.upsert(
            txn, flagged_records.fillna({"already_stored": False})
        )

    return start(
        records,
        SESSION_RECORDS.store(spark, output_root),
        "sessions",
        write_batch,
        every,
    )


def track_tool_calls(
    lines: DataFrame, output_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_TOOL_CALLS`: call counts per tool and UTC date, over deduplicated lines."""
    daily_calls = (
        decode_lines(lines)
        .where(has_type(ASSISTANT))
        .select(
            _line_digest(),
            "instant",
            posexplode("calls.tool_name").alias("call_no", "tool_name"),
        )
        .where(col("instant").isNotNull())
        .dropDuplicates(["digest", "call_no"])
        .groupBy(utc_date("instant").alias("call_date"), "tool_name")
        .agg(
            count("*").alias("call_count"),
            F.min("instant").alias("first_call_at"),
            F.max("instant").alias("last_call_at"),
        )
    )
    store = DAILY_TOOL_CALLS.store(lines.sparkSession, output_root)
    return start(daily_calls, store, "tool_calls", DAILY_TOOL_CALLS.upsert, every)


def track_skill_windows(
    sessions: DataFrame,
    skill_usages: DataFrame,
    output_root: str,
    days: int = WINDOW_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `SKILL_WINDOWS`: skill usage in sliding `days`-day windows ending at each run time."""
    # Spark's windows are [start, end); shifting by one microsecond makes them (start, end].
    shifted_time = col("started_at") - lit(timedelta(microseconds=1))
    window = F.window(
        shifted_time,
        f"{days} days",
        "1 day",
        f"{to_microseconds(RUN_TIME)} microseconds",
    )
    windowed_usage = (
        sessions.where(col("started_at").isNotNull())
        .join(skill_usages, "session_id")
        .groupBy(window, "skill_name")
        .agg(
            count("*").alias("session_count"),
            F.sum("invocation_count").alias("total_invocations"),
            avg("turn_count").alias("avg_turns"),
            F.max("turn_count").alias("max_turns"),
        )
        .withColumn("window_end", col("window.end"))
    )
    store = SKILL_WINDOWS.store(sessions.sparkSession, output_root)
    return start(windowed_usage, store, "skill_windows", SKILL_WINDOWS.upsert, every)


def alert_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, ALERT_SCHEMAS)


def alert_on_repeats(
    sessions: DataFrame,
    skill_usages: DataFrame,
    analysis_window: AnalysisWindow,
    output_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert when a project's qualifying session count reaches a priority threshold.

    Only a project's first three sessions matter. Each batch is limited to these before the shuffle
    and they are persisted in the store, so high-volume projects don't cause skew.
    """
    spark = sessions.sparkSession
    max_threshold = max(PRIORITY_REPEATS.values())
    candidates = sessions.where(
        analysis_window.is_recent()
        & (col("turn_count") > SHORT_SESSION_TURNS)
        & col("project").isNotNull()
    ).select(project_name("project").alias("project_name"), "session_id", "imported_at")

    def write_batch(txn: Transaction, batch: DataFrame) -> dict[str, int]:
        qualifying = filter_sessions_without_skills(
            stage_batch(spark, batch), skill_usages
        )
        previous_counts = txn.read("counted_sessions").groupBy("project_name").count()
        appended = txn.append(
            "counted_sessions",
            top_per_group(
                qualifying,
                ["project_name"],
                ["imported_at", "session_id"],
                max_threshold,
            )
            .join(previous_counts, "project_name", "left")
            .withColumn("nth", coalesce("count", lit(0)) + col("rank_no"))
            .where(col("nth") <= max_threshold),
        )
        alerts = (
            appended.read()
            .where(col("nth").isin(*PRIORITY_REPEATS.values()))
            .withColumns(
                {"priority": priority("nth"), "alerted_at": col("imported_at")}
            )
        )
        return {"alerts": txn.append("alerts", alerts).row_count}

    return start(
        candidates, alert_store(spark, output_root), "alerts", write_batch, every
    )


def _line_digest() -> Column:
    """Return the raw line's SHA-256 digest, used as the deduplication key in streaming state."""
    return unhex(sha2("raw_line", 256)).alias("digest")
