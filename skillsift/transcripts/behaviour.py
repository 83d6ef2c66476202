"""Transcript metrics that depend on event order and can't be derived from stored aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    floor,
    inline,
    lead,
    posexplode,
    sequence,
    try_divide,
    try_variant_get,
    when,
)

from skillsift.library.catalog import MANAGEMENT_SKILL
from skillsift.operators.ranking import first_per_group
from skillsift.operators.staging import stage
from skillsift.sources.schemas import FILE_KEY
from skillsift.transcripts.entries import ASSISTANT, USER, has_type
from skillsift.transcripts.extraction import with_running_totals, first_session_id

CALLS_PER_CHUNK = 10_000
MIN_SEQUENCE_SESSIONS = 2

_CALL_BLOCKS_SCHEMA = "array<struct<type:binary,id:binary,name:binary,tool_use_id:binary,is_error:string>>"


def turns_after_skill(decoded_lines: DataFrame) -> DataFrame:
    """Aggregate, per skill, the turns and user follow-ups after its first use in a session."""
    lines = _stage_lines(
        decoded_lines,
        col("intent_text").isNotNull().cast("int").alias("typed"),
        array_compact("calls.skill_name").alias("skills"),
    )
    files = _longest_files(lines, F.sum("typed").alias("typed_count"))
    events = lines.where((col("turn") == 1) | (array_size("skills") > 0))
    first_uses = (
        with_running_totals(events, turns_before=col("turn"), typed_before=col("typed"))
        .select(
            *FILE_KEY,
            "turns_before",
            "typed_before",
            explode("skills").alias("skill_name"),
        )
        .where(col("skill_name") != MANAGEMENT_SKILL)
        .groupBy(*FILE_KEY, "skill_name")
        .agg(
            F.min("turns_before").alias("turns_before"),
            F.min("typed_before").alias("typed_before"),
        )
    )
    turns_after = col("turn_count") - col("turns_before")
    return (
        first_uses.join(files, FILE_KEY)
        .groupBy("skill_name")
        .agg(
            count("*").alias("session_count"),
            avg(turns_after).alias("avg_turns_after"),
            avg(col("typed_count") - col("typed_before")).alias("avg_follow_ups"),
            F.max(turns_after).alias("max_turns_after"),
        )
    )


def tool_call_sequences(decoded_lines: DataFrame) -> DataFrame:
    """Find sequences of three consecutive tool calls that recur across sessions without skills."""
    lines = _stage_lines(
        decoded_lines,
        col("calls.tool_name").alias("tools"),
        exists("calls", lambda call: call["skill_name"].isNotNull()).alias("invokes"),
    )
    files = _longest_files(lines, count_if("invokes").alias("invocations"))
    files_without_skills = files.where(col("invocations") == 0)
    lines_with_calls = (
        lines.where(array_size("tools") > 0)
        .select(*FILE_KEY, "line_no", "tools")
        .join(files_without_skills, FILE_KEY, "left_semi")
    )
    calls = (
        with_running_totals(lines_with_calls, calls_so_far=array_size("tools"))
        .select("*", posexplode("tools").alias("index", "tool_1"))
        .withColumn(
            "position", col("calls_so_far") - array_size("tools") + col("index")
        )
    )

    # Copy each chunk's first two calls into the previous chunk so sequences can span the boundary.
    chunk_id = floor(col("position") / CALLS_PER_CHUNK)
    target_chunks = sequence(floor((col("position") - 2) / CALLS_PER_CHUNK), chunk_id)
    chunk_window = Window.partitionBy(*FILE_KEY, "stretch").orderBy("position")
    trigrams = (
        calls.select(
            *FILE_KEY, "position", "tool_1", explode(target_chunks).alias("stretch")
        )
        .where(col("stretch") >= 0)
        .withColumns(
            {f"tool_{n + 1}": lead("tool_1", n).over(chunk_window) for n in (1, 2)}
        )
        .where((col("stretch") == chunk_id) & col("tool_3").isNotNull())
    )
    return (
        trigrams.groupBy("tool_1", "tool_2", "tool_3")
        .agg(
            count("*").alias("occurrences"),
            count_distinct(*FILE_KEY).alias("session_count"),
        )
        .where(col("session_count") >= MIN_SEQUENCE_SESSIONS)
    )


def tool_failures(decoded_lines: DataFrame) -> DataFrame:
    """Count, per tool, the calls that returned a result and how many of those failed.

    Calls are matched to results by session id and call id, which also deduplicates resent lines.
    """
    block_type = col("type").cast("string")
    is_call = has_type(ASSISTANT) & (block_type == "tool_use")
    is_result = has_type(USER) & (block_type == "tool_result")
    call_id = when(is_call, col("id")).when(is_result, col("tool_use_id"))
    blocks = try_variant_get("value", "$.message.content", _CALL_BLOCKS_SCHEMA)
    return (
        decoded_lines.select("session_id", "entry_type", inline(blocks))
        .where(call_id.isNotNull())
        .groupBy("session_id", call_id)
        .agg(
            F.min(when(is_call, col("name").cast("string"))).alias("tool_name"),
            bool_or(is_result).alias("answered"),
            bool_or(is_result & (col("is_error") == "true")).alias("failed"),
        )
        .where(col("tool_name") != "")
        .groupBy("tool_name")
        .agg(
            count("*").alias("call_count"),
            count_if("answered").alias("answered"),
            count_if("failed").alias("failed"),
        )
        .withColumn("failure_share", try_divide("failed", "answered"))
    )


def _stage_lines(decoded_lines: DataFrame, *columns: Column) -> DataFrame:
    turn = when(has_type(USER), 1).otherwise(0).alias("turn")
    return stage(
        decoded_lines.select(*FILE_KEY, "line_no", "session_id", turn, *columns)
    )


def _longest_files(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate resent snapshots by keeping the file with the most turns for each session."""
    files = lines.groupBy(*FILE_KEY).agg(
        first_session_id(), F.sum("turn").alias("turn_count"), *aggregates
    )
    session_files = files.where(col("session_id").isNotNull())
    return first_per_group(
        session_files, ["session_id"], [desc("turn_count"), *FILE_KEY]
    )
