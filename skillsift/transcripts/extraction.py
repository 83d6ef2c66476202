"""Extract session summaries, user intents and tool/skill usage from decoded transcript lines.

No step collects a whole file into one partition. File-level values are aggregates, and running
totals are computed in chunks, so a transcript may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
)

from skillsift.operators.ranking import running_totals
from skillsift.sources.schemas import FILE_KEY
from skillsift.transcripts.entries import ASSISTANT, TITLE, USER, has_type, is_entry

LINES_PER_CHUNK = 10_000

_METADATA_COLUMNS = ["cwd", "entrypoint", "git_branch"]


def first_where(condition: Column, *columns: str) -> Column:
    """Aggregate to a struct of `line_no` and `columns` from the first line matching `condition`."""
    return F.min(when(condition, struct("line_no", *columns)))


def first_session_id() -> Column:
    """Aggregate to the first non-empty session ID, which identifies the file's session."""
    return first_where(col("session_id") != "", "session_id")["session_id"].alias(
        "session_id"
    )


def with_running_totals(df: DataFrame, **increments: Column) -> DataFrame:
    """Add per-file running totals in line order. `df` must have at most one row per line."""
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    return running_totals(df, FILE_KEY, chunk_id, ["line_no"], **increments)


def summarize_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with session metadata and the validation results for import.

    Project, entry point and branch are the first non-empty values in user and assistant entries,
    considering entries only until project and entry point are both known. Each falls back to the
    value in the last entry considered. The title comes from the first title entry only.
    """
    line_kind = col("line_kind")
    is_message = has_type(USER, ASSISTANT)

    def find_first_metadata_with(column: str) -> Column:
        return first_where(is_message & (col(column) != ""), *_METADATA_COLUMNS)

    file_stats_df = decoded_df.groupBy(*FILE_KEY).agg(
        first_session_id(),
        count("*").alias("line_count"),
        count_if(is_entry()).alias("entry_count"),
        count_if(has_type(USER)).alias("turn_count"),
        count_if(line_kind.isin("broken", "bad_encoding")).alias("broken_lines"),
        bool_or(line_kind == "bad_encoding").alias("bad_encoding"),
        F.min(nullif("timestamp_text", lit(""))).alias("started_raw"),
        F.max(nullif("timestamp_text", lit(""))).alias("ended_raw"),
        F.min("instant").alias("started_at"),
        F.max("instant").alias("ended_at"),
        count("problem").alias("_problems"),
        first_where(has_type(TITLE), "title", "title_problem").alias("_title"),
        find_first_metadata_with("cwd").alias("_project"),
        find_first_metadata_with("entrypoint").alias("_entrypoint"),
        find_first_metadata_with("git_branch").alias("_branch"),
        F.max(when(is_message, struct("line_no", *_METADATA_COLUMNS))).alias("_last"),
    )
    both_known = col("_project").isNotNull() & col("_entrypoint").isNotNull()
    cutoff = when(both_known, greatest("_project", "_entrypoint")).otherwise(
        col("_last")
    )
    summary_df = file_stats_df.withColumns(
        {
            "project": coalesce("_project", "_last")["cwd"],
            "entrypoint": coalesce("_entrypoint", "_last")["entrypoint"],
            "git_branch": least("_branch", cutoff)["git_branch"],
            "title_line_no": col("_title.line_no"),
            "title": col("_title.title"),
            "malformed": (col("_problems") > 0)
            | col("_title.title_problem").isNotNull(),
        }
    )
    return summary_df.drop(
        "_problems", "_title", "_project", "_entrypoint", "_branch", "_last"
    )


def user_intents(decoded_df: DataFrame) -> DataFrame:
    """Return the typed text of each user turn. Turns without it are numbered, then dropped."""
    turns_df = decoded_df.where(has_type(USER)).select(
        *FILE_KEY, "line_no", "intent_text", "instant"
    )
    return (
        with_running_totals(turns_df, turn_index=lit(1))
        .where(col("intent_text").isNotNull())
        .select(*FILE_KEY, "turn_index", "intent_text", col("instant").alias("sent_at"))
    )


def tool_usages(decoded_df: DataFrame) -> DataFrame:
    """Count calls per file and tool."""
    calls_df = decoded_df.select(*FILE_KEY, inline("calls"))
    return calls_df.groupBy(*FILE_KEY, "tool_name").agg(count("*").alias("use_count"))


def skill_usages(decoded_df: DataFrame) -> DataFrame:
    """Count invocations per file and skill."""
    calls_df = decoded_df.select(*FILE_KEY, inline("calls")).where(
        col("skill_name").isNotNull()
    )
    return calls_df.groupBy(*FILE_KEY, "skill_name").agg(
        count("*").alias("invocation_count")
    )
