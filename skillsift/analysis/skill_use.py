"""Usage and session length metrics per skill."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    call_function,
    coalesce,
    col,
    desc,
    length,
    lit,
    lower,
    min_by,
    signum,
    unix_micros,
    when,
)

from skillsift.analysis.activity import WINDOW_DAYS, SessionActivity, priority
from skillsift.functions.instants import to_microseconds
from skillsift.library.catalog import (
    MANAGEMENT_SKILL,
    explode_skill_aliases,
    resolve_names,
    exclude_management_skill,
)
from skillsift.operators.ranking import rank_all
from skillsift.operators.staging import stage_with_count
from skillsift.sources.tables import SessionTables

LONG_RUNNING_PERCENTILE = 0.8

# Prefix patterns for requests that correct the agent's last action. Words that also start ordinary
# requests ("no problem", "stop the server") match only before punctuation or the end of the text.
CORRECTION_PATTERNS = (
    r"(no|nope|wait|stop|wrong)( *[,.!:;]| *$| - )",
    r"(actually|instead|undo|not like that|stop and|stop that)\b",
    r"(revert|roll back) (that|this|it|the last|your)\b",
    r"(that|this|it)('s|’s| is| was) (wrong|not|incorrect)\b",
    r"(that|this|it) (did|does)( not|n't|n’t)\b",
    "違う|いや|そうじゃ|やり直",
)


def rank_skills_by_usage(activity: SessionActivity) -> DataFrame:
    """Rank skills by total invocation count."""
    usage = activity.skill_uses.groupBy("skill_name").agg(
        F.sum("invocation_count").alias("total_invocations"),
        F.count("*").alias("session_count"),
    )
    return rank_all(usage, [desc("total_invocations"), "skill_name"])


def rank_skills_by_session_length(activity: SessionActivity) -> DataFrame:
    """Rank skills by mean session length; long sessions suggest frequent user corrections."""
    return rank_all(
        _aggregate_session_lengths(activity), [desc("avg_turns"), "skill_name"]
    )


def find_unused_skill_names(activity: SessionActivity, catalog: DataFrame) -> DataFrame:
    """Return the catalog's full and bare skill names that no recent session invoked."""
    aliases = explode_skill_aliases(catalog).select("skill_name")
    used_names = activity.skill_uses.select("skill_name").distinct()
    return rank_all(
        aliases.distinct().join(used_names, "skill_name", "left_anti"), ["skill_name"]
    )


def compute_length_percentiles(
    activity: SessionActivity, catalog: DataFrame
) -> DataFrame:
    """Return each skill's percentile rank by mean session length, joined with catalog metadata."""
    session_lengths = _aggregate_session_lengths(activity).where(
        col("skill_name") != MANAGEMENT_SKILL
    )
    ranked, skill_count = stage_with_count(
        rank_all(session_lengths, ["avg_turns", "skill_name"])
    )
    percentiles = ranked.groupBy("avg_turns").agg(
        ((F.min("rank_no") - 1) / max(skill_count - 1, 1)).alias("turn_percentile")
    )
    content_lengths = catalog.select(
        "file_path", length("content").cast("bigint").alias("content_chars")
    )
    return (
        ranked.join(percentiles, "avg_turns")
        .join(
            resolve_names(catalog).join(content_lengths, "file_path"),
            "skill_name",
            "left",
        )
        .select(
            "skill_name",
            "avg_turns",
            "usage_count",
            "turn_percentile",
            "file_path",
            "content_chars",
            priority("usage_count").alias("priority"),
        )
    )


def find_long_running_skills(
    activity: SessionActivity, catalog: DataFrame
) -> DataFrame:
    """Return catalog skills whose mean session length is at or above `LONG_RUNNING_PERCENTILE`."""
    return compute_length_percentiles(activity, catalog).where(
        col("file_path").isNotNull()
        & (col("turn_percentile") >= LONG_RUNNING_PERCENTILE)
    )


def find_deprecation_candidates(
    activity: SessionActivity, catalog: DataFrame
) -> DataFrame:
    """Return skills that no recent session invoked under any alias, with their usage history."""
    skills = exclude_management_skill(catalog)
    # Deduplicate so that a session invoking a skill under both aliases counts once.
    usage_history = (
        activity.tables.agent_sessions.join(activity.tables.skill_usages, "session_id")
        .join(explode_skill_aliases(skills), "skill_name")
        .select("file_path", "session_id", "started_at")
        .distinct()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("past_sessions"), F.max("started_at").alias("started_at")
        )
    )
    return (
        skills.join(usage_history, "file_path", "left")
        .where(~activity.period.is_recent().eqNullSafe(True))
        .select(
            "file_path",
            "full_name",
            coalesce("past_sessions", lit(0)).alias("past_sessions"),
            col("started_at").alias("last_used_at"),
            when(col("past_sessions") > 0, "lapsed")
            .otherwise("never_used")
            .alias("verdict"),
        )
    )


def measure_edit_impact(
    tables: SessionTables, catalog: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compare session count and mean length in the days before and after each skill's last edit."""
    skills = exclude_management_skill(catalog).select(
        "file_path", "full_name", "modified_at"
    )
    offset_micros = unix_micros("started_at") - unix_micros("modified_at")
    window_micros = to_microseconds(timedelta(days=days))
    periods = {
        "before": offset_micros.between(-window_micros, -1),
        "after": offset_micros.between(0, window_micros - 1),
    }
    turn_counts = {
        period: when(in_period, col("turn_count"))
        for period, in_period in periods.items()
    }
    metrics = (
        tables.agent_sessions.join(tables.skill_usages, "session_id")
        .join(skills, col("skill_name") == col("full_name"))
        .groupBy("file_path")
        .agg(
            *(
                F.count(turn_counts[period]).alias(f"sessions_{period}")
                for period in periods
            ),
            *(
                avg(turn_counts[period]).alias(f"avg_turns_{period}")
                for period in periods
            ),
        )
    )
    return skills.join(metrics, "file_path", "left").fillna(
        0, [f"sessions_{period}" for period in periods]
    )


def is_correction(
    text_column: str, patterns: Sequence[str] = CORRECTION_PATTERNS
) -> Column:
    """Return whether a request starts with one of `patterns`, ignoring case."""
    return col(text_column).rlike(f"(?i)^({'|'.join(patterns)})")


def compute_correction_rates(
    activity: SessionActivity, patterns: Sequence[str] = CORRECTION_PATTERNS
) -> DataFrame:
    """Compute the fraction of user-typed follow-ups that are corrections, per skill.

    Session length is only a proxy for a skill misleading the agent; this metric uses the request
    text directly. A follow-up is any request after a session's first. It counts as a correction if
    it starts with one of `patterns`, ignoring case. Sessions without a skill are grouped under null.
    """
    correction_flag = is_correction("intent_text", patterns).cast("int")
    per_session = (
        activity.typed.groupBy("session_id")
        .agg(
            (F.count("*") - 1).alias("follow_ups"),
            (F.sum(correction_flag) - min_by(correction_flag, "turn_index")).alias(
                "corrections"
            ),
        )
        .where(col("follow_ups") > 0)
    )
    return (
        per_session.join(activity.recent.skill_usages, "session_id", "left")
        .groupBy("skill_name")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("follow_ups").alias("follow_ups"),
            F.sum("corrections").alias("corrections"),
        )
        .withColumn("correction_share", col("corrections") / col("follow_ups"))
    )


def find_misnamed_calls(activity: SessionActivity, catalog: DataFrame) -> DataFrame:
    """Find recently invoked names that match a catalog name only after normalization.

    Normalization lowercases the name and trims spaces and slashes. `looks_unused` flags rows whose
    intended name was not invoked, which causes it to be incorrectly reported as unused.
    """

    def normalize_name(name_column: str) -> Column:
        return lower(btrim(name_column, lit(" /"))).alias("plain_name")

    invoked_names = activity.skill_uses.groupBy("skill_name").agg(
        F.count("*").alias("session_count")
    )
    aliases = explode_skill_aliases(catalog)
    intended_names = aliases.groupBy(normalize_name("skill_name")).agg(
        F.min("skill_name").alias("intended_name")
    )
    return (
        invoked_names.join(aliases, "skill_name", "left_anti")
        .select("*", normalize_name("skill_name"))
        .join(intended_names, "plain_name")
        .join(
            invoked_names.toDF("intended_name", "proper_sessions"),
            "intended_name",
            "left",
        )
        .select(
            "skill_name",
            "intended_name",
            "session_count",
            col("proper_sessions").isNull().alias("looks_unused"),
        )
    )


def _aggregate_session_lengths(activity: SessionActivity) -> DataFrame:
    return activity.skill_uses.groupBy("skill_name").agg(
        _rounded_mean(F.sum("turn_count"), F.count("*")).alias("avg_turns"),
        F.count("*").alias("usage_count"),
        F.max("turn_count").alias("max_turns"),
    )


def _rounded_mean(total: Column, count: Column) -> Column:
    """Round the mean half-up to one decimal, using integer math to avoid floating-point error."""
    return (
        signum(total) * call_function("div", 20 * F.abs(total) + count, 2 * count) / 10
    )
