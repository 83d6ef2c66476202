"""Backfill the rolling-window analysis for all past import runs at once.

A session is visible from its import day until its start time falls outside the window. Each session
therefore maps to one interval of days, and a run's metrics are cumulative sums of the deltas at
interval boundaries. This avoids duplicating sessions for each run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from skillsift.analysis.activity import (
    SHORT_SESSION_TURNS,
    WINDOW_DAYS,
    filter_sessions_without_skills,
)
from skillsift.analysis.projects import (
    CANDIDATE_PROJECTS,
    MIN_PROJECT_SESSIONS,
    session_count_order,
)
from skillsift.functions.instants import (
    DAY,
    to_microseconds,
    utc_epoch_day,
    floor_to_units,
)
from skillsift.functions.text import project_name
from skillsift.operators.ranking import top_per_group
from skillsift.sources.tables import SessionTables

# The time of day, in UTC, of the nightly run.
RUN_TIME = timedelta(hours=3)

_INTERVAL_COLUMNS = ["from_day", "until_day"]
_METRIC_COLUMNS = [
    "new_sessions",
    "total_sessions",
    "skillless_sessions",
    "unique_projects",
    "unique_machines",
]


def summarize_by_run(tables: SessionTables, days: int = WINDOW_DAYS) -> DataFrame:
    """Count the sessions, projects and machines in the analysis window as of each import date."""
    sessions = _with_intervals(tables.agent_sessions, days)
    sessions_without_skills = filter_sessions_without_skills(
        sessions, tables.skill_usages
    )
    session_intervals = sessions.select(
        lit("total_sessions").alias("figure"), *_INTERVAL_COLUMNS
    ).union(
        sessions_without_skills.select(lit("skillless_sessions"), *_INTERVAL_COLUMNS)
    )
    unpivot_expr = stack(
        lit(2), lit("unique_projects"), "project", lit("unique_machines"), "machine"
    )
    value_intervals = sessions.select(
        unpivot_expr.alias("figure", "value"), *_INTERVAL_COLUMNS
    ).dropna()
    disjoint_intervals = _remove_overlaps(value_intervals, ["figure", "value"])
    deltas = session_intervals.union(disjoint_intervals.drop("value")).select(
        "figure", _interval_deltas()
    )
    imports = tables.agent_sessions.select(
        lit("new_sessions"), utc_epoch_day("imported_at"), lit(1)
    )
    daily_deltas = (
        deltas.union(imports)
        .groupBy("day")
        .agg(*map(_sum_metric_deltas, _METRIC_COLUMNS))
    )

    # An unpartitioned window is safe here: there is at most one row per calendar day.
    cumulative_window = Window.orderBy("day")
    return (
        daily_deltas.withColumns(
            {
                metric: F.sum(metric).over(cumulative_window)
                for metric in _METRIC_COLUMNS[1:]
            }
        )
        .where(col("new_sessions") > 0)
        .select(date_from_unix_date("day").alias("run_date"), *_METRIC_COLUMNS)
    )


def rank_candidates_by_run(
    tables: SessionTables, days: int = WINDOW_DAYS, limit: int = CANDIDATE_PROJECTS
) -> DataFrame:
    """Rank candidate projects for each import date, including their rank in the previous run."""
    long_sessions = tables.agent_sessions.where(
        (col("turn_count") > SHORT_SESSION_TURNS) & col("project").isNotNull()
    )
    project_window = Window.partitionBy("project_name").orderBy("day")
    running_counts = (
        _with_intervals(
            filter_sessions_without_skills(long_sessions, tables.skill_usages), days
        )
        .select(project_name("project").alias("project_name"), _interval_deltas())
        .groupBy("project_name", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "session_count": F.sum("change").over(project_window),
                "next_change": lead("day").over(project_window),
            }
        )
        .where(col("session_count") >= MIN_PROJECT_SESSIONS)
    )

    # There is at most one run per calendar day, which keeps this window and the broadcast small.
    run_days = tables.agent_sessions.select(
        utc_epoch_day("imported_at").alias("run_day")
    ).distinct()
    runs = run_days.withColumn(
        "previous_run", lag("run_day").over(Window.orderBy("run_day"))
    )
    last_day = least(col("next_change") - 1, run_days.agg(F.max("run_day")).scalar())
    counts_by_run = (
        running_counts.withColumn("last_day", last_day)
        .where(col("day") <= col("last_day"))
        .withColumn("run_day", explode(sequence("day", "last_day")))
        .join(broadcast(runs), "run_day")
    )
    previous_ranking = lag(struct("run_day", "rank_no")).over(
        Window.partitionBy("project_name").orderBy("run_day")
    )
    was_in_previous_run = previous_ranking["run_day"] == col("previous_run")
    return top_per_group(
        counts_by_run, ["run_day"], session_count_order(), limit
    ).select(
        date_from_unix_date("run_day").alias("run_date"),
        "rank_no",
        "project_name",
        "session_count",
        when(was_in_previous_run, previous_ranking["rank_no"]).alias("previous_rank"),
    )


def _with_intervals(sessions: DataFrame, days: int) -> DataFrame:
    """Add the visibility interval [`from_day`, `until_day`), dropping sessions where it's empty."""
    last_run_before_start = floor_to_units(
        DAY, unix_micros("started_at") - to_microseconds(RUN_TIME) - 1
    )
    bounds = {
        "from_day": utc_epoch_day("imported_at"),
        "until_day": (last_run_before_start + days + 1).cast("int"),
    }
    return sessions.withColumns(bounds).where(col("from_day") < col("until_day"))


def _remove_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's intervals so that they cover the same days without overlapping."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("from_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, "from_day")
        .agg(F.max("until_day").alias("until_day"))
        .withColumn(
            "from_day", greatest("from_day", F.max("until_day").over(preceding_window))
        )
        .where(col("from_day") < col("until_day"))
    )


def _interval_deltas() -> Column:
    """Generate two (day, change) rows per interval: +1 at `from_day` and -1 at `until_day`."""
    return stack(lit(2), "from_day", lit(1), "until_day", lit(-1)).alias(
        "day", "change"
    )


def _sum_metric_deltas(figure: str) -> Column:
    return F.sum(when(col("figure") == figure, col("change")).otherwise(0)).alias(
        figure
    )
