"""Data quality checks and late-arrival metrics for the session tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from skillsift.analysis.activity import WINDOW_DAYS
from skillsift.functions.instants import to_microseconds, utc_date, floor_to_units
from skillsift.functions.json_values import json_object
from skillsift.operators.staging import allow_skew_join, force_shuffle_join
from skillsift.sources.schemas import CHILD_TABLES, SESSION_TABLE_KEYS
from skillsift.sources.tables import SessionTables

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

_COMMON_RULES = ("duplicate_key", "null_required")
VALIDATION_RULES = {
    "agent_sessions": (*_COMMON_RULES, "ends_before_start"),
    "skill_usages": (*_COMMON_RULES, "orphan"),
    "tool_usages": (*_COMMON_RULES, "orphan"),
    "user_intents": (*_COMMON_RULES, "orphan", "turn_out_of_range"),
}
_REQUIRED_COLUMNS = SESSION_TABLE_KEYS | {
    "agent_sessions": ["session_id", "machine", "source_file"]
}


def find_violations(tables: SessionTables) -> DataFrame:
    """Return (table_name, rule_name, offender, row_count) for each `VALIDATION_RULES` violation.

    `offender` is the invalid row as JSON. For duplicates it is the key, and `row_count` is the
    number of excess rows.
    """
    return reduce(
        DataFrame.union,
        (
            _find_duplicate_keys(tables),
            _find_session_violations(tables),
            _find_child_violations(tables),
        ),
    )


def build_validation_report(tables: SessionTables, violations: DataFrame) -> DataFrame:
    """Return the checked row count and violation count for each table and rule."""
    checks = (
        df.agg(count("*").alias("checked_rows")).select(
            lit(table_name).alias("table_name"),
            explode(lit(list(VALIDATION_RULES[table_name]))).alias("rule_name"),
            "checked_rows",
        )
        for table_name, df in tables._asdict().items()
    )
    join_keys = ["table_name", "rule_name"]
    violation_counts = violations.groupBy(*join_keys).agg(
        F.sum("row_count").alias("violations")
    )
    return (
        reduce(DataFrame.union, checks)
        .join(violation_counts, join_keys, "left")
        .fillna({"violations": 0})
    )


def count_late_arrivals(
    sessions: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count sessions that arrived late or missed the analysis window entirely, per import date."""
    delay_micros = unix_micros("imported_at") - unix_micros("started_at")
    return sessions.groupBy(utc_date("imported_at").alias("run_date")).agg(
        count("*").alias("session_count"),
        count_if(delay_micros.isNull()).alias("undated"),
        count_if(delay_micros < 0).alias("from_future"),
        count_if(delay_micros > to_microseconds(LATE_ARRIVAL_THRESHOLD)).alias("late"),
        count_if(delay_micros >= to_microseconds(timedelta(days=window_days))).alias(
            "never_analysed"
        ),
        floor_to_units(timedelta(seconds=1), F.max(delay_micros)).alias(
            "max_delay_seconds"
        ),
    )


def _find_duplicate_keys(tables: SessionTables) -> DataFrame:
    key_dfs = (
        df.select(
            lit(table_name).alias("table_name"),
            array(
                *(col(key).cast("string") for key in SESSION_TABLE_KEYS[table_name])
            ).alias("key"),
        )
        for table_name, df in tables._asdict().items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "key")
        .agg((count("*") - 1).alias("row_count"))
        .where(col("row_count") > 0)
        .select(
            "table_name",
            lit("duplicate_key").alias("rule_name"),
            to_json("key").alias("offender"),
            "row_count",
        )
    )


def _find_session_violations(tables: SessionTables) -> DataFrame:
    sessions = tables.agent_sessions
    rules = {
        "null_required": _has_null_required_column("agent_sessions"),
        "ends_before_start": col("ended_at") < col("started_at"),
    }
    return _build_violation_rows(
        sessions, lit("agent_sessions"), rules, json_object(*sessions.columns)
    )


def _find_child_violations(tables: SessionTables) -> DataFrame:
    """Validate the three child tables, unioning them so only one join to sessions is needed."""

    def prepare_for_union(table_name: str) -> DataFrame:
        return getattr(tables, table_name).select(
            "session_id",
            lit(table_name).alias("table_name"),
            _has_null_required_column(table_name).alias("lacks_required"),
            struct("*").alias(table_name),
        )

    children = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(prepare_for_union, CHILD_TABLES),
    )
    parents = tables.agent_sessions.groupBy("session_id").agg(
        F.max("turn_count").alias("turn_count"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    turn_index = col("user_intents.turn_index")
    rules = {
        "null_required": col("lacks_required"),
        "orphan": ~has_parent,
        "turn_out_of_range": has_parent & ~turn_index.between(1, col("turn_count")),
    }
    row_json = coalesce(
        *(
            to_json(table_name, {"ignoreNullFields": "false"})
            for table_name in CHILD_TABLES
        )
    )
    joined = children.join(
        force_shuffle_join(allow_skew_join(parents)), "session_id", "left"
    )
    return _build_violation_rows(joined, col("table_name"), rules, row_json)


def _has_null_required_column(table_name: str) -> Column:
    return reduce(
        or_, (col(column).isNull() for column in _REQUIRED_COLUMNS[table_name])
    )


def _build_violation_rows(
    df: DataFrame, table_name: Column, rules: Mapping[str, Column], row_json: Column
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, rule_name) for rule_name, is_violated in rules.items())
    )
    return (
        df.where(reduce(or_, rules.values()))
        .select(
            table_name, explode(violated_rules).alias("rule_name"), row_json, lit(1)
        )
        .where(col("rule_name").isNotNull())
    )
