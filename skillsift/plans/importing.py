"""Load transcripts into the session store.

Lines are decoded once. New rows are validated, written in parallel with their index entries, the
ledger of processed files and the quarantined lines, and committed atomically: a file counts as
processed exactly when its rows are visible. An import reads only the ledger date partitions, index
buckets and session date partitions that its input files refer to.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skillsift.analysis.store_health import find_violations
from skillsift.functions.instants import timestamp_literal
from skillsift.operators.staging import force_shuffle_join, stage, stage_with_count
from skillsift.plans.compaction import compact_if_due
from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.ledger import (
    ARRIVAL_ORDER,
    LEDGER,
    unhandled_files,
    with_received_date,
)
from skillsift.sources.schemas import CHILD_TABLES, FILE_KEY, SESSION_TABLES
from skillsift.sources.session_index import (
    SESSION_INDEX,
    build_index_entries,
    lookup_sessions,
)
from skillsift.sources.session_store import (
    PARTITION_COLUMNS,
    delete_by_session_ids,
    session_store,
    with_partition,
)
from skillsift.sources.store import Transaction, Snapshot
from skillsift.sources.tables import SessionTables
from skillsift.sources.trees import LogSource, open_logs
from skillsift.transcripts import extraction
from skillsift.transcripts.entries import decode_lines
from skillsift.transcripts.listing import is_pending
from skillsift.transcripts.outcomes import (
    assess_files,
    fuller_sessions,
    new_sessions,
    with_status,
)
from skillsift.transcripts.quality import malformed_lines, without_bulk

log = logging.getLogger(__name__)


class KeepPolicy(StrEnum):
    """Which file to keep when a session has duplicates. Only FULLEST replaces a stored session."""

    FIRST_BY_NAME = "first_by_name"
    FIRST_TO_ARRIVE = "first_to_arrive"
    FULLEST = "fullest"


class ConstraintError(RuntimeError):
    """New rows violate a store constraint. Nothing was committed."""


def import_logs(
    spark: SparkSession,
    log_source: str,
    store_root: str,
    keep: KeepPolicy = KeepPolicy.FIRST_BY_NAME,
    as_of: datetime | None = None,
) -> int:
    """Import unprocessed files and return the number of sessions written.

    `log_source` is a tree `<machine>/*.jsonl` or a folder with the two log tables. If `as_of` is
    given, only files received before it are considered, and it is recorded as the import time.
    """
    return import_open_logs(open_logs(spark, log_source), store_root, keep, as_of)


def import_open_logs(
    logs: LogSource,
    store_root: str,
    keep: KeepPolicy = KeepPolicy.FIRST_BY_NAME,
    as_of: datetime | None = None,
) -> int:
    """Like `import_logs`, for a log source that is already open, such as an archive."""
    spark = logs.files.sparkSession
    if as_of is not None:
        logs = logs._replace(
            files=logs.files.where(col("received_at") < timestamp_literal(as_of))
        )
    txn = session_store(spark, store_root).begin()
    with scratch_scope(spark):
        rows_by_table = rows_to_import(txn, logs, keep, as_of)
        session_count = write_import(txn, rows_by_table, keep)
    if rows_by_table or txn.version == 0:
        txn.commit(job="import", keep=keep, new_sessions=session_count)
    log.info("Imported %d sessions into %s", session_count, store_root)
    return session_count


def rows_to_import(
    snapshot: Snapshot,
    logs: LogSource,
    keep: KeepPolicy,
    imported_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return the new rows for each table, or an empty dict if there are no unprocessed files."""
    files, file_count = unhandled_files(
        snapshot, logs.files.where(is_pending()), _is_final(keep)
    )
    if not file_count:
        return {}
    read_steps = {
        "lines": partial(logs.lines_of, files),
        "second_pass": logs.needs_second_pass,
    }
    lines = stage(
        without_bulk(decode_lines(**run_in_parallel(files.sparkSession, read_steps)))
    )

    def select_sessions() -> tuple[DataFrame, DataFrame, int]:
        assessed_files = stage(assess_files(files, lines))
        existing_sessions = lookup_sessions(
            snapshot, assessed_files.select("session_id").dropna()
        )
        return assessed_files, *stage_with_count(
            with_partition(
                _select_new_sessions(assessed_files, existing_sessions, keep)
            )
        )

    def extract_table(table: str) -> DataFrame:
        return stage(getattr(extraction, table)(lines))

    steps = {table: partial(extract_table, table) for table in CHILD_TABLES}
    steps |= {
        "decide": select_sessions,
        "malformed": lambda: malformed_lines(logs.without_gaps(lines)),
    }
    results = run_in_parallel(files.sparkSession, steps)
    assessed_files, selected_sessions, session_count = results["decide"]

    now = timestamp_literal(imported_at or datetime.now(UTC))
    session_partitions = force_shuffle_join(
        selected_sessions.select(*FILE_KEY, "session_id", *PARTITION_COLUMNS)
    )
    malformed = results["malformed"].join(
        force_shuffle_join(files.select(*FILE_KEY)), FILE_KEY
    )
    return {
        "agent_sessions": selected_sessions.withColumn("imported_at", now),
        **{
            table: results[table].join(session_partitions, FILE_KEY).drop(*FILE_KEY)
            for table in CHILD_TABLES
        },
        SESSION_INDEX: build_index_entries(snapshot, selected_sessions, session_count),
        LEDGER: with_received_date(
            with_status(assessed_files, selected_sessions)
        ).withColumns({"policy": lit(keep.value), "handled_at": now}),
        "quarantined_lines": malformed.withColumn("handled_at", now),
    }


def write_import(
    txn: Transaction, rows_by_table: dict[str, DataFrame], keep: KeepPolicy
) -> int:
    """Upsert the output of `rows_to_import` by session id within `txn`."""
    if not rows_by_table:
        return 0
    violations = find_violations(
        SessionTables(*(rows_by_table[table] for table in SESSION_TABLES))
    ).take(5)
    if violations:
        raise ConstraintError(
            f"New rows break the store's rules, for example {violations}"
        )
    delete_by_session_ids(
        txn,
        rows_by_table["agent_sessions"].select("session_id"),
        keep is KeepPolicy.FULLEST,
    )
    written = txn.append_all(rows_by_table)
    compact_if_due(txn)
    return written["agent_sessions"].row_count


def session_totals(tables: SessionTables) -> DataFrame:
    """Return every session with its `skill_calls`, `tool_calls` and `intent_count` totals."""
    metric_dfs = [
        tables.skill_usages.select(
            "session_id", col("invocation_count").alias("skill_calls")
        ),
        tables.tool_usages.select("session_id", col("use_count").alias("tool_calls")),
        tables.user_intents.select("session_id", lit(1).alias("intent_count")),
    ]
    metric_cols = [df.columns[1] for df in metric_dfs]
    totals = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("session_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return tables.agent_sessions.join(totals, "session_id", "left").fillna(
        0, metric_cols
    )


def _is_final(keep: KeepPolicy) -> Column:
    """Check whether a ledger entry is final.

    FULLEST reprocesses files that other policies discarded as duplicates.
    """
    if keep is KeepPolicy.FULLEST:
        return (col("status") != "duplicate") | (col("policy") == keep.value)
    return lit(True)


def _select_new_sessions(
    assessed_files: DataFrame, existing_sessions: DataFrame, keep: KeepPolicy
) -> DataFrame:
    if keep is KeepPolicy.FULLEST:
        return fuller_sessions(assessed_files, existing_sessions)
    order_cols = ARRIVAL_ORDER if keep is KeepPolicy.FIRST_TO_ARRIVE else FILE_KEY
    return new_sessions(assessed_files, existing_sessions, order_cols)
