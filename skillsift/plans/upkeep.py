"""Maintenance jobs for the table store, the log directory and the installed skill links."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    when,
)

from skillsift.analysis.rolling import rank_candidates_by_run
from skillsift.analysis.store_health import build_validation_report, find_violations
from skillsift.functions.instants import as_utc, timestamp_literal
from skillsift.library.installs import SYNC_ACTIONS, simulate_sync, plan_sync
from skillsift.operators.ranking import first_per_group
from skillsift.operators.staging import stage
from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.schemas import FILE_KEY, SESSION_TABLES
from skillsift.sources.session_store import (
    DATED,
    ORPHAN_IDS,
    date_partition_filter,
    session_store,
)
from skillsift.sources.store import TableStore
from skillsift.sources.tables import (
    Logs,
    SessionTables,
    table_path,
    write_with_metrics,
    write_table,
)
from skillsift.transcripts.entries import decode_lines
from skillsift.transcripts.listing import ARCHIVE_FOLDER, is_pending
from skillsift.transcripts.outcomes import assess_files

log = logging.getLogger(__name__)

RETENTION = timedelta(days=90)
LIBRARY_HOME = "~/.agent"

BACKFILL_SCHEMAS = {
    "candidates": (
        "run_date date, rank_no bigint, project_name string, session_count bigint, "
        "previous_rank bigint"
    )
}


def check_store(tables: SessionTables, violations_path: str) -> DataFrame:
    """Write validation violations to a new table and return the counts per table and rule."""
    return build_validation_report(
        tables, write_table(find_violations(tables), violations_path)
    )


def expire_sessions(
    spark: SparkSession,
    store_root: str,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Delete sessions older than `retention`, their child rows and all orphans in one commit.

    Session age is based on the start time, falling back to the import time. Fully expired date
    partitions are dropped without being read; only files for the cutoff date and undated files may
    need rewriting. Storage is reclaimed once the store's `unused_segments` are removed. Returns
    row counts per table.
    """
    store = session_store(spark, store_root)
    snapshot, txn = store.snapshot(), store.begin()
    cutoff = as_utc(as_of) - retention
    cutoff_date = cutoff.date().isoformat()
    for table in SESSION_TABLES:
        txn.drop_folders(
            table, lambda day: _is_before(day, cutoff_date), f"section={DATED}"
        )
    partition_filter = date_partition_filter(col("started_date") <= cutoff.date())
    is_expired = coalesce("started_at", "imported_at") <= timestamp_literal(cutoff)
    expired = (
        txn.read("agent_sessions", partition_filter)
        .where(is_expired)
        .select("session_id")
    )
    with scratch_scope(spark):
        txn.delete(
            SESSION_TABLES,
            stage(expired.union(snapshot.read(ORPHAN_IDS))),
            partition_filter,
        )
    txn.segments[ORPHAN_IDS] = []
    if txn.segments != snapshot.segments:
        txn.commit(job="expire", as_of=as_of, retention=retention)

    def count_rows(table: str) -> DataFrame:
        rows_before, rows_after = (
            version.read(table).groupBy().count().scalar()
            for version in (snapshot, txn)
        )
        return (
            snapshot.read(table, col("started_date").isNull())
            .join(snapshot.read(ORPHAN_IDS), "session_id", "left_semi")
            .agg(count("*").alias("rows_orphaned"))
            .select(
                lit(table).alias("table_name"),
                rows_before.alias("rows_before"),
                (rows_before - rows_after - col("rows_orphaned")).alias("rows_expired"),
                "rows_orphaned",
                rows_after.alias("rows_after"),
            )
        )

    return reduce(DataFrame.union, map(count_rows, SESSION_TABLES))


def archive_logs(logs: Logs, output_folder: str) -> Logs:
    """Write new log tables with processed files moved to each machine's archive folder.

    Malformed files stay pending so they can be repaired. A moved file overwrites an archived file
    with the same name. The new listing has a `moved` flag; the input logs are not modified.
    """
    is_processed = ~col("defect").eqNullSafe("malformed")
    listing_cols = [*FILE_KEY, "received_at"]
    files = (
        assess_files(logs.files, decode_lines(logs.lines))
        .select(*listing_cols, is_processed.alias("moved"))
        .union(logs.files.where(~is_pending()).select(*listing_cols, lit(False)))
    )
    renamed = files.withColumn("new_name", _archived_file_name(col("moved")))
    deduped_files = stage(
        first_per_group(renamed, ["machine", "new_name"], [desc("moved")])
    )
    tables = {
        "log_files": deduped_files.withColumn("file_name", col("new_name")).drop(
            "new_name"
        ),
        "log_lines": _archived_lines(logs.lines, deduped_files),
    }
    write_tasks = {
        table: partial(write_table, df, table_path(output_folder, table))
        for table, df in tables.items()
    }
    return Logs(*run_in_parallel(logs.files.sparkSession, write_tasks).values())


def sync_links(
    checkouts: DataFrame,
    installed: DataFrame,
    catalog: DataFrame,
    output_folder: str,
    library_home: str = LIBRARY_HOME,
) -> tuple[DataFrame, dict[str, int]]:
    """Write the sync plan and resulting listing; return the planned actions and counts per action.

    This is a dry run: no links are modified.
    """
    plan, counts = write_with_metrics(
        plan_sync(checkouts, installed, catalog),
        table_path(output_folder, "sync_plan"),
        **{action: count_if(col("action") == action) for action in SYNC_ACTIONS},
    )
    write_table(
        simulate_sync(plan, library_home), table_path(output_folder, "installed_skills")
    )
    log.info("Planned skill links: %s", counts)
    return plan.where(col("action").isNotNull()).drop("link_target"), counts


def backfill_candidates(
    tables: SessionTables, output_root: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Backfill candidate projects, partitioned by run date, and return the full table.

    If `run_dates` is given, only those partitions are overwritten.
    """
    store = TableStore(
        tables.agent_sessions.sparkSession, output_root, BACKFILL_SCHEMAS
    )
    candidates = rank_candidates_by_run(tables)
    if run_dates is not None:
        candidates = candidates.where(col("run_date").isin(*run_dates))
    txn = store.begin()
    txn.replace_partitions("candidates", candidates, "run_date", run_dates)
    txn.commit(job="backfill")
    return store.read("candidates")


def _is_before(day: str, other: str) -> bool:
    """Compare ISO date strings lexicographically, which is only valid for four-digit years."""
    return len(day) == len(other) and day < other


def _archived_file_name(is_moved: Column) -> Column:
    return concat(when(is_moved, f"{ARCHIVE_FOLDER}/").otherwise(""), "file_name")


def _archived_lines(lines: DataFrame, deduped_files: DataFrame) -> DataFrame:
    """Update `file_name` on the lines of moved files and drop lines of files no longer listed.

    Normally exactly the pending files move, so the raw lines are joined only to the few exceptions.
    """
    file_statuses = (
        lines.select(*FILE_KEY).distinct().join(deduped_files, FILE_KEY, "left")
    )
    exceptions = file_statuses.where(~col("moved").eqNullSafe(is_pending())).select(
        *FILE_KEY,
        when(col("moved").isNull(), "gone").otherwise("stays").alias("exception"),
    )
    return (
        lines.join(stage(exceptions), FILE_KEY, "left")
        .where(~col("exception").eqNullSafe("gone"))
        .withColumn(
            "file_name", _archived_file_name(is_pending() & col("exception").isNull())
        )
        .drop("exception")
    )
