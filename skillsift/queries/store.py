"""Queries that run the session store jobs, each against its own copy of the four session tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    unix_date,
    when,
)

from skillsift.analysis import store_health
from skillsift.functions.instants import timestamp_literal, utc_date
from skillsift.operators.staging import force_shuffle_join, stage, stage_with_metrics
from skillsift.plans import (
    importing,
    line_archive,
    lookup,
    nightly,
    reporting,
    restoring,
    upkeep,
)
from skillsift.plans.importing import KeepPolicy, session_totals
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.session import run_in_parallel
from skillsift.sources.ledger import ARRIVAL_ORDER, LEDGER
from skillsift.sources.schemas import FILE_KEY, SESSION_TABLES
from skillsift.sources.session_store import (
    add_session_tables,
    clone_session_tables,
    partition_session_tables,
    partition_totals,
    session_store,
    session_tables,
)
from skillsift.sources.store import Snapshot, TableStore
from skillsift.sources.tables import read_session_tables, read_table, table_path
from skillsift.sources.trees import open_logs, open_mapped_logs
from skillsift.streaming.intake import import_arriving_files
from skillsift.streaming.replay import replay
from skillsift.transcripts.extraction import first_session_id

WEEK = timedelta(days=7)

_TOTAL_COLUMNS = ["turn_count", "skill_calls", "tool_calls", "intent_count"]


def import_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import all pending transcripts and return the newly stored sessions with their totals."""
    store = _clone_store(spark, data_dir, output)
    importing.import_logs(spark, data_dir, store.root)
    return _added_sessions(store.snapshot()).drop("imported_at", "received_at")


def import_logs_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    stop_after_tables: int = 2,
) -> DataFrame:
    """Simulate crash recovery: run two imports, interrupt the second mid-write and restart it.

    The first import covers files received up to a week after `as_of`. Returns every stored session
    with the number of the run that added it.
    """
    store = _clone_store(spark, data_dir, output)
    initial_snapshot = store.snapshot()
    importing.import_logs(spark, data_dir, store.root, as_of=as_of + WEEK)
    first_run_snapshot = store.snapshot()

    txn = store.begin()
    tables = importing.rows_to_import(
        txn, open_logs(spark, data_dir), KeepPolicy.FIRST_BY_NAME
    )
    txn.append_all(
        {name: tables[name] for name in SESSION_TABLES[:stop_after_tables] if tables}
    )
    importing.import_logs(spark, data_dir, store.root)

    prior_sessions = initial_snapshot.read("agent_sessions").union(
        first_run_snapshot.read("agent_sessions")
    )
    run_no = 2 - coalesce("count", lit(0))
    return (
        session_totals(session_tables(store.snapshot()))
        .join(prior_sessions.groupBy("session_id").count(), "session_id", "left")
        .select("session_id", run_no.alias("run_no"), "source_file", *_TOTAL_COLUMNS)
    )


def import_logs_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each session's most complete snapshot; return all sessions with the action taken."""
    store = _clone_store(spark, data_dir, output)
    existing = store.read("agent_sessions").select(
        "session_id", col("turn_count").alias("turns")
    )
    importing.import_logs(spark, data_dir, store.root, KeepPolicy.FULLEST)
    action = (
        when(col("turns").isNull(), "inserted")
        .when(col("turns") < col("turn_count"), "updated")
        .otherwise("kept")
    )
    return (
        session_totals(session_tables(store.snapshot()))
        .join(existing, "session_id", "left")
        .select("session_id", action.alias("action"), "source_file", *_TOTAL_COLUMNS)
    )


def stream_import_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import transcripts as a stream in arrival order and return the added sessions."""
    store = _clone_store(spark, data_dir, output)
    logs = open_mapped_logs(spark, data_dir)
    replay(
        logs.files,
        "log_files",
        lambda files: import_arriving_files(logs._replace(files=files), store.root),
        ARRIVAL_ORDER,
    )
    return _added_sessions(store.snapshot()).select(
        "session_id",
        "source_file",
        "received_at",
        "project",
        "started_at",
        *_TOTAL_COLUMNS,
    )


def lookup_stored_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Look up each day's incoming sessions and return whether they are stored, with their totals.

    The indexed store is loaded in two increments: up to a week before `as_of`, then the remainder.
    """
    root = f"{inputs.resolve_output_folder(spark, output)}/store"
    tables = read_session_tables(spark, data_dir)
    is_before_cutoff = col("imported_at") < timestamp_literal(as_of - WEEK)
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        add_session_tables(
            tables._replace(agent_sessions=tables.agent_sessions.where(predicate)), root
        )

    session_ids = (
        inputs.load_decoded_lines(spark, data_dir)
        .groupBy(*FILE_KEY)
        .agg(first_session_id())
        .dropna()
    )
    arrivals = session_ids.join(read_table(spark, data_dir, "log_files"), FILE_KEY)
    batch_day = unix_date("batch_date")
    lookup_keys, metrics = stage_with_metrics(
        arrivals.groupBy(utc_date("received_at").alias("batch_date"), "session_id").agg(
            count("*").alias("file_count")
        ),
        days=collect_set(batch_day),
    )
    snapshot = session_store(spark, root).snapshot()

    def look_up_batch(epoch_day: int) -> DataFrame:
        results = lookup.look_up(snapshot, lookup_keys.where(batch_day == epoch_day))
        columns = [
            *lookup_keys.columns,
            "is_stored",
            "source_file",
            "started_at",
            *_TOTAL_COLUMNS,
        ]
        return stage(results.select(*columns))

    batches = {
        str(day): partial(look_up_batch, day) for day in list(metrics["days"]) or [0]
    }
    return reduce(DataFrame.union, run_in_parallel(spark, batches).values())


def check_store_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count primary key, not-null and foreign key violations in the session tables, by rule."""
    violations_path = table_path(
        inputs.resolve_output_folder(spark, output), "offending_rows"
    )
    return upkeep.check_store(read_session_tables(spark, data_dir), violations_path)


def late_session_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each import run that arrived late, or too late to be analysed."""
    return store_health.count_late_arrivals(
        read_table(spark, data_dir, "agent_sessions")
    )


def expire_old_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = upkeep.RETENTION,
) -> DataFrame:
    """Delete sessions past the retention period and orphaned rows; return row counts per table."""
    store = _build_partitioned_store(spark, data_dir, output)
    return upkeep.expire_sessions(spark, store.root, as_of, retention)


def partition_session_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the session tables by session start date and return totals per partition."""
    return partition_totals(
        _build_partitioned_store(spark, data_dir, output).snapshot()
    )


def rotate_log_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF + 2 * WEEK,
    retention: timedelta = WEEK,
) -> DataFrame:
    """Archive all transcripts, expire old ones and summarise the files restored from the rest."""
    output = inputs.resolve_output_folder(spark, output)
    return line_archive.summarise_restored_files(
        _build_archive(spark, data_dir, output, as_of, retention)
    )


def restore_archived_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF + 2 * WEEK,
    retention: timedelta = upkeep.RETENTION,
) -> DataFrame:
    """Simulate recovery: archive all transcripts and restore them as files in a directory tree."""
    output = inputs.resolve_output_folder(spark, output)
    archive = _build_archive(spark, data_dir, output, as_of, retention)
    return restoring.restore_tree(archive, f"{output}/logs")


def rebuild_store_from_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF + 2 * WEEK,
    retention: timedelta = upkeep.RETENTION,
) -> DataFrame:
    """Simulate recovery: build a new store using only the archive's most complete snapshots."""
    output = inputs.resolve_output_folder(spark, output)
    logs = restoring.open_archive(
        _build_archive(spark, data_dir, output, as_of, retention)
    )
    store = session_store(spark, f"{output}/store")
    importing.import_open_logs(logs, store.root, KeepPolicy.FULLEST)
    return _added_sessions(store.snapshot()).select(
        "session_id",
        "source_file",
        "received_at",
        "project",
        "started_at",
        *_TOTAL_COLUMNS,
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the analysis report, then read it back and return a summary."""
    path = f"{inputs.resolve_output_folder(spark, output)}/analysis.json"
    reporting.write_report(spark, data_dir, data_dir, as_of, path)
    return reporting.summarize_report(reporting.read_report(spark, path))


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Process a two-week backlog with the nightly job and return the log of its three runs.

    The first week runs twice to simulate a scheduler retry; the retry finds no new data.
    """
    output = inputs.resolve_output_folder(spark, output)
    store = _build_partitioned_store(spark, data_dir, output)
    folders = nightly.NightlyFolders(
        logs=data_dir,
        skill_library=data_dir,
        inbox=data_dir,
        store=store.root,
        output=output,
    )
    for weeks in (1, 1, 2):
        nightly.run_nightly(spark, as_of + weeks * WEEK, folders)
    return nightly.read_run_log(spark, output).drop("report_path", "error", "began_at")


def _clone_store(spark: SparkSession, data_dir: str, output: str | None) -> TableStore:
    return clone_session_tables(
        spark, data_dir, f"{inputs.resolve_output_folder(spark, output)}/store"
    )


def _build_partitioned_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> TableStore:
    root = f"{inputs.resolve_output_folder(spark, output)}/store"
    return partition_session_tables(read_session_tables(spark, data_dir), root)


def _build_archive(
    spark: SparkSession,
    data_dir: str,
    output: str,
    as_of: datetime,
    retention: timedelta,
) -> Snapshot:
    archive = line_archive.archive_store(spark, f"{output}/archive")
    line_archive.archive_and_rotate(
        open_logs(spark, data_dir), archive.root, as_of, retention
    )
    return archive.snapshot()


def _added_sessions(snapshot: Snapshot) -> DataFrame:
    imported = snapshot.read(LEDGER).where(col("status") == "imported")
    return session_totals(session_tables(snapshot)).join(
        force_shuffle_join(imported.select("session_id", "received_at")), "session_id"
    )
