"""Storage for imported sessions: four session tables, their index, a ledger and a quarantine table.

All four tables are partitioned by the session's UTC start date, so analysis and cleanup jobs touch
only the dates they need. Partitions are grouped into three sections: `dated`, `undated` for
sessions without a start time, and `orphan` for child rows without a parent session. Files that
were attached in place have no section and are always read.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    when,
    zeroifnull,
)

from skillsift.functions.instants import utc_date
from skillsift.operators.staging import stage_with_count, stage_with_metrics
from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.ledger import LEDGER, LEDGER_SCHEMA
from skillsift.sources.schemas import CHILD_TABLES, INPUT_SCHEMAS, SESSION_TABLES
from skillsift.sources.session_index import (
    INDEX_SCHEMA,
    SESSION_INDEX,
    build_index_entries,
    lookup_sessions,
)
from skillsift.sources.store import Transaction, Snapshot, TableStore
from skillsift.sources.tables import SessionTables, read_session_tables, table_path

DATED = "dated"
UNDATED = "undated"
ORPHAN = "orphan"
PARTITION_COLUMNS = ["section", "started_date"]

STORE_SCHEMAS = {
    **{table: INPUT_SCHEMAS[table] for table in SESSION_TABLES},
    LEDGER: LEDGER_SCHEMA,
    SESSION_INDEX: INDEX_SCHEMA,
    "quarantined_lines": (
        "machine string, file_name string, line_no bigint, reason string, raw_line binary, "
        "handled_at timestamp"
    ),
}

# Session ids that have child rows but no session. Computed once, when the store is initialized.
ORPHAN_IDS = "orphan_ids"


class MigrationError(RuntimeError):
    """Row counts of the migrated tables don't match the source. Nothing was committed."""


def session_store(spark: SparkSession, root: str) -> TableStore:
    partitions = dict.fromkeys(SESSION_TABLES, "section string, started_date date")
    partitions |= {LEDGER: "received_date date", SESSION_INDEX: "bucket int"}
    return TableStore(
        spark, root, {**STORE_SCHEMAS, ORPHAN_IDS: "session_id string"}, partitions
    )


def session_tables(
    snapshot: Snapshot, predicate: Column | None = None
) -> SessionTables:
    return SessionTables(*(snapshot.read(table, predicate) for table in SESSION_TABLES))


def with_partition(sessions: DataFrame) -> DataFrame:
    """Add the `section` and `started_date` columns that partition sessions and their child rows."""
    section = when(col("started_at").isNull(), UNDATED).otherwise(DATED)
    return sessions.withColumns(
        {"section": section, "started_date": utc_date("started_at")}
    )


def date_partition_filter(predicate: Column) -> Column:
    """Build a filter for partitions whose `started_date` satisfies `predicate` or is null."""
    return predicate | col("started_date").isNull()


def partition_session_tables(tables: SessionTables, root: str) -> TableStore:
    """Initialize a date-partitioned store from the session tables, unless it already exists.

    The tables are committed atomically, and only if each row count matches its source.
    """
    store = session_store(tables.agent_sessions.sparkSession, root)
    txn = store.begin()
    if txn.version:
        return store
    sessions = with_partition(tables.agent_sessions)
    parents = sessions.select("session_id", *PARTITION_COLUMNS)
    children = {
        name: getattr(tables, name)
        .join(parents, "session_id", "left")
        .fillna({"section": ORPHAN})
        for name in CHILD_TABLES
    }

    def count_rows(dfs: SessionTables) -> dict[str, int]:
        return run_in_parallel(
            store.spark, {name: df.count for name, df in dfs._asdict().items()}
        )

    expected_counts = count_rows(tables)
    index = build_index_entries(txn, sessions, expected_counts["agent_sessions"])
    lookup_tables = {SESSION_INDEX: index, ORPHAN_IDS: _orphan_ids(tables)}
    txn.append_all({"agent_sessions": sessions, **children, **lookup_tables})
    actual_counts = count_rows(session_tables(txn))
    if actual_counts != expected_counts:
        raise MigrationError(
            f"Expected {expected_counts} rows but wrote {actual_counts}."
        )
    txn.commit(job="partition", **actual_counts)
    return store


def add_session_tables(tables: SessionTables, root: str) -> int:
    """Insert the sessions that are not yet in the store and return the number inserted.

    The sessions, their child rows and their index entries are written in one commit. Child rows
    with other session ids are skipped.
    """
    store = session_store(tables.agent_sessions.sparkSession, root)
    txn = store.begin()
    incoming = with_partition(tables.agent_sessions)
    with scratch_scope(store.spark):
        existing = lookup_sessions(txn, incoming.select("session_id"))
        new_sessions, count = stage_with_count(
            incoming.join(existing, "session_id", "left_anti")
        )
        parents = new_sessions.select("session_id", *PARTITION_COLUMNS)
        dfs = {
            name: getattr(tables, name).join(parents, "session_id")
            for name in CHILD_TABLES
        }
        if count:
            dfs[SESSION_INDEX] = build_index_entries(txn, new_sessions, count)
            delete_by_session_ids(txn, new_sessions.select("session_id"))
            txn.append_all({"agent_sessions": new_sessions, **dfs})
    if count or txn.version == 0:
        txn.commit(job="add", new_sessions=count)
    return count


def delete_by_session_ids(
    txn: Transaction, ids: DataFrame, include_sessions: bool = False
) -> None:
    """Delete orphaned child rows with these ids, left behind by manually deleted sessions.

    `include_sessions` also deletes matching sessions and their child rows. Of the date
    partitions, only those containing these sessions are listed.
    """
    null_date = lit(None).cast("date").alias("started_date")
    matches = (
        txn.read(ORPHAN_IDS).join(ids, "session_id", "left_semi").select("*", null_date)
    )
    if include_sessions:
        matches = matches.union(lookup_sessions(txn, ids).select(*matches.columns))
    elif not txn.segments[ORPHAN_IDS]:
        return
    days = collect_set(col("started_date").cast("string"))
    to_delete, metrics = stage_with_metrics(matches, count=F.count("*"), days=days)
    if metrics["count"]:
        partitions = [
            [UNDATED],
            [ORPHAN],
            [None],
            *([DATED, day] for day in metrics["days"]),
        ]
        txn.delete(
            SESSION_TABLES, to_delete.select("session_id"), partitions=partitions
        )


def clone_session_tables(spark: SparkSession, source_dir: str, root: str) -> TableStore:
    """Initialize a store as a shallow clone of four plain Parquet tables, unless it already exists.

    The clone references the source files until their rows change; the source files are never
    modified. Its index is built when the first new sessions are added.
    """
    store = session_store(spark, root)
    txn = store.begin()
    if txn.version == 0:
        for table in SESSION_TABLES:
            txn.attach(table, table_path(source_dir, table))
        txn.append(ORPHAN_IDS, _orphan_ids(session_tables(txn)))
        txn.commit(job="clone", source=source_dir)
    return store


def open_session_tables(spark: SparkSession, source: str) -> SessionTables:
    """Read the session tables from `source`, a store or a directory of plain Parquet tables."""
    return open_session_tables_since(spark, source, date.min)[0]


def open_session_tables_since(
    spark: SparkSession, source: str, since: date
) -> tuple[SessionTables, SessionTables]:
    """Return the full session tables and a view of them with partitions before `since` pruned."""
    if FileSystem(spark, source).exists(table_path(source, "agent_sessions")):
        tables = read_session_tables(spark, source)
        return tables, tables
    snapshot = session_store(spark, source).snapshot()
    if snapshot.version == 0:
        raise FileNotFoundError(
            f"{source} holds neither a store nor the session tables"
        )
    start_date = lit(since.isoformat()).cast("date")
    predicate = (col("started_date") >= start_date) | col("section").isNull()
    return session_tables(snapshot), session_tables(snapshot, predicate)


def partition_totals(snapshot: Snapshot) -> DataFrame:
    """Count rows and sessions per table and partition; `amount` sums turns, calls or characters."""
    amounts = ["turn_count", "invocation_count", "use_count", length("intent_text")]
    totals = (
        snapshot.read_partitioned(table)
        .groupBy(lit(table).alias("table_name"), *PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("session_id").alias("session_count"),
            zeroifnull(F.sum(amount)).alias("amount"),
        )
        for table, amount in zip(SESSION_TABLES, amounts, strict=True)
    )
    return reduce(DataFrame.union, totals)


def _orphan_ids(tables: SessionTables) -> DataFrame:
    sessions, *children = (df.select("session_id") for df in tables)
    return (
        reduce(DataFrame.union, children)
        .join(sessions, "session_id", "left_anti")
        .distinct()
    )
