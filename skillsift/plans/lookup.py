"""Look up stored sessions by ID using the store's index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skillsift.operators.sieve import bitmap_prefilter
from skillsift.plans.importing import session_totals
from skillsift.sources.schemas import SESSION_TABLES
from skillsift.sources.session_index import find_candidate_partitions
from skillsift.sources.session_store import PARTITION_COLUMNS, session_store
from skillsift.sources.store import Snapshot
from skillsift.sources.tables import SessionTables


def look_up_sessions(store_root: str, requested: DataFrame) -> DataFrame:
    """Run `look_up` against the store's latest snapshot, using only on-disk state."""
    return look_up(
        session_store(requested.sparkSession, store_root).snapshot(), requested
    )


def look_up(snapshot: Snapshot, requested: DataFrame) -> DataFrame:
    """Left join session columns and totals on `session_id`, and add an `is_stored` flag.

    Only the partitions for these sessions' start dates are read, and only their rows are shuffled.
    IDs must match exactly, and orphaned child rows don't count as a stored session.
    """
    ids = requested.select("session_id")
    partitions = find_candidate_partitions(snapshot, ids)
    tables = (
        snapshot.read_folders(table, partitions).drop(*PARTITION_COLUMNS)
        for table in SESSION_TABLES
    )
    candidates = SessionTables(
        *(bitmap_prefilter(df, ids, ["session_id"]) for df in tables)
    )
    totals = session_totals(candidates).withColumn("is_stored", lit(True))
    return requested.join(totals, "session_id", "left").fillna({"is_stored": False})
