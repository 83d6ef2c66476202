"""Test the session store's start-date partitioning and the scans and rewrites it avoids."""

import re
from datetime import timedelta

import pytest

from skillsift.analysis.activity import SessionActivity, AnalysisWindow
from skillsift.analysis.projects import CandidateProjects
from skillsift.plans import upkeep
from skillsift.plans.compaction import compact_store
from skillsift.plans.importing import KeepPolicy, import_logs
from skillsift.sources import session_store
from skillsift.sources.session_store import partition_session_tables, partition_totals
from skillsift.sources.store import Transaction
from skillsift.sources.tables import read_session_tables
from tests.support import (
    AS_OF,
    CUTOFF,
    call,
    build_log_tables,
    session,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

SESSION_START_TIMES = {
    "old": CUTOFF - timedelta(days=5),
    "edge": CUTOFF,
    "just in": CUTOFF + timedelta(seconds=1),
    "fresh": AS_OF,
    "undated": None,
}


@pytest.fixture
def tables(spark, tmp_path):
    ids = [*SESSION_START_TIMES, "gone"]
    data_dir = write_tables(
        tmp_path / "data",
        agent_sessions=[
            session(id_, started_at=start) for id_, start in SESSION_START_TIMES.items()
        ],
        skill_usages=[(id_, "deploy", 1) for id_ in ids],
        tool_usages=[(id_, "Bash", 1) for id_ in ids],
        user_intents=[(id_, 1, "a request", AS_OF) for id_ in ids],
    )
    return read_session_tables(spark, data_dir)


@pytest.fixture
def store(tables, tmp_path):
    return partition_session_tables(tables, str(tmp_path / "store"))


def data_files(tmp_path):
    return set((tmp_path / "store/tables").rglob("*.parquet"))


def test_analysis_prunes_partitions_and_reuses_staged_join(
    spark, store, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    activity = SessionActivity.open(spark, store.root, AnalysisWindow(AS_OF))
    for df in activity.recent:
        df.explain()
        assert re.search(
            r"PartitionFilters: [^]]*started_date#\d+ >= 2025-06-01",
            capsys.readouterr().out,
        )
        assert collect_sorted_tuples(df, "session_id") == [
            ("edge",),
            ("fresh",),
            ("just in",),
        ]
    assert collect_sorted_tuples(activity.skill_uses, "session_id") == [
        ("fresh",),
        ("just in",),
    ]

    CandidateProjects(activity.staged()).evidence().explain()
    assert "LeftAnti" not in capsys.readouterr().out


def test_import_touches_existing_rows_only_on_session_id_conflict(
    spark, store, tmp_path, monkeypatch
):
    def import_session(id_, keep_policy=KeepPolicy.FIRST_BY_NAME):
        lines = [
            user_entry("hi", sessionId=id_, timestamp="2025-07-02T00:00:00Z")
        ] * 6 + [call("Read")]
        logs_dir = write_tables(
            tmp_path / id_, **build_log_tables({f"m/{id_}.jsonl": lines})
        )
        return import_logs(spark, logs_dir, store.root, keep_policy)

    with monkeypatch.context() as patch:
        patch.delattr(Transaction, "delete")
        assert import_session("new") == 1
    assert import_session("gone") == import_session("old", KeepPolicy.FULLEST) == 1
    tool_usages_df = (
        store.snapshot()
        .read_partitioned("tool_usages")
        .where("session_id in ('gone', 'old')")
    )
    assert collect_sorted_tuples(
        tool_usages_df, "session_id", "tool_name", "section"
    ) == [
        ("gone", "Read", "dated"),
        ("old", "Read", "dated"),
    ]


def test_expiry_rewrites_cutoff_partition_once_and_compaction_preserves_partitioning(
    spark, store, tmp_path
):
    before = data_files(tmp_path)
    counts_df = upkeep.expire_sessions(spark, store.root, AS_OF, timedelta(days=30))
    assert collect_sorted_tuples(counts_df)[:2] == [
        ("agent_sessions", 5, 2, 0, 3),
        ("skill_usages", 6, 2, 1, 3),
    ]
    after = data_files(tmp_path)
    version = store.snapshot().version
    assert {path.parent.name for path in after - before} == {"started_date=2025-06-01"}

    upkeep.expire_sessions(spark, store.root, AS_OF, timedelta(days=30))
    assert (data_files(tmp_path), store.snapshot().version) == (after, version)

    totals = collect_sorted_tuples(partition_totals(store.snapshot()))
    compact_store(spark, store.root)
    assert (
        len(totals) == 12
        and collect_sorted_tuples(partition_totals(store.snapshot())) == totals
    )


def test_migration_is_atomic_and_idempotent(tables, tmp_path):
    root = str(tmp_path / "store")
    tables_with_duplicates = tables._replace(
        agent_sessions=tables.agent_sessions.union(tables.agent_sessions)
    )
    with pytest.raises(session_store.MigrationError):
        partition_session_tables(tables_with_duplicates, root)
    for source in (tables, tables_with_duplicates):
        assert partition_session_tables(source, root).snapshot().version == 1
