"""Test the import job across multiple runs using synthetic transcripts."""

from datetime import timedelta

import pytest

from skillsift.plans.importing import (
    ConstraintError,
    KeepPolicy,
    import_logs,
    rows_to_import,
    write_import,
)
from skillsift.sources.session_store import (
    STORE_SCHEMAS,
    clone_session_tables,
    session_tables,
)
from skillsift.sources.store import Transaction
from skillsift.sources.trees import open_logs, open_mapped_logs
from tests.support import (
    AS_OF,
    call,
    build_log_tables,
    session,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

FILES = {
    "m1/a.jsonl": [user_entry("first", sessionId="new"), call("Skill", "deploy")],
    "m2/longer.jsonl": [
        user_entry("first", sessionId="new"),
        call("Read"),
        user_entry("second"),
    ],
    "m1/stored.jsonl": [user_entry("again", sessionId="old"), user_entry("and again")],
    "m1/bad.jsonl": [user_entry("fine", sessionId="bad"), b"[1]"],
}


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        **build_log_tables(FILES),
        agent_sessions=[session("old", turns=1)],
        tool_usages=[("old", "Bash", 1), ("new", "Orphan", 9), ("gone", "Orphan", 9)],
    )


@pytest.fixture
def store(spark, data, tmp_path):
    return clone_session_tables(spark, data, str(tmp_path / "store"))


def test_import_populates_all_tables_and_is_idempotent(spark, data, store):
    assert import_logs(spark, data, store.root) == 1
    tables = session_tables(store.snapshot())
    assert collect_sorted_tuples(tables.agent_sessions, "session_id", "turn_count") == [
        ("new", 1),
        ("old", 1),
    ]
    assert collect_sorted_tuples(tables.skill_usages) == [("new", "deploy", 1)]
    assert collect_sorted_tuples(tables.tool_usages) == [
        ("gone", "Orphan", 9),
        ("new", "Skill", 1),
        ("old", "Bash", 1),
    ]
    assert collect_sorted_tuples(tables.user_intents) == [("new", 1, "first", None)]
    assert dict(
        collect_sorted_tuples(store.read("handled_files"), "file_name", "status")
    ) == {
        "a.jsonl": "imported",
        "longer.jsonl": "duplicate",
        "stored.jsonl": "duplicate",
        "bad.jsonl": "malformed",
    }
    quarantined_df = store.read("quarantined_lines").drop("handled_at")
    assert collect_sorted_tuples(quarantined_df) == [
        ("m1", "bad.jsonl", 2, "not_object", b"[1]")
    ]

    version = store.snapshot().version
    assert import_logs(spark, data, store.root) == 0
    assert store.snapshot().version == version


def test_repaired_file_is_reprocessed(spark, data, store, tmp_path):
    import_logs(spark, data, store.root)
    repaired_tables = build_log_tables(
        {"m1/bad.jsonl": FILES["m1/bad.jsonl"][:1]}, AS_OF + timedelta(days=1)
    )
    assert (
        import_logs(
            spark, write_tables(tmp_path / "later", **repaired_tables), store.root
        )
        == 1
    )


def test_reimport_with_fullest_policy_upserts_most_complete_snapshots(
    spark, data, store
):
    import_logs(spark, data, store.root)
    assert import_logs(spark, data, store.root, KeepPolicy.FULLEST) == 2
    merged = store.snapshot()
    assert collect_sorted_tuples(merged.read("agent_sessions"), "source_file") == [
        ("m1/stored.jsonl",),
        ("m2/longer.jsonl",),
    ]
    assert collect_sorted_tuples(merged.read("skill_usages")) == []
    assert collect_sorted_tuples(merged.read("tool_usages")) == [
        ("gone", "Orphan", 9),
        ("new", "Read", 1),
    ]

    assert import_logs(spark, data, store.root, KeepPolicy.FULLEST) == 0
    assert store.snapshot().segments == merged.segments


@pytest.mark.parametrize("failing_table", ["agent_sessions", "handled_files"])
def test_failure_between_writes_commits_nothing(
    spark, data, store, monkeypatch, failing_table
):
    before = store.snapshot().segments
    original_append = Transaction.append

    def failing_append(txn, table, df):
        if table == failing_table:
            raise OSError("lost the disk")
        return original_append(txn, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "append", failing_append)
        import_logs(spark, data, store.root)
    assert store.snapshot().segments == before
    assert len(store.unused_segments()) >= len(STORE_SCHEMAS) - 1

    assert import_logs(spark, data, store.root) == 1
    assert collect_sorted_tuples(store.read("user_intents"), "session_id") == [("new",)]


def test_rejects_duplicate_keys(spark, data, store):
    txn = store.begin()
    dfs_by_table = rows_to_import(txn, open_logs(spark, data), KeepPolicy.FIRST_BY_NAME)
    dfs_by_table["tool_usages"] = dfs_by_table["tool_usages"].union(
        dfs_by_table["tool_usages"]
    )
    with pytest.raises(ConstraintError, match="duplicate_key"):
        write_import(txn, dfs_by_table, KeepPolicy.FIRST_BY_NAME)
    assert not store.unused_segments()


@pytest.mark.parametrize(
    "wanted", [["a.jsonl"], ["a.jsonl", "longer.jsonl", "bad.jsonl"]]
)
def test_returns_only_lines_from_selected_files(spark, data, wanted):
    for logs in (open_logs(spark, data), open_mapped_logs(spark, data)):
        lines_df = logs.lines_of(logs.files.where(logs.files.file_name.isin(wanted)))
        assert {
            name for (name,) in collect_sorted_tuples(lines_df, "file_name")
        } == set(wanted)


def test_imports_lines_with_huge_strings_or_numbers(spark, tmp_path):
    huge_entry = user_entry(
        "x" * 21_000_000, sessionId="huge", timestamp="20250701T030000,5Z"
    )
    lines = [
        huge_entry,
        b'{"type": "user", "timestamp": "2025-07-01T05:01+02", "n": %s}'
        % (b"7" * 1500),
    ]
    data = write_tables(tmp_path / "data", **build_log_tables({"m/huge.jsonl": lines}))
    store = clone_session_tables(spark, data, str(tmp_path / "store"))
    assert import_logs(spark, data, store.root) == 1
    assert collect_sorted_tuples(
        store.read("agent_sessions"), "turn_count", "started_at", "ended_at"
    ) == [(2, AS_OF + timedelta(seconds=0.5), AS_OF + timedelta(minutes=1))]
