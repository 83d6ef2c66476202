"""Tests for the output and idempotency of validation, expiry, archive, sync and backfill jobs."""

import json
from collections import Counter
from datetime import timedelta

from pyspark.sql.functions import lit

from skillsift.plans import upkeep
from skillsift.queries.inputs import load_catalog
from skillsift.queries.patterns import project_briefs
from skillsift.sources.session_store import clone_session_tables
from skillsift.sources.tables import read_logs, read_session_tables, read_table
from tests.support import (
    AS_OF,
    assert_same_rows,
    build_log_tables,
    collect_dicts,
    session,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_check_store_counts_and_writes_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        agent_sessions=[
            session("a"),
            session("a"),
            session("a"),
            session("b", machine=None),
        ],
        skill_usages=[("a", None, 1), (None, "x", 1)],
        user_intents=[
            ("a", 6, None, None),
            ("a", 6, None, None),
            ("gone", 0, None, None),
        ],
    )
    violations_path = str(tmp_path / "offenders")
    report = upkeep.check_store(read_session_tables(spark, data_dir), violations_path)

    assert report.count() == 13
    assert collect_sorted_tuples(
        report.where("violations > 0").drop("checked_rows")
    ) == [
        ("agent_sessions", "duplicate_key", 2),
        ("agent_sessions", "null_required", 1),
        ("skill_usages", "null_required", 2),
        ("skill_usages", "orphan", 1),
        ("user_intents", "duplicate_key", 1),
        ("user_intents", "orphan", 1),
        ("user_intents", "turn_out_of_range", 2),
    ]
    orphans = collect_sorted_tuples(
        spark.read.parquet(violations_path).where("rule_name = 'orphan'"), "offender"
    )
    assert {json.loads(row)["session_id"] for (row,) in orphans} == {None, "gone"}


def test_expiry_retains_unexpired_rows_and_is_idempotent(spark, awkward_data, tmp_path):
    store = clone_session_tables(spark, awkward_data, str(tmp_path))
    retention = timedelta(days=20)
    upkeep.expire_sessions(spark, store.root, AS_OF, retention)

    retained_ids = {
        row["session_id"]
        for row in read_table_rows(awkward_data, "agent_sessions")
        if (row["started_at"] or row["imported_at"]) > AS_OF - retention
    }
    for table in ("agent_sessions", "user_intents"):
        expected = [
            row
            for row in read_table_rows(awkward_data, table)
            if row["session_id"] in retained_ids
        ]
        assert_same_rows(collect_dicts(store.read(table)), expected)
    rerun = upkeep.expire_sessions(spark, store.root, AS_OF, retention)
    assert collect_sorted_tuples(rerun, "rows_expired", "rows_orphaned") == [(0, 0)] * 4


def test_archiving_preserves_bytes_and_is_idempotent(spark, tmp_path):
    # Synthetic files: one with invalid UTF-8, an older one with the same name, and a malformed one.
    files = {
        "m/a.jsonl": [b"\xff", b""],
        "m/processed/a.jsonl": [b"older"],
        "m/b.jsonl": [b"1"],
    }
    logs = read_logs(spark, write_tables(tmp_path / "data", **build_log_tables(files)))
    archived = upkeep.archive_logs(logs, str(tmp_path / "once"))
    assert collect_sorted_tuples(archived.lines.drop("machine")) == [
        ("b.jsonl", 1, b"1"),
        ("processed/a.jsonl", 1, b"\xff"),
        ("processed/a.jsonl", 2, b""),
    ]
    rerun = upkeep.archive_logs(
        read_logs(spark, str(tmp_path / "once")), str(tmp_path / "twice")
    )
    assert rerun.files.where("moved").isEmpty()
    assert collect_sorted_tuples(rerun.lines) == collect_sorted_tuples(archived.lines)


def test_sync_links_is_idempotent(spark, awkward_data, tmp_path):
    def sync(installed_dir, output_dir):
        checkouts = read_table(spark, awkward_data, "project_checkouts")
        installed = read_table(spark, installed_dir, "installed_skills")
        return upkeep.sync_links(
            checkouts, installed, load_catalog(spark, awkward_data), output_dir
        )

    actions, first_counts = sync(awkward_data, str(tmp_path / "once"))
    assert first_counts == Counter(
        action for (action,) in collect_sorted_tuples(actions, "action")
    )
    _, second_counts = sync(str(tmp_path / "once"), str(tmp_path / "twice"))
    expected_keep_count = (
        first_counts["keep"] + first_counts["create"] + first_counts["relink"]
    )
    assert second_counts == {
        "create": 0,
        "relink": 0,
        "remove": 0,
        "keep": expected_keep_count,
        "conflict": first_counts["conflict"],
    }


def test_backfill_overwrites_only_requested_dates(spark, awkward_data, tmp_path):
    tables = read_session_tables(spark, awkward_data)
    all_rows = collect_sorted_tuples(upkeep.backfill_candidates(tables, str(tmp_path)))
    last_date = max(row[0] for row in all_rows)
    assert (
        collect_sorted_tuples(
            upkeep.backfill_candidates(tables, str(tmp_path), [last_date])
        )
        == all_rows
    )

    zero_turn_tables = tables._replace(
        agent_sessions=tables.agent_sessions.withColumn("turn_count", lit(0))
    )
    rerun_rows = collect_sorted_tuples(
        upkeep.backfill_candidates(zero_turn_tables, str(tmp_path), [last_date])
    )
    assert rerun_rows == [row for row in all_rows if row[0] != last_date]


def test_project_briefs_writes_json_lines_with_unescaped_unicode(
    spark, awkward_data, tmp_path
):
    briefs = collect_dicts(project_briefs(spark, awkward_data, str(tmp_path)))
    lines = [
        line
        for path in tmp_path.glob("project_briefs/*.json")
        for line in path.open(encoding="utf-8")
    ]
    assert_same_rows(map(json.loads, lines), briefs)
    assert any("修正" in line for line in lines)
