"""Tests for restoring archived transcripts, using synthetic files (some deliberately corrupted)."""

import hashlib
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from skillsift.cli import main
from skillsift.plans import line_archive
from skillsift.plans.importing import import_open_logs
from skillsift.plans.line_archive import archive_store, archive_and_rotate
from skillsift.plans.restoring import audit_archive, open_archive, restore_tree
from skillsift.sources.session_store import session_store
from skillsift.sources.trees import open_logs
from tests.support import (
    AS_OF,
    build_log_tables,
    raw,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

DAY = timedelta(days=1)

FIRST_DAY_FILES = {
    "m/resent.jsonl": [user_entry("start", sessionId="s1")],
    "m/odd 語.jsonl": [b"shared", b"\xff", b"", b"shared\r"],
    "m/processed/.hidden": [b"%d" % (n % 7) for n in range(50)],
    "m/empty.jsonl": [],
}
SECOND_DAY_FILES = {
    "m/resent.jsonl": [
        user_entry("start", sessionId="s1"),
        user_entry("go on", sessionId="s1"),
    ],
    "n/other.jsonl": [user_entry("hello", sessionId="s2"), b"shared"],
    "m/../../outside.jsonl": [b"never written"],
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    store = archive_store(spark, str(tmp_path_factory.mktemp("archive")))
    for day, files in enumerate([FIRST_DAY_FILES, SECOND_DAY_FILES]):
        tables = build_log_tables(files, AS_OF + (day + 0.5) * DAY)
        logs = open_logs(spark, write_tables(tmp_path_factory.mktemp("logs"), **tables))
        archive_and_rotate(logs, store.root, AS_OF, 30 * DAY)
    return store


def expected_file_contents(files):
    safe_files = {path: lines for path, lines in files.items() if ".." not in path}
    return {
        path: b"".join(raw(line) + b"\n" for line in lines)
        for path, lines in safe_files.items()
    }


def read_file_contents(root):
    files = (path for path in root.rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


def test_restores_latest_version_of_each_file_byte_for_byte(
    archive, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    outcomes_df = restore_tree(archive.snapshot(), str(tmp_path / "logs"))
    expected = expected_file_contents(FIRST_DAY_FILES | SECOND_DAY_FILES)
    assert read_file_contents(tmp_path) == {
        f"logs/{path}": content for path, content in expected.items()
    }
    assert set(collect_sorted_tuples(outcomes_df.where("status != 'unsafe_name'"))) == {
        (
            *path.split("/", 1),
            "restored",
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for path, content in expected.items()
    }


def test_rerun_restores_missing_files_without_overwriting(archive, tmp_path):
    (tmp_path / "m/empty.jsonl").mkdir(parents=True)
    (tmp_path / "m/resent.jsonl").write_bytes(b"newer")
    (tmp_path / "m/odd 語.jsonl").write_bytes(
        expected_file_contents(FIRST_DAY_FILES)["m/odd 語.jsonl"]
    )
    outcomes_df = restore_tree(archive.snapshot(), str(tmp_path), col("machine") == "m")
    assert dict(collect_sorted_tuples(outcomes_df, "file_name", "status")) == {
        "empty.jsonl": "occupied",
        "resent.jsonl": "occupied",
        "odd 語.jsonl": "restored",
        "processed/.hidden": "restored",
        "../../outside.jsonl": "unsafe_name",
    }
    assert (tmp_path / "m/resent.jsonl").read_bytes() == b"newer"


def test_point_in_time_restore(archive, tmp_path):
    restore_tree(archive.snapshot(), str(tmp_path), col("received_at") < AS_OF + DAY)
    assert read_file_contents(tmp_path) == expected_file_contents(FIRST_DAY_FILES)


def test_reading_archive_for_import_shuffles_lines_once(archive, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    logs = open_archive(archive.snapshot())
    logs.lines_of(logs.files).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            "intact#" in columns or "raw_line#" in columns for columns in shuffle_inputs
        )
        == 1
    )


def test_adjacent_lines_are_colocated_and_hot_keys_span_partitions(
    spark, tmp_path, settings, monkeypatch
):
    def count_restore_partitions(name, lines):
        logs_dir = write_tables(
            tmp_path / name, **build_log_tables({"m/a.jsonl": lines})
        )
        store = archive_store(spark, str(tmp_path / name / "archive"))
        archive_and_rotate(open_logs(spark, logs_dir), store.root, AS_OF, DAY)
        source = open_archive(store.snapshot())
        restored = source.lines_of(source.files).withColumn(
            "task", spark_partition_id()
        )
        restored = sorted(
            collect_sorted_tuples(restored, "line_no", "raw_line", "task")
        )
        assert [row[:2] for row in restored] == list(enumerate(lines, 1))
        return len({partition_id for *_, partition_id in restored})

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert count_restore_partitions("varied", [b"line %d" % n for n in range(200)]) == 1
    monkeypatch.setattr(line_archive, "_COPIES_PER_TASK", 10)
    assert count_restore_partitions("repeated", [b"again"] * 200 + [b"once"]) > 1


def test_corruption_is_detected_by_audit_and_aborts_import(spark, archive, tmp_path):
    corrupt_txn = archive.begin()
    raw_line = col("raw_line")
    lines_df = corrupt_txn.read_partitioned("lines")
    lines_df = lines_df.where(raw_line != lit(b"\xff")).union(
        lines_df.where(raw_line == lit(b"3"))
    )
    corrupt_line = when(raw_line == lit(b""), lit(b"x")).otherwise(raw_line)
    corrupt_txn.replace_all({"lines": lines_df.withColumn("raw_line", corrupt_line)})
    corrupt_txn.segments["claims"] = []

    corrupt_files_df = (
        audit_archive(corrupt_txn)
        .where("NOT is_sound")
        .drop("machine", "received_at", "is_sound")
    )
    assert collect_sorted_tuples(corrupt_files_df) == [
        ("odd 語.jsonl", 4, 1, 1, 0, 0),
        ("other.jsonl", 2, 0, 0, 0, 1),
        ("processed/.hidden", 50, 0, 0, 7, 0),
        ("resent.jsonl", 2, 0, 0, 0, 1),
    ]
    with pytest.raises(Exception, match="Line [23] of m/odd 語.jsonl is damaged"):
        import_open_logs(open_archive(corrupt_txn), str(tmp_path / "store"))
    assert session_store(spark, str(tmp_path / "store")).snapshot().version == 0

    restore_tree(
        corrupt_txn, str(tmp_path / "logs"), col("file_name") == "processed/.hidden"
    )
    duplicate_line_file = "m/processed/.hidden"
    assert read_file_contents(tmp_path / "logs") == {
        duplicate_line_file: expected_file_contents(FIRST_DAY_FILES)[
            duplicate_line_file
        ]
    }


def test_cli_audit_reimport_and_restore(archive, tmp_path, capsys):
    def run_cli(command, *options):
        exit_code = main([command, f"--archive={archive.root}", *options])
        return exit_code, capsys.readouterr().out.splitlines()[0]

    assert run_cli("audit") == (0, "7 of 7 files are sound.")
    assert run_cli("reimport", f"--store={tmp_path}/store", "--machine=n") == (0, "1")
    since_option = f"--since={(AS_OF + DAY).isoformat()}"
    assert run_cli("restore", f"--output={tmp_path}/logs", since_option) == (
        1,
        "2 of 3 files are restored.",
    )
    with pytest.raises(SystemExit, match="holds no archive"):
        main(["audit", f"--archive={tmp_path}/mistyped"])
