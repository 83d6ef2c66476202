"""Tests for the raw line archive, using synthetic files (some deliberately corrupted)."""

import hashlib
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from skillsift.plans.line_archive import (
    SourceChangedError,
    archive_store,
    archive_and_rotate,
    summarise_restored_files,
    restore_lines,
)
from skillsift.sources.store import Transaction
from skillsift.sources.trees import open_logs
from tests.support import (
    AS_OF,
    build_log_tables,
    get_shuffled_columns,
    get_query_plan,
    collect_sorted_tuples,
    write_tables,
)

DAY = timedelta(days=1)

FILES = {
    "m/expired.jsonl": [b"shared", b"only here"],
    "m/kept.jsonl": [b"shared", b"\xff", b"", b"shared"],
    "m/processed/copy.txt": [b"\xff", b"late"],
    "m/empty.jsonl": [],
}


def test_rotation_keeps_retained_files_restorable(spark, tmp_path, monkeypatch):
    logs = open_logs(spark, write_tables(tmp_path / "data", **build_log_tables(FILES)))
    store = archive_store(spark, str(tmp_path / "archive"))

    def run_archive():
        return archive_and_rotate(
            logs, store.root, AS_OF + timedelta(days=7), timedelta(days=7)
        )

    def build_expected_summary(path, owned_line_count):
        content = b"".join(line + b"\n" for line in FILES[path])
        checksum = hashlib.sha256(content).hexdigest()
        return (
            *path.split("/", 1),
            len(FILES[path]),
            len(content),
            checksum,
            owned_line_count,
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Transaction, "drop_folders")
        run_archive()
    assert collect_sorted_tuples(store.history(), "notes.received", "notes.stored") == [
        ("33", "20")
    ]
    assert collect_sorted_tuples(summarise_restored_files(store.snapshot())) == sorted(
        map(build_expected_summary, FILES, [2, 2, 1, 0])
    )

    assert (run_archive(), run_archive()) == ((0, 0, 9), (0, 0, 0))
    expected_retained = sorted(map(build_expected_summary, list(FILES)[1:], [3, 1, 0]))
    assert (
        collect_sorted_tuples(summarise_restored_files(store.snapshot()))
        == expected_retained
    )
    assert store.read("lines").count() == 4 and store.snapshot().version == 2


def create_daily_logs(spark, data_dir, lines_by_day):
    """Create one log file per day. The file for day 0 arrives an hour before `AS_OF`."""
    tables = [
        build_log_tables(
            {f"m/{day}.jsonl": lines}, AS_OF + day * DAY - timedelta(hours=1)
        )
        for day, lines in lines_by_day.items()
    ]
    merged = {
        name: [row for table in tables for row in table[name]] for name in tables[0]
    }
    return open_logs(spark, write_tables(data_dir, **merged))


def assert_restores(store, lines_by_day):
    actual = collect_sorted_tuples(
        restore_lines(store.snapshot()), "file_name", "line_no", "raw_line"
    )
    expected = [
        (f"{day}.jsonl", *line)
        for day, lines in lines_by_day.items()
        for line in enumerate(lines, 1)
    ]
    assert actual == sorted(expected, key=repr)
    assert store.read("lines").count() == len({line for *_, line in expected})


def test_expiring_one_day_does_not_rewrite_other_partitions(spark, tmp_path):
    lines_by_day = {
        day: [b"own %d" % day, b"link %d" % day, b"link %d" % (day + 1)]
        for day in range(30)
    }
    logs = create_daily_logs(spark, tmp_path / "data", lines_by_day)
    store = archive_store(spark, str(tmp_path))

    def get_active_files():
        snapshot = store.snapshot()
        return {
            f
            for table in ("files", "file_lines", "lines")
            for f in snapshot.data_files(table)
        }

    archive_and_rotate(logs, store.root, AS_OF + 29 * DAY, 30 * DAY)
    before = get_active_files()
    assert archive_and_rotate(logs, store.root, AS_OF + 30 * DAY, 30 * DAY) == (
        0,
        0,
        11,
    )
    after = get_active_files()
    assert (len(before), len(after)) == (90, 87) and after < before
    assert (
        sum(
            f"generation={AS_OF.timestamp():.0f}" in segment
            for segment in store.unused_segments()
        )
        == 3
    )
    del lines_by_day[0]
    assert_restores(store, lines_by_day)


def test_irregular_nightly_runs_keep_retained_lines_deduplicated(spark, tmp_path):
    rng = Random(3)
    store = archive_store(spark, str(tmp_path / "archive"))
    lines_by_day = {
        day / 2: [b"%d" % rng.randrange(14) for _ in range(5)] for day in range(8)
    }
    for night, delay in enumerate([0, 0, 0.6, 0.1]):
        batch = {day: lines for day, lines in lines_by_day.items() if int(day) == night}
        logs = create_daily_logs(spark, tmp_path / str(night), batch)
        archive_and_rotate(
            logs, store.root, AS_OF + (night + 0.5 + delay) * DAY, 1.5 * DAY
        )
        retained = {
            day: lines
            for day, lines in lines_by_day.items()
            if night - 1 + delay < day < night + 1
        }
        assert_restores(store, retained)


def test_source_change_during_archiving_aborts_commit(spark, tmp_path):
    logs = open_logs(spark, write_tables(tmp_path / "data", **build_log_tables(FILES)))
    contents = iter([col("raw_line"), lit(b"changed")])
    changing_logs = logs._replace(
        lines_of=lambda files: logs.lines_of(files).withColumn(
            "raw_line", next(contents)
        )
    )
    with pytest.raises(SourceChangedError):
        archive_and_rotate(changing_logs, str(tmp_path / "archive"), AS_OF, DAY)
    assert archive_store(spark, str(tmp_path / "archive")).snapshot().version == 0


def test_new_lines_are_shuffled_once_and_stored_in_source_order(
    spark, tmp_path, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [b"line %d" % n for n in range(200)]
    store = archive_store(spark, str(tmp_path))
    logs = create_daily_logs(spark, tmp_path / "data", {0: lines})
    source_df = spark.read.parquet(str(tmp_path / "data/log_lines.parquet"))
    archive_and_rotate(
        logs._replace(lines_of=lambda files: source_df), store.root, AS_OF, DAY
    )
    assert (
        sum("raw_line" in columns for columns in get_shuffled_columns(written_plans))
        == 1
    )
    assert [row.raw_line for row in store.read("lines").collect()] == lines


def test_backfill_writes_one_data_file_per_day(spark, tmp_path):
    lines_by_day = {
        day: [b"%d of %d" % (n, day) for n in range(300)] for day in range(40)
    }
    logs = create_daily_logs(spark, tmp_path / "data", lines_by_day)
    store = archive_store(spark, str(tmp_path))
    archive_and_rotate(logs, store.root, AS_OF, DAY)
    assert len(store.snapshot().data_files("lines")) == 40
    assert_restores(store, lines_by_day)


def test_rotation_verification_does_not_shuffle_raw_lines_by_digest(
    spark, tmp_path, settings
):
    lines_by_day = {0: [b"old", b"shared"], 2: [b"shared", b"new", b"shared"]}
    logs = create_daily_logs(spark, tmp_path / "data", lines_by_day)
    store = archive_store(spark, str(tmp_path))
    archive_and_rotate(logs, store.root, AS_OF + 2 * DAY, DAY)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = get_shuffled_columns(
        [get_query_plan(summarise_restored_files(store.snapshot()))]
    )
    assert shuffles and not any(
        {"digest", "raw_line"} <= columns for columns in shuffles
    )
    assert_restores(store, {2: lines_by_day[2]})
