"""Batch and streaming reads of log directories in byte-range splits. All files are synthetic."""

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from skillsift.plans.importing import KeepPolicy, rows_to_import
from skillsift.sources import arrivals, transcript_source
from skillsift.sources.arrivals import ArrivalBatches
from skillsift.sources.line_ranges import ByteRange, read_line_batches
from skillsift.sources.remote_files import Folder
from skillsift.sources.session_store import session_store
from skillsift.sources.store import Transaction
from skillsift.sources.tables import read_table
from skillsift.sources.transcript_source import TranscriptSource, read_tree
from skillsift.sources.trees import open_log_tree, open_mapped_logs
from skillsift.streaming.intake import watch_log_tree
from tests.support import (
    build_log_tables,
    raw,
    collect_sorted_tuples,
    user_entry,
    write_tables,
    write_transcript_files,
)


class MeteredFolder(Folder):
    """A Folder that records listed paths and the number of bytes read."""

    def __init__(self, root):
        super().__init__(str(root))
        self.listed, self.bytes_read = [], 0

    def entries(self, path="", recursive=False):
        self.listed.append(path)
        return super().entries(path, recursive)

    def open(self, path):
        folder = self

        class MeteredFile(pa.OSFile):
            def readinto(self, buffer):
                num_bytes = super().readinto(buffer)
                folder.bytes_read += num_bytes
                return num_bytes

        return MeteredFile(self.info(path).path)


def read_lines_in_splits(folder, name, split_size):
    size = folder.info(f"m/{name}").size
    ranges = [
        ByteRange("m", name, offset, min(offset + split_size, size))
        for offset in range(0, size, split_size)
    ]
    return list(read_line_batches(folder, ranges))


def write_file_with_mtime(root, path, mtime, lines=(b"123456789",)):
    write_transcript_files(root, {path: lines})
    os.utime(root / path, (mtime, mtime))


@settings(deadline=None)
@given(st.text("a\r\n", max_size=40).map(str.encode), st.integers(1, 12))
def test_lines_are_read_once_and_in_order_for_any_split_size(
    tmp_path_factory, content, split_size
):
    root = tmp_path_factory.mktemp("ranges")
    (root / "m").mkdir()
    (root / "m/f").write_bytes(content)
    rows = [
        row
        for batch in read_lines_in_splits(Folder(str(root)), "f", split_size)
        for row in batch.to_pylist()
    ]
    expected = content.removesuffix(b"\n").split(b"\n") if content else []
    assert [row["raw_line"] for row in rows] == expected
    assert [row["line_no"] for row in rows] == sorted({row["line_no"] for row in rows})


def test_reads_bytes_once_without_per_line_python_overhead(tmp_path):
    folder = MeteredFolder(
        write_transcript_files(tmp_path, {"m/f": [b"123456789"] * 2_000_000})
    )
    trace_events = []

    def trace(*args):
        trace_events.append(None)
        return trace

    read_lines_in_splits(folder, "f", 1 << 30)
    assert folder.bytes_read == 20_000_000
    original_trace = sys.gettrace()
    sys.settrace(trace)
    try:
        batches = read_lines_in_splits(folder, "f", 5_000_003)
    finally:
        sys.settrace(original_trace)
    assert sum(map(len, batches)) == 2_000_000 and len(trace_events) < 5_000
    assert folder.bytes_read - 40_000_000 < 100_000


def test_data_source_reads_all_files_and_splits_large_ones(spark, tmp_path):
    files = {
        "m/large.jsonl": [b"line %d" % i for i in range(3_000)],
        "_m 1/.hidden.jsonl": [b"a\r", b"\xff"],
        "m/empty.jsonl": [],
    }
    root = write_transcript_files(
        tmp_path, {**files, "m/processed/old.jsonl": [b"x"], "m/notes.txt": [b"x"]}
    )
    logs = read_tree(spark, root, rangeBytes=4096)
    assert {
        "/".join(key)
        for key in collect_sorted_tuples(logs.files, "machine", "file_name")
    } == set(files)
    assert logs.lines.rdd.getNumPartitions() > 7

    actual = {path: [] for path in files}
    for machine, name, _, line in sorted(collect_sorted_tuples(logs.lines)):
        actual[f"{machine}/{name}"].append(line)
    assert actual == files
    lines_df = spark.read.format("transcripts").load(root)
    assert collect_sorted_tuples(lines_df.where("raw_line IS NULL")) == [
        ("m", "empty.jsonl", None, None)
    ]
    assert spark.read.format("transcripts").load(f"{root}/nowhere").isEmpty()


def test_quarantined_line_in_later_split_has_absolute_line_number(spark, tmp_path):
    root = write_transcript_files(
        tmp_path / "logs", {"m/a.jsonl": [user_entry("hi", sessionId="s")] * 99 + [[1]]}
    )
    snapshot = session_store(spark, str(tmp_path / "store")).snapshot()
    tables = rows_to_import(
        snapshot, open_log_tree(spark, root, 1_000), KeepPolicy.FIRST_BY_NAME
    )
    assert collect_sorted_tuples(
        tables["quarantined_lines"], "line_no", "raw_line"
    ) == [(100, b"[1]")]


@pytest.mark.parametrize("batches_per_summary", [2, 100])
def test_batches_are_size_limited_and_resume_after_restart(
    tmp_path, monkeypatch, batches_per_summary
):
    monkeypatch.setattr(arrivals, "_BATCHES_PER_SUMMARY", batches_per_summary)
    monkeypatch.setattr(arrivals, "_FILES_HELD", 3)
    root = tmp_path / "logs"

    def read_next_batch():
        restarted = ArrivalBatches(Folder(str(root)), Folder(str(tmp_path / "journal")))
        last_batch_id = restarted.last_batch
        restarted.admit(max_bytes=25)
        batch_ids = range(last_batch_id + 1, restarted.last_batch + 1)
        return "".join(
            file.file_name[0]
            for batch_id in batch_ids
            for file in restarted.batch(batch_id)
        )

    for mtime, path in enumerate(["n/a", "m/b", "n/c", "m/d", "m/e"], 100):
        write_file_with_mtime(
            root, f"{path}.jsonl", mtime, [b"x" * (99 if path == "m/d" else 9)]
        )
    assert [read_next_batch() for _ in range(5)] == ["ab", "c", "d", "e", ""]
    write_file_with_mtime(root, "m/z.jsonl", 1)
    write_file_with_mtime(root, "n/a.jsonl", 200)
    assert [read_next_batch(), read_next_batch()] == ["za", ""]


def test_only_modified_directories_are_relisted(tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "SETTLING_SECONDS", 0)
    root = tmp_path / "logs"
    for machine in "abc":
        write_file_with_mtime(root, f"{machine}/old.jsonl", 1)
        os.utime(root / machine, (1, 1))
    folder = MeteredFolder(root)
    batches = ArrivalBatches(folder, Folder(str(tmp_path / "journal")))
    batches.admit(1_000)
    batches.admit(1_000)

    folder.listed.clear()
    write_file_with_mtime(root, "b/new.jsonl", 2)
    batches.admit(1_000)
    assert folder.listed == ["", "b"]
    assert [file.file_name for file in batches.batch(2)] == ["new.jsonl"]


def test_watch_log_tree_resumes_from_failed_batch(spark, tmp_path, monkeypatch):
    root = tmp_path / "logs"
    store = session_store(spark, str(tmp_path))
    original_commit = Transaction.commit
    for mtime, id_ in enumerate("abac", 100):
        write_file_with_mtime(
            root,
            f"m/{999 - mtime}.jsonl",
            mtime,
            [user_entry(str(mtime), sessionId=id_)],
        )
    two_file_bytes = 2 * len(raw(user_entry("100", sessionId="a")) + b"\n")

    def fail_on_second_batch(txn, **metadata):
        if metadata["batch_id"]:
            raise OSError("stopped before the commit")
        original_commit(txn, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Transaction, "commit", fail_on_second_batch)
        watch_log_tree(spark, str(root), store.root, bytes_per_batch=two_file_bytes)
    resumed_query = watch_log_tree(
        spark, str(root), store.root, bytes_per_batch=two_file_bytes
    )

    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 2
    assert collect_sorted_tuples(store.history(), "version", "notes.new_sessions") == [
        (1, "2"),
        (2, "1"),
    ]
    assert collect_sorted_tuples(store.read("user_intents"), "intent_text") == [
        ("100",),
        ("101",),
        ("103",),
    ]


def test_mapped_logs_read_only_parquet_files_for_requested_batch(spark, tmp_path):
    tables = build_log_tables(
        {f"{machine}/a.jsonl": [machine.encode()] for machine in "abcd"}
    )
    source = write_tables(tmp_path / "whole", **tables)
    target = tmp_path / "in parts"
    for table in tables:
        writer = read_table(spark, source, table).write.option("maxRecordsPerFile", 1)
        writer.parquet(str(target / f"{table}.parquet"))

    logs = open_mapped_logs(spark, str(target))
    lines_df = logs.lines_of(logs.files.where("machine = 'c'"))
    assert collect_sorted_tuples(lines_df, "raw_line") == [(b"c",)]
    assert sum("log_lines.parquet" in uri for uri in lines_df.inputFiles()) == 1
    assert logs.lines_of(logs.files.limit(0)).isEmpty()


def test_batch_read_filters_by_machine_and_time_range(spark, tmp_path, monkeypatch):
    for machine in ("ci-1", "ci-2", "CI-3"):
        for hour in (1, 2, 3):
            write_file_with_mtime(tmp_path, f"{machine}/{hour}.jsonl", 3_600 * hour)
    options = {
        "machines": "ci-*",
        "since": "1970-01-01T02:00",
        "until": "1970-01-01T04:00+01:00",
    }
    for df in read_tree(spark, str(tmp_path), **options):
        assert collect_sorted_tuples(df, "machine", "file_name") == [
            ("ci-1", "2.jsonl"),
            ("ci-2", "2.jsonl"),
        ]

    folder = MeteredFolder(tmp_path)
    source = TranscriptSource({"path": "", "journal": "", **options})
    monkeypatch.setattr(transcript_source, "Folder", lambda path: folder)
    source.reader(StructType()).partitions()
    assert folder.listed == ["", "ci-1", "ci-2"]
    with pytest.raises(ValueError, match="takes none"):
        source.streamReader(StructType())
