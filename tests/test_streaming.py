"""Streaming results are independent of batch boundaries and restarts. Transcripts are synthetic."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skillsift.analysis.activity import AnalysisWindow
from skillsift.plans.filing import filing_store
from skillsift.queries.streams import stream_apply_proposals, stream_daily_tool_calls
from skillsift.sources.session_store import session_store
from skillsift.sources.store import Transaction
from skillsift.sources.tables import read_table
from skillsift.streaming import monitors, replay, runner
from skillsift.streaming.intake import watch_log_tree
from tests.support import (
    AS_OF,
    assert_same_rows,
    collect_dicts,
    run_named_query_sql,
    collect_sorted_tuples,
    user_entry,
    write_transcript_files,
)


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Run a job over three batches, injecting one crash before a commit and one after a commit."""
    original_commit = Transaction.commit

    def crash_before_commit(txn, **metadata):
        raise OSError("stopped before the commit")

    def crash_after_commit(txn, **metadata):
        original_commit(txn, **metadata)
        raise OSError("stopped after the commit")

    def run(table, rows, job):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        batch_size = len(rows) // 3 + 1
        for batch, failing_commit in enumerate(
            [crash_before_commit, crash_after_commit, None]
        ):
            pq.write_table(
                rows.slice(batch * batch_size, batch_size),
                input_dir / f"{batch}.parquet",
            )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Transaction, "commit", failing_commit)
                    job(
                        runner.read_arrivals(spark, str(input_dir), table)
                    ).awaitTermination()
            job(runner.read_arrivals(spark, str(input_dir), table)).awaitTermination()

    return run


def read_rows_in_random_order(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return rows.take(Random(0).sample(range(len(rows)), len(rows)))


def test_session_records(spark, awkward_data, run_with_crashes, tmp_path):
    root = str(tmp_path / "out")
    stored_df = read_table(spark, awkward_data, "agent_sessions")
    lines = read_rows_in_random_order(awkward_data, "log_lines")
    run_with_crashes(
        "log_lines",
        lines,
        lambda stream: monitors.track_sessions(stream, stored_df, root),
    )
    expected = run_named_query_sql(awkward_data, "stream_session_dedupe").to_pylist()
    assert_same_rows(
        collect_dicts(monitors.SESSION_RECORDS.read(spark, root)), expected
    )


def test_daily_tool_calls_with_compaction(
    spark, awkward_data, run_with_crashes, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "SEGMENTS_BEFORE_COMPACTION", 2)
    root = str(tmp_path / "out")
    lines = read_rows_in_random_order(awkward_data, "log_lines")
    run_with_crashes(
        "log_lines", lines, lambda stream: monitors.track_tool_calls(stream, root)
    )
    expected = run_named_query_sql(awkward_data, "stream_daily_tool_calls").to_pylist()
    assert_same_rows(
        collect_dicts(monitors.DAILY_TOOL_CALLS.read(spark, root)), expected
    )
    assert (
        len(
            monitors.DAILY_TOOL_CALLS.store(spark, root)
            .snapshot()
            .segments["daily_tool_calls"]
        )
        == 2
    )


def test_alerts_are_emitted_exactly_once(
    spark, awkward_data, run_with_crashes, tmp_path
):
    root = str(tmp_path / "out")
    usages_df = read_table(spark, awkward_data, "skill_usages")
    sessions = read_rows_in_random_order(awkward_data, "agent_sessions").sort_by(
        [("imported_at", "ascending"), ("session_id", "ascending")]
    )
    run_with_crashes(
        "agent_sessions",
        sessions,
        lambda stream: monitors.alert_on_repeats(
            stream, usages_df, AnalysisWindow(AS_OF), root
        ),
    )
    expected = run_named_query_sql(awkward_data, "stream_candidate_alerts").to_pylist()
    assert_same_rows(
        collect_dicts(monitors.alert_store(spark, root).read("alerts")), expected
    )


def test_replay_runs_multiple_batches_and_creates_each_issue_once(
    spark, awkward_data, tmp_path
):
    decisions_df = stream_apply_proposals(spark, awkward_data, str(tmp_path))
    store = filing_store(spark, str(tmp_path / "filing"))
    assert store.history().count() == 3
    key_columns = ("reply_id", "proposal_no")
    assert collect_sorted_tuples(
        store.read("issues"), *key_columns
    ) == collect_sorted_tuples(decisions_df.where("status = 'created'"), *key_columns)


def test_watch_log_tree_ingests_each_file_once_regardless_of_mtime(spark, tmp_path):
    root = tmp_path / "logs"
    store = session_store(spark, str(tmp_path / "store"))
    write_transcript_files(
        root,
        {
            "m2/z.jsonl": [user_entry("first", sessionId="a")],
            "m2/processed/x.jsonl": [user_entry("", sessionId="x")],
        },
    )
    watch_log_tree(spark, str(root), store.root).awaitTermination()

    write_transcript_files(
        root,
        {
            "m1/copy.jsonl": [user_entry("copy", sessionId="a")],
            "_m 1/.old [1].jsonl": [user_entry("late", sessionId="b")],
        },
    )
    os.utime(root / "_m 1/.old [1].jsonl", (1e9, 1e9))
    watch_log_tree(spark, str(root), store.root).awaitTermination()

    assert collect_sorted_tuples(
        store.read("user_intents"), "session_id", "intent_text"
    ) == [
        ("a", "first"),
        ("b", "late"),
    ]
    assert store.read("handled_files").count() == 3
    assert collect_sorted_tuples(store.history(), "notes.new_sessions") == [
        ("1",),
        ("1",),
    ]


def test_multi_file_table_is_streamed_in_place(
    spark, awkward_data, tmp_path, monkeypatch
):
    lines_df = read_table(spark, awkward_data, "log_lines")
    lines_df.repartition(6).write.parquet(str(tmp_path / "log_lines.parquet"))
    monkeypatch.delattr(replay, "replay")
    actual = collect_dicts(stream_daily_tool_calls(spark, str(tmp_path), str(tmp_path)))
    assert_same_rows(
        actual, run_named_query_sql(awkward_data, "stream_daily_tool_calls").to_pylist()
    )
    store = monitors.DAILY_TOOL_CALLS.store(spark, f"{tmp_path}/daily_tool_calls")
    assert store.history().count() >= 3
