"""Test which data the import jobs broadcast, using synthetic transcripts."""

import pytest

from skillsift.plans.importing import import_logs
from skillsift.queries.store import stream_import_logs
from tests.support import (
    build_log_tables,
    get_shuffled_columns,
    get_query_plan,
    user_entry,
    write_tables,
)

# Broadcasting Bloom filters and file names avoids shuffling stored rows and raw lines. Turn
# offsets are small enough to broadcast: one row per 10,000 lines of a file.
ALLOWED_BROADCAST_COLUMNS = [
    {"sieve_word", "sieve_bits"},
    {"machine", "file_name"},
    {"machine", "file_name", "_chunk", "_turn_index"},
]


@pytest.fixture
def logs_of(tmp_path):
    def write_logs(num_sessions):
        files = {
            f"m/{n}.jsonl": [user_entry("hello", sessionId=f"s{n}")]
            for n in range(num_sessions)
        }
        return write_tables(tmp_path / f"logs{num_sessions}", **build_log_tables(files))

    return write_logs


def test_batch_import_does_not_broadcast_sessions(
    spark, tmp_path, logs_of, written_plans
):
    assert [
        import_logs(spark, logs_of(n), str(tmp_path / "store")) for n in (2, 5)
    ] == [2, 3]
    broadcasts = get_shuffled_columns(written_plans, "BroadcastExchange")
    assert broadcasts and all(
        columns in ALLOWED_BROADCAST_COLUMNS for columns in broadcasts
    )


def test_streaming_import_does_not_broadcast_session_batches(
    spark, logs_of, written_plans
):
    imported_df = stream_import_logs(spark, logs_of(2))
    assert imported_df.count() == 2
    broadcasts = get_shuffled_columns(
        [*written_plans, get_query_plan(imported_df)], "BroadcastExchange"
    )
    session_broadcasts = [columns for columns in broadcasts if "session_id" in columns]
    assert not any(
        columns & {"file_name", "received_at"} for columns in session_broadcasts
    )
