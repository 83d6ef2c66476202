"""Partition pruning by session ID in lookups and imports, tested on synthetic sessions."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from skillsift.plans import upkeep
from skillsift.plans.compaction import compact_store
from skillsift.plans.importing import KeepPolicy, import_logs
from skillsift.plans.lookup import look_up_sessions
from skillsift.sources import session_index
from skillsift.sources.session_index import SESSION_INDEX
from skillsift.sources.session_store import add_session_tables, session_store
from skillsift.sources.store import Transaction
from skillsift.sources.tables import read_session_tables
from tests.support import (
    AS_OF,
    create_df,
    build_log_tables,
    session,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

DAY = timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path):
    return session_store(spark, str(tmp_path / "store"))


@pytest.fixture
def add(spark, store, tmp_path_factory):
    def add_sessions(start_times, **child_tables):
        sessions = [
            session(id_, started_at=start) for id_, start in start_times.items()
        ]
        input_dir = write_tables(
            tmp_path_factory.mktemp("new"), agent_sessions=sessions, **child_tables
        )
        return add_session_tables(read_session_tables(spark, input_dir), store.root)

    return add_sessions


def spread_sessions_over_four_days(session_numbers):
    return {f"s{n}": AS_OF - n % 4 * DAY for n in session_numbers}


def lookup_stored_sessions(store, ids, *columns):
    ids_df = create_df(store.spark, "session_id string", [(id_,) for id_ in ids])
    result_df = look_up_sessions(store.root, ids_df)
    assert result_df.count() == len(ids)
    return collect_sorted_tuples(result_df.where("is_stored"), "session_id", *columns)


def count_rows_by_bucket(store):
    index_df = store.snapshot().read_partitioned(SESSION_INDEX)
    return dict(collect_sorted_tuples(index_df.groupBy("bucket").count()))


def corrupt_table_files(tmp_path, table, *excluded_partitions):
    """Corrupt a table's Parquet files, except those in the excluded partitions."""
    files = (tmp_path / "store/tables" / table).rglob("*.parquet")
    bytes_written = [
        path.write_bytes(b"spoiled")
        for path in files
        if path.parent.name not in excluded_partitions
    ]
    assert bytes_written


def break_partition_discovery(store, tmp_path, table, partition):
    """Add a conflicting partition column so that Spark fails if it lists this partition."""
    (conflicting_dir,) = (
        path / "x=1" for path in (tmp_path / "store/tables" / table).rglob(partition)
    )
    conflicting_dir.mkdir()
    (conflicting_dir / "part.parquet").write_bytes(b"spoiled")
    with pytest.raises(Exception, match="(?i)conflicting"):
        store.read(table)


def test_lookup_matches_arbitrary_ids_exactly_and_ignores_orphans(store, add):
    ids = ["", " a", "A", "a/b=%", "語", "x" * 5_000]
    add(
        dict.fromkeys(ids[:3], AS_OF),
        tool_usages=[("A", "Bash", 2), ("orphan", "Bash", 1)],
    )
    assert (
        add(dict.fromkeys(ids[2:]), tool_usages=[("A", "Read", 9), ("語", "Read", 3)])
        == 3
    )
    assert dict(
        lookup_stored_sessions(store, [*ids, "a", "orphan", None], "tool_calls")
    ) == {
        **dict.fromkeys(ids, 0),
        "A": 2,
        "語": 3,
    }
    assert lookup_stored_sessions(store, []) == []


def test_small_import_avoids_full_scan_of_ids_and_ledger(spark, store, add, tmp_path):
    def run_import(day, *ids):
        files = {
            f"m/{day}-{id_}.jsonl": [user_entry("hi", sessionId=id_)] for id_ in ids
        }
        logs = write_tables(
            tmp_path / str(day), **build_log_tables(files, AS_OF + day * DAY)
        )
        return import_logs(spark, logs, store.root)

    add(spread_sessions_over_four_days(range(20_000)))
    assert run_import(1, "first") == 1
    assert set(count_rows_by_bucket(store)) == {1, *range(16, 32)}
    buckets_df = spark.sql(
        "SELECT 16 + (xxhash64(id) >>> 60) FROM VALUES 's7', 'second', 'first' t(id)"
    )
    corrupt_table_files(
        tmp_path,
        SESSION_INDEX,
        "bucket=1",
        *(f"bucket={n}" for (n,) in buckets_df.collect()),
    )
    corrupt_table_files(tmp_path, "handled_files")
    null_partition = "started_date=__HIVE_DEFAULT_PARTITION__"
    corrupt_table_files(
        tmp_path,
        "agent_sessions",
        f"started_date={(AS_OF - 3 * DAY).date()}",
        null_partition,
    )

    assert run_import(2, "s7", "second", "first") == 1
    assert lookup_stored_sessions(store, ["s7", "second"]) == [("s7",), ("second",)]


def test_small_import_does_not_list_unrelated_partitions(spark, store, add, tmp_path):
    def run_import(day, id_):
        files = {f"m/{day}.jsonl": [user_entry("hi", sessionId=id_)]}
        logs = write_tables(
            tmp_path / str(day), **build_log_tables(files, AS_OF + day * DAY)
        )
        return import_logs(spark, logs, store.root)

    add(spread_sessions_over_four_days(range(400)))
    assert run_import(1, "first") == 1
    (other_bucket,) = spark.sql("SELECT 3 - (xxhash64('s7') >>> 63)").first()
    break_partition_discovery(store, tmp_path, SESSION_INDEX, f"bucket={other_bucket}")
    break_partition_discovery(
        store, tmp_path, "agent_sessions", f"started_date={AS_OF.date()}"
    )
    break_partition_discovery(
        store, tmp_path, "handled_files", f"received_date={(AS_OF + DAY).date()}"
    )
    assert run_import(2, "s7") == 0
    assert lookup_stored_sessions(store, ["s7"]) == [("s7",)]


def test_replacing_sessions_does_not_list_other_date_partitions(
    spark, store, add, tmp_path
):
    start_times = {**spread_sessions_over_four_days(range(4)), "undated": None}
    add(start_times, tool_usages=[(id_, "Bash", 1) for id_ in start_times])
    for table in ("agent_sessions", "tool_usages"):
        break_partition_discovery(
            store, tmp_path, table, f"started_date={AS_OF.date()}"
        )
    files = {
        f"m/{id_}.jsonl": [user_entry("hi", sessionId=id_)] * 9
        for id_ in ("s1", "undated")
    }
    logs = write_tables(tmp_path / "logs", **build_log_tables(files))
    assert import_logs(spark, logs, store.root, KeepPolicy.FULLEST) == 2
    assert lookup_stored_sessions(
        store, ["s1", "s2", "undated"], "turn_count", "tool_calls"
    ) == [
        ("s1", 9, 0),
        ("s2", 5, 1),
        ("undated", 9, 0),
    ]


def test_stored_rows_are_prefiltered_before_shuffle(store, add, settings, capsys):
    add(spread_sessions_over_four_days(range(8)))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = create_df(store.spark, "session_id string", [("s1",)])
    session_index.lookup_sessions(store.snapshot(), ids_df).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "sieve_word" in plan_above_scan.rpartition("Exchange")[2]


def test_hash_collision_does_not_cause_false_positive(store, add, monkeypatch):
    monkeypatch.setattr(session_index, "_id_hash", lambda: lit(2**40).alias("id_hash"))
    add(spread_sessions_over_four_days(range(4)))
    assert lookup_stored_sessions(store, ["s2", "other"]) == [("s2",)]


def test_sessions_and_index_entries_commit_atomically(store, add, monkeypatch):
    add({"old": AS_OF})
    original_append = Transaction.append

    def failing_append(txn, table, df):
        if table == SESSION_INDEX:
            raise OSError("lost the disk")
        return original_append(txn, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "append", failing_append)
        add({"new": AS_OF})
    assert collect_sorted_tuples(store.read("agent_sessions"), "session_id") == [
        ("old",)
    ]
    assert add({"new": AS_OF}) == 1 and lookup_stored_sessions(store, ["new"]) == [
        ("new",)
    ]


def test_compaction_promotes_index_levels_and_drops_expired_entries(spark, store, add):
    for batch in range(3):
        add(spread_sessions_over_four_days(range(200 * batch, 200 * batch + 200)))
    upkeep.expire_sessions(spark, store.root, AS_OF, 2.5 * DAY)
    assert count_rows_by_bucket(store) == {1: 600} and lookup_stored_sessions(
        store, ["s2", "s3"]
    ) == [("s2",)]

    compact_store(spark, store.root)
    assert (
        set(count_rows_by_bucket(store)) == {2, 3}
        and sum(count_rows_by_bucket(store).values()) == 450
    )
    assert (
        len(
            lookup_stored_sessions(
                store, list(spread_sessions_over_four_days(range(600)))
            )
        )
        == 450
    )
