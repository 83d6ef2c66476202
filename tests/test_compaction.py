"""Test small-file compaction of the session store using synthetic sessions."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import concat, concat_ws, explode, lit, sha2

from skillsift.plans import compaction
from skillsift.plans.compaction import (
    CompactionError,
    FileSizeLimits,
    compact_if_due,
    compact_store,
)
from skillsift.plans.importing import import_logs
from skillsift.sources.session_store import session_store
from skillsift.sources.store import Transaction
from tests.support import (
    build_log_tables,
    collect_sorted_tuples,
    user_entry,
    write_tables,
)

TABLE = "user_intents"
FILE_SIZES = FileSizeLimits(small=20_000, largest=80_000)


@pytest.fixture
def store(spark, tmp_path):
    return session_store(spark, str(tmp_path / "a store"))


def commit_files(store, num_files, rows_per_file, days=(1,), text=None):
    """Commit `num_files` files of `rows_per_file` rows for each given day of June 2025."""
    txn = store.begin()
    key = concat_ws("-", lit(store.snapshot().version), "id")
    intents_df = store.spark.range(0, num_files * rows_per_file, 1, num_files).select(
        key.alias("session_id"),
        lit(1).alias("turn_index"),
        (sha2(key, 256) if text is None else concat(key, lit(text))).alias(
            "intent_text"
        ),
        lit(None).alias("sent_at"),
        lit("dated").alias("section"),
        explode(lit([date(2025, 6, day) for day in days])).alias("started_date"),
    )
    txn.append(TABLE, intents_df, as_divided=True)
    compact_if_due(txn)
    txn.commit()


def get_data_files(store, table=TABLE):
    return set(store.snapshot().data_files(table))


def read_stored_rows(store):
    return collect_sorted_tuples(store.snapshot().read_partitioned(TABLE))


def test_compacts_only_partitions_with_multiple_small_files(spark, store):
    commit_files(store, 1, 2_000, days=(1, 2))
    commit_files(store, 1, 5, days=(2, 3))
    untouched = get_data_files(store)
    commit_files(store, 40, 50, days=(1, 4))
    before = get_data_files(store)
    rows = read_stored_rows(store)

    report = compact_store(spark, store.root, FILE_SIZES)
    after = get_data_files(store)
    assert read_stored_rows(store) == rows and after & before == untouched
    assert (
        max(
            Counter(
                file.partition for file in after if file.size < FILE_SIZES.small
            ).values()
        )
        == 1
    )
    assert all(file.size <= FILE_SIZES.largest for file in after - before)
    for metrics, files in zip((report[:2], report[4:]), (before - after, untouched)):
        assert metrics == (len(files), sum(file.size for file in files))

    version = store.snapshot().version
    assert compact_store(spark, store.root, FILE_SIZES).files_rewritten == 0
    assert (get_data_files(store), store.snapshot().version) == (after, version)


def test_recompacts_output_files_that_are_still_small(spark, store):
    commit_files(store, 70, 1)
    assert sum(file.size for file in get_data_files(store)) > FILE_SIZES.largest
    assert (
        compact_store(spark, store.root, FILE_SIZES).files_written
        == len(get_data_files(store))
        == 1
    )


def test_splits_oversized_output_files(spark, store, settings):
    commit_files(store, 4, 40, text="x" * 1_000)
    rows = read_stored_rows(store)
    settings({"spark.sql.parquet.compression.codec": "uncompressed"})
    compact_store(spark, store.root, FILE_SIZES)
    assert read_stored_rows(store) == rows
    assert all(
        FILE_SIZES.small <= file.size <= FILE_SIZES.largest
        for file in get_data_files(store)
    )


def test_row_count_mismatch_aborts_commit(spark, store, monkeypatch):
    commit_files(store, 3, 5)
    before = get_data_files(store)
    rows = read_stored_rows(store)
    original_append = Transaction.append

    def lossy_append(txn, table, df, as_divided):
        return original_append(txn, table, df.limit(14), as_divided)

    with monkeypatch.context() as patch, pytest.raises(
        CompactionError, match="surplus=-1"
    ):
        patch.setattr(Transaction, "append", lossy_append)
        compact_store(spark, store.root)
    assert (get_data_files(store), read_stored_rows(store)) == (before, rows)

    old_snapshot = store.snapshot()
    assert compact_store(spark, store.root).files_rewritten == 3
    assert (
        collect_sorted_tuples(old_snapshot.read_partitioned(TABLE))
        == read_stored_rows(store)
        == rows
    )


def test_file_count_stays_bounded_after_many_small_commits(store):
    segment_counts = []
    for _ in range(21):
        commit_files(store, 1, 1, days=(1, 2))
        segment_counts.append(len(store.snapshot().segments[TABLE]))
    assert max(segment_counts) == compaction.COMMITS_BETWEEN_COMPACTIONS
    assert len(get_data_files(store)) == 2 and len(read_stored_rows(store)) == 42


def test_auto_compaction_lists_only_partitions_with_new_files(store, monkeypatch):
    monkeypatch.setattr(compaction, "COMMITS_BETWEEN_COMPACTIONS", 1)
    for _ in range(2):
        commit_files(store, 1, 3, days=(1, 2, 3))
    before = get_data_files(store)
    listed_files = []
    original_list = Transaction._list

    def recording_list(txn, table, segments):
        files = original_list(txn, table, segments)
        listed_files.extend(files)
        return files

    monkeypatch.setattr(Transaction, "_list", recording_list)
    commit_files(store, 2, 3, days=(3, 4))
    commit_files(store, 1, 3, days=(4,))
    assert {file.partition[-2:] for file in listed_files} == {"03", "04"}
    after = get_data_files(store)
    assert {file.partition[-2:] for file in after & before} == {"01", "02"}
    assert (
        len(after) == 4
        and len(set(read_stored_rows(store))) == len(read_stored_rows(store)) == 33
    )


def test_import_triggers_compaction_when_due(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "COMMITS_BETWEEN_COMPACTIONS", 1)
    for name in "aba":
        files = {f"m/{name}.jsonl": [user_entry("hi", sessionId=name)]}
        import_logs(
            spark, write_tables(tmp_path / name, **build_log_tables(files)), store.root
        )
    for table in ("agent_sessions", TABLE, "handled_files", "session_index"):
        assert (len(get_data_files(store, table)), store.read(table).count()) == (1, 2)


def test_rejects_max_file_size_below_twice_small_file_threshold():
    with pytest.raises(ValueError):
        FileSizeLimits(small=10, largest=19)
