"""An index that maps session ids to the store partitions that contain them.

Each entry holds an id's hash and its session's partition. The index only returns candidates, which
are verified against the sessions table, so neither hash collisions nor deleted sessions cause
false positives.

Entries are bucketed by hash prefix. Each append chooses a prefix length in bits (its level) based
on its size, and reads no existing entries. Buckets at level `n` are numbered from `2 ** n`.
Compaction merges lower levels once they fill a higher one, so an entry is rewritten about once
each time the store quadruples. A lookup lists and reads one bucket per id and level.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, shiftright, shiftrightunsigned, struct, xxhash64

from skillsift.operators.sieve import semi_join_narrow
from skillsift.operators.staging import stage_with_count
from skillsift.sources.store import Transaction, Snapshot

SESSION_INDEX = "session_index"
INDEX_SCHEMA = "id_hash bigint, section string, started_date date"

_MAX_LEVEL = 14
_PARTITION_COLUMNS = ["section", "started_date"]


def build_index_entries(stored: Snapshot, sessions: DataFrame, count: int) -> DataFrame:
    """Build the index rows to commit with `count` new sessions, which must have partition columns.

    If the store has sessions but no index yet, as in a fresh clone, their entries are backfilled.
    """
    sessions = sessions.select("session_id", *_PARTITION_COLUMNS)
    if stored.segments["agent_sessions"] and not stored.segments[SESSION_INDEX]:
        unindexed = stored.read_partitioned("agent_sessions").select(*sessions.columns)
        sessions = sessions.union(unindexed)
        count = count + unindexed.count()
    return _with_bucket(sessions.select(_id_hash(), *_PARTITION_COLUMNS), count)


def find_candidate_partitions(stored: Snapshot, ids: DataFrame) -> list[Row] | None:
    """Return the partitions that may contain these sessions, for use with `read_folders`.

    Returns None (all partitions) if there is no index. `ids` is evaluated several times. Only
    bucket numbers and one row per partition are collected to the driver.
    """
    if not stored.segments[SESSION_INDEX]:
        return None
    hashes = ids.select(_id_hash())
    leaf_buckets = [
        bucket for (bucket,) in hashes.select(_bucket(_MAX_LEVEL)).distinct().collect()
    ]
    if not leaf_buckets:
        return []
    buckets = {
        (bucket >> shift,) for bucket in leaf_buckets for shift in range(_MAX_LEVEL + 1)
    }
    entries = stored.read_folders(SESSION_INDEX, buckets)
    return collect_partitions(semi_join_narrow(entries, hashes, ["id_hash"]))


def collect_partitions(df: DataFrame) -> list[Row]:
    """Collect the distinct partition values in `df` (about one per day) for `read_folders`."""
    return (
        df.select(*(col(name).cast("string") for name in _PARTITION_COLUMNS))
        .distinct()
        .collect()
    )


def lookup_sessions(stored: Snapshot, ids: DataFrame) -> DataFrame:
    """Return the `agent_sessions` rows that match `ids`, including their partition columns."""
    sessions = stored.read_folders(
        "agent_sessions", find_candidate_partitions(stored, ids)
    )
    return semi_join_narrow(sessions, ids, ["session_id"])


def merge_levels(txn: Transaction) -> None:
    """Merge the lowest levels once they fill a higher one, pruning entries for dropped dates."""
    entries = txn.read_partitioned(SESSION_INDEX)
    sizes = Counter()
    for bucket, count in entries.groupBy("bucket").count().collect():
        sizes[bucket.bit_length() - 1] += count
    full_levels = [
        level
        for level in sizes
        if _level_for(sum(sizes[i] for i in range(level + 1))) > level
    ]
    if not full_levels:
        return
    bucket_cutoff = 2 << max(full_levels)
    partition = struct(*_PARTITION_COLUMNS)
    merged = entries.where(col("bucket") < bucket_cutoff)
    sessions = txn.read_folders("agent_sessions", collect_partitions(merged))
    in_use = sessions.select(partition.alias("in_use")).distinct()
    merged, count = stage_with_count(
        merged.join(in_use, partition == col("in_use"), "left_semi")
    )
    txn.drop_folders(SESSION_INDEX, lambda bucket: int(bucket) < bucket_cutoff)
    txn.append(SESSION_INDEX, _with_bucket(merged, count))


def _id_hash() -> Column:
    return xxhash64("session_id").alias("id_hash")


def _level_for(count: int) -> int:
    """Choose a level so that bucket count and size both grow with the square root of `count`."""
    return min(max(count.bit_length() - 7, 0) // 2, _MAX_LEVEL)


def _bucket(level: int) -> Column:
    leaf_bucket = shiftrightunsigned("id_hash", 64 - _MAX_LEVEL) + (1 << _MAX_LEVEL)
    return shiftright(leaf_bucket, _MAX_LEVEL - level).cast("int")


def _with_bucket(entries: DataFrame, count: int) -> DataFrame:
    return entries.withColumn("bucket", _bucket(_level_for(count)))
