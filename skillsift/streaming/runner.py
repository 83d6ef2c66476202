"""Write a stream to a table store with exactly-once semantics.

The checkpoint is located inside the store, and each commit records its batch id. A batch that
Spark replays after a restart is detected and not written again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from skillsift.operators.ranking import first_per_group
from skillsift.session import (
    INPUT_SETTINGS,
    apply_defaults,
    scratch_path,
    scratch_scope,
)
from skillsift.sources.schemas import INPUT_SCHEMAS
from skillsift.sources.store import Transaction, Snapshot, TableStore
from skillsift.sources.transcript_source import BYTES_PER_BATCH

# Late rows are never dropped, so state is unbounded and belongs on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

SEGMENTS_BEFORE_COMPACTION = 24

# Writes a batch within a transaction and returns commit metadata (empty if nothing changed).
BatchWriter = Callable[[Transaction, DataFrame], Mapping[str, Any]]


def read_arrivals(
    spark: SparkSession, inbox: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in the `inbox` directory."""
    apply_defaults(spark, INPUT_SETTINGS)
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.schema(INPUT_SCHEMAS[table]).parquet(inbox)


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to `store`.

    `every` is the trigger interval, e.g. '5 minutes'. Without it, the query stops once all
    available data has been processed.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        if batch_id <= txn.batches.get(name, -1):
            # The batch is already committed, but must still be evaluated to update Spark's state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            metadata = write_batch(txn, batch)
        if metadata:
            txn.batches[name] = batch_id
            txn.commit(job=name, batch_id=batch_id, **metadata)

    apply_defaults(store.spark, STATE_SETTINGS)
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def stage_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Stage a micro-batch as Parquet and read it back through `spark`.

    Joins can then use adaptive query execution for size and skew, which stateful streams can't.
    """
    path = scratch_path(spark, "batch")
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


@contextmanager
def bucketed(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Partition and sort a static table by `key` once, rather than in every micro-batch join.

    The result is persisted to executor disks and recomputed from its source if an executor is lost.
    """
    num_buckets = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        table.repartition(num_buckets, key)
        .sortWithinPartitions(key)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, in its own store.

    Each batch appends only its changed rows, and reads return the latest revision per key.
    Revisions are compacted periodically.
    """

    name: str
    columns: str
    key: Sequence[str]

    def store(self, spark: SparkSession, root: str) -> TableStore:
        return TableStore(spark, root, {self.name: f"{self.columns}, revision bigint"})

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return self._latest(self.store(spark, root).snapshot()).drop("revision")

    def upsert(self, txn: Transaction, updates: DataFrame) -> dict[str, int]:
        if len(txn.segments[self.name]) >= SEGMENTS_BEFORE_COMPACTION:
            txn.replace_all({self.name: self._latest(txn)})
        appended = txn.append(
            self.name, updates.withColumn("revision", lit(txn.version))
        )
        return {"changed_rows": appended.row_count}

    def _latest(self, snapshot: Snapshot) -> DataFrame:
        return first_per_group(snapshot.read(self.name), self.key, [desc("revision")])
