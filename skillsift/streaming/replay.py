"""Replay a static table through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from skillsift.session import scratch_path
from skillsift.sources.documents import part_number
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.tables import read_log_lines, table_path
from skillsift.sources.transcript_source import BYTES_PER_BATCH
from skillsift.streaming.runner import read_arrivals

DELIVERIES = 3

# Small row groups let many tasks read a batch in parallel, even if it has few files.
_ROW_GROUP_BYTES = 4 << 20


def replay_lines(
    spark: SparkSession, folder: str, job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream the `log_lines` files in place, in several size-limited micro-batches.

    The table is rewritten first only if it has too few files to form several batches.
    """
    path = table_path(folder, "log_lines")
    part_files = spark.read.format("binaryFile").load(path)
    file_count, total_bytes = part_files.agg(count("*"), F.sum("length")).first()
    if file_count < DELIVERIES:
        replay(read_log_lines(spark, folder), "log_lines", job)
    else:
        bytes_per_batch = min(total_bytes // DELIVERIES + 1, BYTES_PER_BATCH)
        job(read_arrivals(spark, path, "log_lines", bytes_per_batch)).awaitTermination()


def replay(
    df: DataFrame,
    table: str,
    job: Callable[[DataFrame], StreamingQuery],
    order_by: Sequence[str] = (),
    num_batches: int = DELIVERIES,
) -> None:
    """Replay all rows of an input table in several batches, ordered by `order_by` if given.

    After each batch is added, the job restarts from its checkpoint and runs until it has caught up.
    """
    spark = df.sparkSession
    if order_by:
        file_count = max(df.rdd.getNumPartitions(), num_batches)
        df = df.repartitionByRange(file_count, *order_by)
    backlog = scratch_path(spark, "backlog")
    inbox = scratch_path(spark, "inbox")
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(backlog)
    fs = FileSystem(spark, inbox)
    fs.make_folder(inbox)
    file_names = sorted(fs.names_in(backlog), key=part_number)
    for batch_files in np.array_split(file_names, min(num_batches, len(file_names))):
        for name in batch_files:
            fs.move(f"{backlog}/{name}", f"{inbox}/{name}")
        job(read_arrivals(spark, inbox, table)).awaitTermination()
