"""Streaming transcript import and proposal filing, reusing the batch job logic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skillsift.plans.filing import filing_store, write_filing
from skillsift.plans.importing import KeepPolicy, rows_to_import, write_import
from skillsift.proposals.issues import DEFAULT_STYLE, IssueStyle
from skillsift.sources.remote_files import open_folder
from skillsift.sources.session_store import session_store
from skillsift.sources.store import Transaction
from skillsift.sources.transcript_source import BYTES_PER_BATCH, register_transcripts
from skillsift.sources.trees import LogSource, open_log_tree
from skillsift.streaming.runner import stage_batch, start
from skillsift.transcripts.listing import is_pending


def import_arriving_files(
    logs: LogSource, store_root: str, every: str | None = None, name: str = "import"
) -> StreamingQuery:
    """Import from a source with streaming `files`. `name` identifies the stream within the store.

    Session ids are deduplicated against the store, so duplicates are dropped however late they are.
    """
    spark = logs.files.sparkSession

    def write_batch(txn: Transaction, batch: DataFrame) -> dict[str, int]:
        batch_logs = logs._replace(files=stage_batch(spark, batch))
        rows = rows_to_import(txn, batch_logs, KeepPolicy.FIRST_TO_ARRIVE)
        return (
            {"new_sessions": write_import(txn, rows, KeepPolicy.FIRST_TO_ARRIVE)}
            if rows
            else {}
        )

    pending_files = logs.files.where(is_pending())
    return start(
        pending_files, session_store(spark, store_root), name, write_batch, every
    )


def watch_log_tree(
    spark: SparkSession,
    root: str,
    store_root: str,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Import new files from a log directory, oldest first, in size-limited micro-batches.

    Files must be fully written before being moved into place. A restart resumes after the last
    batch. Without `every`, this processes all available files and returns a stopped query.
    """
    register_transcripts(spark)
    file_stream = spark.readStream.format("transcripts").load(
        open_folder(spark, root).location,
        content="files",
        journal=f"{session_store(spark, store_root).root}/checkpoints/watch/arrivals",
        maxBytesPerTrigger=bytes_per_batch,
    )
    logs = open_log_tree(spark, root)._replace(files=file_stream)
    # With the `availableNow` trigger, Spark would request only one batch from this kind of source.
    query = import_arriving_files(logs, store_root, every or "0 seconds", "watch")
    if not every:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def file_arriving_replies(
    replies: DataFrame,
    tracker_items: DataFrame,
    output_root: str,
    style: IssueStyle = DEFAULT_STYLE,
    every: str | None = None,
) -> StreamingQuery:
    """File proposals from a stream of `model_replies` rows. Each title is filed at most once."""
    spark = replies.sparkSession

    def write_batch(txn: Transaction, batch: DataFrame) -> dict[str, int]:
        new_replies = stage_batch(spark, batch)
        return write_filing(
            txn, new_replies, tracker_items, style, remember_titles=True
        )._asdict()

    return start(replies, filing_store(spark, output_root), "file", write_batch, every)
