"""Drain a log directory tree: import its pending files, then move them to the archive folders."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_micros

from skillsift.plans.importing import KeepPolicy, import_logs
from skillsift.session import scratch_scope
from skillsift.sources.ledger import finished_files
from skillsift.sources.remote_files import (
    flat_map_rows,
    modified_micros,
    open_folder,
    distribute_rows,
)
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.session_store import session_store
from skillsift.sources.trees import open_logs
from skillsift.transcripts.listing import ARCHIVE_FOLDER

log = logging.getLogger(__name__)


class Drained(NamedTuple):
    new_sessions: int
    moved_files: int


def drain_log_tree(
    spark: SparkSession,
    root: str,
    store_root: str,
    superseded: str,
    keep: KeepPolicy = KeepPolicy.FIRST_BY_NAME,
) -> Drained:
    """Import the tree `<machine>/*.jsonl` and move each processed file to `<machine>/processed/`.

    The files to move come from the committed ledger, so no file moves before its rows are
    committed, and a rerun completes any interrupted moves. Malformed files stay in place for
    repair. Nothing is deleted: on a name collision, the previously archived file is moved to
    `superseded`, a folder on the same file system.
    """
    result = Drained(
        import_logs(spark, root, store_root, keep),
        archive_handled_files(spark, root, store_root, superseded),
    )
    log.info("Drained %s: %s", root, result)
    return result


def archive_handled_files(
    spark: SparkSession, root: str, store_root: str, superseded: str
) -> int:
    """Archive the files unchanged since the ledger recorded them, and return the number moved."""
    log_folder = open_folder(spark, root)
    superseded_folder = open_folder(spark, superseded)

    def archive_file(machine: str, name: str, received_micros: int) -> Iterator[tuple]:
        source = f"{machine}/{name}"
        target = f"{machine}/{ARCHIVE_FOLDER}/{name}"
        # A retried task may find that some of its files have already been moved.
        if (source_info := log_folder.info(source)).is_file and modified_micros(
            source_info
        ) == received_micros:
            if (target_info := log_folder.info(target)).is_file:
                log_folder.move(
                    target, superseded_folder, f"{source}.{target_info.mtime_ns}"
                )
            log_folder.move(source, log_folder, target)
            yield (target,)

    snapshot = session_store(spark, store_root).snapshot()
    with scratch_scope(spark):
        files = finished_files(snapshot, open_logs(spark, root).files)
        files_to_archive = files.select(
            *FILE_KEY, unix_micros("received_at").alias("at")
        )
        return flat_map_rows(
            distribute_rows(files_to_archive), archive_file, "target string"
        ).count()
