"""Restore transcripts from the line archive, either as an import source or as files on disk.

Digest lists are read only from the requested files' partitions, and only the line chunks they
reference are shuffled. Each line is verified against its digest on read, so archive corruption
fails the job instead of silently altering a transcript. Use `audit_archive` to find the affected
files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from skillsift.operators.sieve import semi_join
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.plans.line_archive import VERSION_KEY, line_digest, with_stored_lines
from skillsift.sources.remote_files import Folder, open_folder
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.store import Snapshot
from skillsift.sources.trees import LogSource
from skillsift.transcripts.listing import source_file

# Restore statuses: the file matches the archive, something else exists at its path, or its name
# could escape the root folder (path traversal).
RESTORED = "restored"
OCCUPIED = "occupied"
UNSAFE_NAME = "unsafe_name"

_RESTORE_RESULT_FIELDS = {
    "machine": "string",
    "file_name": "string",
    "status": "string",
    "byte_count": "bigint",
    "content_sha256": "string",
}
_FILES_PER_BATCH = 10_000
_BLOCK_BYTES = 1 << 20


def open_archive(archive: Snapshot, predicate: Column | None = None) -> LogSource:
    """Return a log source with the latest archived version of each file matching `predicate`.

    `predicate` may reference `machine`, `file_name` and `received_at`.
    """
    versions = archive.read("files").where(
        lit(True) if predicate is None else predicate
    )
    files = versions.groupBy(*FILE_KEY).agg(F.max("received_at").alias("received_at"))
    return LogSource(files, partial(_read_archived_lines, archive))


def restore_tree(
    archive: Snapshot, root: str, predicate: Column | None = None
) -> DataFrame:
    """Write the `open_archive` files under `root`; return each file's `status`, size and SHA-256.

    Every line ends in LF. Executors stream each file and create it atomically. Nothing is
    overwritten, and an existing file with matching content counts as restored, so an interrupted
    job or lost task is safe to retry.
    """
    logs = open_archive(archive, predicate)
    output_folder = open_folder(archive.store.spark, root)
    files = stage(logs.files)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (
                *key,
                *_restore_file(
                    output_folder, "/".join(key), map(itemgetter(2), chunks)
                ),
            )
            for key, chunks in groupby(_pieces(batches), itemgetter(0, 1))
        )
        while batch_rows := list(islice(results, _FILES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows)), names=list(_RESTORE_RESULT_FIELDS)
            )

    # Each file starts with a sentinel row with a null line, so empty files are written too.
    return stage(
        files.select(*FILE_KEY)
        .unionByName(logs.lines_of(files), allowMissingColumns=True)
        .repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, asc_nulls_first("line_no"))
        .select(*FILE_KEY, concat("raw_line", lit(b"\n")).alias("content"))
        .mapInArrow(
            write_files, ", ".join(map(" ".join, _RESTORE_RESULT_FIELDS.items()))
        )
    )


def audit_archive(archive: Snapshot) -> DataFrame:
    """Return each archived file's line count, integrity violation counts and `is_sound` flag.

    A line can be missing, corrupt (digest mismatch), duplicated, or unclaimed (rotation would drop
    it before the file expires). Each stored line is hashed once, and no line content is shuffled.
    """
    is_intact = line_digest().eqNullSafe(col("digest"))
    copy_count = zeroifnull("copies")
    digest_stats = (
        archive.read("lines")
        .select("digest", "needed_until", is_intact.alias("is_intact"))
        .unionByName(archive.read("claims"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            count("is_intact").alias("copies"),
            bool_and("is_intact").alias("is_intact"),
            F.max("needed_until").alias("needed_until"),
        )
    )
    violations = {
        "missing_lines": copy_count == 0,
        "corrupt_lines": ~col("is_intact"),
        "doubled_lines": copy_count > 1,
        "unclaimed_lines": col("needed_until") < col("received_at"),
    }
    violation_counts = (
        count_if(condition).alias(name) for name, condition in violations.items()
    )
    counts = (
        archive.read("file_lines")
        .join(allow_skew_join(digest_stats), "digest", "left")
        .groupBy(*VERSION_KEY)
        .agg(count("*").alias("line_count"), *violation_counts)
    )
    audited = archive.read("files").join(counts, VERSION_KEY, "left").fillna(0)
    return audited.withColumn("is_sound", greatest(*violations) == 0)


def _read_archived_lines(archive: Snapshot, files: DataFrame) -> DataFrame:
    archived = archive.read_partitioned("files")
    line_key = [*FILE_KEY, "line_no"]
    # Collects only one row per daily partition to the driver.
    counts_by_day = dict(
        semi_join(archived, files, VERSION_KEY).groupBy("generation").count().collect()
    )
    file_lines = archive.read_folders("file_lines", [[day] for day in counts_by_day])
    # Join to the smaller file set (requested or excluded), which Spark is more likely to broadcast.
    if 2 * sum(counts_by_day.values()) > archived.count():
        excluded_files = stage(
            archived.select(*VERSION_KEY).join(files, VERSION_KEY, "left_anti")
        )
        line_refs = file_lines.join(excluded_files, VERSION_KEY, "left_anti")
        digest_filter = None
    else:
        line_refs = digest_filter = stage(semi_join(file_lines, files, VERSION_KEY))
    verified_line = when(line_digest() == col("digest"), col("raw_line"))
    lines = with_stored_lines(
        archive, line_refs.select("digest", *line_key), verified_line, digest_filter
    )
    error_message = format_string(
        "Line %d of %s is damaged in the archive", "line_no", source_file()
    )
    return lines.select(
        *line_key, coalesce("raw_line", raise_error(error_message)).alias("raw_line")
    )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str, bytes]]:
    """Yield each file's concatenated bytes per batch, without creating a Python object per line."""
    for batch in batches:
        content = batch["content"]
        offsets = np.union1d([0, len(batch)], np.flatnonzero(content.is_null())).astype(
            np.int32
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, content.fill_null(b"")), b""
        )
        keys = batch.select(FILE_KEY).take(offsets[:-1]).to_pydict()
        yield from zip(*keys.values(), chunks.to_pylist())


def _restore_file(
    output_folder: Folder, path: str, chunks: Iterable[bytes]
) -> tuple[str, int, str]:
    if "\0" in path or {"", ".", ".."} & set(path.split("/")):
        return UNSAFE_NAME, *_copy_with_checksum(chunks)
    file_info = output_folder.info(path)
    if file_info.type == FileType.NotFound:
        with output_folder.creating(path) as file:
            return RESTORED, *_copy_with_checksum(chunks, file)
    expected = _copy_with_checksum(chunks)
    if file_info.is_file:
        with output_folder.open(path) as file:
            if (
                _copy_with_checksum(iter(partial(file.read, _BLOCK_BYTES), b""))
                == expected
            ):
                return RESTORED, *expected
    return OCCUPIED, *expected


def _copy_with_checksum(
    chunks: Iterable[bytes], sink: pa.NativeFile | None = None
) -> tuple[int, str]:
    """Return the total size and SHA-256 of `chunks`, also writing them to `sink` if provided."""
    size, checksum = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        checksum.update(chunk)
        if sink is not None:
            sink.write(chunk)
    return size, checksum.hexdigest()
