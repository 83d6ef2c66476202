"""Lossless, content-addressed archive of raw transcripts, deduplicated by line.

Sessions are re-uploaded as they grow, so most lines are duplicates. The archive stores each file as
a list of line digests, and each line's bytes keyed by its digest.

Data is partitioned into one-day generations. Each ends at the job's cutoff time of day and is
identified by that instant in epoch seconds. A file is partitioned by its arrival time, and a line
by that of the latest file referencing it when it was stored. Later references only add a claim to
the line's partition. Rotation copies claimed lines forward and then drops whole generations, so it
never reads or rewrites the other partitions.

Adjacent transcript lines are similar. They are shuffled and stored in contiguous chunks, which
compresses far better than hash partitioning by digest.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    explode,
    first,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from skillsift.functions.instants import DAY, as_utc, timestamp_literal, floor_to_units
from skillsift.operators.sieve import bitmap_prefilter
from skillsift.operators.staging import stage, stage_with_metrics
from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.schemas import FILE_KEY, INPUT_SCHEMAS
from skillsift.sources.store import Snapshot, TableStore
from skillsift.sources.trees import LogSource

log = logging.getLogger(__name__)

ARCHIVE_SCHEMAS = {
    "files": INPUT_SCHEMAS["log_files"],
    "file_lines": f"{INPUT_SCHEMAS['log_files']}, line_no bigint, digest binary",
    "lines": "digest binary, size bigint, needed_until timestamp, raw_line binary",
    "claims": "digest binary, needed_until timestamp",
    "rotations": "cutoff timestamp",
}
_GENERATION_TABLES = ("files", "file_lines", "lines", "claims")

# A file re-uploaded under the same name is archived as a new version.
VERSION_KEY = [*FILE_KEY, "received_at"]
_FILES_PER_BATCH = 10_000
_SECOND = timedelta(seconds=1)
_LINES_PER_CHUNK = 256
_COPIES_PER_TASK = 50_000

# Up to this many generations, each task writes one file per generation. Above it, shuffle first.
_GENERATIONS_PER_BATCH = 32


class ArchiveBytes(NamedTuple):
    """Byte counts of the lines received, newly stored and deleted in one run."""

    received: int
    stored: int
    freed: int


class SourceChangedError(RuntimeError):
    """A source file changed while being archived. Nothing was committed; rerun the job."""


def archive_store(spark: SparkSession, root: str) -> TableStore:
    partitions = dict.fromkeys(_GENERATION_TABLES, "generation bigint")
    return TableStore(spark, root, ARCHIVE_SCHEMAS, partitions, compression="zstd")


def archive_and_rotate(
    logs: LogSource, root: str, as_of: datetime, retention: timedelta
) -> ArchiveBytes:
    """Archive new files, then delete files older than `retention` along with their lines.

    A line is retained while any remaining file references it. Each step is a single commit, so all
    files stay restorable if the job is interrupted. Files that predate an earlier rotation's cutoff
    are not re-ingested. Space is reclaimed once the store's `unused_segments` are removed.
    """
    store = archive_store(logs.files.sparkSession, root)
    cutoff = as_utc(as_of) - retention
    with scratch_scope(store.spark):
        byte_counts = ArchiveBytes(
            *_archive_new_files(store, logs, cutoff),
            _delete_expired_files(store, cutoff),
        )
    log.info("Archived transcripts: %s", byte_counts)
    return byte_counts


def line_digest() -> Column:
    """Return the binary SHA-256 digest of `raw_line`, used as its storage key."""
    return unhex(sha2("raw_line", 256))


def with_stored_lines(
    archive: Snapshot,
    line_refs: DataFrame,
    content: Column,
    digest_filter: DataFrame | None = None,
) -> DataFrame:
    """Replace `digest` with `raw_line`: the stored line's `content`, or null if it is missing.

    Digests are resolved to storage locations first, so the bytes can be shuffled in storage order.
    Lines stored more than once are deduplicated. For a small lookup, pass a `digest_filter` that
    contains at least the requested digests to avoid shuffling the rest.
    """
    stored = archive.read_located("lines").withColumns(
        {"stretch": _chunk_key("file_path", "row_index"), "checksum": F.hash("digest")}
    )
    location_key = ["stretch", "row_index", "checksum"]
    locations = (
        stored
        if digest_filter is None
        else bitmap_prefilter(stored, digest_filter, ["digest"])
    ).select("digest", *location_key)
    # The deduplication key includes the join key (digest), so no extra shuffle is needed.
    requested = line_refs.join(locations, "digest", "left").dropDuplicates(
        line_refs.columns
    )
    requested = stage(requested.drop("digest"))

    # Salt skewed chunks (those with a heavily referenced line) to spread them across tasks.
    salt_counts = requested.groupBy("stretch").agg(
        ceil(F.count("*") / _COPIES_PER_TASK).alias("shares")
    )
    skewed_chunks = broadcast(stage(salt_counts.where("shares > 1")))
    num_salts = coalesce("shares", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_chunks, "stretch", "left")
            .withColumn("share", salt)
            .drop("shares")
        )

    lines = bitmap_prefilter(stored, requested, ["stretch"]).select(
        *location_key, content.alias("raw_line")
    )
    fetched = _fetch_raw_lines(
        with_salt(lines, explode(sequence(lit(0), num_salts - 1))),
        with_salt(requested, pmod(xxhash64(*requested.columns), num_salts)),
        xxhash64("stretch", "share"),
    )
    return fetched.drop(*location_key, "share")


def restore_lines(archive: Snapshot) -> DataFrame:
    """Return (machine, file_name, received_at, line_no, raw_line) rows for all archived files."""
    lines = with_stored_lines(archive, archive.read("file_lines"), col("raw_line"))
    return lines.dropna(subset="raw_line").select(*VERSION_KEY, "line_no", "raw_line")


def summarise_restored_files(archive: Snapshot) -> DataFrame:
    """Return each restored file's size, SHA-256 and count of first-seen lines (`own_lines`)."""
    first_seen_counts = (
        archive.read("file_lines")
        .groupBy("digest")
        .agg(F.min(struct("received_at", *FILE_KEY)).alias("first"))
        .groupBy(*(col("first")[name].alias(name) for name in VERSION_KEY))
        .agg(F.count("*").alias("own_lines"))
    )
    empty_file_stats = {
        "line_count": 0,
        "byte_count": 0,
        "content_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        archive.read("files")
        .join(_compute_checksums(restore_lines(archive)), VERSION_KEY, "left")
        .join(first_seen_counts, VERSION_KEY, "left")
        .fillna({**empty_file_stats, "own_lines": 0})
        .drop("received_at")
    )


def _archive_new_files(
    store: TableStore, logs: LogSource, cutoff: datetime
) -> tuple[int, int]:
    """Archive new files, deduplicating by digest before fetching each new line from one file."""
    txn = store.begin()
    is_rotated = (
        col("received_at") <= txn.read("rotations").agg(F.max("cutoff")).scalar()
    )
    current = logs.files.where(~is_rotated.eqNullSafe(True))
    unarchived = current.join(txn.read("files"), VERSION_KEY, "left_anti")
    files, file_metrics = stage_with_metrics(
        _with_generation(unarchived, "received_at", cutoff),
        count=F.count("*"),
        generations=F.size(collect_set("generation")),
    )
    if not (file_count := file_metrics["count"]):
        return 0, 0
    files = files.drop("generation")
    file_hash = xxhash64(*FILE_KEY).alias("file_hash")
    checksum = crc32("raw_line").alias("checksum")
    digest_and_size = line_digest().alias("digest"), length("raw_line").alias("size")
    line_metadata = logs.lines_of(files).select(
        *FILE_KEY, "line_no", checksum, *digest_and_size
    )
    file_lines, received_metrics = stage_with_metrics(
        line_metadata.join(files, FILE_KEY), size=_sum_bytes_where(True)
    )

    existing_lines = txn.read_partitioned("lines").select(
        "digest", struct("generation", "needed_until").alias("held")
    )
    is_new = col("held").isNull()
    source_ref = struct(
        col("received_at").alias("needed_until"), file_hash, "line_no", "checksum"
    )
    distinct_lines, new_metrics = stage_with_metrics(
        file_lines.groupBy("digest", "size")
        .agg(F.max(source_ref).alias("source"))
        .join(
            bitmap_prefilter(existing_lines, file_lines, ["digest"]), "digest", "left"
        )
        .select(
            when(~is_new, col("digest")).alias("digest"), "size", "held", "source.*"
        ),
        count=count_if(is_new),
        size=_sum_bytes_where(is_new),
    )
    # Digests don't compress, so rehashing a new line is cheaper than shuffling its digest.
    requested = distinct_lines.where(is_new).drop("digest", "size", "held")
    fetch_columns = file_hash, "line_no", checksum, "raw_line"
    if 2 * new_metrics["size"] > received_metrics["size"]:
        candidates = logs.lines_of(files).select(*fetch_columns)
    else:
        source_files = files.select("*", file_hash).join(
            requested, "file_hash", "left_semi"
        )
        source_lines = logs.lines_of(stage(source_files.drop("file_hash")))
        candidates = bitmap_prefilter(
            source_lines.select(*fetch_columns), requested, ["file_hash", "line_no"]
        )
    lines = _fetch_raw_lines(
        candidates, requested, _chunk_key("file_hash", "line_no")
    ).dropna(subset="raw_line")
    claims = distinct_lines.where(col("needed_until") > col("held.needed_until"))
    new_rows = {
        "files": _with_generation(files, "received_at", cutoff),
        "file_lines": _with_generation(
            logs.without_gaps(file_lines), "received_at", cutoff
        ),
        "lines": _with_generation(
            lines.select("*", *digest_and_size), "needed_until", cutoff
        ),
        "claims": claims.withColumn("generation", col("held.generation")),
    }
    no_shuffle_tables = (
        ("file_lines", "lines")
        if file_metrics["generations"] <= _GENERATIONS_PER_BATCH
        else ()
    )
    writes = {
        name: partial(txn.append, name, new_rows[name], name in no_shuffle_tables)
        for name in new_rows
    }
    written = run_in_parallel(store.spark, writes)
    if (written_count := written["lines"].row_count) != new_metrics["count"]:
        raise SourceChangedError(
            f"Found {written_count} of {new_metrics['count']} new lines again."
        )
    txn.commit(
        job="pack",
        files=file_count,
        received=received_metrics["size"],
        stored=new_metrics["size"],
    )
    return received_metrics["size"], new_metrics["size"]


def _delete_expired_files(store: TableStore, cutoff: datetime) -> int:
    txn = store.begin()
    cutoff_seconds = math.floor(cutoff.timestamp())
    starts_before_cutoff = col("generation") - DAY // _SECOND < cutoff.timestamp()
    # A generation only spans the cutoff if the job was rescheduled to another time of day.
    spans_cutoff = starts_before_cutoff & (col("generation") > cutoff_seconds)
    expired_files, file_metrics = stage_with_metrics(
        txn.read_partitioned("files").where(
            starts_before_cutoff & _is_expired("received_at", cutoff)
        ),
        count=F.count("*"),
        cut=count_if(spans_cutoff),
    )
    if not file_metrics["count"]:
        return 0
    claims = txn.read("claims", starts_before_cutoff).where(
        ~_is_expired("needed_until", cutoff)
    )
    claims = stage(
        claims.groupBy("digest").agg(F.max("needed_until").alias("needed_until"))
    )
    expired_lines = txn.read_partitioned("lines").where(
        starts_before_cutoff & _is_expired("needed_until", cutoff)
    )
    expired_lines = expired_lines.drop("needed_until")
    lines_to_delete, line_metrics = stage_with_metrics(
        expired_lines.drop("raw_line").join(claims, "digest", "left"),
        freed=_sum_bytes_where(col("needed_until").isNull()),
        cut=count_if(spans_cutoff),
    )

    for table in _GENERATION_TABLES:
        txn.drop_folders(table, lambda generation: int(generation) <= cutoff_seconds)
    if file_metrics["cut"]:
        txn.delete(
            ["files", "file_lines"], expired_files.select(*VERSION_KEY), spans_cutoff
        )
    if line_metrics["cut"]:
        txn.delete(["lines", "claims"], lines_to_delete.select("digest"), spans_cutoff)
    claimed_lines = bitmap_prefilter(expired_lines, claims, ["digest"]).join(
        claims, "digest"
    )
    txn.append_all(
        {
            "lines": _with_generation(claimed_lines, "needed_until", cutoff),
            "rotations": store.spark.range(0, 1, 1, 1).select(
                timestamp_literal(cutoff).alias("cutoff")
            ),
        }
    )
    txn.commit(job="rotate", files=file_metrics["count"], freed=line_metrics["freed"])
    return line_metrics["freed"]


def _chunk_key(file: str, position: str) -> Column:
    return xxhash64(file, floor(col(position) / _LINES_PER_CHUNK))


def _fetch_raw_lines(
    lines: DataFrame, requested: DataFrame, partition_key: Column
) -> DataFrame:
    """Add `raw_line` to each requested row, matching on all other columns of `lines`.

    Unlike a join, this keeps rows with the same `partition_key` contiguous and sorted.
    """
    line_window = Window.partitionBy("together", *lines.drop("raw_line").columns)
    return (
        requested.withColumn("is_wanted", lit(True))
        .unionByName(lines, allowMissingColumns=True)
        .withColumn("together", partition_key)
        .repartition("together")
        .withColumn("raw_line", first("raw_line", ignorenulls=True).over(line_window))
        .where("is_wanted")
        .drop("is_wanted", "together")
    )


def _with_generation(df: DataFrame, timestamp_col: str, cutoff: datetime) -> DataFrame:
    """Add `generation`: the timestamp rounded up to the cutoff's time of day, in epoch seconds."""
    epoch_seconds = -floor_to_units(_SECOND, -unix_micros(timestamp_col))
    offset = pmod(math.floor(cutoff.timestamp()) - epoch_seconds, lit(DAY // _SECOND))
    return df.withColumn("generation", epoch_seconds + offset)


def _is_expired(timestamp_col: str, cutoff: datetime) -> Column:
    return col(timestamp_col) <= timestamp_literal(cutoff)


def _sum_bytes_where(condition: Column | bool) -> Column:
    return zeroifnull(F.sum(when(lit(condition), col("size"))))


def _compute_checksums(lines: DataFrame) -> DataFrame:
    """Compute each file's SHA-256 in bounded memory, streaming its LF-terminated lines in order."""
    stat_fields = {
        "line_count": "bigint",
        "byte_count": "bigint",
        "content_sha256": "string",
    }

    def iter_file_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for version, file_rows in groupby(rows, lambda row: row[:-1]):
            checksum, count, size = hashlib.sha256(), 0, 0
            for *_, line in file_rows:
                checksum.update(line + b"\n")
                count, size = count + 1, size + len(line) + 1
            yield *version, count, size, checksum.hexdigest()

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_stats = iter_file_stats(batches)
        while batch_rows := list(islice(file_stats, _FILES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows)), names=[*VERSION_KEY, *stat_fields]
            )

    schema = ", ".join(
        [INPUT_SCHEMAS["log_files"], *map(" ".join, stat_fields.items())]
    )
    sorted_lines = lines.repartition(*VERSION_KEY).sortWithinPartitions(
        *VERSION_KEY, "line_no"
    )
    return sorted_lines.drop("line_no").mapInArrow(checksum_partition, schema)
