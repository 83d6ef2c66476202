"""Compact the small files created by imports, leaving all other files untouched.

The small files in each partition are bin-packed, smallest first, and one task writes each bin as a
single file. Tiny files shrink when merged, so the output may still be small; it forms the next tier
and is packed again until each partition has at most one small file. Larger files are never reread,
so the cost scales with the data added since the last compaction, not with the size of the store.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.session_index import merge_levels
from skillsift.sources.session_store import session_store
from skillsift.sources.store import Transaction, DataFile, Listing, Snapshot

log = logging.getLogger(__name__)

COMMITS_BETWEEN_COMPACTIONS = 10

_JOB_NAME = "compact"
_MAX_TIERS = 16


@dataclass(frozen=True)
class FileSizeLimits:
    """Size limits in bytes: files below `small` are merged into files of at most `largest`."""

    small: int = 32 << 20
    largest: int = 128 << 20

    def __post_init__(self) -> None:
        if not 0 < 2 * self.small <= self.largest:
            raise ValueError(
                f"Two small files must fit into the largest, unlike with {self}."
            )


class Compacted(NamedTuple):
    """File and byte counts for the rewritten files, their replacements and the untouched files."""

    files_rewritten: int
    bytes_rewritten: int
    files_written: int
    bytes_written: int
    files_kept: int
    bytes_kept: int


class CompactionError(RuntimeError):
    """The compacted files failed validation. Nothing was committed."""


class _Bin(NamedTuple):
    """Files from one partition, to be rewritten as `outputs` new files."""

    files: list[DataFile]
    outputs: int = 1


def compact_store(
    spark: SparkSession, root: str, sizes: FileSizeLimits = FileSizeLimits()
) -> Compacted:
    """Compact a session store so that each partition has at most one small file.

    After row counts are validated, the new files replace the old ones in a single commit, so
    readers see each row exactly once even if the job is interrupted. The old files then appear in
    the store's `unused_segments`.
    """
    txn = session_store(spark, root).begin()
    segments_before = {
        table: list(segments) for table, segments in txn.segments.items()
    }
    with scratch_scope(spark):
        stats = _compact(txn, sizes)
    if txn.segments != segments_before:
        txn.commit(job=_JOB_NAME, **stats._asdict())
    return stats


def compact_if_due(txn: Transaction) -> None:
    """Compact the store within `txn` if there have been enough commits since the last compaction.

    That run left every partition compacted, so only partitions with new files are listed.
    """
    last_start_version = txn.batches.get(_JOB_NAME)
    if txn.version - (last_start_version or 0) >= COMMITS_BETWEEN_COMPACTIONS:
        since = (
            None
            if last_start_version is None
            else txn.store.snapshot(last_start_version + 1)
        )
        _compact(txn, FileSizeLimits(), since)


def _compact(
    txn: Transaction, sizes: FileSizeLimits, since: Snapshot | None = None
) -> Compacted:
    def compact_table(table: str) -> Compacted:
        listing = (
            txn.grown_folders(table, since) if since else Listing(txn.data_files(table))
        )
        return _compact_listed(txn, table, listing, sizes)

    merge_levels(txn)
    jobs = {table: partial(compact_table, table) for table in txn.segments}
    stats = Compacted(*map(sum, zip(*run_in_parallel(txn.store.spark, jobs).values())))
    txn.batches[_JOB_NAME] = txn.version
    log.info("Compacted %s: %s", txn.store.root, stats)
    return stats


def _compact_listed(
    txn: Transaction, table: str, listing: Listing, sizes: FileSizeLimits
) -> Compacted:
    original = set(listing.files)
    current = set(original)
    for _ in range(_MAX_TIERS):
        # Rewritten data can also grow, e.g. with a different codec, so split oversized outputs.
        oversized = [file for file in current - original if file.size > sizes.largest]
        bins = [_Bin([file], file.size // sizes.largest + 1) for file in oversized]
        bins += _bin_pack(
            (file for file in current if file.size < sizes.small), sizes.largest // 2
        )
        if not bins:
            groups = original - current, current - original, current & original
            return Compacted(
                *(n for files in groups for n in (len(files), _total_bytes(files)))
            )
        replaced = {file for bin_ in bins for file in bin_.files}
        current = (current - replaced) | set(_rewrite_bins(txn, table, bins, sizes))
        txn.drop_files(table, replaced, listing._replace(files=list(current)))
    raise CompactionError(
        f"The files of {table} don't settle between the bounds of {sizes}."
    )


def _bin_pack(small: Iterable[DataFile], target_bytes: int) -> list[_Bin]:
    """Pack files into bins of two or more, closing each bin once it reaches `target_bytes`."""
    files_by_partition, bins = defaultdict(list), []
    for file in sorted(small, key=lambda file: (file.size, file.path)):
        files_by_partition[file.partition].append(file)
    for files in files_by_partition.values():
        bin_bytes = target_bytes
        for file in files:
            if bin_bytes >= target_bytes:
                bins.append(_Bin([]))
                bin_bytes = 0
            bins[-1].files.append(file)
            bin_bytes += file.size
    return [bin_ for bin_ in bins if len(bin_.files) > 1]


def _rewrite_bins(
    txn: Transaction, table: str, bins: list[_Bin], sizes: FileSizeLimits
) -> list[DataFile]:
    """Rewrite all bins in one job. A task may write to many partitions, but only one file each."""
    spark = txn.store.spark
    assignments, outputs_per_partition, output_offset = [], defaultdict(int), 0
    for files, num_outputs in sorted(bins, key=lambda bin_: bin_.files[0].partition):
        assignments += [
            {"path": file.path, "_first": output_offset, "_outputs": num_outputs}
            for file in files
        ]
        outputs_per_partition[files[0].partition] += num_outputs
        output_offset += num_outputs
    files = [file for bin_ in bins for file in bin_.files]
    target_tasks = max(
        math.ceil(_total_bytes(files) / sizes.small),
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(min(target_tasks, output_offset), *outputs_per_partition.values())

    source_df = txn.read_files(table, files)
    output_id = col("_first") + pmod(xxhash64(*source_df.columns), "_outputs")
    assigned_df = source_df.join(
        spark.createDataFrame(pa.Table.from_pylist(assignments)), "path"
    )
    repartitioned_df = assigned_df.repartitionById(
        num_tasks, (output_id % num_tasks).cast("int")
    )
    written = txn.append(table, repartitioned_df, as_divided=True)
    _validate_row_counts(source_df, written.read(), txn.store.partitions[table].names)
    return written.files()


def _validate_row_counts(
    old: DataFrame, new: DataFrame, partition_cols: list[str]
) -> None:
    signed = old.select(*partition_cols, lit(-1).alias("sign")).union(
        new.select(*partition_cols, lit(1))
    )
    count_diffs = signed.groupBy(*partition_cols).agg(F.sum("sign").alias("surplus"))
    if mismatches := count_diffs.where(col("surplus") != 0).take(1):
        raise CompactionError(
            f"The new files don't have the rows of the old ones: {mismatches[0]}"
        )


def _total_bytes(files: Iterable[DataFile]) -> int:
    return sum(file.size for file in files)
