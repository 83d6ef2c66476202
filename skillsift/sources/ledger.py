"""The store's ledger of processed files, partitioned by arrival date.

Checking a listing for new files reads only the date partitions that occur in the listing. Malformed
files stay in the tree indefinitely, so they are recorded in the null partition, which is checked
first; otherwise each one would force every later lookup to scan its entire date partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from skillsift.functions.instants import utc_date
from skillsift.operators.sieve import bitmap_prefilter
from skillsift.operators.staging import (
    force_shuffle_join,
    stage_with_count,
    stage_with_metrics,
)
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.store import Snapshot

LEDGER = "handled_files"
LEDGER_SCHEMA = (
    "machine string, file_name string, received_at timestamp, status string, session_id string, "
    "line_count bigint, broken_lines bigint, policy string, handled_at timestamp"
)

# A repaired file has a new `received_at`, so it is treated as a new file.
ARRIVAL_ORDER = ["received_at", *FILE_KEY]


def with_received_date(outcomes: DataFrame) -> DataFrame:
    """Add the `received_date` partition column, which is null for malformed files."""
    is_finished = col("status") != "malformed"
    return outcomes.withColumn(
        "received_date", when(is_finished, utc_date("received_at"))
    )


def unhandled_files(
    snapshot: Snapshot, files: DataFrame, is_final: Column
) -> tuple[DataFrame, int]:
    """Stage the files with no ledger row matching `is_final` and return them with their count."""
    candidates, count, outcomes = _prefilter_with_ledger(snapshot, files, is_final)
    if not (count and snapshot.segments[LEDGER]):
        return candidates, count
    processed = force_shuffle_join(outcomes.where(is_final))
    return stage_with_count(candidates.join(processed, ARRIVAL_ORDER, "left_anti"))


def finished_files(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    """Return the processed files, excluding malformed ones awaiting repair."""
    candidates, _, outcomes = _prefilter_with_ledger(
        snapshot, files, col("status") == "malformed"
    )
    return candidates.join(outcomes, ARRIVAL_ORDER, "left_semi")


def _prefilter_with_ledger(
    snapshot: Snapshot, files: DataFrame, is_excluded: Column
) -> tuple[DataFrame, int, DataFrame]:
    """Return files not excluded by a null-partition row, their count and candidate ledger rows."""

    def read_partitions(*days: str | None) -> DataFrame:
        return snapshot.read_folders(LEDGER, [[day] for day in days]).drop(
            "received_date"
        )

    excluded = read_partitions(None).where(is_excluded)
    candidates, metrics = stage_with_metrics(
        files.join(excluded, ARRIVAL_ORDER, "left_anti"),
        count=F.count("*"),
        days=collect_set(utc_date("received_at").cast("string")),
    )
    return (
        candidates,
        metrics["count"],
        bitmap_prefilter(
            read_partitions(None, *metrics["days"]), candidates, ARRIVAL_ORDER
        ),
    )
