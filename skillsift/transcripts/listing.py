"""List the files in the log directory: import status, sizes and latest snapshot per machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    length,
    lit,
    octet_length,
    regexp_replace,
    startswith,
    struct,
    substr,
    when,
)

from skillsift.operators.ranking import rank_all
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.tables import Logs

# Folder for processed transcripts, and the transcript file extension.
ARCHIVE_FOLDER = "processed"
TRANSCRIPT_SUFFIX = ".jsonl"


def is_pending() -> Column:
    """Return a predicate matching transcripts directly inside a machine's folder."""
    file_name = col("file_name")
    return (
        (col("machine") != ARCHIVE_FOLDER)
        & file_name.endswith(TRANSCRIPT_SUFFIX)
        & ~file_name.contains("/")
    )


def source_file() -> Column:
    """Return the file's path relative to the log root."""
    return concat("machine", lit("/"), "file_name")


def file_sizes(logs: Logs) -> DataFrame:
    """Return the file listing with `line_count` and `byte_count` added."""
    sizes_df = logs.lines.groupBy(*FILE_KEY).agg(
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line")).alias("byte_count"),
    )
    return logs.files.join(sizes_df, FILE_KEY, "left").fillna(
        0, ["line_count", "byte_count"]
    )


def describe_tree(logs: Logs) -> DataFrame:
    """Return each file's status and size, plus the import order of pending files."""
    is_archived = (col("machine") == ARCHIVE_FOLDER) | col("file_name").startswith(
        f"{ARCHIVE_FOLDER}/"
    )
    status = (
        when(is_pending(), "pending").when(is_archived, "archived").otherwise("ignored")
    )
    files_df = file_sizes(logs).withColumn("pending", is_pending())
    return rank_all(files_df, [desc("pending"), *FILE_KEY]).select(
        *FILE_KEY,
        source_file().alias("source_file"),
        status.alias("status"),
        when(col("pending"), col("rank_no")).alias("visit_no"),
        "line_count",
        "byte_count",
    )


def latest_snapshots(files_df: DataFrame) -> DataFrame:
    """Return the latest pending file for each machine.

    `named_time` is the local timestamp parsed from a `<machine>_<date>_<time>.jsonl` file name.
    """
    latest_df = (
        files_df.where(is_pending())
        .groupBy("machine")
        .agg(
            count("*").alias("file_count"),
            F.max(struct("received_at", "file_name")).alias("newest"),
        )
        .select("machine", "file_count", "newest.file_name", "newest.received_at")
    )
    suffix = substr("file_name", length("machine") + 1)
    pattern = r"^_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.jsonl\z"
    parsed_timestamp = when(
        startswith("file_name", "machine")
        & suffix.rlike(pattern)
        & ~suffix.startswith("_0000"),
        regexp_replace(suffix, pattern, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz"),
    )
    return latest_df.withColumn("named_time", parsed_timestamp)
