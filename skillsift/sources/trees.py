"""Read directories of transcripts, skills and replies as DataFrames with the input schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from skillsift.operators.sieve import semi_join, semi_join_narrow
from skillsift.operators.staging import force_shuffle_join, stage, stage_with_count
from skillsift.session import INPUT_SETTINGS, apply_defaults
from skillsift.sources import line_ranges
from skillsift.sources.arrivals import list_machine_folders, list_transcripts
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.remote_files import (
    Folder,
    list_files_recursive,
    flat_map_rows,
    modified_micros,
    open_folder,
    distribute_rows,
)
from skillsift.sources.schemas import FILE_KEY
from skillsift.sources.tables import (
    Logs,
    needs_second_pass,
    read_logs,
    read_table,
    repartition_for_decoding,
    table_path,
)
from skillsift.sources.transcript_source import LISTING_SCHEMA

_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


class LogSource(NamedTuple):
    """A listing of log files and a function that reads the lines of selected files only.

    Line numbers always preserve order within a file, but may have gaps when a large file is read
    in byte ranges. `without_gaps` renumbers them consecutively in any table with one row per line.
    """

    files: DataFrame
    lines_of: Callable[[DataFrame], DataFrame]
    without_gaps: Callable[[DataFrame], DataFrame] = lambda lines: lines
    needs_second_pass: Callable[[], bool] = lambda: True


def open_logs(spark: SparkSession, source: str) -> LogSource:
    """Open the logs at `source`, which holds the two log tables or `<machine>/*.jsonl` files."""
    if FileSystem(spark, source).exists(table_path(source, "log_lines")):
        logs = read_logs(spark, source)
        check_second_pass = partial(needs_second_pass, spark, source)
        return LogSource(
            logs.files,
            partial(_filter_lines_by_files, logs),
            needs_second_pass=check_second_pass,
        )
    return open_log_tree(spark, source)


def open_log_tree(
    spark: SparkSession, root: str, range_bytes: int = line_ranges.RANGE_BYTES
) -> LogSource:
    """Open a log directory for executors to list and read in byte ranges (empty if missing)."""
    apply_defaults(spark, INPUT_SETTINGS)
    folder = open_folder(spark, root)
    return LogSource(
        _list_log_tree(spark, folder),
        partial(line_ranges.read_lines, folder, range_bytes=range_bytes),
        partial(line_ranges.without_gaps, range_bytes=range_bytes),
    )


def open_mapped_logs(spark: SparkSession, folder: str) -> LogSource:
    """Open the two log tables for reading in multiple batches without copying lines.

    A narrow index maps each log file to the Parquet files containing its lines, so a batch scans
    only the Parquet files it needs.
    """
    table = read_table(spark, folder, "log_lines")
    file_index = stage(table.select(*FILE_KEY, "_metadata.file_path").distinct())

    def read_lines(files: DataFrame) -> DataFrame:
        # Collects one row per Parquet file, which is no larger than Spark's own file listing.
        uris = (
            semi_join_narrow(file_index, files, FILE_KEY)
            .select("file_path")
            .distinct()
            .collect()
        )
        paths = [unquote(uri).translate(_GLOB_ESCAPES) for (uri,) in uris]
        lines = (
            spark.read.schema(table.schema).parquet(*paths) if paths else table.limit(0)
        )
        return semi_join(repartition_for_decoding(lines), files, FILE_KEY)

    return LogSource(read_table(spark, folder, "log_files"), read_lines)


def open_skill_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the skill library at `source`, from a `skill_files` table or from Markdown files."""
    if FileSystem(spark, source).exists(table_path(source, "skill_files")):
        return read_table(spark, source, "skill_files")
    return read_skill_tree(spark, source)


def read_skill_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read and stage the Markdown files under `root`, replacing invalid UTF-8 with U+FFFD."""
    folder = open_folder(spark, root)

    def read_file(path: str) -> Iterator[tuple]:
        yield path, modified_micros(folder.info(path)), folder.read(path)

    paths = list_files_recursive(spark, folder).where(col("path").endswith(".md"))
    files = flat_map_rows(
        paths, read_file, "file_path string, modified_at timestamp, content binary"
    )
    content = make_valid_utf8(col("content").cast("string")).alias("content")
    return stage(files.select("file_path", content, "modified_at").hint("rebalance"))


def read_reply_files(
    spark: SparkSession, path: str, repo_url: str, auto_mode: bool = False
) -> DataFrame:
    """Read a file or directory as `model_replies`, one row per file, deduplicated by reply text."""
    apply_defaults(spark, INPUT_SETTINGS)
    text = make_valid_utf8(col("content").cast("string"))
    return (
        spark.read.format("binaryFile")
        .load(path.translate(_GLOB_ESCAPES))
        .groupBy(text.alias("reply_text"))
        .agg(F.min("modificationTime").alias("replied_at"))
        .select(
            xxhash64(lit(repo_url), "reply_text").alias("reply_id"),
            lit(repo_url).alias("repo_url"),
            lit(auto_mode).cast("string").alias("auto_mode"),
            "replied_at",
            "reply_text",
        )
    )


def _list_log_tree(spark: SparkSession, folder: Folder) -> DataFrame:
    """List transcript files without opening them, skipping archive directories."""

    def list_machines(_row_id: int) -> Iterator[tuple]:
        return ((name,) for name in list_machine_folders(folder))

    def list_files(machine: str) -> Iterator[tuple]:
        for file in list_transcripts(folder, machine):
            yield machine, file.file_name, file.received_at, file.byte_count

    machines = distribute_rows(
        flat_map_rows(spark.range(0, 1, 1, 1), list_machines, "machine string")
    )
    return flat_map_rows(machines, list_files, LISTING_SCHEMA)


def _filter_lines_by_files(logs: Logs, files: DataFrame) -> DataFrame:
    """Drop the lines of listed files that are not in `files`, before decoding.

    Joins on the smaller of the selected and excluded sets, which Spark is more likely to broadcast.
    """
    all_files = logs.files.select(*FILE_KEY)
    excluded, excluded_count = stage_with_count(
        all_files.join(force_shuffle_join(files), FILE_KEY, "left_anti")
    )
    if not excluded_count or excluded_count < files.count():
        return logs.lines.join(excluded, FILE_KEY, "left_anti")
    return semi_join(logs.lines, files, FILE_KEY)
