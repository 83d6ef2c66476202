"""List, read and move files on the executors.

Spark's built-in readers list a directory tree in one process and skip empty files and names that
start with `_` or `.`. These functions include every file and distribute the work, on any file
system that Arrow supports.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillsift.session import ship_package
from skillsift.sources.filesystem import FileSystem

_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20


class Folder:
    """A directory that tasks can open by URI or absolute path. Method paths are relative to it."""

    def __init__(self, location: str):
        self.location = f"file:{location}" if location.startswith("/") else location
        scheme, _, rest = self.location.partition(":")
        host, _, path = (
            rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
        )
        self._files, fs_root = fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{host}/"
        )
        self._root = f"{fs_root.rstrip('/')}/{path}".rstrip("/")

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """List a directory as (relative path, file info) pairs, treating a missing one as empty."""
        directory = self._at(path)
        selector = fs.FileSelector(directory, allow_not_found=True, recursive=recursive)
        return (
            (info.path[len(directory) + 1 :], info)
            for info in self._files.get_file_info(selector)
        )

    def info(self, path: str) -> fs.FileInfo:
        return self._files.get_file_info(self._at(path))

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(self._at(path))

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def read_table(self, path: str) -> pa.Table:
        with self.open(path) as file:
            return pq.ParquetFile(file).read()

    def create_table(self, path: str, table: pa.Table) -> None:
        """Create a Parquet file atomically."""
        with self.creating(path) as file:
            pq.write_table(table, file)

    @contextmanager
    def creating(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to `path` only if the block succeeds."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        with self.create(temp_path) as file:
            yield file
        self.move(temp_path, self, path)

    def create(self, path: str) -> pa.NativeFile:
        self._files.create_dir(self._at(path).rpartition("/")[0])
        return self._files.open_output_stream(self._at(path), compression=None)

    def move(self, path: str, target_folder: Folder, target_path: str) -> None:
        """Rename a file within its file system; an existing target is never overwritten."""
        if target_folder.info(target_path).type != fs.FileType.NotFound:
            raise FileExistsError(target_folder._at(target_path))
        self._files.create_dir(target_folder._at(target_path).rpartition("/")[0])
        self._files.move(self._at(path), target_folder._at(target_path))

    def _at(self, path: str) -> str:
        return f"{self._root}/{path}" if path else self._root


def open_folder(spark: SparkSession, root: str) -> Folder:
    """Open `root` as a `Folder`, resolving the path the same way Spark does."""
    ship_package(spark)
    return Folder(FileSystem(spark, root).qualified(root))


def modified_micros(file_info: fs.FileInfo) -> int:
    """Return a file's mtime in microseconds, truncated to milliseconds for portability."""
    return file_info.mtime_ns // 1_000_000 * 1_000


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple[Any, ...]]], schema: str
) -> DataFrame:
    """Call `func` with each row's values on the executors and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for result in (result for values in input_rows for result in func(*values)):
            buffer.append(result)
            buffered_bytes += len(result[-1]) if isinstance(result[-1], bytes) else 0
            if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def distribute_rows(df: DataFrame) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would coalesce."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)


def list_files_recursive(
    spark: SparkSession, folder: Folder, shuffle_depth: int = 3
) -> DataFrame:
    """Return the `path` of every file under a directory, listed in parallel on the executors.

    Directories are repartitioned at each of the first `shuffle_depth` levels, so no task lists a
    whole branch of a skewed tree. Deeper levels are listed recursively within each task.
    """

    def expand_path(recursive: bool, path: str, is_folder: bool) -> Iterator[tuple]:
        if not is_folder:
            yield path, False
            return
        for name, entry in folder.entries(path, recursive):
            if entry.is_file or (entry.type == fs.FileType.Directory and not recursive):
                yield posixpath.join(path, name), not entry.is_file

    paths = spark.range(0, 1, 1, 1).select(
        lit("").alias("path"), lit(True).alias("is_folder")
    )
    for depth in range(shuffle_depth + 1):
        expand = partial(expand_path, depth == shuffle_depth)
        paths = distribute_rows(
            flat_map_rows(paths, expand, "path string, is_folder boolean")
        )
    return paths.select("path")
