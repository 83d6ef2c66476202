"""A store of Parquet tables with atomic multi-table commits.

Rows are written to new, immutable directories (segments). A small versioned JSON manifest lists
the segments of each table, and a transaction commits by creating the next manifest. A job that
fails before committing leaves nothing visible to readers, so it is safe to rerun.

    <root>/commits/0000000007.json
    <root>/tables/<table>/<segment>/*.parquet
    <root>/tables/<partitioned table>/segment=<segment>/<column>=<value>/*.parquet

A commit fails if another writer has committed since the transaction began. This check is only
guaranteed where rename never overwrites a file, as on HDFS; elsewhere run one writer per store at
a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import repeat
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, lit, substring_index
from pyspark.sql.types import StructType

from skillsift.session import INPUT_SETTINGS, apply_defaults, run_in_parallel
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.tables import empty_dataframe

Partitions = Iterable[Sequence[Any]] | None

_SEGMENT_COLUMN = "segment"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LOCATION = (
    StructType()
    .add("file_path", "string")
    .add("file_size", "long")
    .add("row_index", "long")
)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. No writes of this transaction are visible; rerun the job."""


class DataFile(NamedTuple):
    """A table's Parquet file: its URI-encoded path within the store and its size in bytes."""

    path: str
    size: int

    @property
    def partition(self) -> str:
        return "/".join(self.path.split("/")[3:-1])


class Listing(NamedTuple):
    """The files in selected directories of a table. `unlisted` holds the table's other paths."""

    files: list[DataFile]
    unlisted: Sequence[str] = ()


class WriteResult(NamedTuple):
    """The number of rows written, with callables to read them back and list their files."""

    row_count: int
    read: Callable[[], DataFrame]
    files: Callable[[], list[DataFile]]


class TableStore:
    """The tables defined in `schemas`, stored under `root`. Unwritten tables read as empty.

    `partitions` maps tables to additional columns by which they are partitioned on disk.
    `compression` overrides the session's Parquet codec for new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        partitions: Mapping[str, str] | None = None,
        compression: str | None = None,
    ):
        # By default, Spark launches one task per directory during partition discovery.
        parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        parallelism = str(spark.sparkContext.defaultParallelism)
        apply_defaults(spark, {**INPUT_SETTINGS, parallelism_key: parallelism})
        self.spark = spark
        self.compression = compression
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.schemas = {
            table: StructType.fromDDL(ddl) for table, ddl in schemas.items()
        }
        self.partitions = {table: StructType() for table in schemas} | {
            table: StructType.fromDDL(ddl) for table, ddl in (partitions or {}).items()
        }

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of `version`, by default the latest commit."""
        return Snapshot(self, version)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest commit."""
        return Transaction(self)

    def history(self) -> DataFrame:
        """Return one row per commit, with its version and the notes recorded by the job."""
        return self.spark.read.schema("version bigint, notes map<string,string>").json(
            f"{self.root}/commits"
        )

    def unused_segments(self) -> list[str]:
        """List paths that the latest commit doesn't reference, for cleanup while no job runs."""
        used = {
            segment
            for segments in self.snapshot().segments.values()
            for segment in segments
        }
        ancestor_dirs = {parent for segment in used for parent in _ancestors(segment)}

        def find_unused(base: str) -> Iterator[str]:
            for path in (
                f"{base}/{name}" for name in self.files.names_in(f"{self.root}/{base}")
            ):
                if path in ancestor_dirs:
                    yield from find_unused(path)
                elif path not in used:
                    yield f"{self.root}/{path}"

        return [
            path for table in self.schemas for path in find_unused(f"tables/{table}")
        ]


class Snapshot:
    """A consistent view of a store's tables, unaffected by later commits."""

    def __init__(self, store: TableStore, version: int | None = None):
        self.store = store
        log_dir = f"{store.root}/commits"
        commits = (
            store.files.names_in(log_dir)
            if version is None
            else [_manifest_name(version)]
        )
        manifest = {"version": 0, "segments": {}, "batches": {}}
        if commits:
            manifest = json.loads(store.files.read_text(f"{log_dir}/{commits[-1]}"))
        self.version: int = manifest["version"]
        self.segments: dict[str, list[str]] = {t: [] for t in store.schemas} | manifest[
            "segments"
        ]
        self.batches: dict[str, int] = manifest["batches"]
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def read(self, table: str, predicate: Column | None = None) -> DataFrame:
        """Read a table, optionally pruning partitions with a `predicate` on partition columns."""
        df = self.read_partitioned(table)
        df = df if predicate is None else df.where(predicate)
        return df.drop(*self.store.partitions[table].names)

    def read_partitioned(self, table: str) -> DataFrame:
        """Read a table with its partition columns, which are null for attached files."""
        cache_key = (table, *self.segments[table])
        if cache_key not in self._scans:
            self._scans[cache_key] = self._read(table, self.segments[table])
        return self._scans[cache_key]

    def read_folders(self, table: str, partitions: Partitions) -> DataFrame:
        """Like `read_partitioned`, but list and read only the given partitions.

        Specify a partition by its values as they appear in directory names, or by a prefix of them.
        None selects all partitions. Attached files belong to the all-null partition.
        """
        if partitions is None:
            return self.read_partitioned(table)
        return self._read(table, self._parts_in(table, partitions))

    def read_located(self, table: str, partitions: Partitions = None) -> DataFrame:
        """Like `read_folders`, with each row's `file_path`, `file_size` and `row_index`."""
        return self._read(table, self._parts_in(table, partitions), located=True)

    def data_files(self, table: str) -> list[DataFile]:
        """List the files the store wrote for a table. Any scan holds the same listing in memory."""
        return self._list(table, self.segments[table])

    def grown_folders(self, table: str, since: Snapshot) -> Listing:
        """List the `data_files` of partitions that have new files since an earlier snapshot."""
        old_segments = set(map(_segment_root, since.segments[table]))
        is_old = {
            path: _segment_root(path) in old_segments for path in self.segments[table]
        }
        new_files = self._list(table, [path for path in is_old if not is_old[path]])
        changed_partitions = {unquote(file.partition) for file in new_files}
        matched, unmatched = self._split(
            table, filter(is_old.get, is_old), changed_partitions
        )
        return Listing(new_files + self._list(table, matched), unmatched)

    def read_files(self, table: str, files: Iterable[DataFile]) -> DataFrame:
        """Read the given `data_files`, including partition columns and each row's file `path`."""
        df = self._read(table, (unquote(file.path) for file in files), located=True)
        return df.withColumn("path", _path_in_store(table, "file_path")).drop(
            *_LOCATION.names
        )

    def _folder_name(self, table: str, values: Iterable[Any]) -> str:
        path_values = (_NULL_FOLDER if value is None else value for value in values)
        partition_spec = zip(self.store.partitions[table].names, path_values)
        return "/".join(f"{column}={value}" for column, value in partition_spec)

    def _parts_in(self, table: str, partitions: Partitions) -> list[str]:
        if partitions is None:
            return self.segments[table]
        partition_dirs = {self._folder_name(table, values) for values in partitions}
        return self._split(table, self.segments[table], partition_dirs)[0]

    def _split(
        self, table: str, segments: Iterable[str], partition_dirs: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split segments into the paths inside `partition_dirs` and the paths outside them."""
        ancestor_dirs = {
            parent for path in partition_dirs for parent in ("", *_ancestors(path))
        }
        null_partition = self._folder_name(table, repeat(None))
        matched, unmatched, stack = [], [], list(segments)
        while stack:
            segment = stack.pop()
            is_partitioned = segment.startswith(f"tables/{table}/{_SEGMENT_COLUMN}=")
            path = (
                "/".join(segment.split("/")[3:]) if is_partitioned else null_partition
            )
            if not partition_dirs.isdisjoint([path, *_ancestors(path)]):
                matched.append(segment)
            elif path in ancestor_dirs:
                names = self.store.files.names_in(self._location(segment))
                stack += [f"{segment}/{name}" for name in names]
            else:
                unmatched.append(segment)
        return matched, unmatched

    def _list(self, table: str, segments: list[str]) -> list[DataFile]:
        segments = [segment for segment in segments if segment.startswith("tables/")]
        if not segments:
            return []
        reader = self.store.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(list(map(self._location, segments)))
        listing = files.select(_path_in_store(table, "_metadata.file_path"), "length")
        return sorted(map(DataFile._make, listing.collect()))

    def _location(self, segment: str) -> str:
        return (
            f"{self.store.root}/{segment}" if segment.startswith("tables/") else segment
        )

    def _read(
        self, table: str, segments: Iterable[str], located: bool = False
    ) -> DataFrame:
        spark = self.store.spark
        schema = self.store.schemas[table]
        partitions = self.store.partitions[table]
        base_path = self._location(f"tables/{table}")
        paths = sorted(map(self._location, segments))
        partitioned = [
            path for path in paths if path.startswith(f"{base_path}/{_SEGMENT_COLUMN}=")
        ]
        full_schema = StructType([*schema, *partitions])
        scans = []
        metadata_schema = _LOCATION if located else StructType()
        metadata = [f"_metadata.{name}" for name in metadata_schema.names]
        if unpartitioned := sorted(set(paths) - set(partitioned)):
            nulls = (
                lit(None).cast(field.dataType).alias(field.name) for field in partitions
            )
            scans.append(
                spark.read.schema(schema)
                .parquet(*unpartitioned)
                .select("*", *nulls, *metadata)
            )
        if partitioned:
            reader = spark.read.schema(
                StructType([*full_schema]).add(_SEGMENT_COLUMN, "string")
            )
            scan = reader.option("basePath", base_path).parquet(*partitioned)
            scans.append(scan.select(*full_schema.names, *metadata))
        return reduce(
            DataFrame.union,
            scans
            or [empty_dataframe(spark, StructType([*full_schema, *metadata_schema]))],
        )


class Transaction(Snapshot):
    """Writes that become visible atomically on `commit`. A transaction reads its own writes."""

    def attach(self, table: str, path: str) -> None:
        """Add a Parquet file or unpartitioned directory to a table, in place and unmodified."""
        self.segments[table].append(self.store.files.qualified(path))

    def append(
        self, table: str, df: DataFrame, as_divided: bool = False
    ) -> WriteResult:
        """Write `df`, which must include the table's partition columns, as a new segment.

        `as_divided` skips rebalancing, so each Spark partition writes one file per directory.
        """
        segment = self._new_segment(table)
        partition_cols = self.store.partitions[table].names
        df = self._conform(table, df)
        observation = Observation()
        if partition_cols and not as_divided:
            # Rebalance to write few files per partition; Spark still splits skewed partitions.
            df = df.hint("rebalance", *partition_cols)
        writer = df.observe(observation, count("*").alias("row_count")).write
        codec = self.store.compression
        writer.parquet(
            self._location(segment),
            partitionBy=partition_cols or None,
            compression=codec,
        )
        row_count = observation.get["row_count"]
        added = [segment] if row_count else []
        self.segments[table] += added
        return WriteResult(
            row_count,
            *(partial(func, table, added) for func in (self._read, self._list)),
        )

    def append_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Append to several tables in parallel."""
        writes = {table: partial(self.append, table, df) for table, df in dfs.items()}
        return run_in_parallel(self.store.spark, writes)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Overwrite several tables. The new data may be derived from their current contents."""
        self.segments.update({table: [] for table in dfs})
        return self.append_all(dfs)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        column: str,
        values: Iterable[Any] | None = None,
    ) -> None:
        """Write `df` partitioned by a date or numeric `column`, replacing partitions in `values`.

        If `values` is None, all partitions are replaced.
        """
        segment = self._new_segment(table)
        location = self._location(segment)
        output_df = self._conform(table, df).withColumn("part", col(column))
        parallelism = self.store.spark.sparkContext.defaultParallelism
        output_df.repartition(parallelism, "part").write.partitionBy("part").parquet(
            location
        )
        retained_paths = []
        if values is not None:
            suffixes = tuple(f"/part={value}" for value in values)
            retained_paths = [
                path for path in self.segments[table] if not path.endswith(suffixes)
            ]
        new_paths = [
            f"{segment}/{name}" for name in self.store.files.names_in(location)
        ]
        self.segments[table] = retained_paths + new_paths

    def delete(
        self,
        tables: Iterable[str],
        keys: DataFrame,
        predicate: Column | None = None,
        partitions: Sequence[Sequence[Any]] | None = None,
    ) -> None:
        """Delete the rows that match `keys`, rewriting only the files that contain a match.

        `predicate` is a filter on partition columns that limits which partitions are scanned.
        `partitions`, as in `read_folders`, also limits which are listed.
        """
        retained_dfs = {}
        for table, files in self._files_holding(
            tables, keys, predicate, partitions
        ).items():
            retained_dfs[table] = self._read(table, files).join(
                keys, keys.columns, "left_anti"
            )
            self.segments[table] = list(self._without(self.segments[table], files))
        self.append_all(retained_dfs)

    def drop_folders(
        self, table: str, should_drop: Callable[[str], bool], *parents: str
    ) -> None:
        """Drop partitions by value without reading them. `parents` are their parent directories."""
        managed = (
            segment for segment in self.segments[table] if segment.startswith("tables/")
        )
        roots = {
            self._location("/".join([*path.split("/")[:3], *parents]))
            for path in managed
        }
        paths = (
            f"{root}/{name}"
            for root in roots
            for name in self.store.files.names_in(root)
        )
        dropped = {path for path in paths if should_drop(path.rpartition("=")[2])}
        self.segments[table] = list(self._without(self.segments[table], dropped))

    def drop_files(
        self, table: str, dropped: Iterable[DataFile], retained: Listing
    ) -> None:
        """Drop files from a listing. Unaffected directories remain single manifest entries."""
        segments = set(self.segments[table])
        affected_dirs = {
            parent for file in dropped for parent in _ancestors(unquote(file.path))
        }
        remaining = {
            segment for segment in segments if not segment.startswith("tables/")
        }
        for path in (
            *(unquote(file.path) for file in retained.files),
            *retained.unlisted,
        ):
            while (
                path not in segments
                and (parent := path.rpartition("/")[0]) not in affected_dirs
            ):
                path = parent
            remaining.add(path)
        self.segments[table] = sorted(remaining)

    def commit(self, **notes: Any) -> None:
        """Commit the transaction and record `notes` in the store's history."""
        version = self.version + 1
        manifest = {
            "version": version,
            "segments": self.segments,
            "batches": self.batches,
            "notes": {name: str(value) for name, value in notes.items()},
        }
        path = f"{self.store.root}/commits/{_manifest_name(version)}"
        try:
            self.store.files.create_text(path, json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentCommitError(f"{path} was written by another job") from error

    def _new_segment(self, table: str) -> str:
        prefix = f"{_SEGMENT_COLUMN}=" if self.store.partitions[table] else ""
        return f"tables/{table}/{prefix}{uuid.uuid4().hex}"

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        fields = [*self.store.schemas[table], *self.store.partitions[table]]
        return df.select(*(col(field.name).cast(field.dataType) for field in fields))

    def _files_holding(
        self,
        tables: Iterable[str],
        keys: DataFrame,
        predicate: Column | None,
        partitions: Partitions,
    ) -> dict[str, set[str]]:
        """Return the files that contain a row matching `keys`, grouped by table."""
        scans = [
            self.read_located(table, partitions)
            .where(lit(True) if predicate is None else predicate)
            .select(*keys.columns, lit(table), "file_path")
            for table in tables
            if self.segments[table]
        ]
        files: dict[str, set[str]] = {}
        if scans:
            # Collects one row per file, so the result is no larger than Spark's own file listing.
            matches = reduce(DataFrame.union, scans).join(
                keys, keys.columns, "left_semi"
            )
            for table, uri in matches.drop(*keys.columns).distinct().collect():
                files.setdefault(table, set()).add(
                    self.store.files.qualified(unquote(uri))
                )
        return files

    def _without(self, segments: list[str], removed_paths: set[str]) -> Iterator[str]:
        """Exclude `removed_paths`, expanding partly removed segments into their remaining paths."""
        affected_dirs = {
            parent for location in removed_paths for parent in _ancestors(location)
        }
        stack = segments[::-1]
        while stack:
            location = self._location(segment := stack.pop())
            if location in affected_dirs:
                stack += [
                    f"{segment}/{name}" for name in self.store.files.names_in(location)
                ]
            elif removed_paths.isdisjoint([location, *_ancestors(location)]):
                yield segment


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _segment_root(part: str) -> str:
    return "/".join(part.split("/")[:3])


def _path_in_store(table: str, uri_col: str) -> Column:
    return concat(
        lit(f"tables/{table}/"), substring_index(uri_col, f"/tables/{table}/", -1)
    )


def _ancestors(location: str) -> Iterator[str]:
    while location := location.rpartition("/")[0]:
        yield location
