"""The `transcripts` Spark data source: batch and streaming reads of `<machine>/*.jsonl` files.

    register_transcripts(spark)
    spark.read.format("transcripts").load("s3://bucket/logs")
    spark.readStream.format("transcripts").load("s3://bucket/logs", journal="s3://bucket/journal")

Unlike Spark's file sources, it includes empty files and names starting with `_` or `.`, and it
splits lines on LF only. Like them, it lists files in a single process. Options:

- `content`: `lines` returns `log_lines`, numbered as described in `line_ranges`, with one null-line
  row per empty file. `files` returns `log_files` plus `byte_count`, without opening any files.
- `rangeBytes`: maximum bytes read per task. Larger files are split, and smaller ones share a task.
- `minPartitions`: target minimum number of partitions, even for a small input.
- `machines`: a glob pattern such as `ci-*`. Batch reads list only the matching machine directories.
- `since`, `until`: ISO-8601 timestamps, UTC if no time zone is given. Batch reads open only the
  files received from `since` (inclusive) to `until` (exclusive).
- `journal`: directory where a stream records its batches. Keep it with the stream's checkpoint.
- `maxBytesPerTrigger`: maximum bytes per micro-batch, unless a single file is larger.
"""

from __future__ import annotations

import os
import weakref
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillsift.functions.instants import as_utc, to_microseconds
from skillsift.session import INPUT_SETTINGS, apply_defaults, ship_package
from skillsift.sources.arrivals import (
    ArrivalBatches,
    Transcript,
    list_machine_folders,
    list_transcripts,
)
from skillsift.sources.line_ranges import (
    OPENING_BYTES,
    RANGE_BYTES,
    ByteRange,
    read_line_batches,
)
from skillsift.sources.remote_files import Folder, open_folder
from skillsift.sources.schemas import INPUT_SCHEMAS
from skillsift.sources.tables import Logs

LISTING_SCHEMA = f"{INPUT_SCHEMAS['log_files']}, byte_count bigint"
BYTES_PER_BATCH = 16 << 30

_SCHEMAS = {"lines": INPUT_SCHEMAS["log_lines"], "files": LISTING_SCHEMA}
_MIN_PARTITIONS = 16

# Filter options for batch reads, with defaults that match every file.
_DEFAULT_FILTER_OPTIONS = {
    "machines": "*",
    "since": "0001-01-01",
    "until": "9999-12-31",
}

_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def register_transcripts(spark: SparkSession) -> None:
    """Register the `transcripts` data source with a Spark session."""
    if spark in _registered_sessions:
        return
    apply_defaults(spark, INPUT_SETTINGS)
    ship_package(spark)
    # The process that tracks stream offsets runs on the driver but doesn't receive shipped files.
    sc = spark.sparkContext
    original_env = spark.sparkContext.environment
    python_paths = [
        str(Path(__file__).parents[2]),
        *filter(None, [original_env.get("PYTHONPATH")]),
    ]
    sc.environment = {**original_env, "PYTHONPATH": os.pathsep.join(python_paths)}
    try:
        spark.dataSource.register(TranscriptSource)
    finally:
        sc.environment = original_env
    _registered_sessions.add(spark)


def read_tree(spark: SparkSession, root: str, **options: object) -> Logs:
    """Read a directory tree as the `log_files` and `log_lines` tables used by the analyses."""
    register_transcripts(spark)

    def read(content: str) -> DataFrame:
        reader = spark.read.format("transcripts")
        return reader.load(
            open_folder(spark, root).location, content=content, **options
        )

    return Logs(
        read("files").drop("byte_count"), read("lines").dropna(subset="line_no")
    )


class TranscriptSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "transcripts"

    def schema(self) -> str:
        content = self.options.get("content", "lines")
        if content not in _SCHEMAS:
            raise ValueError(
                f"The option content is one of {list(_SCHEMAS)}, not {content!r}."
            )
        return _SCHEMAS[content]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TreeReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ArrivalReader(self.options, schema)


class _Reader:
    """Base reader that plans and reads input partitions of (file, start offset) pairs."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._options = options
        self._schema = to_arrow_schema(schema)
        self._tree = Folder(options["path"])
        self._range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self._wants_lines = options.get("content", "lines") == "lines"

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        metadata_only = [
            file for file, _ in partition.value if not self._bytes_to_read(file)
        ]
        if metadata_only:
            yield pa.RecordBatch.from_pylist(
                [file._asdict() for file in metadata_only], self._schema
            )
        ranges = (self._range(file, start) for file, start in partition.value)
        yield from read_line_batches(
            self._tree, (split for split in ranges if split.end)
        )

    def _divide(self, files: Iterable[Transcript]) -> list[InputPartition]:
        splits, total_bytes = [], 0
        for file in files:
            for start in range(0, max(self._bytes_to_read(file), 1), self._range_bytes):
                splits.append((total_bytes, (file, start)))
                total_bytes += self._range(file, start).end - start + OPENING_BYTES
        num_tasks = int(
            self._options.get(
                "minPartitions", _MIN_PARTITIONS if self._wants_lines else 1
            )
        )
        bytes_per_task = min(total_bytes // num_tasks + 1, self._range_bytes)
        groups = groupby(splits, lambda item: item[0] // bytes_per_task)
        partitions = [
            InputPartition([split for _, split in group]) for _, group in groups
        ]
        return partitions or [InputPartition([])]

    def _bytes_to_read(self, file: Transcript) -> int:
        return file.byte_count if self._wants_lines else 0

    def _range(self, file: Transcript, start: int) -> ByteRange:
        end = min(start + self._range_bytes, self._bytes_to_read(file))
        return ByteRange(file.machine, file.file_name, start, end)


class _TreeReader(_Reader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        pattern, *bounds = (
            self._options.get(*option) for option in _DEFAULT_FILTER_OPTIONS.items()
        )
        epoch = datetime.fromtimestamp(0, UTC)
        since, until = (
            to_microseconds(as_utc(datetime.fromisoformat(ts)) - epoch) for ts in bounds
        )
        machines = (
            name
            for name in list_machine_folders(self._tree)
            if fnmatchcase(name, pattern)
        )
        files = (
            file
            for name in sorted(machines)
            for file in list_transcripts(self._tree, name)
        )
        return self._divide(file for file in files if since <= file.received_at < until)


class _ArrivalReader(_Reader, DataSourceStreamReader):
    """Stream reader whose offset is the number of the last `ArrivalBatches` batch included."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        if "journal" not in options:
            raise ValueError("A stream of transcripts needs the option journal.")
        if any(name in options for name in _DEFAULT_FILTER_OPTIONS):
            raise ValueError(
                f"A stream takes none of the options {list(_DEFAULT_FILTER_OPTIONS)}."
            )
        super().__init__(options, schema)
        self._journal = Folder(options["journal"])

    @cached_property
    def _arrivals(self) -> ArrivalBatches:
        return ArrivalBatches(self._tree, self._journal)

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        # If Spark hasn't planned the last batch (e.g. the query stopped), offer it again on its own.
        if not self._arrivals.last_batch or self._is_taken(self._arrivals.last_batch):
            self._arrivals.admit(
                int(self._options.get("maxBytesPerTrigger", BYTES_PER_BATCH))
            )
        return {"batch": self._arrivals.last_batch}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if not self._is_taken(end["batch"]):
            self._journal.create(f"taken/{end['batch']}").close()
        batch_ids = range(start["batch"] + 1, end["batch"] + 1)
        return self._divide(
            file for batch_id in batch_ids for file in self._arrivals.batch(batch_id)
        )

    def _is_taken(self, batch_id: int) -> bool:
        return self._journal.info(f"taken/{batch_id}").is_file
