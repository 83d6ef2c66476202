"""Read byte ranges of transcripts and split them into lines, directly into Arrow buffers.

A line belongs to the range in which it starts. Files are read in large blocks, and one vectorised
operation finds the line feeds of many blocks, so no Python object is created per line. There is no
initial counting pass: only a line spanning two ranges is read by both tasks, and one skips it.

Line numbers in a range therefore start from its byte offset. This preserves ordering, but is exact
only in a file's first range. `without_gaps` computes the exact line numbers for the other ranges.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, zeroifnull

from skillsift.operators.staging import stage
from skillsift.sources.remote_files import Folder
from skillsift.sources.schemas import FILE_KEY, INPUT_SCHEMAS

RANGE_BYTES = 64 << 20

# Estimated cost of opening a file, as the number of bytes read and decoded in the same time.
OPENING_BYTES = 64 << 10

_BLOCK_BYTES = 8 << 20
_LINE_FEED = b"\n"


class ByteRange(NamedTuple):
    machine: str
    file_name: str
    start: int
    end: int


class _Block(NamedTuple):
    """A block of complete, LF-terminated lines from one file."""

    machine: str
    file_name: str
    first_line_no: int
    line_count: int
    content: bytes


def read_lines(
    folder: Folder, files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read `log_lines` for `files`, which must include `byte_count`. No other file is opened.

    Spark splits the files into ranges and distributes them, so this scales to any number of files.
    """
    size = col("byte_count")
    cost_bytes = files.agg(zeroifnull(F.sum(size + OPENING_BYTES))).first()[0]
    num_partitions = max(
        cost_bytes // RANGE_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    start = explode(sequence(lit(0), size - 1, lit(range_bytes))).alias("start")
    ranges = (
        files.where(size > 0)
        .select(*FILE_KEY, size, start)
        .select(
            *FILE_KEY, "start", least(col("start") + range_bytes, size).alias("end")
        )
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_line_batches(
            folder, (ByteRange(**row) for batch in batches for row in batch.to_pylist())
        )

    return ranges.repartition(num_partitions).mapInArrow(
        read_partition, INPUT_SCHEMAS["log_lines"]
    )


def without_gaps(lines: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Renumber the lines of whole files from 1. `lines` is read twice, so it should be narrow."""
    line_no = col("line_no")
    with_start = lines.withColumn("_start", line_no - 1 - (line_no - 1) % range_bytes)
    running_count = F.sum("count").over(Window.partitionBy(*FILE_KEY).orderBy("_start"))
    gap = col("_start") - (running_count - col("count"))
    counts = with_start.groupBy(*FILE_KEY, "_start").count()
    gaps = stage(
        counts.select(*FILE_KEY, "_start", gap.alias("_gap")).where(col("_gap") > 0)
    )
    joined = with_start.join(gaps, [*FILE_KEY, "_start"], "left")
    return joined.withColumn("line_no", line_no - zeroifnull("_gap")).select(
        *lines.columns
    )


def read_line_batches(
    folder: Folder, ranges: Iterable[ByteRange]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `log_lines`, split on LF only. Files removed since listing are skipped."""
    blocks, buffered_bytes = [], 0
    for machine, file_name, start, end in ranges:
        line_no = start + 1
        for content in _read_complete_lines(
            folder, f"{machine}/{file_name}", start, end
        ):
            blocks.append(
                _Block(machine, file_name, line_no, content.count(_LINE_FEED), content)
            )
            line_no = line_no + blocks[-1].line_count
            buffered_bytes = buffered_bytes + len(content)
            if buffered_bytes >= _BLOCK_BYTES:
                yield _to_record_batch(blocks)
                blocks, buffered_bytes = [], 0
    if blocks:
        yield _to_record_batch(blocks)


def _read_complete_lines(
    folder: Folder, path: str, start: int, end: int
) -> Iterator[bytes]:
    with suppress(FileNotFoundError), io.BufferedReader(folder.open(path)) as file:
        position = (
            file.seek(start - 1) + len(file.readline(end - start + 1)) if start else 0
        )
        while position < end and (
            block := file.read(min(end - position, _BLOCK_BYTES))
        ):
            if not block.endswith(_LINE_FEED):
                block += file.readline().removesuffix(_LINE_FEED) + _LINE_FEED
            position += len(block)
            yield block


def _to_record_batch(blocks: list[_Block]) -> pa.RecordBatch:
    machines, file_names, first_line_nos, line_counts, contents = zip(*blocks)
    content = b"".join(contents)
    end_offsets = (
        np.flatnonzero(np.frombuffer(content, np.uint8) == ord(_LINE_FEED)) + 1
    )
    buffers = [
        None,
        pa.py_buffer(np.insert(end_offsets, 0, 0).astype(np.int32)),
        pa.py_buffer(content),
    ]
    terminated_lines = pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)
    block_indices = np.repeat(np.arange(len(blocks)), line_counts)
    row_offsets = np.cumsum(line_counts) - line_counts
    return pa.record_batch(
        {
            "machine": pa.array(machines).take(block_indices),
            "file_name": pa.array(file_names).take(block_indices),
            "line_no": (first_line_nos - row_offsets)[block_indices]
            + np.arange(len(end_offsets)),
            "raw_line": pc.binary_slice(terminated_lines, 0, -1),
        }
    )
