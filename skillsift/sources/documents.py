"""Write a single JSON document with arrays built from DataFrames, without loading it in memory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from skillsift.session import run_in_parallel, scratch_path
from skillsift.sources.filesystem import FileSystem


def render_json_list_items(ranked: DataFrame, item_json: Column) -> DataFrame:
    """Render JSON array elements as text lines, ordered by `rank_no`, which must start at 1."""
    separator = when(col("rank_no") > 1, ",").otherwise(" ")
    return ranked.orderBy("rank_no").select(concat(separator, item_json))


def write_document(
    spark: SparkSession, path: str, fragments: Sequence[str | DataFrame]
) -> None:
    """Create the UTF-8 file `path` from literal text and sorted DataFrames of lines.

    The executors write the DataFrames in parallel; the part files are then concatenated in order.
    """
    folder = scratch_path(spark, "document")
    scratch_fs = FileSystem(spark, folder)

    def write_fragment(location: str, fragment: str | DataFrame) -> list[str]:
        if isinstance(fragment, str):
            scratch_fs.create_text(location, fragment + "\n")
            return [location]
        fragment.write.text(location)
        names = sorted(scratch_fs.names_in(location), key=part_number)
        return [f"{location}/{name}" for name in names]

    locations = (f"{folder}/{index}" for index in range(len(fragments)))
    writes = {
        loc: partial(write_fragment, loc, fragment)
        for loc, fragment in zip(locations, fragments)
    }
    parts = [
        part
        for part_paths in run_in_parallel(spark, writes).values()
        for part in part_paths
    ]
    FileSystem(spark, path).concatenate(parts, path)


def part_number(file_name: str) -> int:
    """Parse the partition index from a file name of the form `part-<number>-...`."""
    return int(file_name.split("-")[1])
