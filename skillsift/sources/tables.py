"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from skillsift.functions.oversized_json import has_oversized_json
from skillsift.session import INPUT_SETTINGS, apply_defaults
from skillsift.sources.schemas import FILE_KEY, INPUT_SCHEMAS, SESSION_TABLES

_LINES_KEPT_TOGETHER = 1024


class SessionTables(NamedTuple):
    """The sessions table and its three child tables."""

    agent_sessions: DataFrame
    skill_usages: DataFrame
    tool_usages: DataFrame
    user_intents: DataFrame


class Logs(NamedTuple):
    """The file listing of a log directory and the lines of those files."""

    files: DataFrame
    lines: DataFrame


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the input table `<folder>/<table>.parquet`, which may be a file or a directory."""
    apply_defaults(spark, INPUT_SETTINGS)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(folder, table))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def read_session_tables(spark: SparkSession, folder: str) -> SessionTables:
    return SessionTables(
        *(read_table(spark, folder, table) for table in SESSION_TABLES)
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read transcript lines, repartitioning them for decoding if needed."""
    return repartition_for_decoding(read_table(spark, folder, "log_lines"))


def repartition_for_decoding(lines: DataFrame) -> DataFrame:
    """Repartition `lines` if the scan has too few input splits to use the available cores.

    Decoding is far more expensive than reading. Larger tables are decoded without a shuffle.
    """
    if _has_enough_partitions(lines):
        return lines
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(
        num_cores, *FILE_KEY, floor(col("line_no") / _LINES_KEPT_TOGETHER)
    )


def needs_second_pass(spark: SparkSession, folder: str) -> bool:
    """Return whether decoding `log_lines` needs a fallback for lines that exceed JVM size limits.

    Always true for large tables, where the fallback is cheaper than another scan. Small tables are
    scanned for oversized lines, which is faster than starting Python workers. The decoded rows are
    the same either way.
    """
    lines = read_table(spark, folder, "log_lines")
    return _has_enough_partitions(lines) or has_oversized_json(lines, "raw_line")


def read_logs(spark: SparkSession, folder: str) -> Logs:
    return Logs(read_table(spark, folder, "log_files"), read_log_lines(spark, folder))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if `path` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return write_table(rows.observe(observation, *metric_cols), path), observation.get


def _has_enough_partitions(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism
    )
