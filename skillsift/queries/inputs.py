"""Shared query helpers: the default as-of timestamp, input loaders and output path resolution."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analysis.activity import SessionActivity, AnalysisWindow
from skillsift.library.catalog import skill_catalog
from skillsift.proposals.replies import parse_replies
from skillsift.session import scratch_path
from skillsift.sources.tables import needs_second_pass, read_log_lines, read_table
from skillsift.transcripts.entries import decode_lines

# End of the lookback window for queries called without an explicit `as_of`.
DEFAULT_AS_OF = datetime(2025, 7, 1, 3, tzinfo=UTC)


def activity(spark: SparkSession, data_dir: str, as_of: datetime) -> SessionActivity:
    return SessionActivity.open(spark, data_dir, AnalysisWindow(as_of))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_catalog(read_table(spark, data_dir, "skill_files"))


def load_decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_lines(
        read_log_lines(spark, data_dir), needs_second_pass(spark, data_dir)
    )


def load_parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_replies(read_table(spark, data_dir, "model_replies"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "output")
