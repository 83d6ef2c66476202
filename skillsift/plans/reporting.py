"""Build the JSON analysis report that a model uses to propose changes to the skill library."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    flatten,
    inline,
    length,
    lit,
    map_entries,
    map_from_entries,
    row_number,
    struct,
    transform,
    when,
)

from skillsift.analysis import overview, skill_use
from skillsift.analysis.activity import WINDOW_DAYS, SessionActivity, AnalysisWindow
from skillsift.analysis.projects import CandidateProjects
from skillsift.functions.json_values import json_object, json_string
from skillsift.library.catalog import skill_catalog
from skillsift.session import run_in_parallel, scratch_scope
from skillsift.sources.documents import render_json_list_items, write_document
from skillsift.sources.trees import open_skill_files

COUNT_COLUMNS = ["total_sessions", "unique_projects", "unique_machines"]

REPORT_SCHEMA = """
    analysis_period string, total_sessions bigint, unique_projects bigint, unique_machines bigint,
    patterns struct<
        new_skill_candidates: array<struct<
            project: string, session_count: bigint,
            intents: array<struct<text: string, turn_count: bigint>>,
            top_tools: map<string, bigint>>>,
        improvement_candidates: array<struct<
            skill_name: string, avg_turns: double, usage_count: bigint, max_turns: bigint>>,
        usage_stats: array<struct<
            skill_name: string, total_invocations: bigint, session_count: bigint>>,
        unused_skills: array<struct<skill_name: string>>,
        tool_trends: array<struct<project: string, tool_name: string, total_uses: bigint>>>,
    current_skills struct<
        global: array<struct<name: string, content: string>>,
        namespaces: map<string, array<struct<name: string, content: string>>>>,
    recent_intents_sample array<struct<
        session_id: string, project: string, turn_count: bigint, title: string, intent: string,
        skills_used: array<string>, tools_used: map<string, bigint>>>
"""

# Maps each list under `patterns` to the (name, amount) fields used in the report summary.
_PATTERN_FIELDS = {
    "new_skill_candidates": ("project", "session_count"),
    "improvement_candidates": ("skill_name", "usage_count"),
    "usage_stats": ("skill_name", "total_invocations"),
    "unused_skills": ("skill_name", None),
    "tool_trends": ("tool_name", "total_uses"),
}


def write_report(
    spark: SparkSession,
    store_root: str,
    skill_library: str,
    as_of: datetime,
    output_path: str,
    days: int = WINDOW_DAYS,
) -> None:
    """Analyse the `days` before `as_of` and write the report to `output_path` as UTF-8 JSON."""
    activity = SessionActivity.open(spark, store_root, AnalysisWindow(as_of, days))
    with scratch_scope(spark):
        write_analysis(
            activity, skill_catalog(open_skill_files(spark, skill_library)), output_path
        )


def write_analysis(
    activity: SessionActivity, catalog: DataFrame, output_path: str
) -> None:
    """Write the report from an existing `SessionActivity` and skill catalog."""
    spark = catalog.sparkSession
    with scratch_scope(spark):
        sections = run_in_parallel(spark, _section_builders(activity.staged(), catalog))
        header = json.dumps(
            {"analysis_period": activity.period.label, **sections["counts"]}
        )
        fragments: list[str | DataFrame] = [
            header.removesuffix("}") + ', "patterns": {'
        ]
        for index, name in enumerate(_PATTERN_FIELDS):
            fragments += [f'{"], " if index else ""}"{name}": [', sections[name]]
        fragments += [']}, "current_skills": {"global": [', _global_skills(catalog)]
        fragments += ['], "namespaces": {', _namespace_skills(catalog)]
        fragments += ['}}, "recent_intents_sample": [', sections["sample"], "]}"]
        write_document(spark, output_path, fragments)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report as a single-row DataFrame."""
    return spark.read.schema(REPORT_SCHEMA).json(path, multiLine=True, mode="FAILFAST")


def summarize_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one (section, item_no, item_name, amount) row per metric or list item."""

    def build_entry(
        section: Column, item_no: Column, name: Column | None, amount: Column | None
    ) -> Column:
        values = (section, item_no, lit(name), lit(amount))
        return struct(*values).cast(
            "struct<section:string,item_no:bigint,item_name:string,amount:bigint>"
        )

    def summarize_list(path: str, name_field: str, amount_field: str | None) -> Column:
        section = lit(path.rpartition(".")[2])
        return transform(
            path,
            lambda item, i: build_entry(
                section,
                i + 1,
                item[name_field],
                item[amount_field] if amount_field else None,
            ),
        )

    def summarize_skills(section: Column, items: Column | str) -> Column:
        return transform(
            items,
            lambda item, i: build_entry(
                section, i + 1, item["name"], length(item["content"])
            ),
        )

    header_entries = array(
        build_entry(lit("analysis_period"), lit(1), col("analysis_period"), None),
        *(build_entry(lit(name), lit(1), None, col(name)) for name in COUNT_COLUMNS),
    )
    namespace_entries = transform(
        map_entries("current_skills.namespaces"),
        lambda namespace: summarize_skills(
            concat(lit("namespaces."), namespace["key"]), namespace["value"]
        ),
    )
    entries = concat(
        header_entries,
        *(
            summarize_list(f"patterns.{name}", *fields)
            for name, fields in _PATTERN_FIELDS.items()
        ),
        summarize_skills(lit("global"), "current_skills.global"),
        flatten(namespace_entries),
        summarize_list("recent_intents_sample", "session_id", "turn_count"),
    )
    return report.select(inline(entries))


def _section_builders(
    activity: SessionActivity, catalog: DataFrame
) -> dict[str, Callable[[], Any]]:
    return {
        "counts": lambda: overview.session_summary(activity).first().asDict(),
        "new_skill_candidates": lambda: _to_json_items(
            CandidateProjects(activity).evidence(), "top_tools"
        ),
        "improvement_candidates": lambda: _to_json_items(
            skill_use.rank_skills_by_session_length(activity)
        ),
        "usage_stats": lambda: _to_json_items(skill_use.rank_skills_by_usage(activity)),
        "unused_skills": lambda: _to_json_items(
            skill_use.find_unused_skill_names(activity, catalog)
        ),
        "tool_trends": lambda: _to_json_items(overview.tool_trends(activity)),
        "sample": lambda: _to_json_items(
            overview.get_latest_sessions(activity), "tools_used"
        ),
    }


def _to_json_items(ranked: DataFrame, *map_columns: str) -> DataFrame:
    """Render ranked rows as JSON array items. Key-value arrays in `map_columns` become objects."""
    df = ranked.withColumns({name: map_from_entries(name) for name in map_columns})
    return render_json_list_items(df, json_object(*df.drop("rank_no").columns))


def _global_skills(catalog: DataFrame) -> DataFrame:
    skills = _rank_within_namespace(catalog.where(col("namespace").isNull()))
    return render_json_list_items(skills, json_object("name", "content"))


def _namespace_skills(catalog: DataFrame) -> DataFrame:
    """Render the body of a JSON object mapping namespaces to skill lists, one line per skill."""
    skills = catalog.where(col("namespace").isNotNull())
    namespace = col("namespace")
    rank = col("rank_no")
    separator = when(
        namespace > skills.agg(F.min("namespace")).scalar(), ","
    ).otherwise(" ")
    opening = concat(separator, json_string(namespace), lit(": ["))
    prefix = when(rank == 1, opening).otherwise(",")
    suffix = when(
        rank == count("*").over(Window.partitionBy("namespace")), "]"
    ).otherwise("")
    return (
        _rank_within_namespace(skills)
        .withColumn("line", concat(prefix, json_object("name", "content"), suffix))
        .orderBy("namespace", "rank_no")
        .select("line")
    )


def _rank_within_namespace(skills: DataFrame) -> DataFrame:
    window = Window.partitionBy("namespace").orderBy("name", "file_path")
    return skills.withColumn("rank_no", row_number().over(window))
