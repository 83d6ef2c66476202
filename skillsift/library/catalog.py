"""Build the skill catalog from library files and resolve skill names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    min_by,
    regexp_extract,
    replace,
    struct,
    when,
)

from skillsift.functions.text import non_empty, normalize_newlines

# The skill that manages the others. It is always excluded from proposals.
MANAGEMENT_SKILL = "skill-manager"

# The definition file inside a skill's folder.
DEFINITION_FILE = "/SKILL.md"

# Library layout: a global skill is a folder or a single file; namespaces may have nested folders.
_GLOBAL_SKILL_PATTERN = r"^global/([^/]+)(?:/SKILL)?\.md\z"
_NAMESPACE_SKILL_PATTERN = r"(?s)^namespaces/([^/]+)/(?:(.*)/)?SKILL\.md\z"


def skill_catalog(skill_files: DataFrame) -> DataFrame:
    """Return (file_path, scope, namespace, name, full_name, content, modified_at) per skill."""

    def extract_from_path(pattern: str, group: int) -> Column:
        return non_empty(regexp_extract("file_path", pattern, group))

    name = col("name")
    namespace = col("namespace")
    nested_name = replace(
        extract_from_path(_NAMESPACE_SKILL_PATTERN, 2), lit("/"), lit(".")
    )
    qualifier = when(name != namespace, namespace)
    return (
        skill_files.where(
            col("file_path").rlike(
                f"{_GLOBAL_SKILL_PATTERN}|{_NAMESPACE_SKILL_PATTERN}"
            )
        )
        .withColumn("namespace", extract_from_path(_NAMESPACE_SKILL_PATTERN, 1))
        .withColumn(
            "name",
            coalesce(
                extract_from_path(_GLOBAL_SKILL_PATTERN, 1), nested_name, namespace
            ),
        )
        .select(
            "file_path",
            when(namespace.isNull(), "global").otherwise("namespace").alias("scope"),
            "namespace",
            "name",
            concat_ws(".", qualifier, name).alias("full_name"),
            normalize_newlines("content").alias("content"),
            "modified_at",
        )
    )


def exclude_management_skill(catalog: DataFrame) -> DataFrame:
    """Return the catalog without the management skill."""
    return catalog.where(col("full_name") != MANAGEMENT_SKILL)


def explode_skill_aliases(catalog: DataFrame) -> DataFrame:
    """Return one row per skill and alias (`skill_name`): its full and unqualified names."""
    aliases = explode(array_distinct(array("full_name", "name"))).alias("skill_name")
    return catalog.select(aliases, "file_path", "full_name").select(
        "skill_name",
        "file_path",
        (col("skill_name") == col("full_name")).alias("is_full_name"),
    )


def resolve_names(catalog: DataFrame) -> DataFrame:
    """Resolve each name to one file, preferring full-name matches and breaking ties by path."""
    return (
        explode_skill_aliases(catalog)
        .groupBy("skill_name")
        .agg(
            count("*").alias("skill_count"),
            bool_or("is_full_name").alias("is_full_name"),
            min_by("file_path", struct(~col("is_full_name"), "file_path")).alias(
                "file_path"
            ),
        )
    )


def get_skill_definitions(catalog: DataFrame) -> DataFrame:
    """Return (skill_name, file_path, content) for each name, excluding the management skill."""
    resolved_names = resolve_names(catalog).where(col("skill_name") != MANAGEMENT_SKILL)
    return resolved_names.join(catalog, "file_path").select(
        "skill_name", "file_path", "content"
    )
