"""Recommend namespaced skills to projects.

Projects with similar usage patterns use the same namespaces. A skill's score is the probability
that the project's next use is in the skill's namespace, times the skill's share among all projects
that use that namespace. The first factor takes usage across all projects as its prior and shifts
towards the project's own usage as its history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.operators.ranking import rank_all, top_per_group
from skillsift.operators.staging import stage

MAX_RECOMMENDATIONS = 5

# Weight of the global prior, as a pseudo-count of a project's own uses.
PRIOR_USES = 3


def recommend_skills(
    activity: SessionActivity, catalog: DataFrame, limit: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Return each project's top-scoring skills among those it didn't use before the period.

    `used_later` indicates whether the project used the skill during the period.
    """
    namespaces = (
        catalog.where(col("namespace").isNotNull())
        .groupBy(col("full_name").alias("skill_name"))
        .agg(F.min("namespace").alias("namespace"))
    )
    is_recent = activity.period.is_recent()
    history = stage(
        activity.all_sessions.where(col("project").isNotNull())
        .join(activity.tables.skill_usages, "session_id")
        .groupBy("project_name", "skill_name")
        .agg(count_if(~is_recent).alias("uses"), bool_or(is_recent).alias("used_later"))
        .join(namespaces, "skill_name")
    )
    unused = (
        _score_candidates(history.where(col("uses") > 0), limit)
        .join(history, ["project_name", "skill_name"], "left")
        .where(coalesce("uses", lit(0)) == 0)
    )
    return top_per_group(
        unused, ["project_name"], [desc("score"), "skill_name"], limit
    ).select(
        "project_name",
        "rank_no",
        "skill_name",
        "score",
        coalesce("used_later", lit(False)).alias("used_later"),
    )


def _score_candidates(training: DataFrame, limit: int) -> DataFrame:
    """Score every skill that could rank among a project's top recommendations.

    Outside the project's own namespaces, scores follow global popularity, so only the most popular
    skills need scoring: `limit` of them, plus the number of skills the project has already used.
    """
    popularity = training.groupBy("skill_name", "namespace").agg(
        count("*").alias("projects")
    )
    namespaces = training.groupBy("namespace").agg(
        count("*").alias("namespace_projects")
    )
    skills = stage(
        rank_all(
            popularity.join(namespaces, "namespace"), [desc("projects"), "skill_name"]
        )
    )
    usage = training.groupBy("project_name", "namespace").agg(
        F.sum("uses").alias("own_uses")
    )
    project_totals = training.groupBy("project_name").agg(
        F.sum("uses").alias("all_uses"), count("*").alias("skill_count")
    )
    candidate_ranks = project_totals.select(
        "project_name",
        lit(0).alias("own_uses"),
        explode(sequence(lit(1), col("skill_count") + limit)).alias("rank_no"),
    )
    global_share = col("projects") / training.agg(count("*")).scalar()
    namespace_share = col("projects") / col("namespace_projects")
    return (
        usage.join(skills, "namespace")
        .unionByName(candidate_ranks.join(skills, "rank_no"))
        .withColumn(
            "weight", col("own_uses") * namespace_share + PRIOR_USES * global_share
        )
        .groupBy("project_name", "skill_name")
        .agg(F.max("weight").alias("weight"))
        .join(project_totals, "project_name")
        .withColumn("score", col("weight") / (col("all_uses") + PRIOR_USES))
    )
