"""Skill co-occurrence analysis and frequent itemset mining."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.library.catalog import MANAGEMENT_SKILL
from skillsift.operators.staging import stage, stage_with_count

MIN_COOCCURRENCE_SESSIONS = 2
MERGE_CONFIDENCE = Fraction(4, 5)


def merge_candidates(activity: SessionActivity) -> DataFrame:
    """Compute confidence in both directions for each skill pair co-occurring in a recent session.

    Sessions are pre-aggregated by skill set, so pairs are generated once per distinct set.
    """
    baskets = stage(
        _collect_skills_per_session(activity.skill_uses).groupBy("skills").count()
    )
    basket_items = baskets.select("*", posexplode("skills").alias("index", "skill_a"))
    remaining_skills = F.slice("skills", col("index") + 2, array_size("skills"))
    # Rebalance by size to spread pair generation for a very large set across tasks.
    pairs = (
        basket_items.hint("rebalance")
        .withColumn("skill_b", explode(remaining_skills))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("together"))
    )
    session_counts = basket_items.groupBy("skill_a").agg(
        F.sum("count").alias("sessions_a")
    )
    pair_count = col("together")
    is_merge_candidate = (pair_count >= MIN_COOCCURRENCE_SESSIONS) & (
        pair_count * MERGE_CONFIDENCE.denominator
        >= greatest("sessions_a", "sessions_b") * MERGE_CONFIDENCE.numerator
    )
    return (
        pairs.join(session_counts, "skill_a")
        .join(session_counts.toDF("skill_b", "sessions_b"), "skill_b")
        .select(
            *pairs.columns,
            "sessions_a",
            "sessions_b",
            (pair_count / col("sessions_a")).alias("confidence_a"),
            (pair_count / col("sessions_b")).alias("confidence_b"),
            is_merge_candidate.alias("always_together"),
        )
    )


def skill_bundles(
    skill_usages: DataFrame, min_sessions: int = MIN_COOCCURRENCE_SESSIONS
) -> DataFrame:
    """Return all sets of two or more skills that occur in at least `min_sessions` sessions.

    An itemset is closed if no proper superset has the same support.
    """
    frequent_skills = (
        skill_usages.groupBy("skill_name").count().where(col("count") >= min_sessions)
    )
    usages = skill_usages.join(stage(frequent_skills), "skill_name", "left_semi")
    baskets, basket_count = stage_with_count(
        _collect_skills_per_session(usages)
        .where(array_size("skills") >= 2)
        .select("skills")
    )
    if basket_count < min_sessions:
        itemsets = baskets.limit(0).withColumn("session_count", lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so floating-point error can't push the threshold above `min_sessions`.
        fp_growth = FPGrowth(
            itemsCol="skills", minSupport=(min_sessions - 0.5) / basket_count
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.select(
            sort_array("items").alias("skills"), col("freq").alias("session_count")
        )
    skill_sets = stage(itemsets.where(array_size("skills") >= 2))
    non_closed_sets = skill_sets.withColumn("dropped", explode("skills")).select(
        array_remove("skills", col("dropped")).alias("skills"),
        "session_count",
        lit(False).alias("is_closed"),
    )
    return skill_sets.join(
        non_closed_sets.distinct(), ["skills", "session_count"], "left"
    ).select(
        "skills",
        array_size("skills").cast("bigint").alias("bundle_size"),
        "session_count",
        coalesce("is_closed", lit(True)).alias("is_closed"),
    )


def _collect_skills_per_session(usages: DataFrame) -> DataFrame:
    """Collect each session's sorted, distinct skill names, excluding the management skill."""
    return (
        usages.where(col("skill_name") != MANAGEMENT_SKILL)
        .groupBy("session_id")
        .agg(sort_array(collect_set("skill_name")).alias("skills"))
    )
