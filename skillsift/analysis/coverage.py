"""Measure how well skill content covers user intents."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.functions.text import word_set
from skillsift.library.catalog import get_skill_definitions, exclude_management_skill
from skillsift.operators.ranking import top_per_group
from skillsift.operators.staging import stage

# A word is distinctive if it appears in at most this fraction of skills.
DISTINCTIVE_SHARE = Fraction(1, 10)

# A word is common if it appears in the opening intent of over this fraction of recent sessions.
COMMON_SHARE = Fraction(1, 20)

MIN_GAP_SESSIONS = 2
GAPS_PER_SKILL = 10


def find_uncovered_intents(intents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return intents sharing at most one distinctive word with each skill, adding `best_overlap`.

    `intents` must not contain duplicate rows. An intent is covered if a skill appears twice across
    its words' inverted index entries, which needs one row per word instead of per (word, skill).
    """
    skills = exclude_management_skill(catalog)
    skill_words = skills.select("file_path", explode(word_set("content")).alias("word"))
    scaled_threshold = skills.agg(count("*")).scalar() * DISTINCTIVE_SHARE.numerator
    inverted_index = stage(
        skill_words.groupBy("word")
        .agg(collect_list("file_path").alias("skills"))
        .where(array_size("skills") * DISTINCTIVE_SHARE.denominator <= scaled_threshold)
    )
    hits = col("hits")
    return (
        intents.withColumn("word", explode_outer(word_set("intent_text")))
        .join(inverted_index, "word", "left")
        .groupBy(*intents.columns)
        .agg(flatten(collect_list("skills")).alias("hits"))
        .where(array_size(hits) == array_size(array_distinct(hits)))
        .select(
            *intents.columns,
            (array_size(hits) > 0).cast("bigint").alias("best_overlap"),
        )
    )


def find_keyword_gaps(
    activity: SessionActivity, catalog: DataFrame, limit: int = GAPS_PER_SKILL
) -> DataFrame:
    """Return each skill's top opening-intent words missing from its text, ignoring common words."""
    opening_words = stage(
        activity.recent_openings.select(
            "session_id", word_set("intent_text").alias("words")
        )
    )
    scaled_threshold = (
        activity.sessions.agg(count("*")).scalar() * COMMON_SHARE.numerator
    )
    common_words = (
        opening_words.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .where(col("count") * COMMON_SHARE.denominator > scaled_threshold)
    )
    skill_words = stage(
        get_skill_definitions(catalog).select(
            "skill_name", word_set("content").alias("known")
        )
    )
    gaps = (
        opening_words.join(activity.recent.skill_usages, "session_id")
        .select("skill_name", explode("words").alias("word"))
        .groupBy("skill_name", "word")
        .agg(count("*").alias("session_count"))
        .where(col("session_count") >= MIN_GAP_SESSIONS)
        .join(skill_words, "skill_name")
        .where(~array_contains("known", col("word")))
        .drop("known")
        .join(common_words, "word", "left_anti")
    )
    ranked = top_per_group(gaps, ["skill_name"], [desc("session_count"), "word"], limit)
    return ranked.select("skill_name", "rank_no", "word", "session_count")
