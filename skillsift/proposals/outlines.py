"""Build skill outlines from the wording shared by a group's requests.

Identifiers become placeholders, and a word is kept only if it appears in several of the group's
sessions, so neither the name nor any step depends on a single request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    printf,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from skillsift.analysis.intents import MIN_PATTERN_SESSIONS
from skillsift.functions.text import collapse_whitespace
from skillsift.learning.templates import (
    SLOT_PLACEHOLDER,
    extract_content_words,
    tokenize_with_whitespace,
)
from skillsift.library.catalog import explode_skill_aliases
from skillsift.operators.ranking import first_per_group, rank_all, top_per_group
from skillsift.operators.staging import allow_skew_join, stage

MAX_TASK_STEPS = 6
MAX_EXTRA_STEPS = 3

PLACEHOLDER = "<name>"

# Leading filler phrases that are not part of the request itself.
_FILLER_PREFIX_PATTERN = (
    "also|and|can you|could you|first|help me|let's|now|please|then|try to|we should"
)
_CLAUSE_END_PATTERN = r"[,;、。]|[.:!?](?!\S)|\n\s*\n"


def build_group_outlines(members: DataFrame) -> DataFrame:
    """Aggregate (group_id, session_id, template, task) rows into (group_id, name_words, steps).

    `steps` holds the clauses shared by the most sessions, as (text, sessions): one per task,
    followed by any extra instructions. `name_words` holds the first step's action and object,
    falling back to its content words. Groups with no shared content words are omitted.
    """
    requests = stage(
        members.select("group_id", "session_id", "template", "task").distinct()
    )
    clauses = stage(requests.join(_shared_clauses(requests), ["group_id", "template"]))
    step_key = ["group_id", "is_further", "subject"]
    session_count = count_distinct("session_id")
    text_counts = clauses.groupBy(*step_key, "text").agg(session_count.alias("uses"))
    ranked = top_per_group(
        clauses.groupBy(*step_key)
        .agg(session_count.alias("sessions"), F.min("place").alias("place"))
        .join(
            first_per_group(
                text_counts, step_key, [desc("uses"), length("text"), "text"]
            ),
            step_key,
        ),
        ["group_id", "is_further"],
        [desc("sessions"), "place", "subject"],
        MAX_TASK_STEPS,
    )
    steps = collect_list(struct("is_further", "rank_no", "subject", "text", "sessions"))

    def should_keep_step(step: Column, index: Column) -> Column:
        is_within_limit = ~step["is_further"] | (step["rank_no"] <= MAX_EXTRA_STEPS)
        return (index == 0) | (
            is_within_limit & (step["sessions"] >= MIN_PATTERN_SESSIONS)
        )

    return (
        ranked.groupBy("group_id")
        .agg(F.filter(sort_array(steps), should_keep_step).alias("steps"))
        .withColumn("name_words", split(col("steps")[0]["subject"], "-"))
    )


def render_numbered_steps(*final_steps: Column) -> Column:
    """Render an outline's `steps` followed by `final_steps` as a numbered list, skipping nulls."""

    def render_step(step: Column) -> Column:
        template = when(step["is_further"], "Bear in mind, where it applies: %s")
        text = replace(step["text"], lit(SLOT_PLACEHOLDER), lit(PLACEHOLDER))
        return printf(template.otherwise("Where the request asks for it: %s"), text)

    steps = concat(
        coalesce(transform("steps", render_step), array()), array(*final_steps)
    )
    numbered = transform(
        array_compact(steps),
        lambda step, index: format_string("%d. %s.", index + 1, step),
    )
    return array_join(numbered, "\n")


def with_unique_skill_name(
    groups: DataFrame, words: Column, catalog: DataFrame
) -> DataFrame:
    """Add `skill_name`, appending an unused numeric suffix to duplicate or existing names."""
    name = col("skill_name")
    named = stage(groups.withColumn("skill_name", array_join(words, "-")))
    existing_names = explode_skill_aliases(catalog).select(name)
    name_counts = (
        named.select(name)
        .union(existing_names)
        .groupBy(name)
        .agg(count("*").alias("claims"))
    )
    named = named.join(allow_skew_join(name_counts), "skill_name")
    needs_suffix = (col("claims") > 1) | name.rlike(r"-\d+\z")
    existing_suffix = regexp_extract(name, r"-(\d{1,18})\z", 1).try_cast("bigint")
    suffix = (
        col("rank_no") + existing_names.agg(zeroifnull(F.max(existing_suffix))).scalar()
    )
    suffixed = rank_all(named.where(needs_suffix), ["group_id"]).withColumn(
        "skill_name", concat_ws("-", name, suffix)
    )
    return (
        named.where(~needs_suffix).unionByName(suffixed.drop("rank_no")).drop("claims")
    )


def _shared_clauses(requests: DataFrame) -> DataFrame:
    """Drop infrequent words and split templates into (place, text, subject, is_further) clauses."""
    template_key = ["group_id", "template", "task"]
    word = explode(
        array_distinct(tokenize_with_whitespace(lower("template"))[0])
    ).alias("word")
    shared_words = (
        requests.select("group_id", "session_id", word)
        .groupBy("group_id", "word")
        .agg(count_distinct("session_id").alias("sessions"))
        .where(col("sessions") >= MIN_PATTERN_SESSIONS)
    )

    def filter_token(token: Column, whitespace: Column) -> Column:
        should_keep = ~token.rlike(r"^[\p{L}\p{So}]") | array_contains(
            "shared", lower(token)
        )
        return concat(when(should_keep, token).otherwise(""), whitespace)

    filtered_tokens = zip_with(*tokenize_with_whitespace("template"), filter_token)
    clauses = split(array_join(filtered_tokens, ""), _CLAUSE_END_PATTERN)
    text = regexp_replace(
        trim(collapse_whitespace("text")),
        f"(?i)^(?:(?:{_FILLER_PREFIX_PATTERN}) )++",
        "",
    )
    words = flatten(
        transform(extract_content_words("text"), lambda word: split(word, "-"))
    )
    missing_task_words = array_except(split("task", "-"), "words")
    is_extra_step = col("task").isNull() | (array_size(missing_task_words) > 0)
    subject = when(is_extra_step, array_join("words", "-")).otherwise(col("task"))
    return (
        requests.select(*template_key)
        .distinct()
        .select(*template_key, word)
        .join(allow_skew_join(shared_words), ["group_id", "word"])
        .groupBy(*template_key)
        .agg(collect_list("word").alias("shared"))
        .select(*template_key, posexplode(clauses).alias("place", "text"))
        .withColumn("text", text)
        .withColumn("words", words)
        .where(array_size("words") > 0)
        .withColumns({"is_further": is_extra_step, "subject": subject})
        .drop("task", "words")
    )
