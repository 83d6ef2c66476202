"""Draft skills from groups of recurring requests that no existing skill covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    get,
    split,
    transform,
    when,
)

from skillsift.analysis import intents
from skillsift.analysis.activity import SessionActivity
from skillsift.analysis.coverage import find_uncovered_intents
from skillsift.functions.text import collapse_whitespace
from skillsift.learning.templates import mine_templates
from skillsift.library.front_matter import render_skill_definition
from skillsift.operators.collecting import collect_list_by_rank, coalesce_to_empty
from skillsift.operators.ranking import first_per_group, top_per_group
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.proposals.outlines import (
    render_numbered_steps,
    build_group_outlines,
    with_unique_skill_name,
)

TOOLS_PER_DRAFT = 10

_WORDS_IN_NAME = 2


def draft_skills(
    activity: SessionActivity, catalog: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return one draft per group of similar requests in which most are not covered by a skill.

    Each row has the group's session and project counts, `namespace`, `typical_request` and
    `top_tools`, a unique `skill_name` and the draft `content`. `is_stock_reply` flags groups made
    up mostly of follow-ups rather than opening requests, such as "try that again". The name and
    steps are derived from the wording the requests have in common.
    """
    members = stage(_filter_uncovered_groups(activity, catalog))
    first_turns = activity.typed.groupBy("session_id").agg(
        F.min("turn_index").alias("first_turn")
    )
    opening_count = count_if(col("turn_index") == col("first_turn"))
    members_with_templates = members.join(mine_templates(activity.typed), "intent_text")
    groups = (
        members.join(first_turns, "session_id")
        .groupBy("group_id", "priority")
        .agg((2 * opening_count < count("*")).alias("is_stock_reply"))
        .join(intents.infer_skill_placement(members, checkouts), "group_id")
        .join(_typical_requests(members), "group_id")
        .join(_top_tools(members, activity), "group_id", "left")
        .join(build_group_outlines(members_with_templates), "group_id", "left")
        .join(_rank_words_by_frequency(members), "group_id")
        .withColumn("top_tools", coalesce_to_empty("top_tools"))
    )
    return with_unique_skill_name(groups, _name_words(), catalog).select(
        "group_id",
        "group_sessions",
        "project_count",
        "priority",
        intents.namespace_or_global().alias("namespace"),
        "typical_request",
        "top_tools",
        "skill_name",
        _render_skill_content().alias("content"),
        "is_stock_reply",
    )


def _filter_uncovered_groups(
    activity: SessionActivity, catalog: DataFrame
) -> DataFrame:
    members = intents.find_work_patterns(intents.build_intent_components(activity))
    requests = members.select("group_id", "session_id", "turn_index", "intent_text")
    uncovered_groups = (
        find_uncovered_intents(requests, catalog)
        .groupBy("group_id")
        .agg(count("*").alias("uncovered"))
        .join(requests.groupBy("group_id").count(), "group_id")
        .where(2 * col("uncovered") > col("count"))
    )
    return members.join(allow_skew_join(uncovered_groups), "group_id", "left_semi")


def _typical_requests(members: DataFrame) -> DataFrame:
    counts = members.groupBy(
        "group_id", col("intent_text").alias("typical_request")
    ).count()
    most_frequent = first_per_group(
        counts, ["group_id"], [desc("count"), "typical_request"]
    )
    return most_frequent.drop("count")


def _top_tools(members: DataFrame, activity: SessionActivity) -> DataFrame:
    tool_uses = activity.tool_uses(members.select("group_id", "session_id").distinct())
    totals = tool_uses.groupBy("group_id", "tool_name").agg(
        F.sum("use_count").alias("uses")
    )
    ranked = top_per_group(
        totals, ["group_id"], [desc("uses"), "tool_name"], TOOLS_PER_DRAFT
    )
    return ranked.groupBy("group_id").agg(
        collect_list_by_rank("tool_name").alias("top_tools")
    )


def _rank_words_by_frequency(members: DataFrame) -> DataFrame:
    """Collect the words of each group ID into `own_words`, ordered by descending session count."""
    word = explode(array_intersect(split("signature", " "), split("group_id", " ")))
    grouped = members.withColumn("word", word).groupBy("group_id", "word")
    ranked = grouped.agg((-count_distinct("session_id")).alias("rank_no"))
    return ranked.groupBy("group_id").agg(
        collect_list_by_rank("word").alias("own_words")
    )


def _name_words() -> Column:
    """Select the group ID words containing the action and object, or else the most frequent."""

    def find_containing_word(word: Column) -> Column:
        matches = F.filter("own_words", lambda candidate: candidate.contains(word))
        return when(array_contains("own_words", word), word).otherwise(get(matches, 0))

    keywords = array_distinct(
        array_compact(transform("name_words", find_containing_word))
    )
    words = when(array_size(keywords) > 0, keywords).otherwise(col("own_words"))
    return F.slice(words, 1, _WORDS_IN_NAME)


def _render_skill_content() -> Column:
    tools_step = format_string(
        "Work with the tools that earlier sessions needed for this, most used first: %s",
        array_join("top_tools", ", "),
    )
    steps = render_numbered_steps(
        when(array_size("top_tools") > 0, tools_step),
        format_string("Report what was done for %s, and what is open", "skill_name"),
    )
    instructions = format_string(
        "## Typical request\n\n%s\n\n## Steps\n\n%s", "typical_request", steps
    )
    description = format_string(
        "Use this for requests like: %s", collapse_whitespace("typical_request")
    )
    return render_skill_definition(col("skill_name"), description, instructions)
