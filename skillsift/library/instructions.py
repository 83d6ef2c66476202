"""Review the instructions of long-running skills against the requests made in their sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    length,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    trim,
)

from skillsift.analysis.activity import SHORT_INTENT_LENGTH, SessionActivity
from skillsift.analysis.intents import MIN_PATTERN_SESSIONS, with_signature
from skillsift.analysis.skill_use import find_long_running_skills
from skillsift.functions.text import non_empty, collapse_whitespace
from skillsift.learning.templates import mine_templates, extract_content_words
from skillsift.library.front_matter import with_lines
from skillsift.operators.ranking import rank_within
from skillsift.operators.staging import allow_skew_join, stage

# Phrases that leave the agent guessing what to do or when it is done.
VAGUE_PHRASES = (
    "and so on",
    "appropriate",
    "appropriately",
    "as needed",
    "carefully",
    "etc",
    "if necessary",
    "if needed",
    "if possible",
    "is in order",
    "looks good",
    "looks right",
    "looks wrong",
    "maybe",
    "properly",
    "reasonable",
    "somehow",
    "try to",
)
VAGUE_PHRASES_JAPANESE = ("いい感じ", "など", "なるべく", "必要に応じ", "適切", "適宜")

# A request is boilerplate if it occurs in at least this many sessions without the skill, and in
# more sessions without the skill than with it.
MIN_BOILERPLATE_SESSIONS = 3

_STEP_PATTERN = r"^\s*(?:\d+[.)]|[-*+])\s+(.*\S)"
_VAGUE_PHRASE_PATTERN = (
    rf"(?i)\b(?:{'|'.join(VAGUE_PHRASES)})\b|{'|'.join(VAGUE_PHRASES_JAPANESE)}"
)
_SKILL_COLUMNS = ["skill_name", "file_path", "avg_turns"]


def select_skills_for_review(
    activity: SessionActivity, catalog: DataFrame
) -> DataFrame:
    """Return the long-running skills with their `content`."""
    skills = find_long_running_skills(activity, catalog).join(catalog, "file_path")
    return stage(skills.select(*_SKILL_COLUMNS, "usage_count", "content"))


def build_findings(
    df: DataFrame,
    finding_type: str,
    advice: Column,
    evidence: Column,
    line_no: Column | None = None,
    rank_no: Column | None = None,
) -> DataFrame:
    """Project rows to the findings schema.

    The columns are (skill_name, file_path, avg_turns, finding, line_no, rank_no, advice, evidence).
    """
    return df.select(
        *_SKILL_COLUMNS,
        lit(finding_type).alias("finding"),
        lit(line_no).cast("bigint").alias("line_no"),
        lit(rank_no).cast("bigint").alias("rank_no"),
        advice.alias("advice"),
        evidence.alias("evidence"),
    )


def find_unclear_steps(skills: DataFrame) -> DataFrame:
    """Return 'vague_step', 'repeated_step' and 'no_steps' findings. Each list item is a step."""
    line_no, step = col("index") + 1, col("step")
    step_window = Window.partitionBy("skill_name", "step")
    steps = (
        with_lines(skills)
        .select(
            *_SKILL_COLUMNS, "header_end", posexplode("lines").alias("index", "line")
        )
        .withColumn("step", regexp_extract("line", _STEP_PATTERN, 1))
        .where((step != "") & (line_no > coalesce("header_end", lit(0))))
        .withColumns(
            {
                "first_line": F.min(line_no).over(step_window),
                "times": count("*").over(step_window),
            }
        )
        .where(line_no == col("first_line"))
        .withColumn("phrase", non_empty(regexp_extract(step, _VAGUE_PHRASE_PATTERN, 0)))
    )
    vague_step_advice = format_string(
        "Replace '%s' by something that the agent can check.", "phrase"
    )
    repeated_step_advice = format_string(
        "This step appears %d times; keep one or say what differs.", "times"
    )
    skills_without_steps = skills.join(steps, "skill_name", "left_anti")
    length_evidence = format_string("%d characters without a list.", length("content"))
    return (
        build_findings(
            steps.where(col("phrase").isNotNull()),
            "vague_step",
            vague_step_advice,
            step,
            line_no,
        )
        .union(
            build_findings(
                steps.where(col("times") > 1),
                "repeated_step",
                repeated_step_advice,
                step,
                line_no,
            )
        )
        .union(
            build_findings(
                skills_without_steps,
                "no_steps",
                lit("Write the procedure as a list of steps."),
                length_evidence,
            )
        )
    )


def find_missing_steps(skills: DataFrame, activity: SessionActivity) -> DataFrame:
    """Return 'missing_step' findings for recurring tasks that a skill's text doesn't cover.

    Requests are grouped by task regardless of their identifiers, and boilerplate is excluded. A
    word counts as missing only if it occurs in most of the task's sessions, and in at least
    `MIN_PATTERN_SESSIONS`. `rank_no` orders a skill's findings by descending session count.
    """
    content_words = extract_content_words("template")
    task_key = ["skill_name", "task"]
    skill_requests = stage(
        _get_skill_requests(skills, activity)
        .join(mine_templates(activity.typed), "intent_text")
        .withColumn("task", coalesce("task", array_join(content_words, "-")))
    )
    session_count = count_distinct("session_id")
    tasks = skill_requests.groupBy(*task_key).agg(
        session_count.alias("sessions"), F.min("template").alias("example")
    )
    request_words = skill_requests.withColumn("word", explode(content_words))
    word_counts = request_words.groupBy(*task_key, "word").agg(
        session_count.alias("uses")
    )
    skill_words = skills.select(
        "skill_name", explode(extract_content_words("content")).alias("word")
    )
    missing_steps = (
        word_counts.where(col("uses") >= MIN_PATTERN_SESSIONS)
        .join(skill_words, ["skill_name", "word"], "left_anti")
        .join(tasks, task_key)
        .where(2 * col("uses") > col("sessions"))
        .groupBy(*tasks.columns)
        .agg(sort_array(collect_list("word")).alias("absent"))
        .join(skills.drop("content"), "skill_name")
    )
    advice = format_string(
        "Add a step for %s, asked for in %d of %d sessions. The text never mentions: %s.",
        "task",
        "sessions",
        "usage_count",
        array_join("absent", ", "),
    )
    ranked = rank_within(missing_steps, ["skill_name"], [desc("sessions"), "example"])
    return build_findings(
        ranked,
        "missing_step",
        advice,
        collapse_whitespace("example"),
        rank_no=col("rank_no"),
    )


def _get_skill_requests(skills: DataFrame, activity: SessionActivity) -> DataFrame:
    """Return the requests in each skill's recent sessions, excluding short and boilerplate ones."""
    long_intents = activity.typed.where(
        length(trim("intent_text")) > SHORT_INTENT_LENGTH
    )
    requests = stage(
        with_signature(long_intents).select("session_id", "signature", "intent_text")
    )
    skill_usages = activity.recent.skill_usages.join(
        skills.select("skill_name"), "skill_name", "left_semi"
    )
    skill_requests = requests.join(skill_usages, "session_id")
    session_count = count_distinct("session_id")
    sessions_without_skill = col("anywhere") - col("here")
    boilerplate = (
        skill_requests.groupBy("skill_name", "signature")
        .agg(session_count.alias("here"))
        .join(
            requests.groupBy("signature").agg(session_count.alias("anywhere")),
            "signature",
        )
        .where(
            (sessions_without_skill >= MIN_BOILERPLATE_SESSIONS)
            & (sessions_without_skill > col("here"))
        )
    )
    return skill_requests.join(
        allow_skew_join(boilerplate), ["skill_name", "signature"], "left_anti"
    )
