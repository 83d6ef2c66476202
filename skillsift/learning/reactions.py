"""Learn the phrases that signal a reaction to the agent, and find the skills associated with them.

A reaction refers to an earlier turn, so its first words ("not like that:", "go on") are common in
follow-ups and rare in opening requests. Turn position therefore labels every request without manual
annotation, in any language. A cue is identified by the shortest prefix that separates the two
classes, and named after the longest phrase that nearly always completes that prefix. Cues are
learned from sessions before the period and evaluated on sessions within it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.analysis.skill_use import is_correction
from skillsift.functions.text import collapse_whitespace
from skillsift.learning.evaluation import EvaluationResult, evaluate
from skillsift.operators.staging import allow_skew_join, stage, stage_with_metrics

# A token is a word, a symbol, or a single character in a script written without spaces.
MAX_CUE_TOKENS = 12

# Minimum likelihood ratio (follow-up vs. opening) and minimum session count for a cue.
MIN_RATIO = 8
MIN_SESSIONS = 5

# Must exceed 0.5 so that the phrases meeting this threshold form a chain of prefixes.
NAME_SHARE = 0.9

_TOKEN_PATTERN = r" ?(?:[\p{L}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+|[^ ])"


class FollowUpCueModel:
    """Follow-up cues learned from sessions before a period and applied to sessions within it.

    A session's opening is its first request with text; all later requests are follow-ups.
    Sessions without a start time are used for training. Requests without a session are ignored.
    """

    def __init__(self, activity: SessionActivity):
        self._skill_usages = activity.recent.skill_usages
        is_recent = col("is_recent")
        is_follow_up = col("is_follow_up")
        self._requests, self._recent = stage_with_metrics(
            _requests(activity),
            requests=count_if(is_recent),
            follow_ups=count_if(is_recent & is_follow_up),
        )
        self.cues = stage(learn_cues(self._requests.where(~is_recent)))

    def held_out_counts(self) -> EvaluationResult:
        """Count the follow-ups and openings matching each cue, before and within the period.

        `corrections` counts the recent follow-ups matched by `is_correction`, which reveals cues
        that its patterns miss. The scores treat a cue match as a prediction of a follow-up.
        """
        is_follow_up = col("is_follow_up")
        counts = self._cued.groupBy("stem").agg(
            count_if(is_follow_up).alias("recent_follow_ups"),
            count_if(~is_follow_up).alias("recent_openings"),
            count_if(is_follow_up & col("is_correction")).alias("corrections"),
        )
        true_positives = F.sum("recent_follow_ups")
        follow_ups = lit(self._recent["follow_ups"])
        return evaluate(
            "follow-up cues",
            self.cues.join(counts, "stem", "left").fillna(0),
            precision=try_divide(
                true_positives, true_positives + F.sum("recent_openings")
            ),
            recall=try_divide(true_positives, follow_ups),
            baseline_precision=F.max(
                try_divide(follow_ups, lit(self._recent["requests"]))
            ),
        )

    def by_skill(self) -> DataFrame:
        """Compare recent `reactions` with the `expected` count for each observed skill and cue pair.

        `expected` is the skill's follow-up count times the cue's rate across all recent follow-ups.
        `surprise` is the binomial z-score, or null if every follow-up matches the cue.
        """
        session_skills = self._skill_usages.select(
            "session_id", "skill_name"
        ).distinct()

        def count_by_skill(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
            per_session = (
                df.groupBy("session_id", *keys)
                .count()
                .join(session_skills, "session_id")
            )
            return per_session.groupBy("skill_name", *keys).agg(
                F.sum("count").alias(output_col)
            )

        reactions = self._cued.where("is_follow_up")
        totals = count_by_skill(
            self._requests.where("is_recent AND is_follow_up"), "follow_ups"
        )
        base_rate = try_divide("count", lit(self._recent["follow_ups"]))
        expected = col("follow_ups") * base_rate
        z_score = try_divide(
            col("reactions") - expected, sqrt(expected * (1 - base_rate))
        )
        return (
            count_by_skill(reactions, "reactions", "cue")
            .join(allow_skew_join(totals), "skill_name")
            .join(allow_skew_join(reactions.groupBy("cue").count()), "cue")
            .withColumns({"expected": expected, "surprise": z_score})
            .select(
                "skill_name", "cue", "follow_ups", "reactions", "expected", "surprise"
            )
        )

    @cached_property
    def _cued(self) -> DataFrame:
        matched = with_cue(self._requests.where("is_recent"), self.cues)
        correction_flag = is_correction("intent_text").alias("is_correction")
        return stage(
            matched.select("session_id", "is_follow_up", "stem", "cue", correction_flag)
        )


def learn_cues(requests: DataFrame) -> DataFrame:
    """Learn (stem, cue, follow_ups, openings) from (session_id, intent_text, is_follow_up) rows.

    The `stem` is the prefix a request must match, and no stem is a prefix of another. Case and
    whitespace are normalized. The result is empty unless there are both openings and follow-ups.
    """
    is_follow_up = col("is_follow_up")
    aggs = count_if(is_follow_up).alias("follow_ups"), count_if(~is_follow_up).alias(
        "openings"
    )
    num_follow_ups, num_openings = requests.agg(*aggs).first()
    session_count = count_distinct(when(is_follow_up, col("session_id"))).alias(
        "sessions"
    )
    # Add-one smoothing on the opening count avoids overconfidence in rare prefixes.
    ratio = (
        col("follow_ups")
        / (col("openings") + 1)
        * (num_openings / max(num_follow_ups, 1))
    )
    candidates = stage(
        requests.withColumn("phrase", explode(_token_prefixes("intent_text")))
        .groupBy("phrase")
        .agg(*aggs, session_count)
        .where((ratio >= MIN_RATIO) & (col("sessions") >= MIN_SESSIONS))
    )
    stems = candidates.select(col("phrase").alias("stem"), "follow_ups", "openings")
    return (
        candidates.select("phrase", col("follow_ups").alias("uses"))
        .withColumn("stem", explode(_token_prefixes("phrase")))
        .join(stems, "stem")
        .groupBy("phrase", "uses")
        .agg(F.min(struct(*stems.columns)).alias("shortest"))
        .select("phrase", "uses", "shortest.*")
        .where(col("uses") >= NAME_SHARE * col("follow_ups"))
        .groupBy(*stems.columns)
        .agg(F.max("phrase").alias("cue"))
        .select("stem", "cue", "follow_ups", "openings")
    )


def with_cue(requests: DataFrame, cues: DataFrame) -> DataFrame:
    """Return requests whose `intent_text` starts with a learned stem, adding `stem` and `cue`."""
    prefixes = requests.withColumn("stem", explode(_token_prefixes("intent_text")))
    return prefixes.join(cues.select("stem", "cue"), "stem")


def _requests(activity: SessionActivity) -> DataFrame:
    tables = activity.tables
    intents = tables.user_intents.dropna(subset=["turn_index", "intent_text"])
    is_recent = coalesce(bool_or(activity.period.is_recent()), lit(False))
    recency = tables.agent_sessions.groupBy("session_id").agg(
        is_recent.alias("is_recent")
    )
    first_turns = intents.groupBy("session_id").agg(
        F.min("turn_index").alias("first_turn")
    )
    is_follow_up = (col("turn_index") > col("first_turn")).alias("is_follow_up")
    return intents.join(
        allow_skew_join(first_turns.join(recency, "session_id")), "session_id"
    ).select("session_id", "intent_text", is_follow_up, "is_recent")


def _token_prefixes(text: str) -> Column:
    """Return all prefixes of up to `MAX_CUE_TOKENS` tokens, lowercased with whitespace collapsed."""

    def append_prefix(acc: Column, token: Column) -> Column:
        return array_append(acc, concat_ws("", try_element_at(acc, lit(-1)), token))

    tokens = regexp_extract_all(
        lower(trim(collapse_whitespace(text))), lit(_TOKEN_PATTERN), 0
    )
    return aggregate(
        F.slice(tokens, 1, MAX_CUE_TOKENS), array().cast("array<string>"), append_prefix
    )
