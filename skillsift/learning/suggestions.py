"""Suggest a skill for a request, based on the requests each skill was previously used for.

Each term casts a weighted vote for the skills it co-occurred with. The weight is the squared share
of the term's sessions that used the skill, so discriminative terms dominate common ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from skillsift.analysis.activity import SessionActivity, opening_intents
from skillsift.functions.text import terms
from skillsift.learning.evaluation import EvaluationResult, evaluate
from skillsift.library.catalog import MANAGEMENT_SKILL
from skillsift.operators.ranking import rank_all
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.session import ship_package

# Pseudo-count of sessions without the skill, which down-weights the votes of rare terms.
PRIOR_SESSIONS = 5

# Votes are stored as integer millionths so their sum doesn't depend on summation order.
_VOTE_SCALE = 1_000_000

_SESSIONS_PER_BUCKET = 50_000
_PREDICTION_FIELDS = {
    "session_id": "string",
    "used_skill": "string",
    "rank_no": "bigint",
    "confidence": "double",
}

# A term seen with more than this share of the skills is faster to add as a dense vector.
_DENSE_SHARE = 0.2


def suggest_skills(activity: SessionActivity) -> EvaluationResult:
    """Train on sessions before the period and suggest a skill for each session within it.

    The scores are the accuracy on recent sessions that used a skill, and the accuracy of a baseline
    that always predicts the most frequent training label.
    """
    examples = stage(_build_examples(activity))
    training = examples.where(~col("is_recent") & col("used_skill").isNotNull())
    label_counts = (
        training.groupBy("used_skill").count().orderBy(desc("count"), "used_skill")
    )
    top_label = next((row.used_skill for row in label_counts.take(1)), None)
    held_out = examples.where("is_recent")
    suggestions = _predict_skills(held_out, train_votes(training)).select(
        "session_id",
        "used_skill",
        coalesce("suggested_skill", lit(top_label)).alias("suggested_skill"),
        coalesce("confidence", lit(None if top_label is None else 0.0)).alias(
            "confidence"
        ),
    )
    label = col("used_skill")
    return evaluate(
        "skill suggestions",
        suggestions,
        accuracy=avg((label == col("suggested_skill")).cast("int")),
        baseline_accuracy=avg((label == lit(top_label)).cast("int")),
    )


def train_votes(training: DataFrame) -> DataFrame:
    """Compute (term, skill, vote) model weights from sessions with `terms` and a `used_skill`."""
    pair_counts = (
        training.select(
            explode("terms").alias("term"), col("used_skill").alias("skill")
        )
        .groupBy("term", "skill")
        .count()
    )
    term_totals = pair_counts.groupBy("term").agg(F.sum("count").alias("sessions"))
    share = col("count") / (col("sessions") + PRIOR_SESSIONS)
    vote = ceil(share * share * _VOTE_SCALE).alias("vote")
    return stage(pair_counts.join(term_totals, "term").select("term", "skill", vote))


def _build_examples(activity: SessionActivity) -> DataFrame:
    tables = activity.tables
    main_skill = min_by("skill_name", struct(-col("invocation_count"), "skill_name"))
    labels = (
        tables.skill_usages.where(col("skill_name") != MANAGEMENT_SKILL)
        .groupBy("session_id")
        .agg(main_skill.alias("used_skill"))
    )
    return (
        tables.agent_sessions.join(opening_intents(tables.user_intents), "session_id")
        .join(labels, "session_id", "left")
        .select(
            "session_id",
            "used_skill",
            terms("intent_text").alias("terms"),
            activity.period.is_recent().alias("is_recent"),
        )
        .where(col("is_recent") | col("used_skill").isNotNull())
    )


def _predict_skills(sessions: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each session's predicted skill and its vote share, both null if no term is known.

    Common terms vote for nearly every skill, so this avoids materializing a row per session and
    skill. Sessions are hashed into buckets, and each bucket receives the votes for each of its
    terms once.
    """
    spark = sessions.sparkSession
    ship_package(spark)
    skills = rank_all(votes.select("skill").distinct(), ["skill"])
    entry = struct(col("rank_no").cast("int"), col("vote").cast("int"))
    term_votes = (
        votes.join(skills, "skill")
        .groupBy("term")
        .agg(collect_list(entry).alias("ballot"))
    )
    num_buckets = max(
        sessions.count() // _SESSIONS_PER_BUCKET + 1,
        spark.sparkContext.defaultParallelism,
    )
    bucket = pmod(xxhash64("session_id"), lit(num_buckets))
    bucket_terms = sessions.select(
        bucket.alias("lot"), explode("terms").alias("term")
    ).distinct()
    predictions = (
        sessions.select(bucket.alias("lot"), "session_id", "used_skill", "terms")
        .groupBy("lot")
        .cogroup(bucket_terms.join(allow_skew_join(term_votes), "term").groupBy("lot"))
        .applyInArrow(
            _count_votes, ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
        )
    )
    return predictions.join(
        skills.withColumnRenamed("skill", "suggested_skill"), "rank_no", "left"
    )


def _count_votes(sessions: pa.Table, ballots: pa.Table) -> pa.Table:
    """Sum votes one session at a time and pick the top skill. Ties go to the lowest `rank_no`."""
    entries = ballots["ballot"].combine_chunks()
    skill_ids, votes = (field.to_numpy() for field in entries.flatten().flatten())
    vector_size = skill_ids.max(initial=0) + 1

    def split_by_row(values: np.ndarray, lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(lists.value_lengths().fill_null(0)))[:-1]

    def maybe_densify(
        ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        if len(ids) > _DENSE_SHARE * vector_size:
            return slice(None), np.bincount(ids, weights, vector_size).astype(np.int64)
        return ids, weights

    term_votes = list(
        map(
            maybe_densify,
            split_by_row(skill_ids, entries),
            split_by_row(votes, entries),
        )
    )
    term_lists = sessions["terms"].combine_chunks()
    term_ids = (
        pc.index_in(term_lists.flatten(), ballots["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    predictions = np.zeros(len(term_lists), np.int64)
    confidences = np.zeros(len(term_lists))
    for i, session_terms in enumerate(split_by_row(term_ids, term_lists)):
        totals = np.zeros(vector_size, np.int64)
        for ids, weights in (
            term_votes[term] for term in session_terms.tolist() if term >= 0
        ):
            totals[ids] += weights
        predictions[i] = totals.argmax()
        confidences[i] = totals[predictions[i]] / max(totals.sum(), 1)
    outputs = (
        pa.array(column, mask=confidences == 0) for column in (predictions, confidences)
    )
    return pa.table(
        [sessions["session_id"], sessions["used_skill"], *outputs],
        list(_PREDICTION_FIELDS),
    )
