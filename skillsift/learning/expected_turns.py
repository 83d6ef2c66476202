"""Predict each session's turn count to identify sessions that took unusually many turns."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    stddev_pop,
    transform,
    when,
)

from skillsift.analysis.activity import SessionActivity, opening_intents
from skillsift.functions.text import terms
from skillsift.learning.evaluation import EvaluationResult, evaluate
from skillsift.operators.staging import stage_with_metrics

# Features are hashed into this many buckets, so the model size is fixed.
NUM_FEATURES = 2**16

# L2 regularization strength, expressed as pseudo-sessions in which a feature had no effect.
PRIOR_SESSIONS = 20

MAX_ITERATIONS = 20


def predict_turn_counts(
    activity: SessionActivity,
    num_features: int = NUM_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> EvaluationResult:
    """Predict ln(1 + turns) for the period with a ridge regression fitted on earlier sessions.

    All features of all sessions are hashed into `num_features` buckets, and the solver runs for at
    most `max_iterations` iterations. The scores are the mean squared errors of the model and of a
    baseline that always predicts the training mean.
    """
    is_training = ~col("is_recent")
    log_turns = col("log_turns")
    examples, stats = stage_with_metrics(
        _build_examples(activity, num_features),
        sessions=count_if(is_training),
        mean=coalesce(avg(when(is_training, log_turns)), lit(0.0)),
        spread=coalesce(stddev_pop(when(is_training, log_turns)), lit(0.0)),
    )
    predicted = examples.where("is_recent").withColumn(
        "predicted_log_turns", lit(stats["mean"])
    )
    if stats["spread"] > 1e-9:
        hasher = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=num_features
        )
        hashed = hasher.transform(examples)
        regression = LinearRegression(
            labelCol="log_turns",
            predictionCol="predicted_log_turns",
            regParam=PRIOR_SESSIONS / stats["sessions"],
            standardization=False,
            maxIter=max_iterations,
        )
        predicted = regression.fit(hashed.where(is_training)).transform(
            hashed.where("is_recent")
        )
    return evaluate(
        "expected turns",
        predicted.select(
            "session_id",
            "turn_count",
            "log_turns",
            "predicted_log_turns",
            (log_turns - col("predicted_log_turns")).alias("excess"),
        ),
        squared_error=avg(col("excess") ** 2),
        baseline_squared_error=avg((log_turns - stats["mean"]) ** 2),
    )


def _build_examples(activity: SessionActivity, num_features: int) -> DataFrame:
    """Build `traits` features (environment, skills, opening terms) for sessions with a start time."""

    def feature(prefix: str, value: Column | str) -> Column:
        return concat_ws(":", lit(f"@{prefix}"), value)

    tables = activity.tables
    skills = tables.skill_usages.groupBy("session_id").agg(
        collect_set(pmod(F.hash("skill_name"), lit(num_features))).alias("skills")
    )
    features = concat(
        array(
            *(
                feature(column, column)
                for column in ("machine", "project_name", "entrypoint")
            ),
            feature("skills", array_size("skills")),
            feature("opened", col("intent_text").isNotNull()),
        ),
        coalesce(transform("skills", lambda skill: feature("skill", skill)), array()),
        coalesce(terms("intent_text"), array()),
    )
    return (
        activity.all_sessions.where(col("started_at").isNotNull())
        .join(skills, "session_id", "left")
        .join(opening_intents(tables.user_intents), "session_id", "left")
        .select(
            "session_id",
            "turn_count",
            log1p(greatest("turn_count", lit(0))).alias("log_turns"),
            features.alias("traits"),
            activity.period.is_recent().alias("is_recent"),
        )
    )
