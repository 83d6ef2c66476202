"""Approximate aggregations using mergeable, fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
)

from skillsift.analysis.activity import WINDOW_DAYS, SessionActivity
from skillsift.functions.instants import utc_date
from skillsift.functions.text import words

# 2^14 registers take 16 kB and give a standard error below 1%.
HLL_BITS = 14

QUANTILES = {"p50_turns": 0.5, "p90_turns": 0.9, "p99_turns": 0.99}
QUANTILE_ACCURACY = 2_000

MIN_PHRASE_FREQUENCY = 0.002


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and HyperLogLog sketches of projects and machines per start date."""
    # HLL sketches ignore empty strings, so add a prefix to count the empty project name too.
    prefixed_project = concat(lit("/"), "project")
    return (
        sessions.where(col("started_at").isNotNull())
        .groupBy(utc_date("started_at").alias("start_date"))
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg(prefixed_project, HLL_BITS).alias("projects"),
            hll_sketch_agg(concat(lit("/"), "machine"), HLL_BITS).alias("machines"),
        )
    )


def compute_rolling_summaries(
    daily_sketches: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Aggregate `build_daily_sketches` output over a window of `days` days ending on each date."""
    end_dates = daily_sketches.select(col("start_date").alias("end_date"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("end_date", date_add("start_date", "age"))
        .join(end_dates, "end_date", "left_semi")
        .groupBy("end_date")
        .agg(
            F.sum("sessions").alias("total_sessions"),
            hll_sketch_estimate(hll_union_agg("projects")).alias("approx_projects"),
            hll_sketch_estimate(hll_union_agg("machines")).alias("approx_machines"),
        )
    )


def compute_turn_quantiles(activity: SessionActivity) -> DataFrame:
    """Estimate turn count quantiles per skill; sessions without a skill are grouped under null."""
    quantiles = percentile_approx(
        "turn_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        activity.sessions.join(activity.recent.skill_usages, "session_id", "left")
        .groupBy("skill_name")
        .agg(
            count("*").alias("session_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_phrases(
    user_intents: DataFrame, min_frequency: float = MIN_PHRASE_FREQUENCY
) -> DataFrame:
    """Find phrases making up at least `min_frequency` of requests, in one pass and fixed memory.

    A frequent-items sketch with m entries has an error below 3.5 / m of the total count. With
    m = 20 / min_frequency and a threshold of 0.75 * min_frequency, there are no false negatives
    and no phrase below half of `min_frequency` is reported.
    """
    threshold = 0.75 * min_frequency
    phrases = user_intents.select(array_join(words("intent_text"), " ").alias("phrase"))
    top_k = call_function(
        "approx_top_k",
        col("phrase"),
        lit(math.ceil(2 / min_frequency)),
        lit(math.ceil(20 / min_frequency)),
    )
    return (
        phrases.where(col("phrase") != "")
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select("total", inline("top"))
        .where(col("count") >= threshold * col("total"))
        .select(col("item").alias("phrase"), col("count").alias("approx_count"))
    )
