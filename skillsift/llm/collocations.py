"""Score and rank collocations: frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from skillsift.llm.steps import settled
from skillsift.operators.ranking import top_per_group
from skillsift.operators.staging import stage

MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


@settled
def score_collocations(
    phrases: DataFrame, absorbed_from: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return (lang, phrase, a, l, r, n, score) for multi-word phrases from `find_frequent_phrases`.

    `a` is the phrase count and `n` is the total word count of its language. Each split into two
    parts, with counts `l` and `r`, scores `MAX_SCORE * a * a / (l * r)`, rounded down in exact
    arithmetic. The lowest-scoring split is used, with ties going to the earliest. A phrase is
    dropped if a longer frequent phrase contains it and has at least `absorbed_from` of its count.
    """
    words = col("words")
    num_words = array_size("words")
    candidates = phrases.select(
        *_PHRASE_KEY, col("count").alias("a"), split("phrase", " ").alias("words")
    ).where(num_words > 1)

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, start, length), " ")

    def explode_range(first: int, last: Column) -> Column:
        return explode(sequence(lit(first), last))

    superphrase_counts = (
        candidates.where(num_words > 2)
        .withColumn("length", explode_range(2, num_words - 1))
        .withColumn("start", explode_range(1, num_words - col("length") + 1))
        .groupBy("lang", slice_phrase(col("start"), col("length")).alias("phrase"))
        .agg(F.max("a").alias("host"))
    )
    a, split_pos = col("a"), col("cut")
    is_standalone = (
        zeroifnull("host") * absorbed_from.denominator < a * absorbed_from.numerator
    )
    score = call_function(
        "div", _to_decimal("a") * a * MAX_SCORE, _to_decimal("l") * col("r")
    )
    min_score_splits = (
        candidates.join(superphrase_counts, _PHRASE_KEY, "left")
        .where(is_standalone)
        .withColumn("cut", explode_range(1, num_words - 1))
        .select(
            *_PHRASE_KEY,
            a,
            split_pos,
            slice_phrase(1, split_pos).alias("left"),
            slice_phrase(split_pos + 1, num_words).alias("right"),
        )
        .join(phrases.toDF("lang", "left", "l"), ["lang", "left"])
        .join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
        .groupBy(*_PHRASE_KEY, "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    )
    totals = stage(
        phrases.where(col("phrase") == "").select("lang", col("count").alias("n"))
    )
    return min_score_splits.join(totals, "lang").select(
        *_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score"
    )


def select_top_collocations(
    scored_df: DataFrame, per_language: int = 2_000
) -> DataFrame:
    """Return each language's top rows with `rank`, by descending score and count, then phrase.

    Rows are first ranked within hash buckets so that no task sorts an entire language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    num_buckets = math.isqrt(scored_df.count() // per_language) + 1
    bucketed_df = scored_df.withColumn(
        "lot", pmod(xxhash64("phrase"), lit(num_buckets))
    )
    candidates = top_per_group(
        bucketed_df, ["lang", "lot"], order, per_language
    ).select(*scored_df.columns)
    top_df = top_per_group(candidates, ["lang"], order, per_language)
    return top_df.select("lang", col("rank_no").alias("rank"), *scored_df.columns[1:])


def _to_decimal(column_name: str) -> Column:
    return col(column_name).cast("decimal(38, 0)")
