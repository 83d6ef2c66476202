"""Cluster requests into broad topics based on term co-occurrence.

Each distinct signature is initialized as the sum of its terms' random vectors. Each iteration then
recomputes term vectors as sums of signature embeddings, and signature embeddings as normalized sums
of term vectors. This moves signatures linked by terms closer together (subspace iteration, as in
latent semantic analysis). The embeddings are then clustered with k-means. All vectors stay in
DataFrames, so there is no cap on the number of terms or signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    log1p,
    pandas_udf,
    split,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from skillsift.functions.text import terms
from skillsift.learning.clustering import with_cluster
from skillsift.operators.collecting import collect_list_by_rank
from skillsift.operators.ranking import top_per_group
from skillsift.operators.staging import stage, stage_with_count

NUM_TOPICS = 20
WORDS_PER_TOPIC = 5
NUM_PASSES = 3

# Down-weight terms found in more than this share of signatures: they are likely generic phrasing.
PHRASING_SHARE = 0.025


def assign_topics(
    intents: DataFrame, num_topics: int = NUM_TOPICS, num_passes: int = NUM_PASSES
) -> DataFrame:
    """Add topic_id, topic_size and topic_words to intents with a `signature`."""
    signatures, num_signatures = stage_with_count(
        intents.groupBy("signature").agg(F.count("*").alias("intents"))
    )
    embeddings = _with_embeddings(
        signatures, num_signatures, num_topics + num_topics // 2, num_passes
    )
    clustered = stage(with_cluster(embeddings, "position", num_topics, "topic_id"))
    topic_sizes = clustered.groupBy("topic_id").agg(
        F.sum("intents").alias("topic_size")
    )
    # Safe to broadcast: one row per topic.
    topic_summaries = broadcast(
        topic_sizes.join(_find_topic_keywords(clustered), "topic_id")
    )
    return intents.join(clustered.select("signature", "topic_id"), "signature").join(
        topic_summaries, "topic_id"
    )


def _with_embeddings(
    signatures: DataFrame, num_signatures: int, dimensions: int, num_passes: int
) -> DataFrame:
    """Add each signature's unit-length embedding as `position`."""

    def sum_vectors(vector_col: str) -> Column:
        return array(*(F.sum(col(vector_col)[i]) for i in range(dimensions))).alias(
            vector_col
        )

    def scale_vector(vector: Column | str, factor: Column) -> Column:
        return transform(vector, lambda value: value * factor)

    def explode_terms(df: DataFrame) -> DataFrame:
        """Return one row per term, using the signature if it has none (e.g. a single character)."""
        exploded = df.withColumn("term", explode_outer(terms("signature")))
        return exploded.withColumn("term", coalesce("term", "signature"))

    def embed_signatures(term_vectors: DataFrame) -> DataFrame:
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        return (
            explode_terms(signatures)
            .join(term_vectors, "term")
            .groupBy(*signatures.columns)
            .agg(sum_vectors("vector"))
            .withColumn("factor", zeroifnull(try_divide(lit(1.0), sqrt(squared_norm))))
            .select(
                *signatures.columns,
                scale_vector("vector", col("factor")).alias("position"),
            )
        )

    doc_frequency = F.count("*") / max(num_signatures, 1)
    weight = log1p(1 / doc_frequency) ** 2 / (1 + (doc_frequency / PHRASING_SHARE) ** 4)
    term_weights = stage(
        explode_terms(signatures).groupBy("term").agg(weight.alias("weight"))
    )
    random_vector = array(
        *(xxhash64(lit(i), "term") / 2.0**63 for i in range(dimensions))
    )
    vectors = term_weights.select(
        "term", scale_vector(random_vector, sqrt("weight")).alias("vector")
    )
    for _ in range(num_passes if num_signatures else 0):
        embeddings = _whiten(stage(embed_signatures(vectors)))
        term_sums = (
            explode_terms(embeddings).groupBy("term").agg(sum_vectors("position"))
        )
        weighted_vector = scale_vector("position", col("weight")).alias("vector")
        vectors = stage(
            term_sums.join(term_weights, "term").select("term", weighted_vector)
        )
    return embed_signatures(vectors)


def _whiten(embeddings: DataFrame) -> DataFrame:
    """Whiten the embeddings (equalize their variance) so the strongest topic doesn't dominate."""

    def compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            padded = np.pad(
                np.stack(batch["position"]), ((0, 0), (1, 0)), constant_values=1
            )
            products = (padded.T @ padded).ravel()
            yield pd.DataFrame({"cell": np.arange(len(products)), "product": products})

    partial_sums = embeddings.select("position").mapInPandas(
        compute_moments, "cell bigint, product double"
    )
    totals = np.array(
        [
            total
            for _, total in sorted(
                partial_sums.groupBy("cell").sum("product").collect()
            )
        ]
    )
    moments = totals.reshape(-1, round(len(totals) ** 0.5)) / totals[0]
    mean = moments[0, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    whitening_matrix = (
        eigenvectors / np.sqrt(eigenvalues.clip(min=1e-9)) @ eigenvectors.T
    )

    @pandas_udf("array<double>")
    def whiten(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ whitening_matrix))

    return embeddings.withColumn("position", whiten("position"))


def _find_topic_keywords(signatures: DataFrame) -> DataFrame:
    """Return the recurring words most specific to each topic, with at least one word per topic."""
    topic_counts = (
        signatures.select("topic_id", explode(split("signature", " ")).alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    overall_counts = topic_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    count = col("count")
    has_digit = col("word").rlike(r"\p{N}")
    order_by = [
        has_digit,
        ((count - 1) * (count / col("overall")) ** 2).desc(),
        "overall",
        "word",
    ]
    keywords = top_per_group(
        topic_counts.join(overall_counts, "word"),
        ["topic_id"],
        order_by,
        WORDS_PER_TOPIC,
    ).where((col("rank_no") == 1) | ((count > 1) & ~has_digit))
    return keywords.groupBy("topic_id").agg(
        array_join(collect_list_by_rank("word"), " ").alias("topic_words")
    )
