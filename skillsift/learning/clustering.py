"""K-means clustering over feature vectors with a bounded number of dimensions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skillsift.operators.ranking import top_ranked
from skillsift.operators.staging import stage

_SEED = 7
_TOLERANCE = 0.005


def build_hashed_vectors(
    df: DataFrame,
    key: str,
    feature: str,
    value: str,
    exact_dims: int = 32,
    hashed_dims: int = 32,
) -> DataFrame:
    """Build a `position` vector of fixed size `exact_dims + hashed_dims` for each key.

    The features with the largest sums of squares get a dedicated dimension. The rest are mapped to
    the hashed dimensions by signed feature hashing, which preserves squared distances in
    expectation (Weinberger et al., "Feature hashing", 2009). Identical inputs produce identical
    vectors.
    """
    weights = df.groupBy(feature).agg(F.sum(F.pow(value, 2)).alias("weight"))
    top_features = top_ranked(
        weights, [F.round("weight", 6).desc(), feature], exact_dims
    )
    rank = col("rank_no")
    feature_hash = xxhash64(feature)
    dim = coalesce(rank - 1, exact_dims + pmod(feature_hash, lit(hashed_dims))).cast(
        "int"
    )
    signed_value = when(rank.isNull() & (feature_hash < 0), -col(value)).otherwise(
        col(value)
    )
    # Sum as decimals so the result doesn't depend on row order.
    total = F.sum(signed_value.cast("decimal(28, 12)")).cast("double")
    coordinates = (
        df.join(broadcast(top_features), feature, "left")
        .groupBy(key, dim.alias("dimension"))
        .agg(total.alias("total"))
        .groupBy(key)
        .agg(
            map_from_entries(collect_list(struct("dimension", "total"))).alias("totals")
        )
    )
    dims = sequence(lit(0), lit(exact_dims + hashed_dims - 1))
    vector = transform(dims, lambda i: coalesce(col("totals")[i], lit(0.0)))
    return coordinates.select(key, vector.alias("position"))


def with_cluster(
    df: DataFrame, features_col: str, num_clusters: int, output_col: str
) -> DataFrame:
    """Replace `features_col` with `output_col`, a cluster ID less than `num_clusters`.

    `features_col` must be a numeric array. Identical vectors are assigned to the same cluster.
    """
    df = stage(df)
    # Spark's k-means needs at least two distinct points, and at least one per cluster.
    num_clusters = df.select(features_col).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return df.withColumn(output_col, lit(0).cast("bigint")).drop(features_col)
    vectors = df.withColumn(features_col, array_to_vector(features_col))
    k_means = KMeans(
        k=num_clusters,
        featuresCol=features_col,
        predictionCol=output_col,
        seed=_SEED,
        tol=_TOLERANCE,
    )
    clustered = k_means.fit(vectors).transform(vectors)
    return clustered.withColumn(output_col, col(output_col).cast("bigint")).drop(
        features_col
    )
