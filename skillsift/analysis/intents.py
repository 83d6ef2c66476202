"""Detect recurring intents by exact and near-duplicate matching.

Intents are compared by their signature, the set of their words. Identical signatures are
aggregated first, so the similarity search processes each one only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    split,
    struct,
    trim,
    when,
)

from skillsift.analysis.activity import (
    PRIORITY_REPEATS,
    SHORT_INTENT_LENGTH,
    SessionActivity,
    priority,
)
from skillsift.functions.text import signature, squeezed, trigrams
from skillsift.library.catalog import MANAGEMENT_SKILL
from skillsift.operators.communities import find_communities
from skillsift.operators.components import connected_components
from skillsift.operators.minhash import find_earlier_matches, approx_similar_pairs
from skillsift.operators.ranking import first_per_group, rank_all
from skillsift.operators.similarity import assign_set_ids, similar_pairs, spanning_links
from skillsift.operators.staging import stage

SIMILARITY_THRESHOLD = Fraction(3, 5)
# An intent belongs in a community if its mean similarity to the members exceeds this threshold.
COHESION_THRESHOLD = Fraction(3, 10)
MIN_PATTERN_SESSIONS = PRIORITY_REPEATS["medium"]
MIN_PURPOSES_TO_SPLIT = 2
MIN_TRIGRAMS = 10


def with_signature(intents: DataFrame) -> DataFrame:
    """Add a `signature` column, dropping intents that contain no words."""
    has_word = col("intent_text").rlike(r"[\p{L}\p{N}]")
    return intents.where(has_word).withColumn("signature", signature("intent_text"))


def repeated_intents(activity: SessionActivity) -> DataFrame:
    """Count distinct sessions per project and intent signature."""
    return (
        with_signature(activity.eligible_intents.where(col("project").isNotNull()))
        .groupBy("project_name", "signature")
        .agg(
            count_distinct("session_id").alias("session_count"),
            priority(count_distinct("session_id")).alias("priority"),
            F.min("intent_text").alias("example_text"),
            F.max("started_at").alias("last_seen_at"),
        )
    )


def similar_intents(
    activity: SessionActivity, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of similar signatures that span more than one session."""
    signatures = assign_set_ids(
        with_signature(activity.eligible_intents)
        .groupBy("signature")
        .agg(
            count_distinct("session_id").alias("sessions"),
            F.min("session_id").alias("session"),
        )
    )
    pairs = _order_pairs_by_signature(
        similar_pairs(_with_tokens(signatures), threshold), signatures
    )
    in_multiple_sessions = (greatest("a.sessions", "b.sessions") > 1) | (
        col("a.session") != col("b.session")
    )
    return pairs.where(in_multiple_sessions).select(
        "signature_a",
        "signature_b",
        "similarity",
        col("a.sessions").alias("sessions_a"),
        col("b.sessions").alias("sessions_b"),
    )


def find_similar_intents_approx(
    user_intents: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find similar signature pairs across the full history, excluding short intents.

    The search is approximate and may miss a few pairs.
    """
    long_intents = user_intents.where(length(trim("intent_text")) > SHORT_INTENT_LENGTH)
    signatures = assign_set_ids(
        with_signature(long_intents).select("signature").distinct()
    )
    pairs = approx_similar_pairs(
        _with_tokens(signatures), threshold, spelling="signature"
    )
    pair_columns = ["signature_a", "signature_b"]
    return pairs.select(
        least(*pair_columns), greatest(*pair_columns), "similarity"
    ).toDF(*pair_columns, "similarity")


def with_connected_component(
    signatures: DataFrame,
    scope: Sequence[str] = (),
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Label distinct signatures with their connected `component` in the similarity graph."""
    nodes = assign_set_ids(signatures)
    labels = connected_components(spanning_links(_with_tokens(nodes), threshold, scope))
    return nodes.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        *signatures.columns, coalesce("component", "id").alias("component")
    )


def build_intent_components(activity: SessionActivity) -> DataFrame:
    """Materialize the eligible intents that contain words, adding `signature` and `component`."""
    columns = [
        "session_id",
        "turn_index",
        "intent_text",
        "machine",
        "project",
        "project_name",
    ]
    intents = stage(with_signature(activity.eligible_intents.select(*columns)))
    return stage(
        intents.join(
            with_connected_component(intents.select("signature").distinct()),
            "signature",
        )
    )


def find_work_patterns(intent_components: DataFrame) -> DataFrame:
    """Filter the output of `build_intent_components` to components that span multiple sessions.

    Adds `group_id`, `group_sessions` and `priority`.
    """
    groups = intent_components.groupBy("component").agg(
        F.min("signature").alias("group_id"),
        count_distinct("session_id").alias("group_sessions"),
    )
    recurring = stage(groups.where(col("group_sessions") >= MIN_PATTERN_SESSIONS))
    return intent_components.join(recurring, "component").withColumn(
        "priority", priority("group_sessions")
    )


def detect_intent_communities(
    activity: SessionActivity, cohesion: Fraction = COHESION_THRESHOLD
) -> DataFrame:
    """Return eligible intents with their `signature`, community and community session count.

    Unlike with connected components, a single bridging intent or chain isn't enough to merge groups.
    """
    intents = with_signature(activity.eligible_intents)
    intents = stage(intents.select("session_id", "turn_index", "signature"))
    ranked = rank_all(intents.select("signature").distinct(), ["signature"])
    signatures = stage(ranked.toDF("id", "signature"))
    labels = find_communities(
        similar_pairs(_with_tokens(signatures), SIMILARITY_THRESHOLD), cohesion
    )
    community_ids = labels.toDF("id", "first").join(
        signatures.toDF("first", "community_id"), "first"
    )
    communities = signatures.join(community_ids, "id", "left").select(
        "signature", coalesce("community_id", "signature").alias("community_id")
    )
    members = stage(intents.join(stage(communities), "signature"))
    session_count = count_distinct("session_id")
    community_stats = members.groupBy("community_id").agg(
        session_count.alias("community_sessions"),
        priority(session_count).alias("priority"),
    )
    return members.join(stage(community_stats), "community_id").select(
        *intents.columns, *community_stats.columns
    )


def infer_skill_placement(patterns: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Choose a skill placement for each group returned by `find_work_patterns`.

    Use a namespace if a majority of the group's sessions declare it, and global otherwise.
    """
    declared_namespaces = checkouts.select(
        "machine",
        "project",
        explode(array_distinct(array_compact("namespaces"))).alias("best_namespace"),
    )
    namespace_counts = (
        patterns.groupBy("group_id", "machine", "project")
        .agg(count_distinct("session_id").alias("sessions"))
        .join(declared_namespaces, ["machine", "project"])
        .groupBy("group_id", "best_namespace")
        .agg(F.sum("sessions").alias("declaring_sessions"))
    )
    top_namespaces = first_per_group(
        namespace_counts, ["group_id"], [desc("declaring_sessions"), "best_namespace"]
    )
    has_majority = 2 * col("declaring_sessions") > col("group_sessions")
    return (
        patterns.groupBy("group_id", "group_sessions")
        .agg(count_distinct("project_name").alias("project_count"))
        .join(top_namespaces, "group_id", "left")
        .fillna({"declaring_sessions": 0})
        .withColumn("placement", when(has_majority, "namespace").otherwise("global"))
    )


def namespace_or_global() -> Column:
    """Return the target namespace, or 'global', for a row from `infer_skill_placement`."""
    return when(col("placement") == "namespace", col("best_namespace")).otherwise(
        "global"
    )


def split_candidates(activity: SessionActivity) -> DataFrame:
    """Count each skill's purposes, defined as recurring clusters of opening intents."""
    usages = activity.skill_uses.where(col("skill_name") != MANAGEMENT_SKILL)
    opening_intents = with_signature(
        usages.join(activity.recent_openings, "session_id")
    )
    purpose_stats = (
        with_connected_component(
            opening_intents.groupBy("skill_name", "signature").count(), ["skill_name"]
        )
        .groupBy("skill_name", "component")
        .agg(F.sum("count").alias("sessions"))
        .where(col("sessions") >= MIN_PATTERN_SESSIONS)
        .groupBy("skill_name")
        .agg(
            count("*").alias("purpose_count"),
            F.max("sessions").alias("largest_purpose"),
        )
    )
    return (
        usages.groupBy("skill_name")
        .agg(
            count("*").alias("session_count"),
            count_distinct("project_name").alias("project_count"),
        )
        .join(purpose_stats, "skill_name", "left")
        .fillna(0, ["purpose_count", "largest_purpose"])
        .withColumn("is_candidate", col("purpose_count") >= MIN_PURPOSES_TO_SPLIT)
    )


def match_earlier_requests(
    activity: SessionActivity, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match qualifying sessions to an earlier one in their project with a similar opening intent.

    Intents are compared by character trigrams. Only the first session with a given text enters the
    similarity search; later exact duplicates are matched directly to that session.
    """
    dedup_keys = ["project_name", "text"]
    sessions = stage(
        activity.qualifying.where(col("project").isNotNull())
        .join(activity.recent_openings, "session_id")
        .select(
            "project_name",
            squeezed("intent_text").alias("text"),
            struct("started_at", "session_id").alias("arrival"),
        )
    )
    unique_texts = assign_set_ids(
        sessions.groupBy(*dedup_keys)
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("tokens", trigrams("text"))
        .where(array_size("tokens") >= MIN_TRIGRAMS)
    )
    earliest_sessions = unique_texts.select(
        "id", *dedup_keys, col("arrival.session_id").alias("earlier_session_id")
    )
    exact_duplicates = (
        sessions.join(earliest_sessions, dedup_keys)
        .select("arrival.session_id", "project_name", "earlier_session_id", lit(1.0))
        .where(col("session_id") != col("earlier_session_id"))
    )
    near_duplicates = (
        find_earlier_matches(unique_texts, threshold, ["project_name"])
        .join(
            unique_texts.select(col("id").alias("id_a"), "arrival.session_id"), "id_a"
        )
        .join(earliest_sessions.withColumnRenamed("id", "id_b"), "id_b")
        .select("session_id", "project_name", "earlier_session_id", "similarity")
    )
    return near_duplicates.union(exact_duplicates)


def _with_tokens(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("tokens", split("signature", " "))


def _order_pairs_by_signature(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Attach each pair's signature rows as the structs `a` and `b`, ordered by signature."""
    extra_columns = [
        name for name in signatures.columns if name not in ("id", "signature")
    ]
    signature_lookup = signatures.select("id", struct("signature", *extra_columns))
    return (
        pairs.join(signature_lookup.toDF("id_a", "one"), "id_a")
        .join(signature_lookup.toDF("id_b", "other"), "id_b")
        .withColumns({"a": least("one", "other"), "b": greatest("one", "other")})
        .withColumns(
            {"signature_a": col("a.signature"), "signature_b": col("b.signature")}
        )
    )
