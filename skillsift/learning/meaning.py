"""Vectors for what requests mean, learned from their wording alone, and searches among them.

Words that keep the same company mean similar things. Each word is described by how much more often
than by chance it meets each of a fixed number of anchor words within a few turns of a session, and
these profiles are reduced to their main directions (Levy and Goldberg, "Neural word embedding as
implicit matrix factorization", 2014). That also ties together synonyms and languages, which never
share a request. Only the anchors' own profiles are gathered in one place. A request is the sum of
its words, of which those that usually name a task count most, and identifiers not at all.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    log,
    lower,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.analysis.coverage import COMMON_SHARE
from skillsift.functions.text import word_set
from skillsift.learning.evaluation import EvaluationResult, log_scores
from skillsift.learning.templates import mine_templates, extract_content_words
from skillsift.operators.collecting import collect_list_by_rank, coalesce_to_empty
from skillsift.operators.nearest import (
    as_lists,
    as_matrix,
    closest_centres,
    nearest_neighbours,
    sample_vectors,
)
from skillsift.operators.ranking import top_per_group, top_ranked
from skillsift.operators.sieve import bitmap_prefilter
from skillsift.operators.similarity import assign_set_ids
from skillsift.operators.staging import allow_skew_join, stage, stage_with_count
from skillsift.session import ship_package

EMBEDDING_DIM = 64
NUM_NEIGHBOURS = 5

# Requests that share this much of their words are already found by their wording.
MAX_OVERLAP = Fraction(3, 10)

# Two groups of requests are one kind of work if their members score this on average.
CLUSTER_SIMILARITY_THRESHOLD = 0.7

# There may always be so many kinds, and more as long as they average so many sessions.
_BASE_CLUSTER_LIMIT = 25
_SESSIONS_PER_CLUSTER = 20

_NUM_ANCHORS = 1_024
_COOCCURRENCE_WINDOW_TURNS = 16
_MIN_WEIGHT = 0.05
_SAMPLE_SIZE = 2_000
_MAX_CLUSTERING_SAMPLES = 8


class OpeningRequests:
    """The opening requests of the recent sessions, as far as they have a word.

    `points` has one row for each different text: an `id`, its `words`, `template`, `task` and
    `vector`. `sessions` gives each session_id the `id` of its text.
    """

    def __init__(self, activity: SessionActivity):
        intents = activity.tables.user_intents
        templates = mine_templates(intents)
        openings = stage(
            activity.recent_openings.where(array_size(word_set("intent_text")) > 0)
        )
        likely = bitmap_prefilter(templates, openings, ["intent_text"])
        texts = stage(
            likely.join(openings.select("intent_text").distinct(), "intent_text")
        )
        vectors = embed_templates(
            texts, train_word_embeddings(intents.join(templates, "intent_text"))
        )
        self.activity = activity
        self.points = assign_set_ids(
            texts.join(allow_skew_join(vectors), "template").withColumn(
                "words", word_set("intent_text")
            )
        )
        self.sessions, self.session_count = stage_with_count(
            openings.join(self.points, "intent_text").select("session_id", "id")
        )


def train_word_embeddings(requests: DataFrame) -> DataFrame:
    """(word, vector) for rows (session_id, turn_index, template, task). Length is weight."""
    ship_package(requests.sparkSession)

    def union(words: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_list(words))))

    passages, total = stage_with_count(
        requests.groupBy(
            "session_id", ceil(col("turn_index") / _COOCCURRENCE_WINDOW_TURNS)
        )
        .agg(
            union(extract_content_words("template")).alias("words"),
            union(split("task", "-")).alias("named"),
        )
        .select("words", "named")
        .distinct()
    )
    used = passages.withColumn("word", explode("words"))
    names_task = avg(array_contains("named", col("word")).cast("int"))
    weight = greatest(names_task, lit(_MIN_WEIGHT)).alias("weight")
    uses = stage(used.groupBy("word").agg(F.count("*").alias("uses"), weight))
    anchors = top_ranked(
        uses, [(col("uses") * col("weight")).desc(), "word"], _NUM_ANCHORS
    )
    anchor = (col("rank_no") - 1).alias("anchor")
    anchors = broadcast(
        anchors.select("word", anchor, col("uses").alias("anchor_uses"))
    )

    met = col("count")
    # Few meetings prove little, however unlikely they were.
    affinity = log(met / col("uses") * total / col("anchor_uses")) * met / (met + 1)
    profiles = stage(
        used.join(anchors, "word")
        .select("anchor", "anchor_uses", explode("words").alias("word"))
        .groupBy("word", "anchor", "anchor_uses")
        .count()
        .join(uses, "word")
        .select("word", "anchor", affinity.alias("affinity"))
        .where(col("affinity") > 0)
    )
    own = profiles.join(anchors.select("word", col("anchor").alias("row")), "word")
    directions = _top_eigenvectors(own.drop("word").toArrow())

    @arrow_udf("array<double>")
    def project(profile: pa.Array) -> pa.Array:
        dense = np.zeros((len(profile), _NUM_ANCHORS))
        columns, values = profile.flatten().flatten()
        dense[pc.list_parent_indices(profile), columns] = values
        return as_lists(_l2_normalize(dense @ directions))

    return stage(
        profiles.groupBy("word")
        .agg(collect_list(struct("anchor", "affinity")).alias("profile"))
        .select("word", project("profile").alias("direction"))
        .join(uses, "word")
        .select(
            "word", transform("direction", lambda x: x * col("weight")).alias("vector")
        )
    )


def embed_templates(templates: DataFrame, words: DataFrame) -> DataFrame:
    """(template, vector) of length 1. One without a known word gets a direction of its own."""

    def plus(total: Column, part: Column) -> Column:
        return zip_with(total, part["vector"], lambda so_far, more: so_far + more)

    part = when(col("vector").isNotNull(), struct("word", "vector"))
    axes = sequence(lit(1), lit(EMBEDDING_DIM))
    faint = transform(axes, lambda axis: xxhash64(axis, lower("template")) / 2.0**80)
    squares = aggregate("sum", lit(0.0), lambda total, value: total + value * value)
    return (
        templates.select("template")
        .distinct()
        .withColumn("word", explode_outer(extract_content_words("template")))
        .join(words, "word", "left")
        .groupBy("template")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .withColumn("sum", aggregate("parts", faint, plus))
        # The generator keeps the length from being worked out again for every element.
        .withColumn("length", explode(array(sqrt(squares))))
        .select(
            "template", transform("sum", lambda x: x / col("length")).alias("vector")
        )
    )


def find_nearest_requests(
    openings: OpeningRequests, count: int = NUM_NEIGHBOURS
) -> EvaluationResult:
    """(session_id, vector, neighbours): the sessions that open most alike in other words.

    Equal openings are searched once. The scores are the `recall` against exact search, and
    `field_separation`: how often a pair of one field outscores a pair of different fields.
    """
    points = openings.points.select("id", "vector", "words")
    sessions = openings.sessions
    found = nearest_neighbours(points, count, MAX_OVERLAP)
    envoys = top_per_group(sessions, ["id"], ["session_id"], count).select(
        "id", "session_id"
    )
    offers = found.pairs.drop("rank_no").join(
        allow_skew_join(envoys.withColumnRenamed("id", "neighbour")), "neighbour"
    )
    lists = (
        top_per_group(offers, ["id"], [desc("score"), "session_id"], count)
        .groupBy("id")
        .agg(collect_list_by_rank(struct("session_id", "score")).alias("neighbours"))
    )
    result = stage(sessions.join(allow_skew_join(lists), "id", "left")).join(
        points, "id"
    )
    scores = {
        "recall": found.recall,
        "field_separation": _measure_namespace_separation(openings),
    }
    return EvaluationResult(
        result.select("session_id", "vector", coalesce_to_empty("neighbours")),
        log_scores("search by meaning", scores),
    )


def cluster_opening_requests(openings: OpeningRequests) -> DataFrame:
    """The `points` with a `kind`, the number of their closest centre.

    Centres come from merging the most alike groups of a sample. Further samples are drawn from what
    fits no centre yet, so rare kinds are found too and their number needn't be known.
    """
    points = strays = openings.points
    allowed = max(_BASE_CLUSTER_LIMIT, openings.session_count // _SESSIONS_PER_CLUSTER)
    centres = np.zeros((0, EMBEDDING_DIM))
    for _ in range(_MAX_CLUSTERING_SAMPLES):
        sample = sample_vectors(strays, _SAMPLE_SIZE).reshape(-1, EMBEDDING_DIM)
        centres = np.vstack(
            [centres, _compute_centroids(sample, allowed - len(centres))]
        )
        closest = closest_centres(points, centres, 1)
        if len(sample) < _SAMPLE_SIZE or len(centres) == allowed:
            break
        strays = stage(strays.where(closest["top"] < CLUSTER_SIMILARITY_THRESHOLD))
    return points.withColumn("kind", closest["cells"][0])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


def _top_eigenvectors(cells: pa.Table) -> np.ndarray:
    affinities = np.zeros((_NUM_ANCHORS, _NUM_ANCHORS))
    affinities[cells["row"].to_numpy(), cells["anchor"].to_numpy()] = cells["affinity"]
    return np.linalg.eigh(affinities).eigenvectors[:, : -EMBEDDING_DIM - 1 : -1]


def _compute_centroids(vectors: np.ndarray, allowed: int) -> np.ndarray:
    """Average-linkage clustering, which goes on below `SAME_KIND` only to get down to `allowed`.

    Groups that are each other's best match can all be merged at once.
    """
    sums = vectors.copy()
    sizes = np.ones((len(vectors), 1))
    while len(sums) > 1:
        means, groups = sums / sizes, np.arange(len(sums))
        scores = (means @ means.T).round(9)
        np.fill_diagonal(scores, -np.inf)
        match = scores.argmax(axis=1)
        top = scores.max(axis=1)
        is_due = ((match[match] == groups) & (top >= CLUSTER_SIMILARITY_THRESHOLD)) | (
            top == 1
        )
        leaving = groups[
            is_due & (match < groups) & ~(is_due & (match < groups))[match]
        ]
        if not len(leaving):
            if len(sums) <= allowed:
                break
            leaving = groups[[top.argmax()]]
        for totals in (sums, sizes):
            np.add.at(totals, match[leaving], totals[leaving])
        sums = np.delete(sums, leaving, 0)
        sizes = np.delete(sizes, leaving, 0)
    return _l2_normalize(sums)


def _measure_namespace_separation(openings: OpeningRequests) -> float | None:
    """Measured on a sample, over its pairs that share no uncommon word.

    A session's field is the namespace of the first by name of its skills that have one.
    """
    activity = openings.activity
    sessions = openings.sessions.join(openings.points, "id")
    most = activity.sessions.count() * COMMON_SHARE
    counts = sessions.select(explode("words").alias("word")).groupBy("word").count()
    common = {word for word, _ in counts.where(col("count") > float(most)).collect()}
    drawn = (
        activity.recent.skill_usages.where(col("skill_name").contains("."))
        .groupBy("session_id")
        .agg(substring_index(F.min("skill_name"), ".", 1).alias("field"))
        .join(openings.sessions, "session_id")
        .select("id", "field", xxhash64("session_id").alias("lot"))
        .orderBy("lot")
        .limit(_SAMPLE_SIZE // 2)
    )
    sample = openings.points.join(broadcast(drawn), "id")
    sample = sample.select("lot", "field", "words", "vector").toArrow().sort_by("lot")
    words = [set(its) - common for its in sample["words"].to_pylist()]
    one, other = np.triu_indices(len(words), 1)
    is_apart = np.array(
        [words[a].isdisjoint(words[b]) for a, b in zip(one, other)], bool
    )
    fields = sample["field"].to_numpy()
    vectors = as_matrix(sample["vector"])
    scores = (vectors @ vectors.T)[one, other]
    is_same = fields[one] == fields[other]
    same = scores[is_apart & is_same]
    different = np.sort(scores[is_apart & ~is_same])
    if not (len(same) and len(different)):
        return None
    return float(np.searchsorted(different, same).mean() / len(different))
