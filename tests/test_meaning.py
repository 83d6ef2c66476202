"""Tests for semantic search and clustering. The requests written here are synthetic."""

import json
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skillsift.learning.meaning import (
    MAX_OVERLAP,
    OpeningRequests,
    find_nearest_requests,
)
from skillsift.library.front_matter import check_front_matter
from skillsift.operators import nearest
from skillsift.operators.nearest import nearest_neighbours
from skillsift.operators.staging import stage
from skillsift.proposals.by_meaning import cluster_sessions
from skillsift.queries import inputs, learning, proposals
from tests.support import (
    AS_OF,
    get_shuffled_columns,
    collect_dicts,
    session,
    read_table_rows,
    collect_sorted_tuples,
    word_set,
    write_tables,
)

# Each topic has two phrasings with no content words in common.
PARAPHRASES = {
    "pay": ("refund the invoice", "reimburse every bill"),
    "doc": ("translate the handbook", "localize every manual"),
    "key": ("rotate the secret", "renew every password"),
}


def brute_force_top_scores(vectors, words, query_idx, k):
    """Return a point's exact top-k scores among points with word overlap below `MAX_OVERLAP`."""
    scores = vectors @ vectors[query_idx]
    top_scores = []
    for idx in np.argsort(-scores):
        if len(words[query_idx] & words[idx]) < MAX_OVERLAP * len(
            words[query_idx] | words[idx]
        ):
            top_scores.append(scores[idx])
            if len(top_scores) == k:
                break
    return top_scores


@pytest.fixture(scope="module")
def openings(spark, larger_data):
    return OpeningRequests(inputs.activity(spark, larger_data, AS_OF))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = Random(7)
    ids = [f"{topic}{n:02d}" for topic in PARAPHRASES for n in range(12)]

    def make_request(id_, turn):
        name = "".join(rng.choices("bdgkvz", k=9))
        return f"{PARAPHRASES[id_[:3]][(int(id_[3:]) + turn) % 2]} of {name}"

    return write_tables(
        tmp_path_factory.mktemp("paraphrases"),
        agent_sessions=[session(id_, f"/work/{id_[:3]}") for id_ in [*ids, "mute"]],
        user_intents=[
            (id_, turn, make_request(id_, turn), None) for id_ in ids for turn in (1, 2)
        ]
        + [("mute", 1, "?!", None)],
        skill_usages=[
            (id_, "vault", 1) for id_ in ["key00", "key01", "key02", "pay00", "pay01"]
        ],
        project_checkouts=[("m1", "/work/doc", ["docs"])],
        skill_files=[("global/refund-invoice.md", "", AS_OF)],
    )


def test_paraphrases_are_nearest_neighbours(spark, planted):
    neighbours_by_session = dict(
        collect_sorted_tuples(
            learning.nearest_requests_by_meaning(spark, planted).drop("vector")
        )
    )
    assert len(neighbours_by_session) == 36
    for id_, neighbours in neighbours_by_session.items():
        neighbour_ids = {neighbour["session_id"] for neighbour in neighbours}
        assert len(neighbour_ids) == 5 and all(
            other_id[:3] == id_[:3] for other_id in neighbour_ids
        )
        assert all((int(other_id[3:]) + int(id_[3:])) % 2 for other_id in neighbour_ids)


def test_uncovered_clusters_get_draft_with_name_and_namespace(spark, planted, tmp_path):
    clusters_df = stage(
        proposals.propose_skills_by_meaning(spark, planted, str(tmp_path))
    )
    assert collect_sorted_tuples(clusters_df.drop("session_ids", "content")) == [
        ("doc00", 12, True, "high", "docs", "localize-manual"),
        ("key00", 9, False, None, None, None),
        ("pay00", 10, True, "high", "global", "refund-invoice-1"),
    ]
    assert all(
        ids == sorted(ids) and len(ids) == 12
        for (ids,) in collect_sorted_tuples(clusters_df, "session_ids")
    )
    headers = collect_sorted_tuples(
        check_front_matter(clusters_df.where("proposed")), "status", "declared_name"
    )
    assert headers == [("ok", "localize-manual"), ("ok", "refund-invoice-1")]

    (document,) = (
        json.loads(path.read_text()) for path in (tmp_path / "proposals").glob("part-*")
    )
    for topic, proposal in zip(["doc", "pay"], document["proposals"], strict=True):
        draft = proposal["suggested_content"]
        assert all(f"{phrasing} of <name>." in draft for phrasing in PARAPHRASES[topic])
        assert f"(session {topic}" in proposal["evidence"]


def test_empty_input_yields_no_neighbours_or_proposals(spark, empty_data, tmp_path):
    assert learning.nearest_requests_by_meaning(spark, empty_data).isEmpty()
    assert proposals.propose_skills_by_meaning(
        spark, empty_data, str(tmp_path)
    ).isEmpty()
    assert "Too little data" in (tmp_path / "proposals/empty.json").read_text()


def test_finds_low_overlap_neighbours_among_many_near_duplicates(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 6))
    vectors[:100] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    words = [{"same", "words", str(i)} if i < 297 else {str(i)} for i in range(300)]
    table = pa.table(
        {"id": range(300), "vector": list(vectors), "words": list(map(sorted, words))}
    )
    points_df = stage(spark.createDataFrame(table))
    result = nearest_neighbours(
        points_df, 5, Fraction(3, 10), target_recall=1, block_points=40
    )
    rows = collect_sorted_tuples(result.pairs, "id", "score")
    for i in range(297):
        scores = sorted((score for id_, score in rows if id_ == i), reverse=True)
        assert scores == pytest.approx(brute_force_top_scores(vectors, words, i, 5))
    assert len(rows) == 297 * 3 + 3 * 5


def test_vectors_are_shuffled_once_and_tile_size_does_not_affect_results(
    spark, settings, written_plans, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors = np.random.default_rng(2).normal(size=(600, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = {
        "id": range(600),
        "vector": list(vectors),
        "words": [[str(i)] for i in range(600)],
    }
    points_df = stage(spark.createDataFrame(pa.table(table)))

    def search():
        result = nearest_neighbours(points_df, 5, Fraction(3, 10), block_points=16)
        return collect_sorted_tuples(result.pairs, "id", "neighbour")

    pairs = search()
    exact_neighbours = np.argsort(-vectors @ vectors.T)[:, 1:6]
    assert (
        len(pairs) == 3_000
        and sum(j in exact_neighbours[i] for i, j in pairs) >= 0.97 * 3_000
    )
    assert (
        sum("vector" in columns for columns in get_shuffled_columns(written_plans)) == 1
    )
    monkeypatch.setattr(nearest, "_BLOCKS_PER_TILE", 2)
    assert search() == pairs


def test_neighbours_match_exact_search_and_scores_separate_domains(openings):
    neighbours_df, metrics = find_nearest_requests(openings)
    assert metrics["recall"] >= 0.95 and metrics["field_separation"] >= 0.9
    rows = collect_dicts(neighbours_df)
    texts = dict(collect_sorted_tuples(openings.activity.recent_openings))
    assert {row["session_id"] for row in rows} == {
        id_ for id_ in texts if word_set(texts[id_])
    }
    vectors = np.array([row["vector"] for row in rows])
    words = [word_set(texts[row["session_id"]]) for row in rows]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)

    hits = []
    index_by_session = {row["session_id"]: i for i, row in enumerate(rows)}
    for i, row in enumerate(rows):
        neighbour_indices = [
            index_by_session[neighbour["session_id"]] for neighbour in row["neighbours"]
        ]
        scores = [neighbour["score"] for neighbour in row["neighbours"]]
        assert len(set(neighbour_indices)) == 5 and scores == sorted(
            scores, reverse=True
        )
        assert np.allclose(scores, vectors[neighbour_indices] @ vectors[i])
        assert all(
            len(words[i] & words[j]) < 0.3 * len(words[i] | words[j])
            for j in neighbour_indices
        )
        kth_score = brute_force_top_scores(vectors, words, i, 5)[-1]
        hits += [score >= kth_score - 1e-6 for score in scores]
    assert np.mean(hits) >= 0.95


def test_cluster_count_is_low_and_domain_purity_is_high(openings, larger_data):
    domain_by_session, clusters = {}, {}
    for row in sorted(
        read_table_rows(larger_data, "skill_usages"), key=lambda row: row["skill_name"]
    ):
        if "." in row["skill_name"]:
            domain_by_session.setdefault(
                row["session_id"], row["skill_name"].partition(".")[0]
            )
    for cluster_id, id_ in collect_sorted_tuples(
        cluster_sessions(openings), "group_id", "session_id"
    ):
        clusters.setdefault(cluster_id, Counter()).update(
            [domain_by_session[id_]] if id_ in domain_by_session else []
        )
    majority_count = sum(
        max(counts.values(), default=0) for counts in clusters.values()
    )
    assert majority_count / sum(counts.total() for counts in clusters.values()) >= 0.85
    assert openings.session_count >= 20 * len(clusters)
