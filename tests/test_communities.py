"""Test community detection against a brute-force check of local optimality."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from skillsift.operators.communities import find_communities
from skillsift.operators.local_search import (
    CommunityPartition,
    split_at_cut_vertices,
    build_adjacency_list,
    sparse_certificate,
)
from skillsift.queries import intents
from tests.support import (
    find_connected_components,
    jaccard,
    collect_dicts,
    session,
    run_named_query_sql,
    collect_sorted_tuples,
    write_tables,
)

NODE_PAIRS = st.sampled_from(list(combinations(range(1, 13), 2)))


def build_graph(edges):
    graph = defaultdict(dict)
    for (a, b), weight in edges.items():
        graph[a][b] = graph[b][a] = weight
    return graph


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    assert all(label == min(group) for label, group in groups.items())
    return list(groups.values())


def assert_locally_optimal(graph, groups, cost):
    def merge_gain(left, right):
        return sum(graph[a].get(b, 0) - cost for a in left for b in right)

    def find_subgraph_components(nodes):
        components = find_connected_components(
            (a, b) for a in nodes for b in nodes.intersection(graph[a])
        )
        return [*components, *({node} for node in nodes.difference(*components))]

    group_by_node = {node: group for group in groups for node in group}
    for node, group in group_by_node.items():
        rest, adjacent_groups = group - {node}, [
            group_by_node[other] for other in graph[node] if other not in group
        ]
        assert len(find_subgraph_components(group)) == 1
        assert all(
            merge_gain({node}, other) - merge_gain({node}, rest) <= 1e-6
            for other in [set(), *adjacent_groups]
        )
        assert all(merge_gain(group, other) <= 1e-6 for other in adjacent_groups)
        assert all(
            merge_gain(component, group - component) >= -1e-6
            for component in find_subgraph_components(rest)
        )


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(NODE_PAIRS, st.integers(6, 10), min_size=1), st.integers(1, 12))
def test_local_search_converges_from_any_initial_partition(edges, num_labels):
    graph = build_graph(edges)
    partition = CommunityPartition(
        graph, dict.fromkeys(graph, 1), {n: n % num_labels for n in graph}, cost=3
    )
    assert_locally_optimal(graph, partition.settle(), 3)


@given(st.sets(NODE_PAIRS), st.sets(NODE_PAIRS))
def test_union_of_sparse_certificates_preserves_cut_vertex_splits(
    left_edges, right_edges
):
    sparse_graph = build_adjacency_list(
        sparse_certificate(left_edges) | sparse_certificate(right_edges)
    )
    assert list(split_at_cut_vertices(sparse_graph)) == list(
        split_at_cut_vertices(build_adjacency_list(left_edges | right_edges))
    )


def test_converges_when_component_and_communities_exceed_region_size(spark):
    rng = Random(9)
    cliques = [range(1, 12), range(11, 22)]
    edges = {
        pair: rng.uniform(0.7, 1)
        for clique in cliques
        for pair in combinations(clique, 2)
    }
    edges |= dict.fromkeys([*pairwise(range(21, 27)), (40, 41)], 0.6)
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in edges.items()]
    )
    groups = group_nodes_by_label(
        collect_sorted_tuples(
            find_communities(edges_df, Fraction(3, 10), region_units=9)
        )
    )
    assert_locally_optimal(build_graph(edges), groups, 0.3)
    assert sorted(map(len, groups))[-2:] == [10, 11] and sum(map(len, groups)) == 28


def test_splits_two_communities_connected_by_bridge_node(spark, tmp_path, settings):
    # Synthetic requests: the bridge node is similar only to the first request in each community.
    texts = [
        f"please do now build ship {word}" for word in ("docs", "app", "site", "image")
    ]
    texts += [
        f"please do now write docs {word}" for word in ("ship", "faq", "guide", "notes")
    ]
    rows = [
        (f"s{n}", 1, text, None)
        for n, text in enumerate([*texts, "please do now ship docs"])
    ]
    sessions = [session(row[0]) for row in rows]
    results = []
    for partitions, order in (("1", 1), ("7", -1)):
        settings({"spark.sql.shuffle.partitions": partitions})
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        data_dir = tmp_path / partitions
        data = write_tables(
            data_dir, agent_sessions=sessions, user_intents=rows[::order]
        )
        communities_df = intents.intent_communities(spark, data)
        results.append(
            collect_sorted_tuples(communities_df, "session_id", "community_id")
        )
    labels = [label for _, label in results[0]]
    assert results[0] == results[1] and labels[0] != labels[4]
    assert labels[:8] == [labels[0]] * 4 + [labels[4]] * 4
    assert len(run_named_query_sql(data, "intent_groups")["group_id"].unique()) == 1


def test_intent_communities_are_locally_optimal(spark, sample_data, empty_data):
    rows = collect_dicts(intents.intent_communities(spark, sample_data))
    words = {row["signature"]: frozenset(row["signature"].split()) for row in rows}
    scores = {pair: jaccard(*map(words.get, pair)) for pair in combinations(words, 2)}
    graph = build_graph({pair: score for pair, score in scores.items() if score >= 0.6})
    assert_locally_optimal(
        graph,
        group_nodes_by_label((r["signature"], r["community_id"]) for r in rows),
        0.3,
    )
    for row in rows:
        session_ids = {
            r["session_id"] for r in rows if r["community_id"] == row["community_id"]
        }
        assert row["community_sessions"] == len(session_ids)
        assert row["priority"] == {1: "low", 2: "medium"}.get(len(session_ids), "high")
    assert intents.intent_communities(spark, empty_data).isEmpty()
