from itertools import pairwise
from random import Random

import pytest

from skillsift.operators.components import REMAINDER_EDGES, connected_components
from tests.support import find_connected_components, create_df, collect_sorted_tuples


@pytest.mark.parametrize("remainder_edges", [0, 100, REMAINDER_EDGES])
def test_finds_components_of_path_star_and_random_graphs(spark, remainder_edges):
    rng = Random(0)
    edges = [
        *pairwise(f"chain{number}" for number in range(300)),
        *(("hub", f"spoke{number}") for number in range(300)),
        *((f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)),
        ("alone", "alone"),
        ("", "😀"),
        ("😀", ""),
    ]
    labels = collect_sorted_tuples(
        connected_components(
            create_df(spark, "a string, b string", edges), remainder_edges
        )
    )

    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(labels) == sum(map(len, nodes_by_component.values()))
