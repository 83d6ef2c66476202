"""In-memory local search that optimises the communities of one task's subgraph."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count

# Weighted adjacency map: node -> neighbour -> edge weight.
Graph = Mapping[int, Mapping[int, int]]


class CommunityPartition:
    """An assignment of nodes to communities.

    A node may represent several contracted nodes. Each pair in the same community incurs `cost`.
    """

    def __init__(
        self,
        graph: Graph,
        sizes: Mapping[int, int],
        labels: Mapping[int, int],
        cost: int,
    ):
        self._graph = graph
        self._sizes = sizes
        self._homes = dict(labels)
        self._cost = cost
        self._unused_names = count(max(labels.values()) + 1)
        self._members = defaultdict(set)
        self._totals = Counter()
        for node, community in labels.items():
            self._members[community].add(node)
            self._totals[community] += sizes[node]

    def settle(self) -> list[set[int]]:
        """Apply moves, merges and splits while the score improves, then return the communities."""
        while (
            sum(self._relocate({node}) for node in sorted(self._graph))
            or sum(
                self._relocate(set(self._members[community]))
                for community in sorted(self._members)
            )
            or sum(map(self._split, sorted(self._members)))
        ):
            pass
        return [members for members in self._members.values() if members]

    def _relocate(self, nodes: set[int]) -> bool:
        """Move nodes from one community to the best-scoring one and return whether they moved."""
        if not nodes:
            return False
        current = self._homes[min(nodes)]
        size = sum(map(self._sizes.get, nodes))
        community_weights = Counter()
        for node in nodes:
            for neighbour, weight in self._graph[node].items():
                community_weights[self._homes[neighbour]] += (
                    0 if neighbour in nodes else weight
                )
        self._totals[current] -= size
        candidates = [current, next(self._unused_names), *sorted(community_weights)]
        best = max(
            candidates,
            key=lambda target: community_weights[target]
            - self._cost * size * self._totals[target],
        )
        self._totals[best] += size
        self._members[current] -= nodes
        self._members[best] |= nodes
        self._homes.update(dict.fromkeys(nodes, best))
        return best != current

    def _split(self, community: int) -> bool:
        members = self._members[community]
        subgraph = {
            node: sorted(members & self._graph[node].keys()) for node in members
        }
        return any(
            self._relocate(component)
            for components in split_at_cut_vertices(subgraph)
            for component in components
        )


def split_at_cut_vertices(
    graph: Mapping[int, Iterable[int]],
) -> Iterator[list[set[int]]]:
    """For each cut vertex, yield the connected components that remain after removing it."""
    for node in _find_cut_vertex_candidates(graph) if graph else ():
        if (
            len(components := [set(tree) for tree in _bfs_forest(graph, without=node)])
            > 1
        ):
            yield components


def sparse_certificate(edges: Iterable[tuple[int, int]]) -> set[tuple[int, int]]:
    """Return at most 2n of the edges (a < b) on n nodes, preserving `split_at_cut_vertices`.

    Two breadth-first forests suffice, even when combined with other edges (Cheriyan, Kao and
    Thurimella, "Scan-first search and sparse certificates", 1993).
    """
    edges, certificate = set(edges), set()
    for _ in range(2):
        tree_edges = (
            edge
            for tree in _bfs_forest(build_adjacency_list(edges - certificate))
            for edge in tree.items()
        )
        certificate |= {
            (min(edge), max(edge)) for edge in tree_edges if edge[0] != edge[1]
        }
    return certificate


def build_adjacency_list(edges: Iterable[tuple[int, int]]) -> dict[int, list[int]]:
    graph = defaultdict(list)
    for a, b in sorted(edges):
        graph[a].append(b)
        graph[b].append(a)
    return graph


def _bfs_forest(
    graph: Mapping[int, Iterable[int]], without: int | None = None
) -> Iterator[dict]:
    """Yield a breadth-first tree for each connected component, as a node-to-parent mapping."""
    visited = {without}
    for root in sorted(graph):
        if root not in visited:
            parents, queue = {root: root}, [root]
            visited.add(root)
            for node in queue:
                children = [
                    neighbour for neighbour in graph[node] if neighbour not in visited
                ]
                visited.update(children)
                parents.update(dict.fromkeys(children, node))
                queue += children
            yield parents


def _find_cut_vertex_candidates(graph: Mapping[int, Iterable[int]]) -> list[int]:
    """Return the DFS root (the smallest node) and the cut vertices found by low-link values."""
    root = min(graph)
    preorder = {root: 0}
    low_link = {root: 0}
    candidates = {root}
    stack = [(root, iter(graph[root]))]
    while stack:
        node, remaining_neighbours = stack[-1]
        neighbour = next(remaining_neighbours, None)
        if neighbour in preorder:
            low_link[node] = min(low_link[node], preorder[neighbour])
        elif neighbour is not None:
            preorder[neighbour] = low_link[neighbour] = len(preorder)
            stack.append((neighbour, iter(graph[neighbour])))
        else:
            stack.pop()
            parent = stack[-1][0] if stack else root
            low_link[parent] = min(low_link[parent], low_link[node])
            if low_link[node] >= preorder[parent]:
                candidates.add(parent)
    return sorted(candidates)
