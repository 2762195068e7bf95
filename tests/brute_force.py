"""Single-machine reference implementations of the graph algorithms."""

from collections import Counter, defaultdict

import numpy as np


def nearest_sources(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nearest = {}
    for source in sources:
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            for node in frontier:
                nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            visited, hops = visited | frontier, hops + 1
    return nearest


def connected_components(edges):
    labels = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in labels:
            labels.update(dict.fromkeys(nearest_sources(edges, [node]), node))
    return labels


def bipartite_core(edges, min_left, min_right):
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = {
            (a, b)
            for a, b in edges
            if left_degrees[a] >= min_left and right_degrees[b] >= min_right
        }
        if len(remaining_edges) == len(edges):
            return remaining_edges, left_degrees, right_degrees
        edges = remaining_edges


def page_rank(edges, damping=0.85):
    index = {
        node: n
        for n, node in enumerate(
            {node for source, target, _ in edges for node in (source, target)}
        )
    }
    num_nodes = len(index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[index[source], index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return {node: ranks[n] for node, n in index.items()}
