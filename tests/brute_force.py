"""Brute-force reference implementations for validating the graph jobs."""

from collections.abc import Hashable, Iterable

import numpy as np


def components_of(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return components


def stationary_distribution(
    nodes: list[int], weights: dict[tuple[int, int], int], damping: float
) -> dict[int, float]:
    """Approximate the random walk's stationary distribution using a high power of the dense transition matrix."""
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))
