"""Exact reference solutions for random walks, computed with dense matrices."""

from collections.abc import Hashable, Mapping, Sequence

import numpy as np

Weights = Mapping[tuple[Hashable, Hashable], float]


def compute_pagerank(nodes: Sequence, weights: Weights, damping: float = 0.85) -> dict:
    """Compute PageRank, with uniform teleportation from dangling nodes."""
    transitions = _build_transition_matrix(nodes, weights)
    num_nodes = len(nodes)
    transitions[transitions.sum(axis=1) == 0] = 1 / num_nodes
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores, strict=True))


def compute_absorption_probability(
    weights: Weights, start: Hashable, target: Hashable, removed_node=None
) -> float:
    """Compute the probability that a walk from `start` reaches the absorbing state `target`."""
    nodes = list({start, target, *(node for edge in weights for node in edge)})
    transitions = _build_transition_matrix(
        nodes, {edge: w for edge, w in weights.items() if edge[0] != removed_node}
    )
    return np.linalg.inv(np.eye(len(nodes)) - transitions)[
        nodes.index(start), nodes.index(target)
    ]


def _build_transition_matrix(nodes: Sequence, weights: Weights) -> np.ndarray:
    index = {node: i for i, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        counts[index[source], index[target]] = weight
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
