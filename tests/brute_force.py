"""Single-node reference implementations for results that cannot be expressed in SQL."""

import numpy as np


def page_rank(edges, damping=0.85):
    """Return (node, out-weight, in-weight, score) rows by solving the PageRank linear system directly."""
    nodes, weights = _adjacency_matrix(edges, 0.0)
    if not nodes:
        return []
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(
        zip(
            nodes,
            map(int, out_weights[:, 0]),
            map(int, weights.sum(axis=0)),
            scores.tolist(),
            strict=True,
        )
    )


def shortest_paths(edges):
    """Return (source, target, shortest distance, direct edge weight) rows using Floyd-Warshall."""
    nodes, distances = _adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    edge_weights = {(source, target): weight for source, target, weight in edges}
    return [
        (
            nodes[row],
            nodes[column],
            float(distances[row, column]),
            edge_weights.get((nodes[row], nodes[column])),
        )
        for row, column in np.argwhere(np.isfinite(distances))
        if row != column
    ]


def _adjacency_matrix(edges, fill_value):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix
