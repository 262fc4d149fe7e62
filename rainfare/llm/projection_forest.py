"""An in-memory forest of random-projection trees over a single task's vectors (Dasgupta and Freund, 2008)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The NumPy call overhead of visiting one more leaf costs at least as much as multiplying this many values in one call.
_VALUES_PER_LEAF = 4096


class _Split(NamedTuple):
    number: int
    direction: np.ndarray
    threshold: float
    below: int
    above: int


class ProjectionForest:
    """An index whose trees recursively bisect the vectors along the direction between two randomly chosen ones.

    An extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to nearest neighbour
    search (Bachrach et al., 2014). Identical vectors always share a leaf, even if it exceeds `leaf_size`.
    `members` holds the vector indices of each leaf.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int):
        self._largest = np.abs(vectors).max()
        self._radius = np.linalg.norm(vectors / self._largest, axis=1).max()
        points = self._on_sphere(vectors)
        self.members: list[np.ndarray] = []
        self._nodes: list[_Split | int] = []
        rng = np.random.default_rng(0)
        self._roots = [
            self._grow(points, np.arange(len(points)), leaf_size, rng)
            for _ in range(trees)
        ]
        self._directions = np.array(
            [node.direction for node in self._nodes if isinstance(node, _Split)]
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each new vector to a leaf of the first tree and return the leaf ids."""
        points = self._on_sphere(vectors)
        leaf_ids = np.empty(len(vectors), np.int64)
        stack = [(self._roots[0], np.arange(len(points)))]
        while stack:
            node_id, indices = stack.pop()
            if not isinstance(node := self._nodes[node_id], _Split):
                leaf_ids[indices] = node
            elif len(indices):
                is_above = (
                    np.einsum("ij,j->i", points[indices], node.direction)
                    > node.threshold
                )
                stack += [
                    (node.below, indices[~is_above]),
                    (node.above, indices[is_above]),
                ]
        return leaf_ids

    def leaves(self, query: np.ndarray, expected: int = 1) -> Iterator[np.ndarray]:
        """Yield the vector indices of each leaf, in `ranked_leaves` order."""
        return (
            self.members[leaf_id] for leaf_id in self.ranked_leaves(query, expected)
        )

    def ranked_leaves(self, query: np.ndarray, expected: int = 1) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        All trees share one priority queue. A subtree's priority is the sum of squared distances from the query to the
        hyperplanes crossed to reach it. If the `expected` number of leaves to visit is large, the query is projected
        onto all directions up front, which is cheaper and gives the same order.
        """
        point = np.append(query / np.abs(query).max(), 0)
        point = (point / np.linalg.norm(point)).astype("f4")
        precompute = (
            expected > len(self._roots)
            and 0 < self._directions.size <= expected * _VALUES_PER_LEAF
        )
        projections = (
            np.vecdot(self._directions, point).tolist() if precompute else None
        )
        queue = [(0.0, root) for root in self._roots]
        while queue:
            priority, node_id = heapq.heappop(queue)
            while isinstance(node := self._nodes[node_id], _Split):
                split_id, direction, threshold, below, above = node
                margin = (
                    projections[split_id] if precompute else float(direction.dot(point))
                ) - threshold
                node_id, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (priority + margin * margin, far_child))
            yield node

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere. Those with a larger norm than every indexed vector can fall outside it."""
        scaled = (
            vectors.clip(-self._largest, self._largest) / self._largest / self._radius
        )
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]).astype("f4")

    def _grow(
        self,
        points: np.ndarray,
        indices: np.ndarray,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> int:
        node = None
        if len(indices) > leaf_size:
            node_points = points[indices]
            pivot = node_points[rng.integers(len(node_points))]
            non_pivot_indices = np.flatnonzero((node_points != pivot).any(axis=1))
            if len(non_pivot_indices):
                direction = (node_points[rng.choice(non_pivot_indices)] - pivot).astype(
                    "f8"
                )
                direction = (direction / np.linalg.norm(direction)).astype("f4")
                projections = np.einsum("ij,j->i", node_points, direction)
                # Free these before recursing, or every level would keep its copy of the points in memory.
                del node_points, pivot, non_pivot_indices
                unique_projections = np.unique(projections)
                if len(unique_projections) > 1:
                    median_pair = unique_projections[
                        len(unique_projections) // 2 - 1 :
                    ][:2]
                    is_above = projections > median_pair[0]
                    children = [
                        self._grow(points, indices[mask], leaf_size, rng)
                        for mask in (~is_above, is_above)
                    ]
                    node = _Split(
                        len(self._nodes) - len(self.members),
                        direction,
                        float(median_pair.mean()),
                        *children,
                    )
        if node is None:
            node = len(self.members)
            self.members.append(indices)
        self._nodes.append(node)
        return len(self._nodes) - 1
