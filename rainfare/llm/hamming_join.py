"""Exact self-join of 64-bit fingerprints by Hamming distance, using sharded vantage-point trees.

The top levels of each tree are built from a bounded sample, and their leaves define the shards. Each fingerprint is
indexed in one home shard and probes the later shards within its search radius. A task builds the rest of the tree over
a shard's indexed fingerprints. The sample affects only shard balance, never which matches are found.

A smaller search radius prunes better, so the bits are split across several trees. For example, two fingerprints within
distance 4 differ by at most 1 bit in their first or second third, or else match exactly in the last third.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rainfare.llm.batches import Batches, cumulative_offsets, probe_shards, splitmix64
from rainfare.llm.vantage_tree import VantageTree

_SAMPLES_PER_SHARD = 64
_COMPARISON_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class TreeSettings:
    """Tuning options that do not affect the result. Up to about `max_sample` fingerprints are collected to the driver."""

    trees: int = 3
    shard_size: int = 50_000
    leaf_size: int = 128
    max_sample: int = 250_000


@dataclass(frozen=True)
class _ShardedTree:
    """Leaf i of `top` is hash-partitioned over shards [`edges[i]`, `edges[i + 1]`). Only hot leaves get more than one."""

    top: VantageTree
    mask: int
    reach: int
    edges: np.ndarray

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard ID, the fingerprints routed to it, and a mask marking the probe-only ones."""
        home_shards = (splitmix64(fingerprints) >> 1).astype(np.int64)
        for leaf, members in self.top.search(fingerprints, 0):
            home_shards[members] = self.edges[leaf] + home_shards[members] % (
                self.edges[leaf + 1] - self.edges[leaf]
            )
        for leaf, members in self.top.search(fingerprints, self.reach):
            for shard in range(self.edges[leaf], self.edges[leaf + 1]):
                routed_indices = members[home_shards[members] <= shard]
                yield shard, fingerprints[routed_indices], home_shards[
                    routed_indices
                ] != shard


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return edges (`one`, `other`) spanning exactly the components formed by pairs within `max_distance` bits.

    `fingerprints` must be materialized and have distinct `fingerprint` values. Each task reduces its matching pairs to
    one edge per fingerprint, so the output for a near-duplicate cluster is linear in its size rather than quadratic.
    """
    fingerprints = fingerprints.select("fingerprint")
    trees = _plan_trees(fingerprints, max_distance, settings)

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            routes = [
                route
                for tree in trees
                for route in tree.route(_fingerprints_as_uint64(batch))
            ]
            shards, shard_fingerprints, probe_masks = zip(*routes)
            yield pa.record_batch(
                {
                    "shard": np.repeat(
                        shards, [len(part) for part in shard_fingerprints]
                    ).astype(np.int32),
                    "fingerprint": np.concatenate(shard_fingerprints).view(np.int64),
                    "visitor": np.concatenate(probe_masks),
                }
            )

    routed = fingerprints.mapInArrow(
        route_batches, "shard int, fingerprint long, visitor boolean"
    )
    find_edges = partial(
        _find_shard_edges,
        trees=trees,
        max_distance=max_distance,
        leaf_size=settings.leaf_size,
    )
    return probe_shards(
        routed, int(trees[-1].edges[-1]), find_edges, "one long, other long"
    )


def _plan_trees(
    fingerprints: DataFrame, max_distance: int, settings: TreeSettings
) -> list[_ShardedTree]:
    sample_modulus = max(
        settings.shard_size // _SAMPLES_PER_SHARD,
        math.ceil(fingerprints.count() / settings.max_sample),
        1,
    )
    sampled_rows = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    ).collect()
    sample = np.sort(
        np.array([row.fingerprint for row in sampled_rows], np.int64)
    ).view(np.uint64)
    samples_per_shard = max(settings.shard_size // sample_modulus, 1)
    num_trees = min(settings.trees, max_distance + 1)
    trees = []
    first_shard = 0
    for i in range(num_trees):
        mask = 2 ** (64 * (i + 1) // num_trees) - 2 ** (64 * i // num_trees)
        # To fall outside every tree's radius, a pair must differ in at least max_distance + 1 bits in total.
        radius = (max_distance - i) // num_trees
        top = VantageTree(sample, mask, samples_per_shard)
        shard_offsets = first_shard + cumulative_offsets(
            [max(math.ceil(len(leaf) / samples_per_shard), 1) for leaf in top.leaves]
        )
        trees.append(_ShardedTree(top, mask, radius, shard_offsets))
        first_shard = shard_offsets[-1]
    return trees


def _find_shard_edges(
    held: pa.Table,
    visitors: Batches,
    trees: Sequence[_ShardedTree],
    max_distance: int,
    leaf_size: int,
) -> Batches:
    sharded_tree = next(
        tree for tree in trees if held["shard"][0].as_py() < tree.edges[-1]
    )
    indexed = np.sort(_fingerprints_as_uint64(held))
    tree = VantageTree(indexed, sharded_tree.mask, leaf_size)
    roots = np.arange(len(indexed))

    def probe_and_union(queries: np.ndarray) -> np.ndarray:
        """One neighbour of each query among the residents, or -1. All its neighbours are united with that one."""
        representatives = np.full(len(queries), -1)
        for leaf, query_indices in tree.search(queries, sharded_tree.reach):
            members = tree.leaves[leaf]
            for chunk in np.array_split(
                query_indices,
                math.ceil(len(query_indices) * len(members) / _COMPARISON_BATCH_SIZE),
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(queries[chunk, None] ^ indexed[members])
                    <= max_distance
                )
                matched_queries = chunk[matches // len(members)]
                matched_members = members[matches % len(members)]
                is_unassigned = representatives[matched_queries] < 0
                representatives[matched_queries[is_unassigned]] = matched_members[
                    is_unassigned
                ]
                _union_sets(roots, representatives[matched_queries], matched_members)
        return representatives

    probe_and_union(indexed)
    for batch in visitors:
        queries = _fingerprints_as_uint64(batch)
        neighbours = probe_and_union(queries)
        yield _links(queries[neighbours >= 0], indexed[neighbours[neighbours >= 0]])
    is_non_root = roots != np.arange(len(roots))
    yield _links(indexed[is_non_root], indexed[roots[is_non_root]])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find), leaving each set's smallest element as its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"one": left.view(np.int64), "other": right.view(np.int64)})
