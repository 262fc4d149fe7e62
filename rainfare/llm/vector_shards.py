"""Shard vectors with a random-projection tree so that each query searches only nearby shards.

The tree is built from a bounded sample, and its leaves are *regions*. Each region is hash-partitioned by id into as
many shards as its size requires, so dense clusters and duplicate vectors do not cause skew. Vectors whose dimension is
not the most common one in the sample go to a final region, which only queries of such dimensions search.

The number of regions a query must search depends on how clustered the vectors are. It is calibrated by running a few
probe queries against all vectors by brute force and finding the regions of their exact nearest neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from rainfare.llm.batches import Batches, cumulative_offsets, splitmix64
from rainfare.llm.projection_forest import ProjectionForest

_SAMPLES_PER_REGION = 64


def group_by_dimension(
    batch: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the vector ids and embedding matrix for each dimension."""
    return {dim: _ids_and_matrix(group) for dim, group in _split_by_dimension(batch)}


class ShardMap:
    """Maps `vectors` (`vec_id`, `embedding`) to shards. Collects at most about `max_sample` rows to the driver."""

    def __init__(self, vectors: DataFrame, shard_size: int, max_sample: int):
        sample_interval = max(
            shard_size // _SAMPLES_PER_REGION,
            math.ceil(vectors.count() / max_sample),
            1,
        )
        sample = (
            _with_sampling_hash(vectors)
            .filter(pmod("draw", lit(sample_interval)) == 0)
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
        samples_by_dim = group_by_dimension(sample)
        self._length = max(
            samples_by_dim, key=lambda dim: len(samples_by_dim[dim][0]), default=0
        )
        region_sizes = []
        if samples_by_dim:
            ids, matrix = samples_by_dim[self._length]
            self._tree = ProjectionForest(
                matrix, trees=1, leaf_size=min(_SAMPLES_PER_REGION, shard_size)
            )
            is_first_occurrence = np.bincount(
                np.unique(ids, return_index=True)[1], minlength=len(ids)
            )
            self._known_ids = [
                is_first_occurrence[members].sum() for members in self._tree.members
            ]
            region_sizes = [len(members) for members in self._tree.members]
        self._last_region = len(region_sizes)
        region_sizes.append(len(sample) - sum(region_sizes))
        self._widths = np.array(
            [
                max(math.ceil(size * sample_interval / shard_size), 1)
                for size in region_sizes
            ]
        )
        self._firsts = cumulative_offsets(self._widths)

    @property
    def shards(self) -> int:
        return int(self._firsts[-1])

    def visits_needed(
        self, vectors: DataFrame, queries: DataFrame, k: int, probes: int, recall: float
    ) -> int:
        """Estimate the minimum regions to search per query to reach `recall` at `k`, using `probes` sampled queries."""
        if self._last_region < 2:
            return 1
        is_indexed_dim = F.size("embedding") == self._length
        probe_queries = (
            _with_sampling_hash(queries.filter(is_indexed_dim))
            .orderBy("draw")
            .limit(probes)
            .toArrow()
        )
        if not len(probe_queries):
            return 1
        ids, matrix = _ids_and_matrix(probe_queries)
        region_ranks = np.argsort(
            [list(self._tree.ranked_leaves(probe)) for probe in matrix], axis=1
        )
        neighbours = self._true_neighbours(
            vectors.filter(is_indexed_dim), ids, matrix, k
        ).collect()
        return 1 + int(
            np.quantile(
                [0, *(region_ranks[row.probe, row.region] for row in neighbours)],
                recall,
                method="higher",
            )
        )

    def route(self, df: DataFrame, min_regions: int, k: int) -> DataFrame:
        """Add a `shard` column. Query rows (`visitor`) are replicated to every shard of their `min_regions` nearest
        regions, and of further regions until those selected are known to contain more than `k` ids.
        """

        def assign_shards(batches: Batches) -> Batches:
            for batch in batches:
                for dim, group in _split_by_dimension(
                    batch.filter(pc.invert(batch["visitor"]))
                ):
                    yield self._settle(group, dim == self._length)
                for dim, group in _split_by_dimension(batch.filter(batch["visitor"])):
                    yield from self._visit(group, dim == self._length, min_regions, k)

        return df.mapInArrow(
            assign_shards, df.withColumn("shard", lit(None).cast("int")).schema
        )

    def _settle(self, batch: pa.RecordBatch, is_indexed_dim: bool) -> pa.RecordBatch:
        ids, matrix = _ids_and_matrix(batch)
        regions = self._tree.homes(matrix) if is_indexed_dim else self._last_region
        id_hashes = (splitmix64(ids.view(np.uint64)) >> 1).astype(np.int64)
        return _with_shards(
            batch, self._firsts[regions] + id_hashes % self._widths[regions]
        )

    def _visit(
        self, batch: pa.RecordBatch, is_indexed_dim: bool, min_regions: int, k: int
    ) -> Batches:
        indices_by_region: dict[int, list[int]] = {}
        for index, query in enumerate(_ids_and_matrix(batch)[1]):
            for region in (
                self._nearest_regions(query, min_regions, k)
                if is_indexed_dim
                else [self._last_region]
            ):
                indices_by_region.setdefault(region, []).append(index)
        for region, indices in indices_by_region.items():
            queries = batch.take(indices)
            for shard in range(self._firsts[region], self._firsts[region + 1]):
                yield _with_shards(queries, np.full(len(indices), shard))

    def _nearest_regions(
        self, query: np.ndarray, min_regions: int, k: int
    ) -> Iterator[int]:
        num_known_ids = 0
        for num_regions, region in enumerate(self._tree.ranked_leaves(query), start=1):
            yield region
            num_known_ids += self._known_ids[region]
            if num_regions >= min_regions and num_known_ids > k:
                return

    def _true_neighbours(
        self, vectors: DataFrame, probe_ids: np.ndarray, probes: np.ndarray, k: int
    ) -> DataFrame:
        """Return the `region` of each of the `k` exact nearest neighbours of each `probe`."""

        def find_top_k_per_batch(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                ids, matrix = _ids_and_matrix(batch.sort_by("vec_id"))
                scores = np.where(
                    probe_ids[:, None] == ids,
                    -np.inf,
                    np.einsum("pj,ij->pi", probes, matrix),
                )
                top_k = np.array([_smallest_k_indices(-row, k) for row in scores])
                probe_indices = np.arange(len(probes)).repeat(top_k.shape[1])
                top_k = top_k.ravel()
                columns = {
                    "probe": probe_indices,
                    "vec_id": ids[top_k],
                    "score": scores[probe_indices, top_k],
                }
                yield pa.record_batch(
                    columns | {"region": self._tree.homes(matrix[top_k])}
                )

        rank = row_number().over(
            Window.partitionBy("probe").orderBy(desc("score"), "vec_id")
        )
        candidates = vectors.mapInArrow(
            find_top_k_per_batch, "probe long, vec_id long, score double, region long"
        )
        return (
            candidates.withColumn("rank", rank)
            .filter(col("rank") <= k)
            .select("probe", "region")
        )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values in stable order, partitioning first to avoid a full sort."""
    kth = min(k, len(values)) - 1
    candidates = np.flatnonzero(~(values > np.partition(values, kth)[kth]))
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


def _with_sampling_hash(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("draw", xxhash64("embedding", "vec_id"))


def _with_shards(batch: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    return batch.append_column("shard", pa.array(shards.astype(np.int32)))


def _split_by_dimension(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(batch["embedding"])
    return (
        (dim, batch.filter(pc.equal(dims, dim))) for dim in pc.unique(dims).to_pylist()
    )


def _ids_and_matrix(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(batch["embedding"]).to_numpy().astype(np.float64)
    return batch["vec_id"].to_numpy(), values.reshape(len(batch), -1)
