"""Approximate nearest neighbour search by inner product, using random-projection forests and exact reranking.

A single tree partitions the vectors into shards of bounded size, and each query is routed to its nearest shards.
Each task builds a forest over its shard and streams the queries through it. The per-shard results are then merged.

The number of leaves to search depends on the data, so each task calibrates it: it runs a brute-force search for a
sample of queries and picks the smallest number of leaves that reaches the target recall.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    lit,
    row_number,
    xxhash64,
)

from rainfare.llm.batches import Batches, probe_shards
from rainfare.llm.projection_forest import ProjectionForest
from rainfare.llm.vector_shards import ShardMap, group_by_dimension

# Small enough for a batch of vectors to fit in the CPU cache.
_SCORING_BATCH_SIZE = 512
# The number of queries per reranking batch, and the candidate fraction above which multiplying the batch by the
# whole shard is cheaper than gathering candidates for each query.
_RERANK_BATCH_SIZE = 32
_DENSITY_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class ForestSettings:
    """Index and search parameters. Queries are routed to enough shards to reach `routing_recall`, and the search
    within each shard aims for `target_recall`. Both are calibrated on `probes` sample queries.

    About `shard_size` vectors must fit in task memory. Shards are fitted on at most roughly `max_sample` vectors.
    """

    trees: int = 12
    leaf_size: int = 128
    shard_size: int = 20_000
    target_recall: float = 0.96
    routing_recall: float = 0.99
    probes: int = 100
    max_sample: int = 32_768


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top `k` rows of `vectors` by inner product for each query, or all if there are fewer.

    Reads only `vec_id` and `embedding` from both inputs. The result has `query_id`, a 1-based `rank`, `vec_id` and
    `score`, the exact inner product in double precision. Ties go to the smaller id, and a query's own id is excluded.
    Duplicate ids keep their highest score. Only vectors of the same dimension are compared.
    Rows are ignored if the id is null, or if the vector is null, zero or has a null or non-finite component.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shard_map = ShardMap(vectors, settings.shard_size, settings.max_sample)
    fanout = shard_map.visits_needed(
        vectors, queries, k, settings.probes, settings.routing_recall
    )
    combined = vectors.withColumn("visitor", lit(False)).union(
        queries.withColumn("visitor", lit(True))
    )
    candidates = probe_shards(
        shard_map.route(combined, fanout, k),
        shard_map.shards,
        partial(_search_shard, k=k, settings=settings),
        "query_id long, vec_id long, score double",
        order=[xxhash64("vec_id", "embedding")],
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Unlike lambdas, these functions support codegen. NaN sorts highest, and a null element makes array_contains null.
    min_val = array_min("embedding")
    max_val = array_max("embedding")
    infinity = lit(float("inf")).cast("float")
    is_finite = (max_val < infinity) & ~array_contains("embedding", -infinity)
    is_valid = col("vec_id").isNotNull() & is_finite & ((max_val != 0) | (min_val != 0))
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _search_shard(
    held: pa.Table, visitors: Batches, k: int, settings: ForestSettings
) -> Batches:
    unindexed, indexes = group_by_dimension(held), {}
    for batch in visitors:
        for dim, (query_ids, queries) in group_by_dimension(batch).items():
            if dim in unindexed:
                indexes[dim] = _ShardIndex(*unindexed.pop(dim), settings)
                indexes[dim].calibrate(query_ids, queries, k)
            if dim in indexes:
                ids, scores = zip(*indexes[dim].search(query_ids, queries, k))
                result_query_ids = query_ids.repeat(
                    [len(neighbour_ids) for neighbour_ids in ids]
                )
                yield pa.record_batch(
                    {
                        "query_id": result_query_ids,
                        "vec_id": np.concatenate(ids),
                        "score": np.concatenate(scores),
                    }
                )


class _ShardIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._repeated_ids = len(ids) - len(np.unique(ids))
        self._largest = np.abs(vectors).max()
        self._forest = ProjectionForest(vectors, settings.trees, settings.leaf_size)
        self._leaves_to_open = 1

    def calibrate(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        """Tune the number of leaves to search. If there are too few queries, pad the sample with indexed vectors."""
        limit, leaf_ranks = self._settings.probes, [1]
        for query_id, query in [
            *zip(query_ids[:limit], queries),
            *zip(self._ids[:limit], self._vectors),
        ][:limit]:
            is_missing = np.zeros(len(self._ids), bool)
            shortlist = self._contenders(
                np.flatnonzero(self._ids != query_id), query, self._vectors @ query, k
            )
            is_missing[self._best(shortlist, query, k)[0]] = True
            target_count = len(leaf_ranks) + np.count_nonzero(is_missing)
            for rank, leaf in enumerate(self._forest.leaves(query), start=1):
                leaf_ranks += [rank] * np.count_nonzero(is_missing[leaf])
                is_missing[leaf] = False
                if len(leaf_ranks) == target_count:
                    break
        self._leaves_to_open = int(
            np.quantile(leaf_ranks, self._settings.target_recall, method="higher")
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top candidates for each query."""
        # Cap the batch size at the vector dimension so the score matrix uses no more memory than the shard.
        batch_size = min(_RERANK_BATCH_SIZE, queries.shape[1])
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            yield from self._search_together(
                query_ids[batch], queries[batch], k + self._repeated_ids
            )

    def _search_together(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shortlists = [
            self._candidates(query_id, query, k)
            for query_id, query in zip(query_ids, queries)
        ]
        if sum(map(len, shortlists)) >= _DENSITY_THRESHOLD * len(self._ids) * len(
            queries
        ):
            shortlists = [
                self._contenders(*args, k)
                for args in zip(shortlists, queries, queries @ self._vectors.T)
            ]
        for candidates, query in zip(shortlists, queries):
            top_indices, scores = self._best(candidates, query, k)
            yield self._ids[top_indices], scores

    def _candidates(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the vector indices in the top-ranked leaves, searching more leaves if needed to get `k` candidates."""
        leaves = self._forest.leaves(query, self._leaves_to_open)
        seen = np.zeros(len(self._ids), bool)
        seen[np.concatenate(list(islice(leaves, self._leaves_to_open)))] = True
        while np.count_nonzero(seen) <= k and (leaf := next(leaves, None)) is not None:
            seen[leaf] = True
        return np.flatnonzero(seen & (self._ids != query_id))

    def _contenders(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        approx_scores: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Prune candidates that cannot be in the top `k`, given approximate matrix-product scores for all vectors.

        In any summation order, the rounding error of n terms is at most n * eps / 2 times the sum of their magnitudes.
        This applies to the approximate and final scores of both candidates in a comparison, and the tolerance is twice
        the combined error. On overflow, all candidates are kept.
        """
        if len(candidates) <= k:
            return candidates
        approx_scores = approx_scores[candidates]
        tolerance = (
            4
            * len(query)
            * np.abs(query).sum()
            * self._largest
            * sys.float_info.epsilon
            + sys.float_info.min
        )
        return candidates[
            ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
        ]

    def _best(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.empty(len(candidates))
        for start in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            # Unlike a matrix product, einsum rounds every row the same way, so identical vectors get identical scores.
            np.einsum(
                "ij,j->i",
                self._vectors.take(candidates[batch], axis=0),
                query,
                out=scores[batch],
            )
        if len(scores) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[top_k_mask]
            scores = scores[top_k_mask]
        order = np.lexsort((self._ids[candidates], -scores))[:k]
        return candidates[order], scores[order]
