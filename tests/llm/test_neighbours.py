"""Test nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rainfare.llm import queries
from rainfare.llm.neighbours import (
    ForestSettings,
    _search_shard,
    _ShardIndex,
    _filter_valid_vectors,
    find_nearest_neighbours,
)
from rainfare.llm.projection_forest import ProjectionForest
from rainfare.llm.vector_shards import ShardMap, _smallest_k_indices
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors, query_ids, k):
    """Return the mean recall@k of `results`, also asserting that their scores and order are correct."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            [scores[row[2]] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        scores[query_id] = -np.inf
        hits += len({row[2] for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / k / len(query_ids)


def test_query_meets_recall_target(spark, large_sample_dir):
    embeddings = run_sql(large_sample_dir, "FROM embeddings ORDER BY vec_id")[
        "embedding"
    ].to_pylist()
    results = collect_sorted_rows(queries.embedding_neighbours(spark, large_sample_dir))
    assert (
        recall(results, np.array(embeddings), range(0, len(embeddings), 20), 20) >= 0.9
    )


def test_meets_recall_target_across_shards_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(sigma=0.5, size=(3000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 150"),
        10,
        ForestSettings(leaf_size=16, shard_size=800),
    )
    assert recall(collect_sorted_rows(result_df), vectors, range(150), 10) >= 0.9


def test_priority_search_finds_clustered_neighbours_within_few_leaves():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32)).repeat(20, axis=0) + rng.normal(
        scale=0.2, size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    leaves = list(ProjectionForest(vectors, trees=5, leaf_size=32).leaves(vectors[0]))
    assert set(range(20)) <= set(np.concatenate(leaves[:10]))
    assert sum(map(len, leaves)) == 5 * len(vectors)


def test_clustered_queries_search_few_shards_and_meet_recall_target(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16)).repeat(300, axis=0) + rng.normal(
        scale=0.15, size=(12_000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    shard_map = ShardMap(vectors_df, shard_size=256, max_sample=5000)
    shards_per_query = shard_map.visits_needed(
        vectors_df, queries_df, k=10, probes=100, recall=0.99
    )
    assert (
        shard_map.route(
            queries_df.withColumn("visitor", lit(True)), shards_per_query, 10
        ).count()
        < 600 * shard_map.shards / 5
    )
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, ForestSettings(leaf_size=16, shard_size=256)
    )
    assert (
        recall(collect_sorted_rows(result_df), vectors, range(0, 12_000, 20), 10) >= 0.9
    )


@pytest.mark.parametrize("max_sample", [150, 10_000])
def test_duplicate_vectors_and_mixed_dimensions_do_not_skew_shards(spark, max_sample):
    embedding_expr = "CASE id % 3 WHEN 0 THEN array(1D, 1D) WHEN 1 THEN array(sin(id), cos(id)) ELSE array(id * 1D) END"
    vectors_df = spark.range(9000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    routed_df = ShardMap(vectors_df, 500, max_sample).route(
        vectors_df.withColumn("visitor", lit(False)), 1, 1
    )
    sizes = [size for _, size in routed_df.groupBy("shard").count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 750


def test_searches_enough_shards_to_return_up_to_k_neighbours(spark):
    rows = [(i, [np.sin(i), np.cos(i)]) for i in range(120)] + [
        (i, [float(i)]) for i in range(120, 150)
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id IN (0, 120)"),
        100,
        ForestSettings(shard_size=10, probes=0),
    )
    assert collect_sorted_rows(result_df.groupBy("query_id").count()) == [
        (0, 100),
        (120, 29),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark,
        [(i, [0.1, 0.7, 0.3] if i % 2 else [-i, 0.0, 0.01]) for i in range(900)],
        VECTORS_SCHEMA,
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 3"),
        4,
        ForestSettings(leaf_size=8, shard_size=300),
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (1, 1),
        (2, 5),
        (3, 7),
        (4, 9),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [*valid_vector_rows, *enumerate(invalid_vectors, start=10)],
            VECTORS_SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id != 3"), 20
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert [
        find_nearest_neighbours(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def run_shard_search(ids, vectors, k):
    """Query a single shard with its first 100 vectors and return the neighbour ids and scores."""
    index = _ShardIndex(ids, vectors, ForestSettings(leaf_size=32))
    index.calibrate(ids[:100], vectors[:100], k)
    return [
        (neighbour_ids.tolist(), scores.tobytes())
        for neighbour_ids, scores in index.search(ids[:100], vectors[:100], k)
    ]


def test_prunes_candidates_before_exact_scoring(monkeypatch):
    candidate_counts = []
    original_best = _ShardIndex._best

    def best_spy(index, candidates, query, k):
        candidate_counts.append(len(candidates))
        return original_best(index, candidates, query, k)

    monkeypatch.setattr(_ShardIndex, "_best", best_spy)
    vectors = np.random.default_rng(3).normal(size=(2000, 32))
    shard = pa.table({"vec_id": np.arange(2000), "embedding": vectors.tolist()})
    result_batches = _search_shard(
        shard, iter(shard[:100].to_batches()), 10, ForestSettings()
    )
    assert sum(map(len, result_batches)) == 100 * 10
    assert max(candidate_counts) == 10


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("scale", [1.0, 1e-160, 1e154])
def test_pruning_preserves_results_with_near_ties_duplicate_ids_underflow_or_overflow(
    monkeypatch, scale
):
    rng = np.random.default_rng(4)
    perturbations = 1 + rng.integers(-1, 2, size=(600, 37)) * np.finfo(float).eps
    vectors = (
        rng.permutation(rng.normal(size=(10, 37)).repeat(60, axis=0))
        * perturbations
        * scale
    )
    ids = np.arange(600) % 595
    results_with_pruning = run_shard_search(ids, vectors, 7)
    monkeypatch.setattr(
        _ShardIndex, "_contenders", lambda index, candidates, *_: candidates
    )
    assert results_with_pruning == run_shard_search(ids, vectors, 7)


@pytest.mark.parametrize("count", [5, 2000])
def test_batched_projection_preserves_leaf_order(count):
    vectors = np.random.default_rng(5).integers(1, 4, size=(count, 37)).astype(float)
    forest = ProjectionForest(vectors, trees=3, leaf_size=16)
    for query in vectors[:50]:
        assert list(forest.ranked_leaves(query, expected=100)) == list(
            forest.ranked_leaves(query)
        )


def test_partial_sort_matches_stable_sort_prefix():
    values = np.array([2.0, np.nan, 0.0, 2.0, np.inf, -0.0, 2.0, np.nan])
    for k in range(10):
        assert (
            _smallest_k_indices(values, k).tolist()
            == np.argsort(values, kind="stable")[:k].tolist()
        )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_filters_valid_vectors_without_interpreted_lambdas(spark, kind):
    valid_vectors = [[0.0, -1.0], [1.0, -0.0], [3e38, -3e38], [1e-40]]
    invalid_vectors = [
        None,
        [],
        [None],
        [None, 1.0],
        [-0.0],
        [np.nan],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    valid_df = _filter_valid_vectors(
        table(
            spark,
            enumerate(valid_vectors + invalid_vectors),
            f"vec_id long, embedding array<{kind}>",
        )
    )
    assert collect_sorted_rows(valid_df, "vec_id") == [(0,), (1,), (2,), (3,)]
    assert "lambdafunction" not in valid_df._jdf.queryExecution().analyzed().toString()
