"""Test fault tolerance: executor state can be lost at any time, and jobs must still return the same rows."""

import pytest

import corpus_pipeline
from rainfare.llm import queries
from tests.support import assert_same_rows

JOBS = [
    queries.quality_divergence,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.document_languages,
    queries.simhash_groups,
    queries.chat_examples,
    queries.source_mix,
    queries.document_licenses,
    corpus_pipeline.run,
]


def drop_shuffles_and_cached_blocks(spark):
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("hold", [lambda df: df.cache(), lambda df: df.repartition(2)])
def test_simulated_executor_loss_forces_recomputation(spark, hold):
    random_ids_df = hold(
        spark.range(4).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    before = sorted(random_ids_df.collect())
    assert sorted(random_ids_df.collect()) == before
    drop_shuffles_and_cached_blocks(spark)
    assert sorted(random_ids_df.collect()) != before


@pytest.mark.parametrize("job", JOBS)
def test_result_is_recomputed_from_shared_storage_after_executor_loss(
    spark, sample_dir, job
):
    result_df = job(spark, sample_dir)
    before = result_df.collect()
    drop_shuffles_and_cached_blocks(spark)
    assert before
    assert_same_rows(result_df.collect(), before)
