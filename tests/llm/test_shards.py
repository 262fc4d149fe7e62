"""Test that operator results do not depend on how many shards each task processes sequentially."""

import random

import pyarrow as pa
import pytest

from rainfare.llm.batches import MAX_TASKS_SETTING, map_shards
from rainfare.llm.hamming_join import TreeSettings, find_spanning_edges
from rainfare.llm.neighbours import ForestSettings, find_nearest_neighbours
from rainfare.llm.packing import plan_sequence_layout
from tests.llm.corpus import table
from tests.support import collect_sorted_rows, settings


def test_each_shard_is_complete_and_sorted_when_shards_share_a_task(spark):
    def collect_ids(batches):
        yield pa.record_batch(
            {"ids": [pa.Table.from_batches(batches)["id"].to_pylist()]}
        )

    input_df = (
        spark.range(100).selectExpr("id", "int(id % 10) AS shard").filter("shard != 4")
    )
    with settings(
        spark,
        {MAX_TASKS_SETTING: "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        result_df = map_shards(input_df, 10, collect_ids, "ids array<long>", ["id"])
        assert result_df.rdd.getNumPartitions() == 3
        assert sorted(row.ids for row in result_df.collect()) == [
            list(range(i, 100, 10)) for i in range(10) if i != 4
        ]


def layout(spark):
    return plan_sequence_layout(
        spark.range(300).selectExpr(
            "id AS doc_id", "id % 70 AS n_tokens", "0 AS tokens_hash"
        ),
        {64: 64},
        50,
    )


def links(spark):
    values = random.Random(0).sample(range(2**16), 300)
    fingerprints = [
        sum((value >> bit & 1) << 4 * bit for bit in range(16)) for value in values
    ]
    edges_df = find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"),
        2,
        TreeSettings(shard_size=120, leaf_size=8),
    )
    return edges_df.selectExpr("explode(array(one, other))").distinct()


def neighbours(spark):
    vectors_df = spark.range(200).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id), sin(3 * id)) AS embedding"
    )
    return find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 20"),
        5,
        ForestSettings(leaf_size=8, shard_size=40),
    )


@pytest.mark.parametrize("job", [layout, links, neighbours])
def test_results_are_unchanged_with_fewer_tasks_than_shards(spark, job):
    expected = collect_sorted_rows(job(spark))
    with settings(spark, {MAX_TASKS_SETTING: "2"}):
        assert expected and collect_sorted_rows(job(spark)) == expected
