"""Test operators against brute-force reference implementations on data with ties, nulls and hot keys."""

import itertools
import random
import statistics
from datetime import date

import numpy as np
import pytest

from rainfare.catalog import TableSpec
from rainfare.operators import distributions, graphs, joins, latest
from rainfare.operators.merge import classify_updates, plan_merge
from rainfare.operators.sequences import sequence_coverage
from tests import brute_force
from tests.builders import make_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    settings,
    shuffle_row_counts,
)

EDGE_SCHEMA = {"source": "int", "target": "int", "weight": "bigint"}
ITEMS_SPEC = TableSpec(
    "items", {"key": "string", "version": "int", "day": "date"}, "day"
)
REMOVED_SPEC = TableSpec("removed", {"key": "string", "version": "int"})
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
FRIDAY = date(2026, 3, 6)


def test_deduplication_groups_null_keys_and_orders_nulls_first(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, 1),
        ("a", 2, 1),
        ("a", None, 9),
        (None, 1, 1),
        (None, 1, 2),
        ("b", None, None),
    ]
    df = make_df(spark, {"key": "string", "first": "int", "second": "int"}, rows)
    order_by = ["first", "second"]
    assert collect_sorted_rows(latest.latest_by(df, ["key"], order_by)) == [
        (None, 1, 2),
        ("a", 2, 1),
        ("b", None, None),
    ]
    assert collect_sorted_rows(latest.earliest_by(df, ["key"], order_by)) == [
        (None, 1, 1),
        ("a", None, 9),
        ("b", None, None),
    ]


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(1, 2002), (2_400, 200), (32_000_000, 102)]
)
def test_prefilter_has_no_false_negatives_at_any_bitmap_saturation(
    spark, limit, most_rows
):
    keys = [(None,)] + [(f"k{number}",) for number in range(1000)]
    df = make_df(spark, {"key": "string"}, keys * 2)
    keys_df = make_df(spark, {"key": "string"}, keys[:51])
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: limit}):
        filtered_rows = collect_sorted_rows(joins.prefilter_by_keys(df, keys_df, "key"))
    assert set(keys[:51]) <= set(filtered_rows)
    assert 2 * len(set(filtered_rows)) == len(filtered_rows) <= most_rows


def test_null_safe_anti_join_matches_null_keys(spark):
    left_df, right_df = (
        make_df(spark, {"key": "int"}, keys)
        for keys in ([(1,), (2,), (None,)], [(2,), (None,)])
    )
    assert collect_sorted_rows(
        joins.null_safe_anti_join(left_df, right_df, ["key"])
    ) == [(1,)]


def test_sequence_coverage_across_word_and_block_boundaries(spark):
    rng = random.Random(1)
    pools = [
        range(-70, 200),
        range(2**24 - 90, 2**24 + 90),
        [0, 63, 64, 127, 2**40],
        range(0, 9000, 7),
        [5],
    ]
    rows = [
        (key, rng.choice(pool), rng.randrange(3))
        for key, pool in enumerate(pools)
        for _ in range(250)
    ]
    expected = []
    for key in range(len(pools)):
        deliveries = {
            (number, delivery) for row_key, number, delivery in rows if row_key == key
        }
        numbers = sorted({number for number, _ in deliveries})
        gaps = [
            current - previous - 1
            for previous, current in itertools.pairwise(numbers)
            if current > previous + 1
        ]
        redelivered_count = sum(
            sum(delivered_number == number for delivered_number, _ in deliveries) > 1
            for number in numbers
        )
        expected.append(
            (
                key,
                250,
                len(numbers),
                redelivered_count,
                numbers[0],
                numbers[-1],
                len(gaps),
                max(gaps, default=0),
            )
        )
    df = make_df(spark, {"key": "int", "number": "bigint", "delivery": "int"}, rows)
    assert (
        collect_sorted_rows(sequence_coverage(df, ["key"], "number", "delivery"))
        == expected
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.choice((1, 2, 3, 9, 2**31 - 1)) for _ in range(1 + key % 8)]
        for key in range(60)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = distributions.exact_median_by_key(
        make_df(spark, {"key": "int", "value": "int"}, rows), ["key"], "value"
    )
    assert_same_rows(
        medians,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_ks_distance_is_exact_across_value_blocks(spark):
    rng = random.Random(3)
    values = sorted(
        {0.0, -1e300, 1e300} | {round(rng.gauss(0, 0.05), 3) for _ in range(300)}
    )
    counts = np.array([(rng.randrange(4), rng.randrange(4)) for _ in values])
    rows = [
        ("both", value, *map(int, pair))
        for value, pair in zip(values, counts, strict=True)
    ] + [("one", 1.0, 3, 0)]
    df = make_df(
        spark, {"key": "string", "value": "double", "a": "bigint", "b": "bigint"}, rows
    )
    expected_distance = np.abs(
        np.diff(counts.cumsum(axis=0) / counts.sum(axis=0))
    ).max()
    assert_same_rows(
        distributions.ks_distance(df, ["key"], "value", "a", "b"),
        [("both", *counts.sum(axis=0), expected_distance)],
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="empty"),
        pytest.param([(1, 1, 3)], id="loop"),
        pytest.param([(0, leaf, leaf) for leaf in range(1, 4)], id="dead ends"),
        pytest.param(
            [(1, 2, 1), (2, 1, 1), (3, 1, 5), (4, 5, 1), (5, 5, 2), (4, 6, 7)],
            id="cycle and islands",
        ),
    ],
)
def test_page_rank_matches_brute_force(spark, edges):
    assert_same_rows(
        graphs.page_rank(make_df(spark, EDGE_SCHEMA, edges)),
        brute_force.page_rank(edges),
    )


def test_shortest_paths_follow_long_chains_and_skip_unreachable_pairs(spark):
    edges = [(node, node + 1, 1) for node in range(11)] + [
        (0, 11, 50),
        (2, 4, 2),
        (2, 6, 3),
        (7, 1, 4),
        (20, 21, 1),
    ]
    assert collect_sorted_rows(
        graphs.shortest_paths(make_df(spark, EDGE_SCHEMA, edges))
    ) == brute_force.shortest_paths(edges)


def merge(lake, updates):
    updates = make_df(lake.spark, ITEMS_SPEC.columns, updates)
    merge_plan = plan_merge(
        lake.table(ITEMS_SPEC), lake.table(REMOVED_SPEC), updates, "key", ["version"]
    )
    merge_plan.apply()
    return collect_sorted_rows(merge_plan.changes, "key", "merge_action")


def test_merge_moves_and_deletes_rows_without_rewriting_other_partitions(lake):
    merge(lake, [("moves", 1, MONDAY), (None, 1, MONDAY), ("newer", 5, FRIDAY)])
    friday_files = list_data_files(lake.table(ITEMS_SPEC), FRIDAY)
    actions = merge(
        lake,
        [
            ("moves", 2, TUESDAY),
            (None, 2, None),
            ("newer", 4, MONDAY),
            ("new", 1, TUESDAY),
        ],
    )

    assert actions == [(None, "removed"), ("moves", "updated"), ("new", "inserted")]
    assert collect_sorted_rows(lake.read(ITEMS_SPEC)) == [
        ("moves", 2, TUESDAY),
        ("new", 1, TUESDAY),
        ("newer", 5, FRIDAY),
    ]
    assert list_data_files(lake.table(ITEMS_SPEC), FRIDAY) == friday_files


def test_merge_reinserts_deleted_key_only_for_newer_version(lake):
    merge(lake, [("key", 5, None)])
    assert merge(lake, [("key", 4, MONDAY)]) == []
    assert merge(lake, [("key", 6, TUESDAY)]) == [("key", "inserted")]
    assert merge(lake, [("key", 5, None)]) == []
    assert collect_sorted_rows(lake.read(ITEMS_SPEC)) == [("key", 6, TUESDAY)]


def test_inserts_do_not_rewrite_existing_partition_files(lake):
    merge(lake, [("old", 1, MONDAY), ("changes", 1, TUESDAY)])
    monday_files, tuesday_files = (
        list_data_files(lake.table(ITEMS_SPEC), day) for day in (MONDAY, TUESDAY)
    )
    for _ in range(2):
        merge(lake, [("new", 1, MONDAY), ("changes", 2, TUESDAY)])
        assert collect_sorted_rows(lake.read(ITEMS_SPEC)) == [
            ("changes", 2, TUESDAY),
            ("new", 1, MONDAY),
            ("old", 1, MONDAY),
        ]
    assert monday_files < list_data_files(lake.table(ITEMS_SPEC), MONDAY)
    assert tuesday_files.isdisjoint(list_data_files(lake.table(ITEMS_SPEC), TUESDAY))


def test_merge_removes_key_from_old_partition_when_new_version_already_exists(lake):
    lake.table(ITEMS_SPEC).replace(
        make_df(
            lake.spark,
            ITEMS_SPEC.columns,
            [("moved", 1, MONDAY), ("moved", 2, TUESDAY)],
        )
    )
    assert merge(lake, [("moved", 2, TUESDAY)]) == [("moved", "updated")]
    assert collect_sorted_rows(lake.read(ITEMS_SPEC)) == [("moved", 2, TUESDAY)]


@pytest.mark.parametrize("history", [1_000, 500_000])
def test_small_batch_shuffles_only_its_keys_regardless_of_target_size(spark, history):
    target_df, updates_df = (
        spark.range(size).selectExpr(
            "string(nullif(id, 0)) AS key",
            f"{version} AS version",
            f"DATE'{MONDAY}' AS day",
        )
        for size, version in ((history, 1), (100, 2))
    )
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: 2_400}):
        classified_df = classify_updates(
            updates_df, target_df, "key", ["version"], "day", n_updates=100
        )
        assert shuffle_row_counts(classified_df)[0] == 200
    assert collect_sorted_rows(classified_df, "merge_action") == [("updated",)] * 100
