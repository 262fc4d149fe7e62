"""Test declarative data quality checks, quality gates and sketches. Malformed payloads are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from rainfare import catalog
from rainfare.quality import checks, gates, landing, queries, suites
from rainfare.schemas import MESSAGE_COLUMNS, TRIP_FIELDS
from tests.builders import add_file, make_arrow_table, make_df, message, make_trip
from tests.support import expected_result, collect_sorted_rows


@pytest.fixture
def rows(spark):
    values = [
        ("a", 1, 2, None),
        ("a", 1, 1, None),
        ("b", 1, 0, None),
        ("b", 7, 9, None),
        ("b", 7, None, None),
    ]
    return make_df(
        spark,
        {"group": "string", "x": "int", "y": "int", "z": "int"},
        values + [("c", None, 1, None)] * 2,
    )


def test_checks_count_failures_and_value_checks_skip_nulls(spark, rows):
    parent_df = make_df(spark, {"id": "int"}, [(1,), (1,), (None,)])
    cases = [
        (checks.not_all_null("x"), 5, 0),
        (checks.not_all_null("z"), 0, 7),
        (checks.not_null("x"), 5, 2),
        (checks.accepted_range("x", 1, 7), 5, 0),
        (checks.accepted_range("y", low=1), 6, 1),
        (checks.accepted_range("y", high=1).named("at_most"), 6, 2),
        (checks.accepted_values("x", [1]), 5, 1),
        (checks.matches("group", "^[ab]$"), 7, 2),
        (checks.later_than("y", "x"), 4, 2),
        (checks.unique("x"), 5, 2),
        (checks.unique("x", "y"), 4, 0),
        (checks.unique_across_groups("x"), 5, 5),
        (checks.relationships("x", parent_df, "id"), 5, 2),
    ]
    expected = [
        (check.test, check.column, checked, failures, failures == 0)
        for check, checked, failures in cases
    ]
    assert collect_sorted_rows(
        checks.run_checks(rows, [check for check, _, _ in cases])
    ) == sorted(expected)


def test_grouped_checks_detect_cross_group_duplicates_and_report_all_null_groups(rows):
    report = checks.run_checks(rows, [checks.unique_across_groups("x")], by=["group"])
    assert collect_sorted_rows(report, "group", "checked", "failures") == [
        ("a", 2, 2),
        ("b", 3, 3),
        ("c", 0, 0),
    ]


def test_missing_column_fails_bronze_suite(spark):
    report = suites.bronze_report(
        make_df(spark, TRIP_FIELDS, [make_trip("a"), make_trip("b")]).drop(
            "tolls_amount"
        )
    )
    assert collect_sorted_rows(report.filter("NOT passed")) == [
        ("present", "tolls_amount", 0, 2, False)
    ]


def test_invalid_messages_fail_gate_and_are_quarantined_once_unchanged(lake):
    add_file(
        lake.root,
        catalog.TRIP_MESSAGES,
        [message(make_trip("clean", fare_amount=-3, note=[1]))],
    )
    assert gates.check_messages(lake).passed

    invalid_messages = [
        message("[1]"),
        message(make_trip("a", vendor_id=1.0, pickup_borough=True, fare_amount=None)),
    ]
    invalid_messages.append(message(make_trip("b")) | {"msg_key": None})
    add_file(lake.root, catalog.TRIP_MESSAGES, invalid_messages)
    gates.check_messages(lake)
    gate_result = gates.check_messages(lake)

    assert collect_sorted_rows(gate_result.report, "problem", "field_name") == [
        ("key_mismatch", "trip_id"),
        ("missing", "fare_amount"),
        ("not_object", None),
        ("wrong_type", "pickup_borough"),
        ("wrong_type", "vendor_id"),
    ]
    quarantined = collect_sorted_rows(
        lake.read(catalog.QUARANTINED_MESSAGES), *MESSAGE_COLUMNS
    )
    assert quarantined == collect_sorted_rows(
        make_arrow_table(MESSAGE_COLUMNS, invalid_messages)
    )
    assert lake.status(gate_result.gate)["state"] == "failed"
    with pytest.raises(gates.QualityGateError):
        gate_result.enforce()


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_distinct_trips_are_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = collect_sorted_rows(expected_result(data_dir, "exact_distinct_trips"))
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_distinct_trips(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_duplicate_rows_do_not_change_distinct_estimates(spark):
    ingestion_date = date_add(lit(date(2026, 3, 1)), (col("id") % 3).cast("int")).alias(
        "ingestion_date"
    )
    trips = spark.range(200_000).select(
        when(col("id") % 3 > 0, col("id").cast("string")).alias("trip_id"),
        ingestion_date,
    )
    baseline, with_duplicates = (
        collect_sorted_rows(landing.distinct_trips(df).drop("row_count"))
        for df in (trips, trips.union(trips))
    )
    assert baseline == with_duplicates
    assert baseline[0] == (date(2026, 3, 1), 0, 0)
