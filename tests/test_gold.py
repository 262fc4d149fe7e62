"""Tests for the gold jobs and the end-to-end daily pipeline."""

from datetime import date

import pytest

from rainfare import catalog
from rainfare.catalog import (
    BRONZE_TRIPS,
    BRONZE_WEATHER,
    FCT_TRIPS,
    SILVER_TRIPS,
    SURGE_METRICS,
    ZONE_DAILY,
)
from rainfare.plans import daily, gold, marts, silver
from rainfare.quality.gates import QualityGateError
from tests.builders import (
    add_file,
    append,
    landed,
    message,
    make_reading,
    make_trip,
    utc,
)
from tests.support import (
    Stopped,
    list_data_files,
    collect_sorted_rows,
    stop_after_write,
)

DAY = date(2026, 3, 5)
EXPECTED_SURGE_ROWS = [
    ("Queens", "Mill Quay", utc("2026-03-05T10:00"), 0, 2, None, 15.0, None, None, 1.5)
]


@pytest.fixture
def fed_lake(lake):
    trips = [
        make_trip("a"),
        make_trip("a", fare_amount=10.0),
        make_trip("b", fare_amount=20.0, surge_multiplier=2.0),
    ]
    add_file(
        lake.root,
        catalog.TRIP_MESSAGES,
        map(message, [*trips, make_trip("tomorrow", "2026-03-06T10:00")]),
    )
    add_file(
        lake.root,
        catalog.WEATHER_MESSAGES,
        [message(make_reading(wind_speed_kmh=30.0))],
    )
    return lake


def get_daily_job_state(lake):
    return lake.status(daily.daily_job_name(DAY))["state"]


@pytest.mark.parametrize(("incremental", "landed_rows"), [(False, 8), (True, 4)])
def test_daily_run_completes_and_is_idempotent(fed_lake, incremental, landed_rows):
    for _ in range(2):
        assert daily.run_day(fed_lake, DAY, strict=True, incremental=incremental).passed
        assert collect_sorted_rows(fed_lake.read(SURGE_METRICS)) == EXPECTED_SURGE_ROWS
    assert get_daily_job_state(fed_lake) == "complete"
    assert fed_lake.read(BRONZE_TRIPS).count() == landed_rows


@pytest.mark.parametrize("writes", [1, 3, 5, 7, 8])
def test_daily_run_recovers_from_crash_in_any_stage(fed_lake, writes):
    with stop_after_write(writes), pytest.raises(Stopped):
        daily.run_day(fed_lake, DAY)
    assert get_daily_job_state(fed_lake) == "failed"
    assert fed_lake.table(FCT_TRIPS).exists() == (writes > 3)

    assert daily.run_day(fed_lake, DAY).passed
    assert collect_sorted_rows(fed_lake.read(SURGE_METRICS)) == EXPECTED_SURGE_ROWS


def test_gold_test_failures_are_all_reported_and_fail_daily_run(fed_lake):
    add_file(
        fed_lake.root,
        catalog.TRIP_MESSAGES,
        [message(make_trip("c", payment_type=9, pickup_zone_name="mill quay"))],
    )
    assert not daily.run_day(fed_lake, DAY).passed

    report_df = fed_lake.read(catalog.GOLD_TEST_REPORT)
    expected_failures = [
        ("dim_zones", "zone_id", "unique", 1, False),
        ("fct_trips", "payment_type", "accepted_values", 1, False),
    ]
    assert report_df.count() == 17
    assert collect_sorted_rows(report_df.filter("NOT passed")) == expected_failures
    assert get_daily_job_state(fed_lake) == "failed"


@pytest.mark.parametrize(
    ("flaw", "unbuilt"),
    [
        ({"passenger_count": 9}, SILVER_TRIPS),
        ({"dropoff_datetime": "2026-03-05T10:15"}, FCT_TRIPS),
    ],
)
def test_strict_run_stops_before_next_layer_on_quality_gate_failure(
    fed_lake, flaw, unbuilt
):
    add_file(fed_lake.root, catalog.TRIP_MESSAGES, [message(make_trip("c", **flaw))])
    with pytest.raises(QualityGateError):
        daily.run_day(fed_lake, DAY, strict=True)
    assert not fed_lake.table(unbuilt).exists()
    assert get_daily_job_state(fed_lake) == "failed"


def test_strict_run_stops_before_gold_on_duplicate_trip_id_across_partitions(fed_lake):
    append(
        fed_lake,
        BRONZE_TRIPS,
        [landed(make_trip("a", "2026-03-01T10:00"), "2026-03-02T00:05")],
    )
    silver.rebuild(fed_lake)
    with pytest.raises(QualityGateError):
        daily.run_day(fed_lake, DAY, strict=True)
    failures_df = fed_lake.read(catalog.SILVER_SUITE_REPORT).filter("NOT passed")
    assert collect_sorted_rows(failures_df) == [(DAY, "unique_trip_id", 2, 1, False)]
    assert not fed_lake.table(FCT_TRIPS).exists()


def test_strict_run_ignores_invalid_records_from_earlier_days(fed_lake):
    invalid_trips = [
        make_trip("crowded", passenger_count=9),
        make_trip("instant", "2026-03-01T10:00", dropoff_datetime="2026-03-01T10:00"),
    ]
    append(
        fed_lake,
        BRONZE_TRIPS,
        [landed(trip, "2026-03-02T00:05") for trip in invalid_trips],
    )
    silver.rebuild(fed_lake)
    assert daily.run_day(fed_lake, DAY, strict=True).passed


def test_gold_tests_flag_duplicate_trip_until_stale_partition_is_rebuilt(lake):
    append(lake, BRONZE_TRIPS, [landed(make_trip("moved"))])
    silver.rebuild_day(lake, DAY)
    append(lake, BRONZE_TRIPS, [landed(make_trip("moved", "2026-03-06T10:00"))])
    silver.rebuild_day(lake, "2026-03-06")
    failures_df = gold.rebuild_and_test(lake).report.filter("NOT passed")
    assert collect_sorted_rows(failures_df, "model", "test") == [
        ("fct_trips", "unique"),
        ("silver", "unique"),
    ]

    silver.rebuild_day(lake, DAY)
    assert gold.rebuild_and_test(lake).passed
    assert collect_sorted_rows(lake.read(FCT_TRIPS), "pickup_date") == [
        (date(2026, 3, 6),)
    ]


def test_zone_daily_refreshes_only_affected_partitions_and_recovers_from_crash(lake):
    table = lake.table(ZONE_DAILY)
    append(
        lake,
        BRONZE_TRIPS,
        [landed(make_trip(f"t{day}", f"2026-03-0{day}T10:00")) for day in (1, 2, 3)],
    )
    assert gold.refresh_zone_daily(lake) == 3
    unaffected_files = list_data_files(table, "2026-03-01")

    append(
        lake,
        BRONZE_TRIPS,
        [landed(make_trip("t2", "2026-03-04T10:00"), "2026-03-08T00:05")],
    )
    append(
        lake,
        BRONZE_WEATHER,
        [landed(make_reading("2026-03-03T10:00"), "2026-03-07T00:05")],
    )
    with stop_after_write(1), pytest.raises(Stopped):
        gold.refresh_zone_daily(lake)
    assert gold.refresh_zone_daily(lake) == 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        marts.zone_daily(silver.build_from_bronze(lake))
    )
    assert list_data_files(table, "2026-03-01") == unaffected_files

    files_after_refresh = list_data_files(table)
    assert gold.refresh_zone_daily(lake) == 0
    assert list_data_files(table) == files_after_refresh
