"""End-to-end tests of the cutover stream, taxi file loads, serving and reconciliation. Malformed timestamps are synthetic."""

from datetime import date

import pytest

from rainfare import catalog
from rainfare.catalog import (
    BRONZE_TRIPS,
    BRONZE_WEATHER,
    FCT_TRIPS,
    SILVER_TRIPS,
    TRIP_MESSAGES,
    WEATHER_MESSAGES,
)
from rainfare.plans import bronze, daily, gold, records, silver, weather
from rainfare.quality.reconciliation import reconcile
from rainfare.reports.panels import serve_dashboard
from rainfare.schemas import BOOKING_FIELDS
from rainfare.streaming.lakehouse import keep_lakehouse_current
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


def timestamp_on(day):
    return f"2026-03-{day:02}T10:00"


@pytest.fixture
def built_lake(lake):
    pickup_days = {"quiet": 1, "moves": 2, "garbled": 2, "rained on": 3}
    append(
        lake,
        BRONZE_TRIPS,
        [
            landed(make_trip(trip_id, timestamp_on(day), fare_amount=5.0 * day))
            for trip_id, day in pickup_days.items()
        ],
    )
    append(
        lake,
        BRONZE_WEATHER,
        [
            landed(make_reading(timestamp_on(2), wind_speed_kmh=50.0)),
            landed(make_reading(timestamp_on(3))),
        ],
    )
    silver.rebuild(lake)
    gold.rebuild(lake)
    return lake


@pytest.mark.parametrize("writes", [2, 5])
def test_stream_propagates_corrections_and_weather_to_facts_after_restart(
    built_lake, writes
):
    lake = built_lake
    unaffected_files = list_data_files(built_lake.table(FCT_TRIPS), "2026-03-01")
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [
            message(make_trip("moves", timestamp_on(4)), timestamp_on(8)),
            message(make_trip("garbled", "n/a"), timestamp_on(8)),
        ],
    )
    add_file(
        lake.root,
        WEATHER_MESSAGES,
        [message(make_reading(timestamp_on(3), precipitation_mm=2.0), offset=-1)],
    )
    with stop_after_write(writes), pytest.raises(Exception, match="Stopped"):
        keep_lakehouse_current(lake).awaitTermination()
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [
            message(make_trip(trip_id, timestamp_on(5)), timestamp_on(7))
            for trip_id in ("moves", "garbled")
        ],
    )
    keep_lakehouse_current(lake).awaitTermination()

    pickup_days = {"moves": 4, "quiet": 1, "rained on": 3}
    expected = [
        (trip_id, date(2026, 3, day), True if day == 3 else None)
        for trip_id, day in pickup_days.items()
    ]
    for spec in (SILVER_TRIPS, FCT_TRIPS):
        assert (
            collect_sorted_rows(
                lake.read(spec), "trip_id", "pickup_date", "is_bad_weather"
            )
            == expected
        )
    assert (lake.read(BRONZE_TRIPS).count(), lake.read(BRONZE_WEATHER).count()) == (
        8,
        3,
    )
    assert list_data_files(lake.table(FCT_TRIPS), "2026-03-01") == unaffected_files


def test_stream_reads_batch_once_per_topic_and_retains_duplicate_and_malformed_messages(
    built_lake,
):
    lake = built_lake
    duplicate = message(make_trip("twice", timestamp_on(5)), timestamp_on(8))
    null_id_messages = [
        message(make_trip(None, timestamp_on(day)), timestamp_on(day + 2))
        for day in (5, 6)
    ]
    # The malformed payload is synthetic.
    trip_messages = [
        duplicate,
        duplicate,
        *null_id_messages,
        *[message(payload, timestamp_on(8)) for payload in (None, "", '{"trip_id":')],
    ]
    add_file(lake.root, TRIP_MESSAGES, trip_messages)
    add_file(
        lake.root,
        WEATHER_MESSAGES,
        [message(make_reading(timestamp_on(5), precipitation_mm=2.0)), message(None)],
    )
    stream = keep_lakehouse_current(lake)
    stream.awaitTermination()

    assert (lake.read(BRONZE_TRIPS).count(), lake.read(BRONZE_WEATHER).count()) == (
        4 + 7,
        2 + 2,
    )
    facts = lake.read(FCT_TRIPS).filter("pickup_date > '2026-03-03'")
    expected = [(None, date(2026, 3, 6), None), ("twice", date(2026, 3, 5), True)]
    assert (
        collect_sorted_rows(facts, "trip_id", "pickup_date", "is_bad_weather")
        == expected
    )
    assert sum(progress.numInputRows for progress in stream.recentProgress) == 2 * (
        7 + 2
    )


def test_new_readings_are_aggregated_and_bookmarked_in_one_pass(
    spark, lake, monkeypatch
):
    append(
        lake,
        BRONZE_WEATHER,
        [
            *[landed(make_reading(timestamp_on(2)), timestamp_on(3))] * 2,
            landed(make_reading(None), timestamp_on(4)),
        ],
    )
    readings = lake.read(BRONZE_WEATHER)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        weather,
        "landed",
        lambda *_, **__: readings.mapInArrow(count_rows, readings.schema),
    )
    assert collect_sorted_rows(weather.refresh_hourly_weather(lake), "obs_hour") == [
        (utc(timestamp_on(2)),)
    ]
    assert bronze.Bookmark(lake, catalog.SILVER_WEATHER.name).get() == utc(
        timestamp_on(4)
    )
    assert rows_read.value == 3


def test_weather_bookmark_advances_past_batch_without_valid_timestamps(lake):
    assert weather.refresh_hourly_weather(lake).isEmpty()
    append(lake, BRONZE_WEATHER, [landed(make_reading("n/a"), timestamp_on(3))])
    for _ in range(2):
        assert weather.refresh_hourly_weather(lake).isEmpty()
        assert bronze.Bookmark(lake, catalog.SILVER_WEATHER.name).get() == utc(
            timestamp_on(3)
        )


def test_dashboard_and_sql_views_are_served_from_gold_tables(spark, built_lake):
    gold.refresh_zone_daily(built_lake)
    gold.register_views(built_lake)
    assert collect_sorted_rows(spark.sql("SELECT sum(trips) FROM zone_daily")) == [(4,)]
    assert collect_sorted_rows(
        spark.sql("SELECT fare_good, fare_bad FROM surge_by_hour_of_day")
    ) == [(15.0, 10.0)]

    panels = serve_dashboard(built_lake)
    assert not [
        path for path in panels.inputFiles() if "/silver_" in path or "/bronze_" in path
    ]
    assert collect_sorted_rows(panels.filter("position = 1").drop("position")) == [
        ("bad_weather_share_by_date", "2026-03-01", None),
        ("tip_rate_by_daypart", "midday", pytest.approx((1 / 5 + 2 / 10 + 1 / 15) / 4)),
        ("top_zones_by_revenue", "1", 50.0),
        ("trips_per_hour", "2026-03-01T10:00:00Z", 1.0),
        ("uplift_by_borough", "Queens", pytest.approx(-1 / 3)),
    ]


def test_reconciliation_detects_stale_surplus_and_missing_dates(built_lake):
    gold.refresh_zone_daily(built_lake)
    assert set(collect_sorted_rows(reconcile(built_lake), "status")) == {("ok",)}
    corrected = [
        make_trip("moves", timestamp_on(2), total_amount=12.51),
        make_trip("rained on", timestamp_on(4)),
    ]
    append(
        built_lake,
        BRONZE_TRIPS,
        [landed(fields, timestamp_on(9)) for fields in corrected],
    )
    silver.rebuild(built_lake)

    mismatches = {
        (mart, day.day): rest
        for mart, day, *rest in collect_sorted_rows(
            reconcile(built_lake).filter("status != 'ok'")
        )
    }
    expected_by_day = {
        2: [2, 2, 25.01, 25.0, "stale"],
        3: [0, 1, 0.0, 12.5, "surplus"],
        4: [1, 0, 12.5, 0.0, "missing"],
    }
    expected_surge = {
        ("surge_metrics", 3): [0, 1, None, None, "surplus"],
        ("surge_metrics", 4): [0, 0, None, None, "missing"],
    }
    assert mismatches == expected_surge | {
        (mart, day): expected_by_day[day]
        for mart in ("fct_trips", "zone_daily")
        for day in expected_by_day
    }


def test_taxi_file_load_is_incremental_idempotent_and_restartable(lake):
    base_record = {
        "row_no": 0,
        "pickup_at": utc(timestamp_on(1)),
        "passenger_count": 1.0,
        "trip_distance": 1.0,
        "total_amount": 1.0,
    }
    fares_by_file = {"february": 10.0, "march": 20.0, "void": 0.0}
    trip_records = [
        base_record | {"source_file": file_name, "fare_amount": fare}
        for file_name, fare in fares_by_file.items()
    ]
    add_file(lake.root, catalog.TRIP_RECORDS, trip_records)
    add_file(lake.root, catalog.ZONE_SNAPSHOTS, [])
    with stop_after_write(3), pytest.raises(Stopped):
        records.load_records(lake, ["march", "void"])
    add_file(lake.root, WEATHER_MESSAGES, [message(make_reading(timestamp_on(1)))])
    for files in (["february"], []):
        assert not records.load_records(lake, files).passed
        assert collect_sorted_rows(
            lake.read(catalog.SURGE_BY_HOUR_OF_DAY), "trips_good", "fare_good"
        ) == [(2, 15.0)]
    assert lake.status(records.JOB)["state"] == "failed"


def test_daily_run_propagates_registered_fields_to_silver_and_quarantine(lake):
    booking_values = {"booking_channel": "app", "wait_time_min": 4}
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [
            message(make_trip("a", **booking_values)),
            message(make_trip("b", fare_amount=0.0, **booking_values)),
        ],
    )
    bronze.register_fields(lake, "trips_raw", BOOKING_FIELDS)
    daily.run_day(lake, "2026-03-05")
    silver.quarantine_rejects(lake)
    assert len(lake.read(BRONZE_TRIPS).columns) == 26
    assert collect_sorted_rows(lake.read(SILVER_TRIPS), "trip_id", *booking_values) == [
        ("a", "app", 4)
    ]
    assert collect_sorted_rows(
        lake.read(catalog.QUARANTINED_TRIPS), "trip_id", *booking_values
    ) == [("b", "app", 4)]
