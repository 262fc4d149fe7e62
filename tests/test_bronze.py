"""Tests for message publishing and bronze ingestion. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from rainfare import Lake, catalog
from rainfare.catalog import BRONZE_TRIPS, BRONZE_WEATHER, TRIP_MESSAGES
from rainfare.plans import bronze, publish, queries
from rainfare.quality.gates import check_messages
from rainfare.schemas import BOOKING_FIELDS, TRIP_FIELDS, WEATHER_FIELDS
from tests.builders import add_file, append, landed, message, make_trip, utc
from tests.support import list_data_files, expected_result, collect_sorted_rows, run_sql


def test_drain_ingests_all_messages_with_same_ingestion_timestamp(lake):
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [message(make_trip("a")), message(make_trip("a")), message('{"trip_id": "cut')],
    )
    started_at = datetime.now(UTC)
    assert bronze.drain(lake, "trips_raw") == 3

    assert collect_sorted_rows(lake.read(BRONZE_TRIPS), "trip_id") == [
        (None,),
        ("a",),
        ("a",),
    ]
    ((ingestion_date, ingestion_ts),) = set(
        collect_sorted_rows(lake.read(BRONZE_TRIPS), "ingestion_date", "ingestion_ts")
    )
    assert started_at <= ingestion_ts <= datetime.now(UTC)
    assert (
        lake.table(BRONZE_TRIPS).dates()
        == [str(ingestion_date)]
        == [str(ingestion_ts.date())]
    )


def test_payload_with_trailing_content_is_not_a_json_object(lake):
    suffixes = [
        "}",
        "} junk",
        ',"x":1',
        ',"complete":true}',
        "]",
        ",{}",
        ',{"_seal":"0"}]',
    ]
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [message(json.dumps(make_trip("a")) + suffix) for suffix in suffixes],
    )
    bronze.drain(lake, "trips_raw")
    assert collect_sorted_rows(lake.read(BRONZE_TRIPS), *TRIP_FIELDS) == [
        (None,) * len(TRIP_FIELDS)
    ] * len(suffixes)
    assert collect_sorted_rows(check_messages(lake).report, "problem") == [
        ("not_object",)
    ] * len(suffixes)


def test_repeated_drain_appends_and_preserves_existing_files(lake):
    add_file(lake.root, TRIP_MESSAGES, [message(make_trip("a"))])
    bronze.drain(lake, "trips_raw")
    existing_files = list_data_files(lake.table(BRONZE_TRIPS))
    bronze.drain(lake, "trips_raw")

    assert len(set(collect_sorted_rows(lake.read(BRONZE_TRIPS), "ingestion_ts"))) == 2
    assert existing_files < list_data_files(lake.table(BRONZE_TRIPS))


def test_empty_topic_writes_nothing(lake):
    add_file(lake.root, catalog.WEATHER_MESSAGES, [])
    assert bronze.drain(lake, "weather_raw") == 0
    assert not lake.table(BRONZE_WEATHER).exists()


def test_ingestion_timestamp_is_monotonic_despite_clock_skew(lake):
    append(lake, BRONZE_TRIPS, [landed(make_trip("early"), "2999-01-01T00:00")])
    add_file(lake.root, TRIP_MESSAGES, [message(make_trip("late"))])
    bronze.drain(lake, "trips_raw")
    assert collect_sorted_rows(
        bronze.landed(lake.table(BRONZE_TRIPS), after=utc("2999-01-01")), "trip_id"
    ) == [("late",)]


def test_schema_evolution_adds_columns_without_rewriting_files(lake):
    table = lake.table(BRONZE_TRIPS)
    append(lake, BRONZE_TRIPS, [landed(make_trip("old"))])
    existing_files = list_data_files(table)
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [message(make_trip("new", booking_channel="app", wait_time_min=4))],
    )
    bronze.drain(lake, "trips_raw", BOOKING_FIELDS)

    assert lake.read(BRONZE_TRIPS).columns == [*BRONZE_TRIPS.columns, *BOOKING_FIELDS]
    assert collect_sorted_rows(lake.read(BRONZE_TRIPS), "trip_id", *BOOKING_FIELDS) == [
        ("new", "app", 4),
        ("old", None, None),
    ]
    assert existing_files < list_data_files(table)


@pytest.mark.parametrize(
    "field", [{"wait_time_min": "string"}, {"Trip_ID": "string"}, {"reasons": "string"}]
)
def test_register_fields_rejects_column_name_conflicts(lake, field):
    for _ in range(2):
        bronze.register_fields(lake, "trips_raw", BOOKING_FIELDS)
    with pytest.raises(ValueError, match="names"):
        bronze.register_fields(lake, "trips_raw", field)
    assert lake.table(BRONZE_TRIPS).added_columns() == BOOKING_FIELDS


def test_failed_weather_responses_are_reported_and_valid_ones_are_ingested(lake):
    hourly = {
        "time": ["2026-03-05T10:00"],
        "temperature_2m": [1.5, 9],
        "precipitation": [None],
        "wind_speed_10m": [30],
    }
    body = json.dumps({"hourly": hourly | {"weathercode": [61]}})
    cases = [
        (200, body),
        (503, body),
        (200, body[:-1]),
        (200, None),
        (200, json.dumps({"hourly": hourly})),
    ]
    site = {"fetched_at": utc("2026-03-05T12:00"), "latitude": 1.0, "longitude": 2.0}
    responses = [
        site | {"response_id": i, "http_status": status, "body": text}
        for i, (status, text) in enumerate(cases)
    ]
    add_file(lake.root, catalog.WEATHER_RESPONSES, responses)

    failures = {"error_status": 1, "unreadable_body": 2, "incomplete_arrays": 1}
    assert publish.publish_weather(lake) == publish.WeatherPublishResult(1, failures)
    bronze.drain(lake, "weather_raw")
    expected_row = (
        "2026-03-05T10:00",
        1.0,
        2.0,
        1.5,
        None,
        30.0,
        61,
        "2026-03-05T12:00:00.000000+00:00",
    )
    assert collect_sorted_rows(lake.read(BRONZE_WEATHER), *WEATHER_FIELDS) == [
        expected_row
    ]


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (queries.weather_publish, WEATHER_FIELDS),
        (queries.trip_records_publish, TRIP_FIELDS),
    ],
)
def test_published_payloads_contain_exactly_the_schema_fields(
    spark, awkward_dir, query, fields
):
    rows = query(spark, awkward_dir).toArrow().to_pylist()
    assert rows
    for row in rows:
        assert json.loads(row["msg_value"]) == {name: row[name] for name in fields}


def test_replayed_payloads_match_bronze_records(spark, awkward_dir):
    originals = {
        (row["kafka_partition"], row["kafka_offset"]): {
            name: row[name] for name in TRIP_FIELDS
        }
        for row in run_sql(awkward_dir, "FROM bronze_trips").to_pylist()
        if any(row[name] is not None for name in TRIP_FIELDS)
    }
    replayed = collect_sorted_rows(
        queries.trips_republish(spark, awkward_dir),
        "kafka_partition",
        "kafka_offset",
        "msg_value",
    )
    assert {
        (partition, offset): json.loads(value) for partition, offset, value in replayed
    } == originals


def test_replay_publishes_only_offsets_missing_from_topic(lake):
    append(
        lake,
        BRONZE_TRIPS,
        [
            landed(make_trip("expired"), offset=1),
            landed(make_trip("retained"), offset=2),
        ],
    )
    add_file(lake.root, TRIP_MESSAGES, [message(make_trip("retained"), offset=2)])
    assert [publish.republish_trips(lake) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(lake.read(TRIP_MESSAGES), "msg_offset", "msg_key") == [
        (1, b"expired"),
        (2, b"retained"),
    ]


def test_incremental_publish_filters_by_fetch_time_or_source_file(spark, awkward_dir):
    lake = Lake.sandbox(
        spark,
        awkward_dir,
        catalog.WEATHER_RESPONSES,
        catalog.TRIP_RECORDS,
        catalog.ZONE_SNAPSHOTS,
    )
    fetch_times = expected_result(awkward_dir, "weather_publish")[
        "ingested_at"
    ].to_pylist()
    recent_count = sum(fetched_at > "2026-03-07" for fetched_at in fetch_times)
    assert (
        0
        < publish.publish_weather(lake, utc("2026-03-07")).sent
        == recent_count
        < len(fetch_times)
    )
    assert publish.publish_trip_records(lake, ["fleet0.parquet"]) == 60
