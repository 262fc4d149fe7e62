"""Tests for streaming queries across micro-batches, restarts and failures. Malformed timestamps are synthetic."""

import time
from datetime import timedelta
from pathlib import Path

import pytest

from rainfare import Lake, catalog
from rainfare.catalog import BRONZE_TRIPS, TRIP_MESSAGES, WEATHER_MESSAGES
from rainfare.plans import bronze
from rainfare.streaming import ingest, monitors, surge
from tests.builders import add_file, message, make_reading, make_trip
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    expected_result,
    collect_sorted_rows,
    run_sql,
    stop_after_write,
)


def split_topic_messages(data_dir, spec, num_chunks):
    """Split a topic's messages into consecutive chunks in timestamp order."""
    rows = run_sql(
        data_dir, f"FROM {spec.name} ORDER BY msg_ts, msg_offset, msg_partition"
    ).to_pylist()
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def process_available_messages(query):
    query.awaitTermination()
    return query


def rollback_checkpoint_commit(lake, spec, query):
    """Roll back the checkpoint to simulate a failure between writing the last non-empty batch and committing it."""
    last_batch_id = max(
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    )
    for log_name, delete_from_id in (
        ("commits", last_batch_id),
        ("offsets", last_batch_id + 1),
    ):
        for entry in Path(
            lake.table(spec).side_folder("progress").path, log_name
        ).iterdir():
            if int(entry.name.removesuffix(".crc").lstrip(".")) >= delete_from_id:
                entry.unlink()


def assert_table_matches(lake, spec, data_dir, statement):
    expected = expected_result(data_dir, statement)
    assert_same_rows(lake.read(spec).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("start", "spec", "statement", "direction"),
    [
        pytest.param(
            ingest.pass_first_seen,
            catalog.LIVE_FIRST_SEEN,
            "stream_trip_dedup",
            1,
            id="first seen",
        ),
        pytest.param(
            monitors.count_zone_hours,
            catalog.LIVE_ZONE_HOURLY,
            "stream_zone_hourly",
            1,
            id="zone hours",
        ),
        pytest.param(
            monitors.alert_on_rejects,
            catalog.LIVE_REJECT_ALERTS,
            "stream_reject_alerts",
            -1,
            id="alerts",
        ),
        pytest.param(
            ingest.upsert_trips,
            catalog.LIVE_TRIPS,
            "stream_silver_upsert",
            1,
            id="trips",
        ),
        pytest.param(
            ingest.upsert_trips,
            catalog.LIVE_TRIPS,
            "stream_silver_upsert",
            -1,
            id="trips backwards",
        ),
        pytest.param(
            ingest.track_weather,
            catalog.LIVE_WEATHER,
            "stream_weather_latest",
            -1,
            id="weather",
        ),
        pytest.param(
            surge.track_surge, catalog.LIVE_SURGE, "stream_surge_metrics", 1, id="surge"
        ),
    ],
)
def test_restarts_and_replayed_batches_do_not_change_output(
    lake, awkward_dir, start, spec, statement, direction
):
    trip_chunks, weather_chunks = (
        split_topic_messages(awkward_dir, topic, 3)
        for topic in (TRIP_MESSAGES, WEATHER_MESSAGES)
    )
    for chunk_index in range(3)[::direction]:
        add_file(lake.root, TRIP_MESSAGES, trip_chunks[chunk_index])
        add_file(lake.root, WEATHER_MESSAGES, weather_chunks[chunk_index - 1])
        query = process_available_messages(start(lake))
        if chunk_index == 1:
            rollback_checkpoint_commit(lake, spec, query)
    assert_table_matches(lake, spec, awkward_dir, statement)


def test_bronze_ingests_each_message_exactly_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), files_per_batch=1)
    for trip_id in "ab":
        add_file(lake.root, TRIP_MESSAGES, [message(make_trip(trip_id))])
    rollback_checkpoint_commit(
        lake,
        BRONZE_TRIPS,
        process_available_messages(ingest.start_bronze_ingestion(lake, "trips_raw")),
    )
    add_file(lake.root, TRIP_MESSAGES, [message(make_trip("b")), message("")])
    for _ in range(2):
        process_available_messages(ingest.start_bronze_ingestion(lake, "trips_raw"))
        assert collect_sorted_rows(lake.read(BRONZE_TRIPS), "trip_id") == [
            (None,),
            ("a",),
            ("b",),
            ("b",),
        ]


def test_batch_and_streaming_ingestion_share_progress_and_registered_fields(lake):
    day_by_trip_id = {"drained": "05", "declared": "06", "streamed": "07"}
    messages = [
        message(make_trip(trip_id, booking_channel="app"), f"2026-03-{day}T11:00")
        for trip_id, day in day_by_trip_id.items()
    ]
    add_file(lake.root, TRIP_MESSAGES, messages)
    assert bronze.drain_new(lake, "trips_raw", "2026-03-05") == 1
    bronze.register_fields(lake, "trips_raw", {"booking_channel": "string"})
    with stop_after_write(1), pytest.raises(Stopped):
        bronze.drain_new(lake, "trips_raw", "2026-03-06")
    assert bronze.drain_new(lake, "trips_raw", "2026-03-06") == 0
    process_available_messages(
        ingest.start_bronze_ingestion(Lake(lake.spark, lake.root), "trips_raw")
    )

    assert bronze.drain_new(lake, "trips_raw") == 0
    expected_rows = [("declared", "app"), ("drained", None), ("streamed", "app")]
    assert (
        collect_sorted_rows(lake.read(BRONZE_TRIPS), "trip_id", "booking_channel")
        == expected_rows
    )


def test_enriched_trips_are_appended_once(lake, awkward_dir):
    add_file(
        lake.root,
        WEATHER_MESSAGES,
        *split_topic_messages(awkward_dir, WEATHER_MESSAGES, 1),
    )
    earlier_messages, later_messages = split_topic_messages(
        awkward_dir, TRIP_MESSAGES, 2
    )
    add_file(lake.root, TRIP_MESSAGES, later_messages)
    rollback_checkpoint_commit(
        lake,
        catalog.LIVE_ENRICHED_TRIPS,
        process_available_messages(ingest.enrich_with_weather(lake)),
    )
    add_file(lake.root, TRIP_MESSAGES, earlier_messages)
    process_available_messages(ingest.enrich_with_weather(lake))
    assert_table_matches(
        lake, catalog.LIVE_ENRICHED_TRIPS, awkward_dir, "stream_trips_weather"
    )


def test_enrichment_uses_weather_that_arrives_after_query_start(lake):
    add_file(lake.root, TRIP_MESSAGES, [message(make_trip("before"))])
    query = ingest.enrich_with_weather(lake, every="1 second")
    try:
        query.processAllAvailable()
        add_file(
            lake.root, WEATHER_MESSAGES, [message(make_reading(precipitation_mm=3.0))]
        )
        add_file(lake.root, TRIP_MESSAGES, [message(make_trip("later"))])
        query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = lake.read(catalog.LIVE_ENRICHED_TRIPS)
    assert collect_sorted_rows(enriched_df, "trip_id", "is_bad_weather") == [
        ("before", None),
        ("later", True),
    ]


def test_batch_without_new_weather_does_not_reparse_weather_messages(lake):
    add_file(lake.root, WEATHER_MESSAGES, [message(make_reading(precipitation_mm=3.0))])
    for trip_id in "ab":
        add_file(lake.root, TRIP_MESSAGES, [message(make_trip(trip_id))])
        process_available_messages(ingest.enrich_with_weather(lake))
        for path in list_data_files(lake.table(WEATHER_MESSAGES)):
            Path(path).write_text("not Parquet")
    assert collect_sorted_rows(
        lake.read(catalog.LIVE_ENRICHED_TRIPS), "trip_id", "is_bad_weather"
    ) == [("a", True), ("b", True)]


def test_deduplication_state_expires_after_horizon(lake):
    for trip_id, sent_at in (
        ("a", "03-01T23:00"),
        ("a", "03-02T23:00"),
        ("b", "03-06T00:00"),
        ("a", "03-09T00:00"),
    ):
        add_file(
            lake.root, TRIP_MESSAGES, [message(make_trip(trip_id), f"2026-{sent_at}")]
        )
        query = process_available_messages(
            ingest.pass_first_seen(lake, horizon=timedelta(days=1))
        )

    emitted_rows = collect_sorted_rows(
        lake.read(catalog.LIVE_FIRST_SEEN), "trip_id", "msg_date"
    )
    assert [(trip_id, msg_date.day) for trip_id, msg_date in emitted_rows] == [
        ("a", 1),
        ("a", 9),
        ("b", 6),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_trip_ids_are_evicted_from_state_after_allowed_lateness(lake):
    at_threshold = message(
        make_trip("just in time", "2026-03-05T10:00"), "2026-03-05T16:00"
    )
    too_late = message(
        make_trip("too late", "2026-03-05T10:00"), "2026-03-05T16:00:00.000001"
    )
    next_day = message(make_trip("next day", "2026-03-06T10:00"), "2026-03-06T10:00")
    add_file(lake.root, TRIP_MESSAGES, [at_threshold, too_late, next_day])
    query = process_available_messages(monitors.count_zone_hours(lake))

    assert collect_sorted_rows(lake.read(catalog.LIVE_ZONE_HOURLY), "trips") == [
        (1,),
        (1,),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_trips_from_lagging_partition_are_not_silently_dropped(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), files_per_batch=1)
    event_times = {
        "ahead": "20T22:00",
        "also ahead": "20T23:00",
        "lagging": "20T08:00",
        "stuck": "01T08:00",
    }
    for trip_id, event_time in event_times.items():
        add_file(
            lake.root,
            TRIP_MESSAGES,
            [
                message(
                    make_trip(trip_id, f"2026-03-{event_time}"), f"2026-03-{event_time}"
                )
            ],
        )
        time.sleep(0.01)
    process_available_messages(monitors.count_zone_hours(lake))
    process_available_messages(ingest.pass_first_seen(lake))

    assert (
        collect_sorted_rows(lake.read(catalog.LIVE_ZONE_HOURLY), "trips") == [(1,)] * 3
    )
    assert collect_sorted_rows(lake.read(catalog.LIVE_FIRST_SEEN), "trip_id") == [
        ("ahead",),
        ("also ahead",),
        ("lagging",),
    ]
    for spec in (catalog.OVERDUE_ZONE_HOURLY, catalog.OVERDUE_FIRST_SEEN):
        assert collect_sorted_rows(lake.read(spec), "trip_id") == [("stuck",)]


def test_alerts_count_messages_replayed_weeks_later(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), files_per_batch=1)
    for day in (20, 20, 5):
        add_file(
            lake.root,
            TRIP_MESSAGES,
            [message(make_trip("a"), f"2026-03-{day:02}T10:00")],
        )
        time.sleep(0.01)
    process_available_messages(monitors.alert_on_rejects(lake))
    assert (
        collect_sorted_rows(lake.read(catalog.LIVE_REJECT_ALERTS), "messages")
        == [(1,)] * 4 + [(2,)] * 4
    )


def test_alerts_fire_above_one_percent_and_appear_in_observed_metrics(lake):
    valid_messages = [
        message(make_trip("a"), sent_at)
        for sent_at in ["2026-03-05T10:00"] * 99 + ["2026-03-05T20:00"] * 98
    ]
    add_file(
        lake.root,
        TRIP_MESSAGES,
        valid_messages + [message("", f"2026-03-05T{hour}:00") for hour in (10, 20)],
    )
    query = process_available_messages(monitors.alert_on_rejects(lake))

    assert (
        collect_sorted_rows(lake.read(catalog.LIVE_REJECT_ALERTS), "messages", "alert")
        == [(99, True)] * 4 + [(100, False)] * 4
    )
    assert query.recentProgress[0].observedMetrics["rejects"].alerts == 4


def test_upserting_replayed_messages_does_not_rewrite_files(lake):
    messages = [
        message(make_trip("a")),
        message(make_trip("b")),
        message(make_trip("b", "n/a")),
    ]
    add_file(lake.root, TRIP_MESSAGES, messages)
    process_available_messages(ingest.upsert_trips(lake))
    files_before = list_data_files(lake.table(catalog.LIVE_TRIPS))
    add_file(lake.root, TRIP_MESSAGES, messages[:2])
    process_available_messages(ingest.upsert_trips(lake))

    assert collect_sorted_rows(lake.read(catalog.LIVE_TRIPS), "trip_id") == [("a",)]
    assert list_data_files(lake.table(catalog.LIVE_TRIPS)) == files_before


@pytest.mark.parametrize("writes", [2, 3, 4])
def test_surge_reflects_trip_and_weather_corrections_after_failure_recovery(
    lake, writes
):
    thursday = "2026-03-05T10:00"
    friday = "2026-03-06T10:00"
    add_file(
        lake.root,
        TRIP_MESSAGES,
        [message(make_trip(trip_id, thursday, fare_amount=10.0)) for trip_id in "abc"],
    )
    add_file(
        lake.root,
        WEATHER_MESSAGES,
        [message(make_reading(thursday)), message(make_reading(friday))],
    )
    process_available_messages(surge.track_surge(lake))
    assert collect_sorted_rows(lake.read(catalog.LIVE_SURGE)) == [
        ("Queens", 10, 3, 0, 10.0, None, None)
    ]

    add_file(
        lake.root,
        TRIP_MESSAGES,
        [
            message(make_trip("b", friday, fare_amount=15.0)),
            message(make_trip("c", "n/a")),
        ],
    )
    add_file(
        lake.root,
        WEATHER_MESSAGES,
        [message(make_reading(friday, precipitation_mm=2.0))],
    )
    with stop_after_write(writes), pytest.raises(Exception, match="Stopped"):
        process_available_messages(surge.track_surge(lake))
    process_available_messages(surge.track_surge(lake))
    assert collect_sorted_rows(lake.read(catalog.LIVE_SURGE)) == [
        ("Queens", 10, 1, 1, 10.0, 15.0, 0.5)
    ]
