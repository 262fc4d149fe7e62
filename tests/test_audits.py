"""Boundary tests for each audit, using synthetic rows and hand-calculated expected results."""

from datetime import date

import pytest

from rainfare import catalog
from rainfare.quality import queries
from tests.builders import add_file, landed, message, make_reading, make_trip, utc
from tests.support import assert_same_rows, collect_sorted_rows


def march_date(day):
    return date(2026, 3, day)


def ingestion_time_on(day):
    return f"{march_date(day)}T00:05"


@pytest.fixture
def audit(spark, tmp_path):
    """Run an audit on the given rows, with a lookup table containing zones 1, 2 and 3."""

    def run_audit(query, trips=(), weather=(), messages=()):
        add_file(tmp_path, catalog.BRONZE_TRIPS, trips)
        add_file(tmp_path, catalog.BRONZE_WEATHER, weather)
        add_file(tmp_path, catalog.TRIP_MESSAGES, messages)
        add_file(
            tmp_path,
            catalog.ZONE_SNAPSHOTS,
            [{"zone_id": i, "snapshot_date": march_date(1)} for i in (1, 2, 2, 3)],
        )
        return query(spark, str(tmp_path))

    return run_audit


def test_reject_report_accounts_for_every_row(audit):
    first_batch = [
        make_trip("a"),
        make_trip("b", fare_amount=0.0, passenger_count=7),
        make_trip("c", trip_distance=None),
        make_trip("d", "soon"),
    ]
    duplicate_row = landed(make_trip("a"), ingestion_time_on(7))
    assert_same_rows(
        audit(
            queries.dq_reject_report,
            [*map(landed, first_batch), duplicate_row, duplicate_row],
        ),
        [
            (march_date(6), 4, 1, 1, 1, 2, 0.5, True, 1, 1, 0),
            (march_date(7), 2, 0, 0, 0, 0, 0.0, False, 1, 0, 1),
        ],
    )


def test_reject_rate_of_exactly_one_percent_does_not_alert(audit):
    trips = [landed(make_trip(str(i), fare_amount=float(i))) for i in range(100)]
    assert collect_sorted_rows(
        audit(queries.dq_reject_report, trips), "reject_share", "alert"
    ) == [(0.01, False)]


def test_volume_baseline_includes_empty_days_as_zero(audit):
    row_counts = [3, 5, 3, 5, 3, 5, 4, 0, 4]
    trips = [
        landed(make_trip("a"), ingestion_time_on(day))
        for day, count in enumerate(row_counts, start=1)
        for _ in range(count)
    ]
    first_week = [
        (march_date(day), count, None, None, None)
        for day, count in enumerate(row_counts[:7], start=1)
    ]
    days_with_baseline = [
        (march_date(8), 0, 4.0, 1.0, True),
        (march_date(9), 4, 25 / 7, (23 / 7) ** 0.5, False),
    ]
    assert_same_rows(
        audit(queries.dq_volume_baseline, trips), first_week + days_with_baseline
    )


def test_freshness_passes_at_threshold_and_fails_just_above(audit):
    batches = [
        ("2026-03-06T00:00:00", "2026-03-05T23:59:58.5", 6),
        ("2026-03-07T01:00:00", "2026-03-07T00:00:00", 3),
        ("2026-03-08T02:00:01", "2026-03-08T01:00:00", 1),
    ]
    trips = [
        landed(make_trip("a"), ingested_at) | {"kafka_ts": utc(sent_at)}
        for ingested_at, sent_at, size in batches
        for _ in range(size)
    ]
    report_df = audit(queries.dq_freshness, trips, [landed(make_reading())]).drop(
        "ingestion_ts", "newest_message"
    )
    assert collect_sorted_rows(report_df) == [
        ("bronze_trips", 1, 3601, 90_001, False, False, False),
        ("bronze_trips", 3, 3600, 90_000, True, True, True),
        ("bronze_trips", 6, 1, None, True, None, None),
        ("bronze_weather", 1, 0, None, True, None, None),
    ]


def test_offset_audit_finds_gaps_and_distinguishes_duplicates_from_rereads(audit):
    trips = [landed(make_trip("a"), offset=offset) for offset in (10, 11, 11, 13, 17)]
    trips += [
        landed(make_trip("a"), ingestion_time_on(7), offset=17),
        landed(make_trip("b"), offset=12, partition=1),
    ]
    assert collect_sorted_rows(audit(queries.bronze_offset_audit, trips)) == [
        ("bronze_trips", 0, 6, 4, 10, 17, 4, 2, 3, 1),
        ("bronze_trips", 1, 1, 1, 12, 12, 0, 0, 0, 0),
    ]


def test_lateness_counts_each_message_once_in_whole_hours(audit):
    pickups = [
        "2026-03-07T00:00",
        "2026-03-05T23:05:01",
        "2026-03-05T23:05",
        "2026-03-05T17:30:00-05:00",
        "noon",
    ]
    trips = [
        landed(make_trip("a", pickup), offset=i) for i, pickup in enumerate(pickups)
    ]
    trips.append(landed(make_trip("a", pickups[1]), ingestion_time_on(7), offset=1))
    assert_same_rows(
        audit(queries.trip_arrival_lateness, trips),
        [(-1, 1, 0.25), (0, 1, 0.5), (1, 2, 1.0)],
    )


def test_revision_audit_reports_only_trips_with_changed_fields(audit):
    trips = [make_trip("resent")] * 2 + [
        make_trip(None),
        make_trip(None, tip_amount=2.0),
    ]
    trips += [
        make_trip("moved"),
        make_trip("moved"),
        make_trip("moved", "2026-03-04T10:00", total_amount=-3.0, fare_amount=0.0),
    ]
    trips += [
        make_trip("", "noon", total_amount=None),
        make_trip("", None, total_amount=None),
    ]
    revisions_df = audit(queries.trip_revision_audit, map(landed, trips))
    assert collect_sorted_rows(revisions_df) == [
        ("", 2, 2, 0, None, None),
        ("moved", 2, 3, 2, -3.0, 12.5),
    ]


def test_staleness_audit_flags_late_moved_and_corrected_trips_but_not_rereads(audit):
    trips = [
        landed(
            make_trip("reread", "2026-03-03T10:00"), ingestion_time_on(day), offset=0
        )
        for day in (4, 9)
    ]
    trips += [
        landed(make_trip(trip_id), offset=i)
        for i, trip_id in enumerate(["corrected", "moved", "voided"], start=1)
    ]
    late_trips = [
        make_trip("late"),
        make_trip("corrected", tip_amount=5.0),
        make_trip("moved", "2026-03-04T10:00"),
    ]
    trips += [
        landed(trip, ingestion_time_on(9), offset=i)
        for i, trip in enumerate([*late_trips, make_trip("voided", fare_amount=0.0)], 4)
    ]
    assert collect_sorted_rows(audit(queries.silver_staleness_audit, trips)) == [
        (march_date(3), 1, 1, 0, 0, 0, False),
        (march_date(4), 0, 1, 1, 0, 0, True),
        (march_date(5), 3, 3, 1, 1, 1, True),
    ]


def test_nulls_violate_only_required_fields_rule(audit):
    trips = [
        make_trip("fine", passenger_count=6, total_amount=11.5, surge_multiplier=None),
        make_trip(
            "lacking", fare_amount=None, dropoff_zone_id=None, passenger_count=None
        ),
        make_trip(
            "lost",
            vendor_id=2,
            pickup_zone_id=8,
            dropoff_zone_id=9,
            surge_multiplier=1.75,
        ),
        make_trip(
            "free",
            vendor_id=None,
            fare_amount=0.0,
            total_amount=-1.0,
            passenger_count=0,
        ),
    ]
    assert collect_sorted_rows(audit(queries.dq_trip_rules, map(landed, trips))) == [
        (None, 1, 0, 1, 1, 0, 1, 0),
        (1, 2, 1, 0, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 1, 0, 1),
    ]


def test_fare_mismatch_tolerates_one_cent_but_not_two(audit):
    trips = [
        make_trip("rounded", fare_amount=11.51),
        make_trip("dear", fare_amount=11.52, total_amount=12.52),
        make_trip("untimed", trip_duration_min=None, surge_multiplier=2.0),
    ]
    assert_same_rows(
        audit(queries.dq_fare_mismatches, map(landed, trips)),
        [
            ("dear", 11.52, 11.5, 12.52, 12.52, True, False),
            ("untimed", 11.5, None, 12.5, 24.0, False, True),
        ],
    )


def test_orphans_are_dropoff_zones_without_valid_pickups(audit):
    trips = [
        make_trip("a"),
        make_trip("b", "2026-03-02T10:00", pickup_zone_id=None),
        make_trip("c", pickup_zone_id=2, fare_amount=0.0),
    ]
    trips += [make_trip(f"to {zone}", dropoff_zone_id=zone) for zone in (1, 99, None)]
    orphans_df = audit(queries.dq_dropoff_orphans, map(landed, trips))
    assert collect_sorted_rows(orphans_df) == [
        (2, 2, march_date(2), march_date(5), True),
        (99, 1, march_date(5), march_date(5), False),
    ]


def test_distribution_drift_uses_previous_seven_days_as_baseline(audit):
    fares = [
        (1, 10.0),
        (1, 20.0),
        (1, 20.0),
        (1, 30.0),
        (8, 20.0),
        (8, 40.0),
        (9, 5.0),
        (17, 5.0),
    ]
    trips = [
        landed(make_trip(str(i), f"{march_date(day)}T10:00", fare_amount=fare))
        for i, (day, fare) in enumerate(fares)
    ]
    assert_same_rows(
        audit(queries.dq_distribution_drift, trips).filter(
            "measure != 'trip_duration_min'"
        ),
        [
            (march_date(8), "fare_amount", 2, 4, 0.5),
            (march_date(8), "trip_distance", 2, 4, 0.0),
            (march_date(9), "fare_amount", 1, 2, 1.0),
            (march_date(9), "trip_distance", 1, 2, 0.0),
        ],
    )


def test_weather_gaps_merge_missing_and_null_flag_hours_within_series(audit):
    measures_by_hour = {
        "08": {},
        "10": {"precipitation_mm": None},
        "11": {"precipitation_mm": None, "wind_speed_kmh": 30.0},
    }
    measures_by_hour["12"] = {"wind_speed_kmh": None}
    weather = [
        landed(make_reading(f"2026-03-05T{hour}:00", **measures))
        for hour, measures in measures_by_hour.items()
    ]
    trips = [
        landed(make_trip(pickup, f"2026-03-05T{pickup}"))
        for pickup in ("07:00", "09:00", "10:59", "11:00", "13:00")
    ]
    assert collect_sorted_rows(audit(queries.dq_weather_gaps, trips, weather)) == [
        (utc("2026-03-05T09:00"), utc("2026-03-05T11:00"), 2, 1, 2),
        (utc("2026-03-05T12:00"), utc("2026-03-05T13:00"), 1, 0, 0),
    ]


def test_forecast_error_uses_chronologically_latest_observation(audit):
    readings = [
        make_reading(ingested_at="2026-03-05T08:00:00-05:00", temperature_c=6.0),
        make_reading(ingested_at="2026-03-05T10:00:00Z", temperature_c=50.0),
        make_reading(
            ingested_at="2026-03-05T09:00:00Z", temperature_c=7.0, wind_speed_kmh=None
        ),
        make_reading(
            ingested_at="2026-03-05T09:30:00Z", temperature_c=3.0, wind_speed_kmh=14.0
        ),
        make_reading(ingested_at="2026-03-05T08:59:00Z", precipitation_mm=None),
        make_reading(ingested_at="2026-03-05T09:00:00Z", latitude=9.0),
    ]
    errors_df = audit(queries.weather_forecast_error, weather=map(landed, readings))
    assert_same_rows(errors_df, [(1, 2, 2.0, 0.0, 4.0), (2, 1, 1.0, None, 0.0)])


def test_schema_drift_counts_present_and_non_null_top_level_fields(audit):
    payloads = [
        {"trip_id": "a", "tip_amount": None, "Trip_id": {"vendor_id": 1}},
        {"trip_id": 7},
        {},
        "[1]",
        None,
    ]
    field_stats = {
        name: stats
        for _, name, *stats in collect_sorted_rows(
            audit(queries.dq_schema_drift, messages=map(message, payloads))
        )
    }
    assert len(field_stats) == 19
    assert field_stats["trip_id"] == [True, 3, 2, 2, "ok"]
    assert field_stats["tip_amount"] == [True, 3, 1, 0, "missing"]
    assert field_stats["vendor_id"] == [True, 3, 0, 0, "missing"]
    assert field_stats["Trip_id"] == [False, 3, 1, 1, "unexpected"]
