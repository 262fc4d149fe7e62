"""Test reports and audits against hand-calculated results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from rainfare import Lake, catalog
from rainfare.plans import silver
from rainfare.queries import QUERIES
from rainfare.reports import weather_impact
from tests.builders import add_file, landed, message, make_reading, make_trip, utc
from tests.support import assert_same_rows

THURSDAY = date(2026, 3, 5)
FRIDAY = date(2026, 3, 6)
NEXT_THURSDAY = date(2026, 3, 12)
DRY = utc("2026-03-05T10:00")
WET = utc("2026-03-06T10:00")
UNKNOWN = utc("2026-03-12T22:00")

# Query name -> (columns to compare, or None for all columns; expected rows).
EXPECTED_REPORTS = {
    "surge_by_hour_of_day": (
        None,
        [
            ("Queens", "Mill Quay", 10, 2, 1, 15.0, 30.0, 1.0, 1.25, 2.0),
            ("Bronx", "Hill", 22, 0, 0, *[None] * 5),
        ],
    ),
    "uplift_by_borough": (None, [("Queens", 1, 1.0), ("Bronx", 0, None)]),
    "trips_per_hour": (None, [(DRY, 2), (WET, 1), (UNKNOWN, 1)]),
    "trips_per_hour_of_day": (None, [(10, 3, 0.75), (22, 1, 0.25)]),
    "top_zones_by_revenue": (None, [(1, 1, 108.0), (2, 2, 8.0)]),
    "tip_rate_by_daypart": (None, [("midday", 3, 0.4 / 3), ("night", 1, 0.0)]),
    "bad_weather_share_by_date": (
        None,
        [(THURSDAY, 2, 2, 0.0), (FRIDAY, 1, 1, 1.0), (NEXT_THURSDAY, 1, 0, None)],
    ),
    "fare_heatmap": (
        "pickup_zone_id trips midday night",
        [(1, 3, 20.0, None), (2, 1, None, 8.0)],
    ),
    "surge_vs_precipitation": (
        "pickup_hour trips avg_fare avg_surge avg_precip_mm",
        [
            (DRY, 2, 15.0, 1.25, 0.0),
            (WET, 1, 30.0, 2.0, 4.0),
            (UNKNOWN, 1, 8.0, 1.0, None),
        ],
    ),
    "payment_mix": (
        None,
        [
            ("Queens", "credit", 2, 2 / 3, 74.0, 0.1),
            ("Queens", "cash", 1, 1 / 3, 34.0, 0.2),
            ("Bronx", "credit", 1, 1.0, 8.0, 0.0),
        ],
    ),
    "event_day_demand": (None, [(THURSDAY, "Fair", None, 2, 1.25, 1.0, 2.0)]),
    "zone_revenue_running_avg": (
        None,
        [
            (1, THURSDAY, 45.0, 1, 45.0, 45.0),
            (1, FRIDAY, 63.0, 2, 54.0, 108.0),
            (2, NEXT_THURSDAY, 8.0, 1, 8.0, 8.0),
        ],
    ),
    "zone_revenue_rank": (
        None,
        [("Queens", 1, 3, 108.0, 1, 1), ("Bronx", 2, 1, 8.0, 1, 1)],
    ),
    "zone_flow_matrix": (
        None,
        [(1, 2, 3, 2, 1, 108.0, 10.0, 25.0), (2, 2, 1, 0, 0, 8.0, None, None)],
    ),
    "approx_busy_routes": (None, [(1, 2, 3, 4), (2, 2, 1, 4)]),
    "zone_weather_surge_ranking": (None, [(1, 1, 1.6, 2.0, 1)]),
    "zone_weather_demand_lift": (None, [(1, 1, 2, 2, 1, 0.25), (2, 1, 2, 0, 0, None)]),
    "surge_precipitation_correlation": (None, [(1, 2, 2.0, 1.625, 1.0)]),
    "bad_weather_episodes": (
        None,
        [(WET, utc("2026-03-06T12:00"), 2, 4.0, 40.0, 1, 2.0)],
    ),
    "weather_flag_agreement": (
        None,
        [
            ("Queens", False, False, 2, 1.25),
            ("Queens", True, False, 1, 2.0),
            ("Bronx", None, None, 1, 1.0),
        ],
    ),
    "approx_fare_percentiles": (
        "is_bad_weather trips fare_p50 fare_p99",
        [(False, 2, 10.0, 20.0), (True, 1, 30.0, 30.0), (None, 1, 8.0, 8.0)],
    ),
    "trips_enriched": (
        "trip_id revenue_per_mile tip_rate daypart",
        [
            ("a", 5.5, 0.1, "midday"),
            ("b", 17.0, 0.2, "midday"),
            ("c", 31.5, 0.1, "midday"),
            ("d", 4.0, 0.0, "night"),
        ],
    ),
    "trips_calendar_flags": (
        "trip_id is_holiday has_event",
        [
            ("a", False, True),
            ("b", False, True),
            ("c", False, False),
            ("d", False, False),
        ],
    ),
    "dq_zone_label_conflicts": (
        "pickup_zone_id pickup_zone_name trips",
        [(2, "Hill", 1)],
    ),
    "topic_backlog": (None, [("bronze_trips", 0, 3, 2, utc("2026-03-13T08:00"), 2)]),
    "weather_fetch_audit": (None, [(1.0, 2.0, THURSDAY, 3, 0, 1, 1, 1, 2)]),
    "trip_records_audit": (None, [("2026-03.parquet", 4, 1, 1, 1)]),
}


@pytest.fixture(scope="module")
def few_trips(tmp_path_factory):
    def make_fare_fields(fare, surge, tip):
        return {
            "fare_amount": fare,
            "surge_multiplier": surge,
            "tip_amount": tip,
            "total_amount": fare * surge + tip,
        }

    hill_zone_fields = {
        "pickup_zone_id": 2,
        "pickup_zone_name": "Hill",
        "pickup_borough": "Bronx",
    }
    trips = [
        make_trip("a", **make_fare_fields(10.0, 1.0, 1.0)),
        make_trip("b", **make_fare_fields(20.0, 1.5, 4.0), payment_type=2),
        make_trip(
            "c",
            "2026-03-06T10:30",
            **make_fare_fields(30.0, 2.0, 3.0),
            trip_duration_min=25,
        ),
        make_trip(
            "d",
            "2026-03-12T22:30",
            **make_fare_fields(8.0, 1.0, 0.0),
            **hill_zone_fields,
        ),
    ]
    readings = [
        make_reading(),
        make_reading("2026-03-06T10:00"),
        make_reading("2026-03-06T11:00", wind_speed_kmh=40.0),
    ]
    readings.append(
        make_reading("2026-03-06T10:00", precipitation_mm=4.0, latitude=9.0)
    )
    responses = [
        ("10:00", 500, None),
        ("10:30", 200, "{"),
        ("11:00", 200, '{"hourly": {}}'),
    ]
    base_record = {
        "source_file": "2026-03.parquet",
        "pickup_at": DRY,
        "passenger_count": 1.0,
        "trip_distance": 1.0,
    }
    record_overrides = [{"fare_amount": 5.0}] * 2 + [
        {"fare_amount": 0.0},
        {"fare_amount": 5.0, "pickup_at": utc("2026-02-28")},
    ]
    rows_by_table = {
        catalog.WEATHER_SITES.name: [(1, 1.0, 2.0, "Queens")],
        catalog.CALENDAR_EVENTS.name: [(THURSDAY, "Fair", "event", None)],
        catalog.ZONE_SNAPSHOTS.name: [
            (1, THURSDAY, "Mill Quay", "Queens", "core"),
            (2, THURSDAY, "Dale", "Bronx", ""),
        ],
        catalog.WEATHER_RESPONSES.name: [
            (i, utc(f"2026-03-05T{fetch_time}"), 1.0, 2.0, status, body)
            for i, (fetch_time, status, body) in enumerate(responses)
        ],
    }
    root = str(tmp_path_factory.mktemp("few"))
    for spec in (
        catalog.WEATHER_SITES,
        catalog.CALENDAR_EVENTS,
        catalog.ZONE_SNAPSHOTS,
        catalog.WEATHER_RESPONSES,
    ):
        add_file(
            root,
            spec,
            [
                dict(zip(spec.columns, row, strict=True))
                for row in rows_by_table[spec.name]
            ],
        )
    add_file(
        root,
        catalog.BRONZE_TRIPS,
        [landed(fields, offset=i) for i, fields in enumerate(trips)],
    )
    add_file(root, catalog.BRONZE_WEATHER, map(landed, readings))
    add_file(
        root,
        catalog.TRIP_MESSAGES,
        [message(make_trip("e"), f"2026-03-13T0{i + 2}:00", offset=i) for i in (6, 7)],
    )
    add_file(
        root,
        catalog.TRIP_RECORDS,
        [
            base_record | overrides | {"row_no": i}
            for i, overrides in enumerate(record_overrides)
        ],
    )
    return root


@pytest.fixture(scope="module")
def results(spark, few_trips):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name=name: QUERIES[name](spark, few_trips).toArrow()
            )
            for name in EXPECTED_REPORTS
        }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(results, name):
    (columns, expected), result = EXPECTED_REPORTS[name], results[name].result()
    assert_same_rows(result.select(columns.split()) if columns else result, expected)


def test_surge_interval_matches_delta_method(spark, few_trips):
    trips = silver.build_from_bronze(Lake(spark, few_trips))
    margin = 1.96 * 1.6 * (1 / 12 / 4) ** 0.5 / 1.25
    interval = weather_impact.surge_interval(trips.union(trips), min_trips=2)
    assert_same_rows(interval, [("Queens", 4, 2, 1.6, 1.6 - margin, 1.6 + margin)])


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("trips_per_hour", "pickup_hour", False),
        ("trips_per_hour_of_day", "hour_of_day", False),
        ("bad_weather_share_by_date", "pickup_date", False),
        ("uplift_by_borough", "avg_uplift", True),
    ],
)
def test_panel_is_sorted_with_nulls_last(spark, sample_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, sample_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert (
        len(sorted_non_null) > 3 and values[: len(sorted_non_null)] == sorted_non_null
    )
