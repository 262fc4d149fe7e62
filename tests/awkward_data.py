"""Small edge-case input tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the deliberately malformed timestamps and payloads.
"""

import json
import random
from datetime import date, timedelta, timezone

from rainfare import catalog
from tests.builders import add_file, landed, message, make_reading, make_trip, utc

INPUT_TABLES = (
    catalog.BRONZE_TRIPS,
    catalog.BRONZE_WEATHER,
    catalog.TRIP_MESSAGES,
    catalog.WEATHER_MESSAGES,
    catalog.WEATHER_RESPONSES,
    catalog.TRIP_RECORDS,
    catalog.ZONE_SNAPSHOTS,
    catalog.WEATHER_SITES,
    catalog.CALENDAR_EVENTS,
)

DAYS = (
    "2026-02-19",
    "2026-02-26",
    "2026-03-04",
    "2026-03-05",
    "2026-03-08",
    "2026-03-09",
    "2026-03-12",
    "2026-03-15",
)
HOURS = (0, 1, 5, 6, 9, 10, 16, 20, 22, 23)
INGESTION_TIMES = (
    "2026-02-20T00:02",
    "2026-03-05T00:01:30.25",
    "2026-03-06T01:01:30.25",
    "2026-03-09T00:03",
    "2026-03-09T12:00",
    "2026-03-09T12:00:00.000001",
    "2026-03-10T00:02",
    "2026-03-16T00:01",
)
UNPARSEABLE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2026",
    "10:15",
    "05/03/2026 10:15",
    "2026-02-30T10:00:00Z",
    "2026-03-05T24:00",
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "{}",
    "null",
    "[1, 2]",
    "ping",
    '{"trip_id": "cut',
    '{"fare_amount": 3} x',
    "{'a': 1}",
)
BOROUGHS = ("Queens", "Queens", "Queens", "Bronx", "queens", "Queens ", None)
ZONE_NAMES = (
    "Mill Quay",
    "Mill Quay ",
    "Café",
    "Café",
    'The "Ladle", Lower',
    "back\\slash\nline",
    "",
    None,
)
SITES = ((1.0, 2.0, "Queens"), (1.5, 2.0, "Queens"), (0.0, -3.25, "Bronx"))


def write_empty_tables(data_dir):
    for spec in INPUT_TABLES:
        add_file(data_dir, spec, [])


def write_edge_case_tables(data_dir, seed=7):
    draw = random.Random(seed)
    rows_by_table = {
        catalog.BRONZE_TRIPS.name: _random_bronze_rows(draw, _random_trip, 2400),
        catalog.BRONZE_WEATHER.name: _random_bronze_rows(draw, _random_reading, 500),
        catalog.TRIP_MESSAGES.name: _random_messages(draw, _random_trip, 900),
        catalog.WEATHER_MESSAGES.name: _random_messages(draw, _random_reading, 150),
        catalog.WEATHER_RESPONSES.name: [
            _random_response(draw, response_id) for response_id in range(60)
        ],
        catalog.TRIP_RECORDS.name: _random_records(draw, 120),
        catalog.ZONE_SNAPSHOTS.name: _random_snapshots(draw),
        catalog.WEATHER_SITES.name: [
            {
                "site_id": site_id,
                "latitude": latitude,
                "longitude": longitude,
                "borough": borough,
            }
            for site_id, (latitude, longitude, borough) in enumerate(SITES)
        ],
        catalog.CALENDAR_EVENTS.name: _calendar_events(),
    }
    for spec in INPUT_TABLES:
        rows = rows_by_table[spec.name]
        draw.shuffle(rows)
        for file_index in range(3):
            add_file(data_dir, spec, rows[file_index::3])


def _maybe_edge_case(draw, default, *edge_cases):
    return draw.choice(edge_cases) if draw.random() < 0.08 else default


def _random_timestamp(draw, days):
    hour = utc(draw.choice(days)) + timedelta(hours=draw.choice(HOURS))
    return hour + timedelta(seconds=draw.choice((0, 0, 1800, 3599.999999)))


def _random_timestamp_string(draw, timestamp):
    format_variants = (
        timestamp.isoformat(),
        timestamp.strftime("%Y-%m-%dT%H:%M"),
        timestamp.strftime("%Y-%m-%d %H:%M:%S"),
        timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"),
        timestamp.astimezone(timezone(timedelta(hours=-5))).isoformat(),
        timestamp.astimezone(timezone(timedelta(hours=12, minutes=45))).isoformat(),
    )
    return _maybe_edge_case(draw, draw.choice(format_variants), *UNPARSEABLE_TIMESTAMPS)


def _random_trip(draw, days):
    pickup_ts = _random_timestamp(draw, days)
    miles = draw.randint(1, 40) / 4
    minutes = draw.randint(1, 30)
    fare = round(2.5 + 2.75 * miles + 0.35 * minutes, 2)
    return make_trip(
        (
            draw.choice((None, "", "hot", "hot", "hot", "HOT"))
            if draw.random() < 0.35
            else f"t{draw.randrange(900)}"
        ),
        _random_timestamp_string(draw, pickup_ts),
        vendor_id=_maybe_edge_case(draw, draw.choice((1, 2)), None, 6),
        dropoff_datetime=_random_timestamp_string(
            draw, pickup_ts + timedelta(minutes=_maybe_edge_case(draw, minutes, 0, -5))
        ),
        passenger_count=_maybe_edge_case(draw, draw.choice((1, 2, 6)), None, 0, 7),
        trip_distance=_maybe_edge_case(draw, miles, None, 0.0, -1.0, 900.0),
        trip_duration_min=_maybe_edge_case(draw, minutes, None, 0, -3, 241, 2**31 - 1),
        pickup_zone_id=_maybe_edge_case(draw, draw.randint(1, 12), None, 0, -4),
        dropoff_zone_id=_maybe_edge_case(draw, draw.randint(1, 14), None, 999),
        pickup_zone_name=_maybe_edge_case(draw, "Mill Quay", *ZONE_NAMES),
        pickup_borough=draw.choice(BOROUGHS),
        fare_amount=_maybe_edge_case(draw, fare, None, 0.0, -2.0, 1000.0, 1000.01),
        surge_multiplier=_maybe_edge_case(
            draw, draw.choice((1.0, 1.0, 1.25, 2.0)), None, 0.0, 1.1
        ),
        total_amount=_maybe_edge_case(draw, fare + 1, None, -7.5, 0.0),
        tip_amount=_maybe_edge_case(draw, 1.0, None, 0.0),
        payment_type=_maybe_edge_case(draw, draw.randint(1, 4), None, 0, 5, -1),
    )


def _random_reading(draw, days):
    observation_ts = _random_timestamp(draw, days)
    latitude, longitude, _ = _maybe_edge_case(
        draw,
        draw.choice(SITES),
        (None, 2.0, None),
        (9.0, 9.0, None),
        (-0.0, -3.25, None),
    )
    return make_reading(
        _random_timestamp_string(draw, observation_ts),
        latitude=latitude,
        longitude=longitude,
        temperature_c=_maybe_edge_case(draw, float(draw.randint(-2, 2)), None),
        precipitation_mm=_maybe_edge_case(
            draw, draw.choice((0.0, 0.0, 0.0, 0.9, 1.0, 4.5)), None
        ),
        wind_speed_kmh=_maybe_edge_case(
            draw, draw.choice((5.0, 5.0, 5.0, 29.9, 30.0)), None
        ),
        weather_code=_maybe_edge_case(draw, 3, None),
        ingested_at=_random_timestamp_string(
            draw, observation_ts + timedelta(hours=draw.choice((-7.5, -1, 0, 3, 3)))
        ),
    )


def _random_bronze_rows(draw, generate_fields, count):
    rows = []
    for index in draw.sample(range(int(count * 1.2)), count):
        fields = generate_fields(draw, DAYS)
        fields = dict.fromkeys(fields) if draw.random() < 0.01 else fields
        offset, partition = divmod(index, 3)
        kafka_ts = _random_timestamp(draw, DAYS)
        for ingestion_ts in draw.choices(
            INGESTION_TIMES, k=_maybe_edge_case(draw, 1, 2, 4)
        ):
            rows.append(
                landed(fields, ingestion_ts, offset + (offset > 500) * 2**33, partition)
                | {"kafka_ts": kafka_ts}
            )
    return rows


def _random_messages(draw, generate_fields, count):
    days = ("2026-03-15", "2026-03-16")
    rows = []
    for index in range(count):
        fields = generate_fields(draw, days)
        if draw.random() < 0.15:
            fields[draw.choice(list(fields))] = draw.choice(
                ("2", "NaN", 1.5, 404, 2**31, -(2**31), None)
            )
        if draw.random() < 0.05:
            del fields[draw.choice(list(fields))]
        fields |= _maybe_edge_case(
            draw,
            {},
            {"Tip_Amount": 9.0},
            {"meter": {"fare_amount": 0}},
            {"note": None},
            {"a.b": []},
        )
        fields |= _maybe_edge_case(
            draw,
            {},
            {"booking_channel": "app", "wait_time_min": 4},
            {"wait_time_min": "4"},
        )
        msg_ts = _random_timestamp(draw, days).replace(tzinfo=None).isoformat()
        rows.append(
            message(
                _maybe_edge_case(draw, fields, *MALFORMED_PAYLOADS),
                msg_ts,
                *divmod(index, 3),
            )
        )
    return rows


def _random_response(draw, response_id):
    measurements = {
        "temperature_2m": 1.5,
        "precipitation": 2,
        "wind_speed_10m": 1e-7,
        "weathercode": 61,
    }
    hourly = {
        "time": [
            _random_timestamp_string(draw, _random_timestamp(draw, DAYS))
            for _ in range(draw.choice((0, 2, 3, 3)))
        ]
    }
    for name, value in measurements.items():
        hourly[name] = _maybe_edge_case(
            draw,
            [_maybe_edge_case(draw, value, None) for _ in range(3)],
            [],
            [value] * 2,
            None,
        )
    if draw.random() < 0.1:
        del hourly[draw.choice(list(hourly))]
    body = json.dumps({"latitude": 0, "hourly": hourly})
    return {
        "response_id": response_id,
        "fetched_at": _random_timestamp(draw, DAYS)
        + timedelta(microseconds=draw.choice((0, 120))),
        "latitude": 1.25,
        "longitude": -2.0,
        "http_status": draw.choice((200, 200, 200, 200, 399, 400, 503)),
        "body": draw.choice((body,) * 12 + (None, body[:-1], '{"error": true}')),
    }


def _random_records(draw, count):
    rows = [_random_record(draw, index) for index in range(count)]
    duplicates = enumerate(rows[:4] * 2 + rows[4:20])
    return rows + [
        row | {"source_file": "fleet2_2026-03.parquet", "row_no": row_no}
        for row_no, row in duplicates
    ]


def _random_record(draw, index):
    pickup_ts = _random_timestamp(draw, DAYS)
    return {
        "source_file": f"fleet{index % 2}.parquet",
        "row_no": index // 2,
        "vendor_id": _maybe_edge_case(draw, 1, None),
        "pickup_at": _maybe_edge_case(
            draw, pickup_ts, None, utc("1969-12-31T23:59:59.5")
        ),
        "dropoff_at": _maybe_edge_case(
            draw,
            pickup_ts + timedelta(seconds=draw.choice((-90, -0.5, 59.999999, 60, 700))),
            None,
        ),
        "passenger_count": draw.choice((1.0, 2.0, -1.0, 1.5, 2.0**31, None)),
        "trip_distance": 0.1 * index,
        "pu_location_id": _maybe_edge_case(draw, draw.randint(1, 14), None),
        "do_location_id": _maybe_edge_case(draw, draw.randint(1, 14), None),
        "fare_amount": _maybe_edge_case(draw, 12.34, None, 1e21),
    }


def _random_snapshots(draw):
    rows = []
    for zone_id in range(2, 14):
        names = draw.sample(ZONE_NAMES, 2)
        for snapshot_date in draw.sample(
            (date(2026, 2, 23), date(2026, 3, 5), date(2026, 3, 9), date(2026, 3, 16)),
            3,
        ):
            attributes = {
                "zone_name": draw.choice(names),
                "borough": _maybe_edge_case(draw, "Queens", None),
            }
            rows += [
                {"zone_id": zone_id, "snapshot_date": snapshot_date, **attributes}
            ] * draw.choice((1, 1, 2))
    return rows


def _calendar_events():
    events = [
        (date(2026, 3, 5), "Lamp Day", "holiday", None),
        (date(2026, 3, 5), "Lamp Day", "holiday", None),
        (date(2026, 3, 5), "Lamp Day", "event", None),
        (date(2026, 3, 5), "Lamp Day", "event", "Bronx"),
        (date(2026, 3, 12), "Regatta", "Event", "Staten Island"),
        (date(2026, 3, 22), "Kite Fair", "event", "Queens"),
        (date(2026, 7, 1), "Midsummer", "holiday", None),
    ]
    return [
        dict(zip(catalog.CALENDAR_EVENTS.columns, row, strict=True)) for row in events
    ]
