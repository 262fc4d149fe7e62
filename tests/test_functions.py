"""Tests for column expressions. The malformed timestamps and payloads are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from rainfare.functions import payloads, times, trips, weather
from rainfare.functions.columns import to_exact_int
from tests.builders import make_df, utc
from tests.support import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Check an expression against `cases`, which maps inputs (a value or tuple of column values) to expected results."""

    def assert_cases(schema, expression, cases):
        rows = [
            (index, *(case if isinstance(case, tuple) else [case]))
            for index, case in enumerate(cases)
        ]
        results = collect_sorted_rows(
            make_df(spark, {"place": "int"} | schema, rows).select("place", expression)
        )
        assert dict(zip(cases, (result for _, result in results), strict=True)) == cases

    return assert_cases


def test_parse_timestamp_defaults_to_utc_without_offset(check):
    cases = {
        "2026-03-05T10:15": utc("2026-03-05T10:15"),
        "2026-03-05 10:15": utc("2026-03-05T10:15"),
        "2026-03-08 02:30:00": utc("2026-03-08T02:30"),
        "2026-03-05T10:15:30.5": utc("2026-03-05T10:15:30.5"),
        "2026-03-05T10:15:30Z": utc("2026-03-05T10:15:30"),
        "2026-03-05T23:59:59.9999999Z": utc("2026-03-05T23:59:59.999999"),
        "2026-03-05T22:15:30-05:00": utc("2026-03-06T03:15:30"),
        "2024-02-29T00:00:00+05:45": utc("2024-02-28T18:15"),
    }
    check({"text": "string"}, times.parse_timestamp(col("text")), cases)


def test_parse_timestamp_returns_null_for_invalid_input(check):
    invalid = [
        None,
        "",
        "n/a",
        "now",
        "2026",
        "10:15",
        "05/03/2026 10:15",
        "2026-02-30T10:00",
        "2026-13-01T10:00",
    ]
    invalid += [
        "2026-03-05T24:00",
        "2026-03-05T10:60",
        "2026-03-05T10:15:00+25:00",
        "2026-03-05T10:15:00Z!",
    ]
    check(
        {"text": "string"}, times.parse_timestamp(col("text")), dict.fromkeys(invalid)
    )


def test_date_pushdown_filter_accounts_for_utc_offsets(check):
    cases = {
        "2026-03-04T23:00:00-05:00": True,
        "2026-03-04 06:00:00-18:00": True,
        "2026-03-06T17:59:59+18:00": True,
        "2026-03-03T23:59:59Z": False,
        "2026-03-07 00:00": False,
    }
    check(
        {"text": "string"},
        times.date_pushdown_filter(col("text"), [date(2026, 3, 5)]),
        cases,
    )


def test_timestamps_are_truncated_and_formatted_in_utc_including_pre_epoch(check):
    pre_epoch = utc("1969-12-31T23:59:59.5")
    post_epoch = utc("2026-03-05T00:08:09.000120")
    schema = {"instant": "timestamp"}
    check(
        schema,
        times.utc_date("instant"),
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2026, 3, 5), None: None},
    )
    check(
        schema,
        times.truncate_to_hour("instant"),
        {pre_epoch: utc("1969-12-31T23:00"), post_epoch: utc("2026-03-05")},
    )
    check(schema, times.hour_of_day("instant"), {pre_epoch: 23, post_epoch: 0})
    check(
        schema,
        times.format_iso_seconds("instant"),
        {pre_epoch: "1969-12-31T23:59:59Z", None: None},
    )
    check(
        schema,
        times.format_iso_micros("instant"),
        {post_epoch: "2026-03-05T00:08:09.000120+00:00", None: None},
    )


def test_parse_json_struct_nulls_only_invalid_fields(check):
    valid_record = {"id": "a", "count": 1, "fare": 2.0}
    cases = {
        '{"fare": 2, "count": 1, "id": "a", "extra": {"count": 5}, "ID": "b"}': valid_record,
        '{"count": "1", "id": "a", "fare": 2}': valid_record | {"count": None},
        '{"count": 1.5, "id": "a", "fare": 2}': valid_record | {"count": None},
        '{"count": 2147483648, "id": "a", "fare": 2}': valid_record | {"count": None},
        '{"count": {"id": "b"}, "id": "a", "fare": 2}': valid_record | {"count": None},
        '{"fare": "NaN", "id": "a", "count": 1}': valid_record | {"fare": None},
        '{"fare": "", "id": "a", "count": 1}': valid_record | {"fare": None},
        '{"id": 404, "count": 1, "fare": 2}': valid_record | {"id": "404"},
        ' {"id": "Caf\\u00e9 ", "count": 1, "fare": 2}\n': valid_record
        | {"id": "Café "},
        "{}": dict.fromkeys(valid_record),
    }
    parsed = payloads.parse_json_struct(
        col("payload"), {"id": "string", "count": "int", "fare": "double"}
    )
    check({"payload": "string"}, parsed, cases)


def test_parse_json_struct_returns_null_unless_payload_is_single_complete_object(check):
    malformed = [
        None,
        "",
        "null",
        "7",
        '"id"',
        '[{"id": "a"}]',
        "{'id': 'a'}",
        '{"id": "a"} x',
        '{"id": "a"}{"id": "b"}',
    ]
    complete_json = '{"count": "x", "id": "a", "more": {"deep": [1]}, "last": 12}'
    malformed += [complete_json[:length] for length in range(len(complete_json))]
    parsed = payloads.parse_json_struct(
        col("payload"), {"id": "string", "count": "int"}
    )
    check({"payload": "string"}, parsed, dict.fromkeys(malformed))


def test_to_json_object_includes_null_fields(spark):
    row = {"name": 'Café "Zoë"\n', "fare": 0.1, "count": None}
    df = make_df(spark, {"name": "string", "fare": "double", "count": "int"}, [row])
    assert json.loads(df.select(payloads.to_json_object(row)).first()[0]) == row


def test_valid_trip_requires_positive_fare_and_distance_and_one_to_six_passengers(
    check,
):
    valid = [(15.0, 2, 3.5), (0.01, 1, 0.01), (15.0, 6, 3.5)]
    invalid = [
        (0.0, 2, 3.5),
        (-1.0, 2, 3.5),
        (15.0, 0, 3.5),
        (15.0, 7, 3.5),
        (15.0, 2, 0.0),
    ]
    invalid += [(None, 2, 3.5), (15.0, None, 3.5), (15.0, 2, None)]
    schema = {
        "fare_amount": "double",
        "passenger_count": "int",
        "trip_distance": "double",
    }
    assert tuple(schema) == trips.VALIDITY_FIELDS
    check(
        schema,
        trips.violates_rule(trips.is_valid()),
        dict.fromkeys(valid, False) | dict.fromkeys(invalid, True),
    )


def test_is_bad_weather_uses_three_valued_logic(check):
    cases = {
        (1.0, 0.0): True,
        (0.0, 30.0): True,
        (None, 30.0): True,
        (0.99, 29.9): False,
    }
    cases |= {(None, 29.9): None, (0.0, None): None, (None, None): None}
    check(
        {"precipitation_mm": "double", "wind_speed_kmh": "double"},
        weather.is_bad_weather(),
        cases,
    )


def test_dayparts_cover_all_24_hours(check):
    dayparts = (
        ["late_night"] * 6
        + ["morning_rush"] * 4
        + ["midday"] * 6
        + ["evening_rush"] * 4
        + ["night"] * 4
    )
    cases = {
        utc(f"2026-03-05T{hour:02}:59"): daypart
        for hour, daypart in enumerate(dayparts)
    }
    check(
        {"instant": "timestamp"}, trips.daypart("instant"), cases | {None: "late_night"}
    )


def test_rates_are_null_without_positive_denominator(check):
    cases = {(1.0, 4.0): 0.25, (1.0, 0.0): None, (1.0, -4.0): None, (None, 4.0): None}
    check({"tip_amount": "double", "fare_amount": "double"}, trips.tip_rate(), cases)
    check(
        {"total_amount": "double", "trip_distance": "double"},
        trips.revenue_per_mile(),
        cases,
    )


def test_to_exact_int_casts_only_whole_numbers_in_range(check):
    check(
        {"value": "double"},
        to_exact_int(col("value")),
        {2.0: 2, -1.0: -1, 1.5: None, 2.0**31: None, None: None},
    )
