"""End-to-end CLI tests, from message ingestion to query results."""

import shlex

import pytest

from rainfare import catalog
from rainfare.cli import main
from tests.builders import add_file, append, landed, message, make_reading, make_trip
from tests.support import collect_sorted_rows


@pytest.fixture
def run(lake):
    return lambda command: main(
        ["--lake", lake.root, *shlex.split(command)], lake.spark
    )


def test_pipeline_runs_from_ingestion_to_gold_queries(
    spark, lake, run, tmp_path, capsys
):
    trips = [
        make_trip("dry", fare_amount=10.0),
        make_trip("wet", "2026-03-06T10:00", fare_amount=12.5, booking_channel="app"),
    ]
    readings = [make_reading(), make_reading("2026-03-06T10:00", precipitation_mm=4.0)]
    add_file(lake.root, catalog.TRIP_MESSAGES, map(message, trips))
    add_file(lake.root, catalog.WEATHER_MESSAGES, map(message, readings))
    commands = [
        "check messages",
        "drain trips_raw --field booking_channel string",
        "stream bronze-weather",
        "silver --date 2026-03-05 2026-03-06",
        "gold",
        f"--output {tmp_path}/uplift query uplift_by_borough",
        "sql 'SELECT daypart, avg(is_bad_weather::INT) FROM fct_trips GROUP BY 1'",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/uplift")) == [
        ("Queens", 1, 0.25)
    ]
    assert "|midday|0.5|" in capsys.readouterr().out.replace(" ", "")
    assert collect_sorted_rows(lake.read(catalog.BRONZE_TRIPS), "booking_channel") == [
        (None,),
        ("app",),
    ]


def test_failed_quality_gate_returns_exit_code_one(lake, run, capsys):
    add_file(
        lake.root, catalog.TRIP_MESSAGES, [message(make_trip("a", payment_type=9))]
    )
    assert run("daily --date 2026-03-05") == 1
    assert "gold_tests failed" in capsys.readouterr().out


def test_correction_can_be_rolled_back_and_reapplied_from_bronze(lake, run):
    append(
        lake,
        catalog.BRONZE_TRIPS,
        [
            landed(make_trip("a")),
            landed(make_trip("a", tip_amount=9.0), "2026-03-08T00:05"),
        ],
    )
    run("silver --all --as-of 2026-03-07")
    run("late-trips --merge --since 2026-03-07")
    assert collect_sorted_rows(lake.read(catalog.SILVER_TRIPS), "tip_amount") == [
        (9.0,)
    ]

    run("silver --all --as-of 2026-03-07")
    assert collect_sorted_rows(lake.read(catalog.SILVER_TRIPS), "tip_amount") == [
        (1.0,)
    ]

    run("late-trips")
    assert collect_sorted_rows(lake.read(catalog.SILVER_TRIPS), "tip_amount") == [
        (9.0,)
    ]


def test_auxiliary_jobs_write_their_tables(lake, run, tmp_path):
    append(
        lake,
        catalog.BRONZE_TRIPS,
        [landed(make_trip("a")), landed(make_trip("free", fare_amount=0.0))],
    )
    append(lake, catalog.BRONZE_WEATHER, [landed(make_reading())])
    add_file(
        lake.root,
        catalog.WEATHER_SITES,
        [{"site_id": 1, "latitude": 1.0, "longitude": 2.0, "borough": "Queens"}],
    )
    add_file(lake.root, catalog.CALENDAR_EVENTS, [])
    (tmp_path / "zones.csv").write_text(
        ",".join(catalog.ZONE_SNAPSHOTS.columns) + "\n1,2026-03-02,Quay,Queens,core\n"
    )
    expected_outputs = {
        "quarantine": (catalog.QUARANTINED_TRIPS, 1),
        "zone-daily": (catalog.ZONE_DAILY, 1),
        "dim-date": (catalog.DIM_DATE, 1),
        "dim-weather": (catalog.DIM_WEATHER, 1),
        f"dim-zones {tmp_path}/zones.csv": (catalog.DIM_ZONES_HISTORY, 1),
        "replay-trips": (catalog.TRIP_MESSAGES, 2),
    }
    for command, (spec, row_count) in expected_outputs.items():
        assert run(command) == 0
        assert lake.read(spec).count() == row_count
