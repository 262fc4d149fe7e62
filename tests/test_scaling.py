"""Scalability tests for query plans: scan pruning, broadcast checks and hot-key skew."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from rainfare import Lake
from rainfare.catalog import BRONZE_TRIPS, BRONZE_WEATHER, SILVER_TRIPS, ZONE_DAILY
from rainfare.functions.times import date_pushdown_filter
from rainfare.operators.joins import BROADCAST_LIMIT_SETTING
from rainfare.plans import bronze, cleaning, corrections, daily, gold, silver
from rainfare.quality import attrition, landing
from rainfare.reports import queries as reports
from tests.builders import (
    add_file,
    append,
    make_df,
    landed,
    make_reading,
    make_trip,
    utc,
)
from tests.support import (
    executed_plan,
    collect_sorted_rows,
    scan_row_counts,
    settings,
    shuffle_row_counts,
)

NUM_COPIES = 200_000
NUM_TASKS = 4


@pytest.fixture(scope="module")
def one_hot_trip(spark):
    """Return a skewed bronze DataFrame in which every row is a duplicate of the same trip."""
    row = (
        make_df(spark, BRONZE_TRIPS.columns, [landed(make_trip("hot"))])
        .toArrow()
        .to_pylist()[0]
    )
    columns = {name: lit(value) for name, value in row.items()} | {
        "kafka_offset": col("id")
    }
    columns["trip_id"] = when(col("id") >= 0, "hot")
    return (
        spark.range(NUM_COPIES, numPartitions=NUM_TASKS).withColumns(columns).drop("id")
    )


def get_first_version(df):
    return cleaning.with_pickup_times(df.filter("kafka_offset = 0"))


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_trips,
        pytest.param(
            lambda df: cleaning.clean_trips(df, ["2026-03-05"]), id="clean_one_date"
        ),
        pytest.param(
            lambda df: corrections.changes_by_date(df, get_first_version(df)),
            id="changes_by_date",
        ),
        attrition.reject_report,
        attrition.staleness_audit,
        landing.distinct_trips,
    ],
)
def test_hot_key_duplicates_are_reduced_before_shuffle(one_hot_trip, job):
    assert 0 < max(shuffle_row_counts(job(one_hot_trip))) <= 2 * NUM_TASKS


def test_offsets_are_packed_before_shuffle(one_hot_trip):
    assert (
        max(shuffle_row_counts(landing.offset_audit({"trips": one_hot_trip})))
        <= NUM_COPIES / 64 + NUM_TASKS
    )


def test_cleaning_one_date_shuffles_small_fraction_of_bronze(spark, sample_dir):
    bronze_trips = Lake(spark, sample_dir).read(BRONZE_TRIPS)
    assert (
        max(shuffle_row_counts(cleaning.clean_trips(bronze_trips, ["2026-03-05"])))
        < bronze_trips.count() / 10
    )


def write_corrupt_partitions(lake, spec, *days):
    """Write an invalid Parquet file to the given March partitions, so any job that scans them fails."""
    for day in days:
        partition_dir = Path(
            lake.table(spec).location.path, f"{spec.partition_by}=2026-03-{day:02}"
        )
        (partition_dir / "junk.parquet").write_text("not Parquet")


def make_landed_trip(ingestion_day, trip_id, pickup_day):
    return landed(
        make_trip(trip_id, f"2026-03-{pickup_day:02}T10:00"),
        f"2026-03-{ingestion_day:02}T00:05",
    )


@pytest.mark.parametrize("job", [silver.rebuild_day, daily.run_day])
def test_daily_rerun_scans_only_relevant_bronze_partitions(lake, job):
    edge_case_trips = [
        make_landed_trip(3, "stray", 8),
        make_landed_trip(3, "withdrawn", 8),
        make_landed_trip(5, "withdrawn", 4),
    ]
    append(
        lake,
        BRONZE_TRIPS,
        edge_case_trips
        + [make_landed_trip(day, f"t{day}", day - 1) for day in range(2, 13)],
    )
    append(
        lake,
        BRONZE_WEATHER,
        [landed(make_reading(), f"2026-03-0{day}") for day in (6, 7)],
    )
    for _ in range(2):
        job(lake, "2026-03-08")
        assert collect_sorted_rows(lake.read(SILVER_TRIPS), "trip_id") == [
            ("stray",),
            ("t9",),
        ]
        write_corrupt_partitions(lake, BRONZE_TRIPS, 2, 4, 6, 7, 8, 10, 11)
        write_corrupt_partitions(lake, BRONZE_WEATHER, 6)

    append(lake, BRONZE_TRIPS, [make_landed_trip(12, "t9", 11)])
    job(lake, "2026-03-08")
    assert collect_sorted_rows(lake.read(SILVER_TRIPS), "trip_id") == [("stray",)]


def test_sandbox_indexes_inherited_partitions_once(spark, lake):
    append(
        lake,
        BRONZE_TRIPS,
        [make_landed_trip(day, f"t{day}", day - 1) for day in (2, 8, 9)],
    )
    sandbox = Lake.sandbox(spark, lake.root, BRONZE_TRIPS)
    append(sandbox, BRONZE_TRIPS, [make_landed_trip(10, "late", 8)])
    silver.rebuild_day(sandbox, "2026-03-07")
    # Corrupt this partition so that any job that rescans it fails.
    for file in Path(lake.table(BRONZE_TRIPS).location.path).glob(
        "ingestion_date=2026-03-02/*.parquet"
    ):
        file.write_bytes(bytes(file.stat().st_size))
    append(sandbox, BRONZE_TRIPS, [make_landed_trip(10, "later", 8)])
    silver.rebuild_day(sandbox, "2026-03-08")
    assert collect_sorted_rows(sandbox.read(SILVER_TRIPS), "trip_id") == [
        ("late",),
        ("later",),
        ("t8",),
        ("t9",),
    ]


def test_persisted_index_handles_edge_cases_and_base_table_appends(spark, lake):
    # The malformed timestamp is synthetic.
    edge_case_trips = [
        *[make_landed_trip(3, "twice", 2)] * 2,
        make_landed_trip(3, None, 2),
        landed(make_trip("garbled", "n/a"), "2026-03-04"),
    ]
    add_file(
        lake.root,
        BRONZE_TRIPS,
        [
            *edge_case_trips,
            make_landed_trip(3, "garbled", 2),
            make_landed_trip(12, "ahead", 2),
        ],
    )
    sandbox = Lake.sandbox(spark, lake.root, BRONZE_TRIPS)
    append(sandbox, BRONZE_TRIPS, [make_landed_trip(10, "own", 9)])
    assert silver.build_from_bronze(sandbox, ["2026-03-01"]).isEmpty()
    assert collect_sorted_rows(
        silver.build_from_bronze(sandbox, ["2026-03-02"]), "trip_id"
    ) == [(None,), ("ahead",), ("twice",)]
    add_file(
        lake.root,
        BRONZE_TRIPS,
        [make_landed_trip(5, None, 4), make_landed_trip(5, "added", 2)],
    )
    assert collect_sorted_rows(
        silver.build_from_bronze(sandbox, ["2026-03-02"]), "trip_id"
    ) == [("added",), ("ahead",), ("twice",)]


def test_date_pushdown_skips_other_days_despite_malformed_timestamps(lake):
    # The malformed timestamp is synthetic.
    for timestamps in (
        ["2026-03-01T10:00", "n/a", None],
        ["2026-03-07T23:00:00-05:00", "2026-03-08T10:00"],
    ):
        add_file(
            lake.root,
            BRONZE_WEATHER,
            [landed(make_reading(timestamp)) for timestamp in timestamps],
        )
    filtered_df = lake.read(BRONZE_WEATHER).filter(
        date_pushdown_filter(col("observation_time"), ["2026-03-08"])
    )
    assert scan_row_counts(cleaning.hourly_weather(filtered_df)) == [2]
    assert filtered_df.count() == 2


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (corrections.apply_late_trips, SILVER_TRIPS),
        (gold.refresh_zone_daily, ZONE_DAILY),
    ],
)
def test_late_trips_resolve_previous_dates_without_rescanning_bronze(lake, job, spec):
    for days in (range(2, 8), [8]):
        append(
            lake,
            BRONZE_TRIPS,
            [make_landed_trip(day, f"t{day}", day - 1) for day in days],
        )
        job(lake)
    write_corrupt_partitions(lake, BRONZE_TRIPS, 2, 3, 4, 5, 6)
    append(lake, BRONZE_TRIPS, [make_landed_trip(9, "t7", 8)])
    job(lake)
    assert [
        day.day for (day,) in collect_sorted_rows(lake.read(spec), "pickup_date")
    ] == [1, 2, 3, 4, 5, 7, 8]


def test_restatement_scans_only_new_readings_and_affected_silver_partitions(lake):
    append(
        lake,
        BRONZE_TRIPS,
        [make_landed_trip(day + 1, f"t{day}", day) for day in (1, 2, 3)],
    )
    append(
        lake,
        BRONZE_WEATHER,
        [
            landed(make_reading(f"2026-03-0{day}T10:00"), f"2026-03-0{day + 1}")
            for day in (1, 2, 3)
        ],
    )
    silver.rebuild(lake)
    assert corrections.restate_weather(lake).isEmpty()
    write_corrupt_partitions(lake, SILVER_TRIPS, 1, 3)
    write_corrupt_partitions(lake, BRONZE_WEATHER, 2, 3)
    append(
        lake,
        BRONZE_WEATHER,
        [landed(make_reading("2026-03-02T10:00", precipitation_mm=5.0), "2026-03-06")],
    )
    assert collect_sorted_rows(
        corrections.restate_weather(lake), "trip_id", "is_bad_weather"
    ) == [("t2", True)]


def test_surge_query_prunes_scan_and_shuffles_trips_once(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = executed_plan(reports.surge_by_hour_of_day(spark, sample_dir))
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "dropoff_datetime" not in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning(trip_id") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_incremental_reads_prune_other_date_partitions(lake, tmp_path):
    append(
        lake,
        BRONZE_TRIPS,
        [landed(make_trip(f"{day}"), f"2026-03-0{day}T00:05") for day in (5, 6, 7)],
    )
    for day in (5, 7):
        (
            tmp_path
            / f"bronze_trips.parquet/ingestion_date=2026-03-0{day}/junk.parquet"
        ).write_text("not Parquet")
    incremental_df = bronze.landed(
        lake.table(BRONZE_TRIPS),
        after=utc("2026-03-06"),
        through=utc("2026-03-06T12:00"),
    )
    assert collect_sorted_rows(incremental_df, "trip_id") == [("6",)]
