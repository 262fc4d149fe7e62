"""Silver layer: one valid row per trip with the weather of its pickup hour, partitioned by pickup date."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from rainfare.catalog import BRONZE_TRIPS, QUARANTINED_TRIPS, SILVER_TRIPS
from rainfare.functions.times import DateLike, parse_timestamp
from rainfare.functions.trips import violates_rule, is_valid, validity_rules
from rainfare.plans.bronze import Bookmark, landed, get_last_ingestion_ts
from rainfare.plans.cleaning import attach_weather, clean_trips
from rainfare.plans.drains import read_bronze_for_dates
from rainfare.plans.weather import get_hourly_weather
from rainfare.schemas import WEATHER_MEASURES
from rainfare.session import materialize
from rainfare.sources.lake import Lake
from rainfare.sources.tables import Table, is_in_dates

log = logging.getLogger(__name__)

# Bookmark names for the two jobs that apply late-arriving data to silver.
LATE_TRIPS_JOB = SILVER_TRIPS.name
LATE_WEATHER_JOB = "late_weather"

_OVERWRITE_JOB = "silver_overwrite"


def build_from_bronze(
    lake: Lake, dates: Sequence[DateLike] | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Build silver rows for the given dates (default: all) from bronze data ingested up to `as_of` (default: now)."""
    if dates is None:
        bronze_trips = landed(lake.table(BRONZE_TRIPS), through=as_of)
    else:
        bronze_trips = read_bronze_for_dates(lake, dates)
        if as_of:
            bronze_trips = bronze_trips.filter(col("ingestion_ts") <= lit(as_of))
    return attach_weather(
        clean_trips(bronze_trips, dates), get_hourly_weather(lake, dates, as_of)
    )


def build_trips_without_weather(lake: Lake) -> DataFrame:
    """Build cleaned trips for all dates, like `build_from_bronze` but without the weather join."""
    return clean_trips(lake.read(BRONZE_TRIPS))


def build_materialized(lake: Lake, columns: Sequence[str]) -> DataFrame:
    """Materialize the given columns of `build_from_bronze`, so bronze is cleaned only once when they are reused."""
    needs_weather = not set(columns).isdisjoint([*WEATHER_MEASURES, "is_bad_weather"])
    return materialize(
        (
            build_from_bronze(lake)
            if needs_weather
            else build_trips_without_weather(lake)
        ).select(*columns)
    )


def rebuild(
    lake: Lake, dates: Sequence[DateLike] | None = None, as_of: datetime | None = None
) -> int:
    """Overwrite the given silver date partitions (default: the whole table) in one pass and return the row count.

    With `as_of`, restore the rows to that point in time and rewind the bookmarks, so newer data is reprocessed as late.
    """
    if dates is not None and not dates:
        return 0
    if as_of:
        for job in (LATE_TRIPS_JOB, LATE_WEATHER_JOB):
            Bookmark(lake, job).rewind(as_of)
    rows_written = lake.table(SILVER_TRIPS).replace(
        build_from_bronze(lake, dates, as_of), dates
    )
    log.info(
        "Wrote %d silver rows for %s dates",
        rows_written,
        "all" if dates is None else len(dates),
    )
    return rows_written


def backfill(lake: Lake) -> int:
    """Rebuild the whole table and advance the late-trips bookmark to the latest ingestion timestamp."""
    last_ingestion_ts = get_last_ingestion_ts(lake.read(BRONZE_TRIPS))
    rows_written = rebuild(lake)
    if last_ingestion_ts:
        Bookmark(lake, LATE_TRIPS_JOB).set(last_ingestion_ts)
    return rows_written


def overwrite(lake: Lake, rows: DataFrame, dates: Sequence[str]) -> int:
    """Overwrite date partitions in one write with rows derived from silver itself.

    Call `get_recovered_table` before reading those rows. No backup is staged, because a partition left incomplete
    by an interrupted write can be rebuilt from bronze.
    """
    with lake.owing(_OVERWRITE_JOB, dates):
        return lake.table(SILVER_TRIPS).replace(rows, dates)


def get_recovered_table(lake: Lake) -> Table:
    """Return the silver table after recovering from any interrupted write."""
    table = lake.table(SILVER_TRIPS)
    table.recover()
    with lake.owing(_OVERWRITE_JOB, []) as pending_dates:
        rebuild(lake, pending_dates)
    return table


def rebuild_day(lake: Lake, day: DateLike | None = None) -> int:
    """Run the daily job: rebuild one silver date partition (default: today in UTC)."""
    return rebuild(lake, [day or datetime.now(UTC).date()])


def rejected_rows(bronze_trips: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the names of the violated rules in `reasons`."""
    has_valid_pickup_time = parse_timestamp(col("pickup_datetime")).isNotNull()
    rules = validity_rules() | {"pickup_time": has_valid_pickup_time}
    reasons = concat_ws(
        ",", *[when(violates_rule(rule), name) for name, rule in rules.items()]
    )
    return bronze_trips.filter(
        violates_rule(is_valid() & has_valid_pickup_time)
    ).withColumn("reasons", reasons)


def quarantine_rejects(
    lake: Lake, ingestion_dates: Sequence[DateLike] | None = None
) -> int:
    """Quarantine the rejected rows of the given ingestion dates (default: all) for repair and return the row count."""
    bronze_trips = lake.read(BRONZE_TRIPS)
    if ingestion_dates is not None:
        bronze_trips = bronze_trips.filter(
            is_in_dates("ingestion_date", ingestion_dates)
        )
    rows_written = lake.table(QUARANTINED_TRIPS).replace(
        rejected_rows(bronze_trips), ingestion_dates
    )
    log.info("Quarantined %d rejected rows", rows_written)
    return rows_written
