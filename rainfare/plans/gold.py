"""Gold layer: build the marts, run their quality checks and register SQL views."""

import logging
from datetime import datetime
from functools import partial

from rainfare import catalog
from rainfare.catalog import (
    BRONZE_TRIPS,
    BRONZE_WEATHER,
    DIM_ZONES,
    FCT_TRIPS,
    SILVER_TRIPS,
    SURGE_METRICS,
    ZONE_DAILY,
)
from rainfare.functions.times import utc_date
from rainfare.plans import marts, silver
from rainfare.plans.bronze import MIN_INGESTION_TS, landed, get_last_ingestion_ts
from rainfare.plans.cleaning import with_observation_hour
from rainfare.plans.corrections import changes_by_date
from rainfare.quality.gates import GateResult, check_gold
from rainfare.session import materialize, run_concurrently
from rainfare.sources.lake import Lake
from rainfare.sources.tables import distinct_dates

log = logging.getLogger(__name__)

SERVED_TABLES = (
    SILVER_TRIPS,
    FCT_TRIPS,
    DIM_ZONES,
    SURGE_METRICS,
    catalog.SURGE_BY_HOUR_OF_DAY,
    ZONE_DAILY,
    catalog.DIM_DATE,
    catalog.DIM_WEATHER,
    catalog.DIM_ZONES_LOOKUP,
    catalog.DIM_ZONES_HISTORY,
)


def rebuild(lake: Lake) -> dict[str, int]:
    """Fully rebuild the four marts from the silver table and return the row count of each."""
    trips = marts.stage_trips(silver.get_recovered_table(lake).read())
    builds = [
        (FCT_TRIPS, marts.trip_facts(trips)),
        (DIM_ZONES, marts.pickup_zones(trips)),
        (SURGE_METRICS, marts.surge_by_clock_hour(trips)),
        (catalog.SURGE_BY_HOUR_OF_DAY, marts.surge_by_hour_of_day(trips)),
    ]
    write_tasks = [
        partial(lake.table(spec).replace, df, clustered=True) for spec, df in builds
    ]
    row_counts = run_concurrently(lake.spark, *write_tasks)
    rows_written = {
        spec.name: count for (spec, _), count in zip(builds, row_counts, strict=True)
    }
    log.info("Rebuilt gold: %s", rows_written)
    return rows_written


def rebuild_and_test(lake: Lake) -> GateResult:
    """Run the gold job: rebuild the marts, then run quality checks on the written tables."""
    rebuild(lake)
    return check_gold(lake)


def register_views(lake: Lake) -> None:
    """Register temp views for the existing silver, mart and dimension tables, and for staged and enriched trips."""
    for table in map(lake.table, SERVED_TABLES):
        if table.exists():
            table.read().createOrReplaceTempView(table.spec.name)
    staged_trips = marts.stage_trips(lake.table(SILVER_TRIPS).read_or_empty())
    staged_trips.createOrReplaceTempView("stg_trips")
    marts.enrich_trips(staged_trips).createOrReplaceTempView("int_trips_enriched")


def refresh_zone_daily(lake: Lake, as_of: datetime | None = None) -> int:
    """Incrementally refresh the daily zone mart up to `as_of` (default: now) and return the number of rows written.

    The first run builds every date. Each run saves an ingestion high-water mark for both bronze tables, and the next
    overwrites only the dates affected by newer data. A companion table stores the id, version and date of every
    aggregated trip, so a corrected trip's previous date can be found without scanning bronze history.
    """
    mart_table = lake.table(ZONE_DAILY)
    trips_table = lake.table(catalog.ZONE_DAILY_TRIPS)
    saved_watermarks = (
        lake.status(ZONE_DAILY.name).get("seen", {})
        if mart_table.exists() and trips_table.exists()
        else {}
    )
    since, new_rows, watermarks = {}, {}, {}
    for name, spec in (("trips", BRONZE_TRIPS), ("weather", BRONZE_WEATHER)):
        since[name] = datetime.fromisoformat(
            saved_watermarks.get(name, MIN_INGESTION_TS)
        )
        new_rows[name] = landed(
            lake.table(spec), after=since[name], through=as_of, missing_ok=True
        )
        watermarks[name] = (
            get_last_ingestion_ts(new_rows[name]) or since[name]
        ).isoformat()
    if watermarks == saved_watermarks:
        return 0

    affected_dates = []
    if saved_watermarks:
        trip_changes = changes_by_date(new_rows["trips"], trips_table.read())
        weather_dates = with_observation_hour(new_rows["weather"]).select(
            utc_date("obs_hour")
        )
        affected_dates = distinct_dates(
            trip_changes.select("pickup_date").union(weather_dates), "pickup_date"
        )
    with lake.owing(ZONE_DAILY.name, affected_dates) as pending_dates:
        dates = pending_dates if saved_watermarks else None
        trips = materialize(
            silver.build_from_bronze(lake, dates, as_of).select(
                *trips_table.spec.columns, *marts.ZONE_DAILY_INPUT_COLUMNS
            )
        )
        rows_written, _ = run_concurrently(
            lake.spark,
            lambda: mart_table.replace(marts.zone_daily(trips), dates),
            lambda: trips_table.replace(trips, dates),
        )
        lake.mark(ZONE_DAILY.name, "complete", seen=watermarks, refreshed_dates=dates)
    log.info("Wrote %d rows of %s", rows_written, ZONE_DAILY.name)
    return rows_written
