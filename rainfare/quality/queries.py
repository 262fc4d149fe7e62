"""Run a quality gate or audit on the tables in a data directory and return its report.

The directory is never modified: gates write their report and status to a new sandbox under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from rainfare import catalog
from rainfare.catalog import BRONZE_TRIPS, BRONZE_WEATHER, TRIP_MESSAGES, ZONE_SNAPSHOTS
from rainfare.plans.cleaning import hourly_weather
from rainfare.plans.dimensions import zone_history
from rainfare.plans.silver import build_materialized, build_trips_without_weather
from rainfare.quality import (
    attrition,
    coverage,
    feeds,
    gates,
    landing,
    messages,
    plausibility,
)
from rainfare.sources.lake import Lake


def dq_message_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the trip message contract."""
    return gates.check_messages(Lake.sandbox(spark, data_dir, TRIP_MESSAGES)).report


def dq_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate that precedes the silver build and return its report."""
    return gates.check_bronze(Lake.sandbox(spark, data_dir, BRONZE_TRIPS)).report


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate that precedes the gold build and return its report per pickup date."""
    trips = build_materialized(
        Lake(spark, data_dir),
        ["trip_id", "pickup_date", "pickup_ts", "dropoff_datetime"],
    )
    return gates.check_silver(Lake.sandbox(spark, data_dir), trips=trips).report


def dq_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected fields in trip messages, per day."""
    return messages.schema_drift(Lake(spark, data_dir).read(TRIP_MESSAGES))


def weather_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather API fetch outcomes per site and day."""
    return feeds.fetch_audit(Lake(spark, data_dir).read(catalog.WEATHER_RESPONSES))


def trip_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each monthly taxi file before it is published."""
    return feeds.records_audit(Lake(spark, data_dir).read(catalog.TRIP_RECORDS))


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages pending ingestion, per topic partition."""
    topics = {
        feed.bronze.name: Lake(spark, data_dir).topic(feed).read()
        for feed in catalog.FEEDS.values()
    }
    return landing.backlog(topics, _read_bronze_tables(spark, data_dir))


def dq_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's ingested trip volume with the preceding week."""
    return landing.volume_baseline(Lake(spark, data_dir).read(BRONZE_TRIPS))


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ingestion runs of both bronze tables against the lag, schedule and volume thresholds."""
    return landing.freshness(_read_bronze_tables(spark, data_dir))


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages in both bronze tables."""
    return landing.offset_audit(_read_bronze_tables(spark, data_dir))


def trip_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trip message delays, for choosing a late-data threshold."""
    return landing.arrival_lateness(Lake(spark, data_dir).read(BRONZE_TRIPS))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per day and trailing week, alongside daily ingested row counts."""
    return landing.distinct_trips(Lake(spark, data_dir).read(BRONZE_TRIPS))


def dq_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped between bronze and silver, by day and reason."""
    return attrition.reject_report(Lake(spark, data_dir).read(BRONZE_TRIPS))


def trip_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that were ingested with conflicting versions."""
    return attrition.revision_audit(Lake(spark, data_dir).read(BRONZE_TRIPS))


def silver_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale each silver date would be if built the next day and never refreshed."""
    return attrition.staleness_audit(Lake(spark, data_dir).read(BRONZE_TRIPS))


def dq_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each vendor's raw trips against the producer rules."""
    lake = Lake(spark, data_dir)
    return plausibility.check_producer_rules(
        lake.read(BRONZE_TRIPS), lake.read(ZONE_SNAPSHOTS)
    )


def dq_fare_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare or total differs from the expected amount."""
    return plausibility.fare_mismatches(
        build_trips_without_weather(Lake(spark, data_dir))
    )


def dq_dropoff_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropoff zones missing from the derived zone dimension."""
    lake = Lake(spark, data_dir)
    return plausibility.dropoff_orphans(
        build_trips_without_weather(lake), lake.read(ZONE_SNAPSHOTS)
    )


def dq_zone_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone names and boroughs on trips that do not match the zone lookup."""
    lake = Lake(spark, data_dir)
    return plausibility.label_conflicts(
        build_trips_without_weather(lake), zone_history(lake.read(ZONE_SNAPSHOTS))
    )


def dq_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the fare, distance and duration distributions against the preceding week."""
    return plausibility.distribution_drift(
        build_trips_without_weather(Lake(spark, data_dir))
    )


def dq_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours without a weather flag."""
    lake = Lake(spark, data_dir)
    return coverage.weather_gaps(
        build_trips_without_weather(lake), hourly_weather(lake.read(BRONZE_WEATHER))
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of weather forecasts by lead time."""
    return coverage.forecast_error(Lake(spark, data_dir).read(BRONZE_WEATHER))


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        spec.name: Lake(spark, data_dir).read(spec)
        for spec in (BRONZE_TRIPS, BRONZE_WEATHER)
    }
