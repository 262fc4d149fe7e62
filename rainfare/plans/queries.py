"""Entry points that run a batch job on the tables in a data directory and return its output.

The directory is never modified. Jobs write to a new sandbox under `spark.checkpoint.dir`, so they double as dry runs.
Jobs that take a `cutoff` first build their table from the data ingested by then, and then apply the rest incrementally.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainfare import catalog
from rainfare.catalog import (
    BRONZE_TRIPS,
    BRONZE_WEATHER,
    SILVER_TRIPS,
    TRIP_FEED,
    WEATHER_FEED,
    ZONE_SNAPSHOTS,
    Feed,
)
from rainfare.plans import (
    bronze,
    corrections,
    daily,
    dimensions,
    gold,
    marts,
    publish,
    records,
    silver,
)
from rainfare.plans.cleaning import attach_weather, borough_weather, hourly_weather
from rainfare.schemas import BOOKING_FIELDS, WEATHER_MEASURES, ZONE_ATTRIBUTES
from rainfare.sources.lake import Lake

DEFAULT_CUTOFF = datetime(2026, 3, 9, 12, tzinfo=UTC)

_TRIP_AMOUNT_COLUMNS = (
    "trip_id",
    "pickup_ts",
    "pickup_date",
    "pickup_zone_id",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
_MESSAGE_STRING_CASTS = (
    "CAST(msg_key AS STRING) AS msg_key",
    "CAST(msg_value AS STRING) AS msg_value",
)


def weather_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weather API responses and return the messages with their payload fields."""
    lake = Lake.sandbox(spark, data_dir, catalog.WEATHER_RESPONSES)
    publish.publish_weather(lake)
    return _read_published_messages(
        lake, WEATHER_FEED, response_id="bigint", hour_index="int"
    )


def trip_records_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly taxi files and return the messages with their payload fields."""
    lake = Lake.sandbox(spark, data_dir, catalog.TRIP_RECORDS, ZONE_SNAPSHOTS)
    publish.publish_trip_records(lake)
    return _read_published_messages(lake, TRIP_FEED)


def trips_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze into the trip topic and return its messages."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS)
    publish.republish_trips(lake)
    metadata_columns = [
        f"msg_{field} AS kafka_{field}" for field in ("partition", "offset", "ts")
    ]
    return lake.read(TRIP_FEED.folder).selectExpr(
        *metadata_columns, *_MESSAGE_STRING_CASTS
    )


def bronze_trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip topic into a new bronze table and return it."""
    return _run_initial_ingestion(spark, data_dir, TRIP_FEED)


def bronze_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather topic into a new bronze table and return it."""
    return _run_initial_ingestion(spark, data_dir, WEATHER_FEED)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze trips after an ingestion run that adds the booking fields to the schema."""
    lake = Lake.sandbox(spark, data_dir, TRIP_FEED.folder)
    table = lake.table(BRONZE_TRIPS)
    table.replace(Lake(spark, data_dir).read(BRONZE_TRIPS))
    bronze.drain(lake, TRIP_FEED.topic, BOOKING_FIELDS)
    return table.read().select(
        "kafka_partition", "kafka_offset", "trip_id", "fare_amount", *BOOKING_FIELDS
    )


def silver_trips_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 5)
) -> DataFrame:
    """Run the daily silver job for one date and return the table."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild_day(lake, day)
    return lake.read(SILVER_TRIPS)


def silver_trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver for all dates and return its staging view."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild(lake)
    return marts.stage_trips(lake.read(SILVER_TRIPS))


def silver_restore_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return silver after a point-in-time restore to `moment`."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild(lake, as_of=moment)
    return lake.read(SILVER_TRIPS).select(
        *_TRIP_AMOUNT_COLUMNS, "ingestion_ts", *WEATHER_MEASURES, "is_bad_weather"
    )


def silver_late_rebuild(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Report the changes from late and corrected trips for each silver partition, and whether it was rebuilt."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS)
    silver.rebuild(lake, as_of=cutoff)
    return corrections.rebuild_late_dates(lake, cutoff)


def silver_trips_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert late and corrected trips into silver and return every trip with its merge action."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS)
    silver.rebuild(lake, as_of=cutoff)
    merge_actions = corrections.upsert_late_trips(lake, cutoff).withColumnRenamed(
        "trip_id", "merged_id"
    )
    return (
        lake.read(SILVER_TRIPS)
        .join(merge_actions, col("trip_id").eqNullSafe(col("merged_id")), "left")
        .select(
            *_TRIP_AMOUNT_COLUMNS,
            "kafka_partition",
            "kafka_offset",
            "ingestion_ts",
            "merge_action",
        )
        .fillna({"merge_action": "unchanged"})
    )


def silver_weather_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the silver trips restated because of revised or late-arriving weather."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild(lake, as_of=cutoff)
    return corrections.restate_weather(lake)


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bronze rows with the validation rules that each one violates."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS)
    silver.quarantine_rejects(lake)
    id_columns = ("kafka_partition", "kafka_offset", "ingestion_ts", "trip_id")
    validated_columns = (
        "pickup_datetime",
        "fare_amount",
        "passenger_count",
        "trip_distance",
    )
    return lake.read(catalog.QUARANTINED_TRIPS).select(
        *id_columns, *validated_columns, "reasons"
    )


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate view: the staging columns plus revenue per mile, tip rate and daypart."""
    return marts.enrich_trips(
        marts.stage_trips(silver.build_from_bronze(Lake(spark, data_dir)))
    )


def gold_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the trip fact table."""
    table = Lake.sandbox(spark, data_dir).table(catalog.FCT_TRIPS)
    table.replace(marts.trip_facts(silver.build_from_bronze(Lake(spark, data_dir))))
    return table.read()


def gold_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the zone dimension derived from pickups."""
    table = Lake.sandbox(spark, data_dir).table(catalog.DIM_ZONES)
    table.replace(
        marts.pickup_zones(silver.build_trips_without_weather(Lake(spark, data_dir)))
    )
    return table.read()


def gold_surge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the surge mart per zone and clock hour."""
    table = Lake.sandbox(spark, data_dir).table(catalog.SURGE_METRICS)
    table.replace(
        marts.surge_by_clock_hour(silver.build_from_bronze(Lake(spark, data_dir)))
    )
    return table.read()


def gold_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold for all dates and return the gold quality report."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild(lake)
    return gold.rebuild_and_test(lake).report


def gold_zone_daily_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the daily zone mart after an initial build and an incremental refresh."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    gold.refresh_zone_daily(lake, as_of=cutoff)
    gold.refresh_zone_daily(lake)
    return lake.read(catalog.ZONE_DAILY)


def daily_refresh(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 15)
) -> DataFrame:
    """Run the full daily pipeline and return the surge mart, even if quality checks fail."""
    lake = Lake.sandbox(
        spark,
        data_dir,
        TRIP_FEED.folder,
        WEATHER_FEED.folder,
        BRONZE_TRIPS,
        BRONZE_WEATHER,
    )
    daily.run_day(lake, day)
    return lake.read(catalog.SURGE_METRICS)


def trip_records_to_gold(
    spark: SparkSession, data_dir: str, source_files: Sequence[str] = ()
) -> DataFrame:
    """Load the monthly taxi files end to end and return the hour-of-day surge mart, even if quality checks fail."""
    lake = Lake.sandbox(
        spark,
        data_dir,
        catalog.TRIP_RECORDS,
        ZONE_SNAPSHOTS,
        BRONZE_WEATHER,
        WEATHER_FEED.folder,
    )
    records.load_records(lake, source_files)
    return lake.read(catalog.SURGE_BY_HOUR_OF_DAY).drop("surge_good", "surge_bad")


def weather_hourly_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned citywide hourly weather series."""
    weather = hourly_weather(Lake(spark, data_dir).read(BRONZE_WEATHER))
    return weather.select(
        "obs_hour", *WEATHER_MEASURES, "ingested_at", "is_bad_weather"
    )


def dim_weather_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the weather dimension per borough and hour."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_WEATHER, catalog.WEATHER_SITES)
    dimensions.rebuild_weather_dimension(lake)
    return lake.read(catalog.DIM_WEATHER)


def current_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot record for each zone in the lookup."""
    return dimensions.current_zones(Lake(spark, data_dir).read(ZONE_SNAPSHOTS))


def dim_zones_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zone history from the earlier snapshots, merge in the latest snapshot and return the result."""
    lake = Lake.sandbox(spark, data_dir, ZONE_SNAPSHOTS)
    snapshots = lake.read(ZONE_SNAPSHOTS)
    is_latest = col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    dimensions.load_zone_history(lake, snapshots.filter(~is_latest))
    dimensions.load_zone_history(lake, snapshots.filter(is_latest))
    return lake.read(catalog.DIM_ZONES_HISTORY).drop("seen_on")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension covering the trips' date range."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, catalog.CALENDAR_EVENTS)
    dimensions.rebuild_date_dimension(lake)
    return lake.read(catalog.DIM_DATE)


def trips_borough_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its pickup borough's weather instead of the citywide weather."""
    lake = Lake(spark, data_dir)
    trips = silver.build_trips_without_weather(lake).select(
        "trip_id", "pickup_borough", "pickup_hour"
    )
    weather = borough_weather(
        lake.read(BRONZE_WEATHER), lake.read(catalog.WEATHER_SITES)
    )
    return attach_weather(trips, weather, by_borough=True).select(
        *trips.columns, *WEATHER_MEASURES, "is_bad_weather"
    )


def trips_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its pickup zone's attributes as of the pickup date."""
    lake = Lake(spark, data_dir)
    trips = dimensions.join_zone_as_of(
        silver.build_trips_without_weather(lake),
        dimensions.zone_history(lake.read(ZONE_SNAPSHOTS)),
    )
    return trips.select("trip_id", "pickup_date", "pickup_zone_id", *ZONE_ATTRIBUTES)


def trips_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its zone and payment method names."""
    lake = Lake(spark, data_dir)
    return dimensions.star_join(
        silver.build_trips_without_weather(lake),
        dimensions.current_zones(lake.read(ZONE_SNAPSHOTS)),
    )


def trips_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with holiday and event flags for its pickup date."""
    lake = Lake(spark, data_dir)
    trips = dimensions.join_calendar(
        silver.build_trips_without_weather(lake),
        lake.read(catalog.CALENDAR_EVENTS),
        "pickup_date",
    )
    return trips.select(
        "trip_id",
        "pickup_date",
        "surge_multiplier",
        "total_amount",
        "is_holiday",
        "has_event",
    )


def _run_initial_ingestion(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir, feed.folder)
    bronze.drain(lake, feed.topic)
    return lake.table(feed.bronze).read_or_empty()


def _read_published_messages(
    lake: Lake, feed: Feed, **lineage_fields: str
) -> DataFrame:
    messages = lake.table(feed.folder).read_or_empty({**lineage_fields, **feed.fields})
    return messages.selectExpr(*lineage_fields, *feed.fields, *_MESSAGE_STRING_CASTS)
