"""Run a streaming query over all available messages in a data directory and return its output table.

The data directory is never modified. Tables and checkpoints are written to a new sandbox under `spark.checkpoint.dir`.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rainfare import catalog
from rainfare.plans import bronze, daily, marts, silver
from rainfare.schemas import BOOKING_FIELDS
from rainfare.sources.lake import Lake
from rainfare.streaming import ingest, lakehouse, monitors, surge


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics exactly once and return the union of their bronze tables."""
    lake = _create_sandbox(spark, data_dir)
    _ingest_both_topics(lake)
    trips, weather = (
        lake.table(spec).read_or_empty().withColumn("table_name", lit(spec.name))
        for spec in (catalog.BRONZE_TRIPS, catalog.BRONZE_WEATHER)
    )
    metadata_columns = (
        "table_name",
        "kafka_partition",
        "kafka_offset",
        "kafka_key",
        "kafka_ts",
    )
    combined_df = trips.unionByName(weather, allowMissingColumns=True)
    return combined_df.select(
        *metadata_columns,
        "trip_id",
        "fare_amount",
        "observation_time",
        "precipitation_mm"
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message for each trip."""
    return _run_stream_to_completion(
        spark, data_dir, ingest.pass_first_seen, catalog.LIVE_FIRST_SEEN
    ).drop("msg_date", "batch_id")


def stream_trips_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trip messages enriched with the weather for their pickup hour."""
    enriched = _run_stream_to_completion(
        spark, data_dir, ingest.enrich_with_weather, catalog.LIVE_ENRICHED_TRIPS
    )
    return enriched.drop("msg_ts", "msg_date")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each trip."""
    trips = _run_stream_to_completion(
        spark, data_dir, ingest.upsert_trips, catalog.LIVE_TRIPS
    )
    detail_columns = (
        "pickup_zone_id",
        "dropoff_zone_id",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return trips.select(
        "trip_id",
        "pickup_ts",
        "pickup_date",
        *detail_columns,
        "msg_partition",
        "msg_offset",
        "msg_ts"
    )


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched weather reading for each hour."""
    return _run_stream_to_completion(
        spark, data_dir, ingest.track_weather, catalog.LIVE_WEATHER
    ).drop("obs_date")


def stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and surge by pickup zone and hour, excluding late messages."""
    hourly_df = _run_stream_to_completion(
        spark, data_dir, monitors.count_zone_hours, catalog.LIVE_ZONE_HOURLY
    )
    return hourly_df.select(
        "window_start", "window_end", "pickup_zone_id", "trips", "revenue", "avg_surge"
    )


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of invalid messages and the alert flag for each one-hour sliding window."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.alert_on_rejects, catalog.LIVE_REJECT_ALERTS
    ).drop("window_date")


def stream_surge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad-weather fare uplift by borough and hour of day, computed from both topics."""
    return _run_stream_to_completion(
        spark, data_dir, surge.track_surge, catalog.LIVE_SURGE
    )


def stream_lakehouse_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the bronze history, apply streaming updates from both topics, and return it."""
    lake = _create_sandbox(
        spark, data_dir, catalog.BRONZE_TRIPS, catalog.BRONZE_WEATHER
    )
    silver.rebuild(lake)
    lake.table(catalog.FCT_TRIPS).replace(
        marts.trip_facts(lake.read(catalog.SILVER_TRIPS)), clustered=True
    )
    lakehouse.keep_lakehouse_current(lake).awaitTermination()
    return lake.read(catalog.FCT_TRIPS)


def scheduled_runs_new_fields(
    spark: SparkSession, data_dir: str, change: date = date(2026, 3, 20)
) -> DataFrame:
    """Return bronze, silver and quarantined trips after three daily runs spanning a schema change, then a streaming run."""
    lake = _create_sandbox(
        spark, data_dir, catalog.BRONZE_TRIPS, catalog.BRONZE_WEATHER
    )
    for run_date in (change + timedelta(days=day_offset) for day_offset in (-1, 0, 1)):
        if run_date == change:
            bronze.register_fields(lake, catalog.TRIP_FEED.topic, BOOKING_FIELDS)
        daily.run_day(lake, run_date, until_day=True)
    _ingest_both_topics(lake)
    silver.quarantine_rejects(lake)
    specs = {
        "bronze": catalog.BRONZE_TRIPS,
        "silver": catalog.SILVER_TRIPS,
        "quarantine": catalog.QUARANTINED_TRIPS,
    }
    layer_dfs = (
        lake.read(spec).withColumn("layer", lit(layer)) for layer, spec in specs.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs
    )
    metadata_columns = ("layer", "kafka_partition", "kafka_offset")
    return combined_df.select(
        *metadata_columns, "trip_id", "pickup_date", "fare_amount", *BOOKING_FIELDS
    )


def _ingest_both_topics(lake: Lake) -> None:
    for query in [
        ingest.start_bronze_ingestion(lake, topic) for topic in catalog.FEEDS
    ]:
        query.awaitTermination()


def _create_sandbox(
    spark: SparkSession, data_dir: str, *history: catalog.TableSpec
) -> Lake:
    return Lake.sandbox(
        spark, data_dir, catalog.TRIP_MESSAGES, catalog.WEATHER_MESSAGES, *history
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Lake], StreamingQuery],
    spec: catalog.TableSpec,
) -> DataFrame:
    lake = _create_sandbox(spark, data_dir)
    start(lake).awaitTermination()
    return lake.table(spec).read_or_empty()
