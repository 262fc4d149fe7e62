"""Cleaning rules that turn raw rows into trips and hourly weather, shared by batch and streaming jobs.

Step order matters. Invalid rows are dropped first, so that an invalid correction never supersedes a valid version.
Timestamps are parsed after deduplication, so that a trip belongs only to the date of its latest version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rainfare.functions.columns import evaluate_once
from rainfare.functions.times import (
    DateLike,
    truncate_to_hour,
    date_pushdown_filter,
    parse_timestamp,
    utc_date,
)
from rainfare.functions.trips import is_valid
from rainfare.functions.weather import is_bad_weather
from rainfare.operators.joins import broadcast_if_small, prefilter_by_keys
from rainfare.operators.latest import earliest_by, latest_by, latest_values
from rainfare.schemas import WEATHER_MEASURES
from rainfare.sources.tables import is_in_dates

# Version ordering for bronze rows. All rows in a batch share one timestamp, so Kafka offset and partition break ties.
INGESTION_ORDER = ("ingestion_ts", "kafka_offset", "kafka_partition")


def deduplicate_messages(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate messages by Kafka offset and partition, keeping the earliest ingested row."""
    return earliest_by(bronze_df, ["kafka_offset", "kafka_partition"], ["ingestion_ts"])


def with_pickup_times(df: DataFrame) -> DataFrame:
    """Add `pickup_ts`, `pickup_date` and `pickup_hour`, which are null if the pickup time cannot be parsed."""
    parsed = df.withColumn(
        "pickup_ts", evaluate_once(parse_timestamp(col("pickup_datetime")))
    )
    return parsed.withColumns(
        {
            "pickup_date": utc_date("pickup_ts"),
            "pickup_hour": truncate_to_hour("pickup_ts"),
        }
    )


def latest_valid_versions(
    df: DataFrame, order_by: Sequence[str] = INGESTION_ORDER
) -> DataFrame:
    """Return the latest valid row per trip id with its pickup times, including rows where they cannot be parsed."""
    return with_pickup_times(latest_by(df.filter(is_valid()), ["trip_id"], order_by))


def clean_trips(
    bronze_trips: DataFrame, dates: Sequence[DateLike] | None = None
) -> DataFrame:
    """Return one cleaned row per trip, optionally limited to the given pickup dates.

    With `dates`, only ids with a version on one of them are shuffled. A version on a distant date can only
    remove its trip from the result, so its payload columns are set to null before the shuffle.
    """
    if dates is None:
        return latest_valid_versions(bronze_trips).filter(col("pickup_ts").isNotNull())
    pushdown_filter = date_pushdown_filter(col("pickup_datetime"), dates)
    is_target_date = is_in_dates("pickup_date", dates)
    candidates = with_pickup_times(bronze_trips.filter(pushdown_filter)).filter(
        is_target_date
    )
    payload_cols = [
        name
        for name in bronze_trips.columns
        if name not in ("trip_id", *INGESTION_ORDER)
    ]
    versions = (
        prefilter_by_keys(bronze_trips.filter(is_valid()), candidates, "trip_id")
        .withColumn("_is_near", pushdown_filter)
        .withColumns(
            {name: expr(f"if(_is_near, `{name}`, NULL)") for name in payload_cols}
        )
        .drop("_is_near")
    )
    return with_pickup_times(latest_by(versions, ["trip_id"], INGESTION_ORDER)).filter(
        is_target_date
    )


def with_observation_hour(readings: DataFrame) -> DataFrame:
    """Add `obs_hour` and drop readings whose observation time cannot be parsed."""
    parsed = readings.withColumn(
        "_observed", evaluate_once(parse_timestamp(col("observation_time")))
    )
    return (
        parsed.dropna(subset=["_observed"])
        .withColumn("obs_hour", truncate_to_hour("_observed"))
        .drop("_observed")
    )


def hourly_weather(
    readings: DataFrame,
    *aggregates: Column,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    tiebreak: Sequence[str] = INGESTION_ORDER,
) -> DataFrame:
    """Return the last fetched reading per hour, so that observations supersede forecasts, and add `is_bad_weather`.

    `ingested_at` is compared as a string. Readings are deduplicated across locations unless `by` separates them. The result
    includes the selected reading's `tiebreak` and `keep` columns, and any extra `aggregates` over the hour's readings.
    """
    latest_reading = latest_values(
        ["ingested_at", *tiebreak], [*WEATHER_MEASURES, *keep]
    )
    return (
        with_observation_hour(readings)
        .groupBy("obs_hour", *by)
        .agg(latest_reading.alias("_winner"), *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
        .withColumn("is_bad_weather", is_bad_weather())
    )


def borough_weather(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the last fetched reading per borough and hour, across the borough's sites."""
    site_readings = readings.join(broadcast_if_small(sites), ["latitude", "longitude"])
    return hourly_weather(site_readings, by=["borough"], keep=["site_id"])


def attach_weather(
    trips: DataFrame, weather: DataFrame, *, by_borough: bool = False
) -> DataFrame:
    """Left join the weather measures and `is_bad_weather` on pickup hour; they are null for unmatched trips."""
    join_keys = {"pickup_hour": "obs_hour"} | (
        {"pickup_borough": "borough"} if by_borough else {}
    )
    key_cols = [
        col(weather_col).alias(trip_col) for trip_col, weather_col in join_keys.items()
    ]
    return trips.join(
        broadcast_if_small(
            weather.select(*key_cols, *WEATHER_MEASURES, "is_bad_weather")
        ),
        list(join_keys),
        "left",
    )
