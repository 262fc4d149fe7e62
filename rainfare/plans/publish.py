"""Publish messages to the topics from weather API responses, monthly taxi files and bronze."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    lit,
    posexplode,
    when,
)

from rainfare.catalog import (
    BRONZE_TRIPS,
    TRIP_FEED,
    TRIP_RECORDS,
    WEATHER_FEED,
    WEATHER_RESPONSES,
    ZONE_SNAPSHOTS,
)
from rainfare.functions.columns import evaluate_once, to_exact_int
from rainfare.functions.payloads import parse_json_struct
from rainfare.functions.times import (
    SECONDS_PER_MINUTE,
    elapsed,
    format_iso_micros,
    format_iso_seconds,
)
from rainfare.plans.cleaning import deduplicate_messages
from rainfare.plans.dimensions import current_zones, join_zones
from rainfare.schemas import TRIP_FIELDS, WEATHER_FIELDS, to_ddl
from rainfare.sources.lake import Lake
from rainfare.sources.topics import encode

log = logging.getLogger(__name__)

# Maps each hourly array in a weather API response to its message field.
HOURLY_FIELD_MAPPING = {
    "time": "observation_time",
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "weathercode": "weather_code",
}
MIN_HTTP_ERROR_STATUS = 400
RESPONSE_FAILURE_REASONS = ("error_status", "unreadable_body", "incomplete_arrays")


@dataclass(frozen=True)
class WeatherPublishResult:
    """The number of messages published, and the number of failed responses by reason."""

    sent: int
    failed_responses: dict[str, int]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into `hourly` arrays and add a `failure` reason, which is null for valid responses."""
    array_types = {
        array: f"array<{WEATHER_FIELDS[field]}>"
        for array, field in HOURLY_FIELD_MAPPING.items()
    }
    hourly = parse_json_struct(
        col("body"), {"hourly": f"struct<{to_ddl(array_types)}>"}
    )["hourly"]
    is_complete = reduce(
        and_,
        (
            array_size(f"hourly.{array}") >= array_size("hourly.time")
            for array in array_types
        ),
    )
    error_status, unreadable_body, incomplete_arrays = RESPONSE_FAILURE_REASONS
    failure_reason = (
        when(col("http_status") >= MIN_HTTP_ERROR_STATUS, error_status)
        .when(col("hourly").isNull(), unreadable_body)
        .when(~is_complete.eqNullSafe(True), incomplete_arrays)
    )
    return (
        responses.withColumn("hourly", evaluate_once(hourly))
        .withColumn("failure", failure_reason)
        .drop("body")
    )


def explode_hourly_readings(parsed_responses: DataFrame) -> DataFrame:
    """Explode each valid response from `parse_responses` into one row of weather fields per hour."""
    valid_responses = parsed_responses.filter(col("failure").isNull()).withColumn(
        "ingested_at", format_iso_micros("fetched_at")
    )
    zipped = arrays_zip(
        *[
            col(f"hourly.{array}").alias(field)
            for array, field in HOURLY_FIELD_MAPPING.items()
        ]
    )
    return valid_responses.select(
        "response_id",
        "latitude",
        "longitude",
        "ingested_at",
        posexplode(F.slice(zipped, 1, array_size("hourly.time"))).alias(
            "hour_index", "hour"
        ),
    ).select(
        "response_id", "hour_index", "latitude", "longitude", "ingested_at", "hour.*"
    )


def publish_weather(
    lake: Lake, fetched_after: datetime | None = None
) -> WeatherPublishResult:
    """Run the hourly job: publish a message per hour and location of each response, optionally filtered by fetch time."""
    responses = lake.read(WEATHER_RESPONSES)
    if fetched_after:
        responses = responses.filter(col("fetched_at") > lit(fetched_after))
    failure_metrics = Observation()
    count_exprs = [
        count_if(col("failure") == reason).alias(reason)
        for reason in RESPONSE_FAILURE_REASONS
    ]
    parsed_responses = parse_responses(
        responses.orderBy("fetched_at", "response_id")
    ).observe(failure_metrics, *count_exprs)
    sent_count = lake.topic(WEATHER_FEED).send(
        encode(
            explode_hourly_readings(parsed_responses),
            WEATHER_FIELDS,
            "observation_time",
        )
    )
    failure_counts = {
        reason: count for reason, count in failure_metrics.get.items() if count
    }
    log.info("Sent %d weather messages", sent_count)
    if failure_counts:
        log.warning("Weather responses that sent nothing: %s", failure_counts)
    return WeatherPublishResult(sent_count, failure_counts)


def records_to_trips(records: DataFrame, zone_snapshots: DataFrame) -> DataFrame:
    """Map taxi file records to the trip schema. The id is the file and row number, so resends can be deduplicated."""
    trips = records.withColumns(
        {
            "trip_id": concat_ws(":", "source_file", "row_no"),
            "pickup_datetime": format_iso_seconds("pickup_at"),
            "dropoff_datetime": format_iso_seconds("dropoff_at"),
            "passenger_count": to_exact_int(col("passenger_count")),
            "trip_duration_min": elapsed(
                "pickup_at", "dropoff_at", SECONDS_PER_MINUTE
            ).try_cast("int"),
            "pickup_zone_id": col("pu_location_id"),
            "dropoff_zone_id": col("do_location_id"),
            "surge_multiplier": lit(None).cast("double"),
        }
    )
    column_renames = {
        "pickup_zone": "pickup_zone_name",
        "pickup_zone_borough": "pickup_borough",
        "dropoff_zone_borough": "dropoff_borough",
    }
    return (
        join_zones(trips, current_zones(zone_snapshots))
        .withColumnsRenamed(column_renames)
        .select(*TRIP_FIELDS)
    )


def publish_trip_records(lake: Lake, source_files: Sequence[str] = ()) -> int:
    """Publish every row of the given monthly taxi files (default: all) and return the message count."""
    records = lake.read(TRIP_RECORDS)
    if source_files:
        records = records.filter(col("source_file").isin(*source_files))
    trips = records_to_trips(records, lake.read(ZONE_SNAPSHOTS))
    sent_count = lake.topic(TRIP_FEED).send(encode(trips, TRIP_FIELDS, "trip_id"))
    log.info("Sent %d trip records", sent_count)
    return sent_count


def build_replay_messages(bronze_trips: DataFrame) -> DataFrame:
    """Deduplicate and re-encode bronze messages, preserving their Kafka metadata. Unparseable messages are skipped."""
    metadata_columns = [
        col(f"kafka_{field}").alias(f"msg_{field}")
        for field in ("partition", "offset", "ts")
    ]
    parsed_trips = deduplicate_messages(bronze_trips).dropna(
        how="all", subset=list(TRIP_FIELDS)
    )
    return encode(
        parsed_trips.select(*metadata_columns, *TRIP_FIELDS), TRIP_FIELDS, "trip_id"
    ).drop(*TRIP_FIELDS)


def republish_trips(lake: Lake) -> int:
    """Replay bronze into the trip topic after its retention has expired, and return the message count."""
    sent_count = lake.topic(TRIP_FEED).send(
        build_replay_messages(lake.read(BRONZE_TRIPS))
    )
    log.info("Replayed %d trip messages", sent_count)
    return sent_count
