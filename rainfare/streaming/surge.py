"""Bad-weather fare uplift, updated incrementally from both topics.

Fares are pre-aggregated by pickup hour and joined to the weather only in a small final step. A revised reading
therefore reclassifies a whole hour as good or bad weather without reprocessing any trips, and a corrected trip
only affects the aggregates for its old and new pickup dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from rainfare.catalog import (
    LIVE_SURGE,
    SURGE_HOURLY_FARES,
    SURGE_REMOVED_TRIPS,
    SURGE_TRIPS,
    SURGE_WEATHER,
    TRIP_FEED,
    WEATHER_FEED,
)
from rainfare.functions.columns import sum_or_zero
from rainfare.functions.times import hour_of_day
from rainfare.functions.trips import VALIDITY_FIELDS, trip_count
from rainfare.functions.weather import fare_uplift, in_bad_weather, in_good_weather
from rainfare.operators.merge import plan_merge
from rainfare.plans.cleaning import latest_valid_versions
from rainfare.plans.weather import fold_readings
from rainfare.schemas import select_fields
from rainfare.session import run_concurrently
from rainfare.sources.lake import Lake
from rainfare.sources.topics import decode
from rainfare.streaming import sinks
from rainfare.streaming.ingest import (
    MESSAGE_TIME_ORDER,
    OFFSET_ORDER,
    read_combined_stream,
)

_TRIP_FIELDS = select_fields(
    TRIP_FEED.fields, "trip_id", "pickup_datetime", "pickup_borough", *VALIDITY_FIELDS
)


def track_surge(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain a table of fare uplift by borough and hour of day, applying trip corrections and weather revisions."""
    table = lake.table(LIVE_SURGE)

    def process_batch(messages: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: _merge_trips(lake, messages),
            lambda: _merge_weather(lake, messages),
        )
        fares, weather = (
            lake.table(spec).read_or_empty()
            for spec in (SURGE_HOURLY_FARES, SURGE_WEATHER)
        )
        table.replace(_compute_fare_uplift(fares, weather))

    return sinks.for_each_batch(table, read_combined_stream(lake), process_batch, every)


def _merge_trips(lake: Lake, messages: DataFrame) -> None:
    trip_versions = decode(
        messages.filter(col("topic") == TRIP_FEED.topic), _TRIP_FIELDS
    )
    updates = latest_valid_versions(trip_versions, MESSAGE_TIME_ORDER)
    merge_plan = plan_merge(
        lake.table(SURGE_TRIPS),
        lake.table(SURGE_REMOVED_TRIPS),
        updates,
        "trip_id",
        MESSAGE_TIME_ORDER,
    )
    # Write the aggregates first: once the trips are merged, a retried batch would find no changed dates.
    trips_by_hour = merge_plan.rows.groupBy(
        "pickup_borough", "pickup_hour", "pickup_date"
    )
    lake.table(SURGE_HOURLY_FARES).replace(
        trips_by_hour.agg(trip_count(), F.sum("fare_amount").alias("fares")),
        merge_plan.dates,
    )
    merge_plan.apply()


def _merge_weather(lake: Lake, messages: DataFrame) -> None:
    readings = decode(
        messages.filter(col("topic") == WEATHER_FEED.topic), WEATHER_FEED.fields
    )
    fold_readings(lake.table(SURGE_WEATHER), readings, OFFSET_ORDER)


def _compute_fare_uplift(hourly_fares: DataFrame, weather: DataFrame) -> DataFrame:
    agg_exprs = []
    for condition, in_condition in (("good", in_good_weather), ("bad", in_bad_weather)):
        total_trips = sum_or_zero(in_condition(col("trips")))
        total_fares = F.sum(in_condition(col("fares")))
        agg_exprs += [
            total_trips.alias(f"trips_{condition}"),
            try_divide(total_fares, total_trips).alias(f"fare_{condition}"),
        ]
    return (
        hourly_fares.join(weather, col("pickup_hour") == col("obs_hour"), "left")
        .groupBy("pickup_borough", hour_of_day("pickup_hour").alias("hour_of_day"))
        .agg(*agg_exprs)
        .withColumn("fare_uplift_pct", fare_uplift())
    )
