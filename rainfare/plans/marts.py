"""DataFrame transformations that build the gold tables from silver trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rainfare.catalog import FCT_TRIPS
from rainfare.functions.times import hour_of_day
from rainfare.functions.trips import (
    daypart,
    revenue,
    revenue_per_mile,
    tip_rate,
    trip_count,
)
from rainfare.functions.weather import (
    fare_uplift,
    means_by_weather,
    trip_counts_by_weather,
)
from rainfare.schemas import TRIP_FIELDS, WEATHER_MEASURES

ZONE_DAILY_INPUT_COLUMNS = (
    "pickup_zone_id",
    "fare_amount",
    "total_amount",
    "is_bad_weather",
)


def stage_trips(silver_trips: DataFrame) -> DataFrame:
    """Select the analyst-facing silver columns, excluding raw timestamp strings and ingestion metadata."""
    leading_columns = [
        "trip_id",
        "vendor_id",
        "pickup_ts",
        "pickup_date",
        "pickup_hour",
    ]
    detail_columns = [
        name
        for name in TRIP_FIELDS
        if name not in (*leading_columns, "pickup_datetime", "dropoff_datetime")
    ]
    return silver_trips.select(
        *leading_columns, *detail_columns, *WEATHER_MEASURES, "is_bad_weather"
    )


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add `revenue_per_mile`, `tip_rate` and `daypart`."""
    return trips.withColumns(
        {
            "revenue_per_mile": revenue_per_mile(),
            "tip_rate": tip_rate(),
            "daypart": daypart("pickup_ts"),
        }
    )


def trip_facts(trips: DataFrame) -> DataFrame:
    """Build the fact table, with one row per trip."""
    return enrich_trips(trips).selectExpr(*FCT_TRIPS.columns)


def pickup_zones(trips: DataFrame) -> DataFrame:
    """Build the zone dimension from pickups. Conflicting attributes yield duplicate ids, which the gold checks flag."""
    zones = trips.select("pickup_zone_id", "pickup_zone_name", "pickup_borough").toDF(
        "zone_id", "zone_name", "borough"
    )
    return zones.filter(col("zone_id").isNotNull()).distinct()


def surge_by_clock_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, fares and surge in good and bad weather per zone and clock hour.

    Each clock hour has a single weather condition, so `fare_uplift_pct` is always null; see `surge_by_hour_of_day`.
    """
    return _surge_by_zone_and_period(trips, "pickup_hour", col("pickup_hour"))


def surge_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Compute the primary metric: bad-weather fare uplift per zone and hour of day."""
    return _surge_by_zone_and_period(trips, "hour_of_day", hour_of_day("pickup_ts"))


def zone_daily(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, revenue and average fares by weather per pickup date and zone."""
    return trips.groupBy("pickup_date", "pickup_zone_id").agg(
        trip_count(),
        *trip_counts_by_weather(),
        revenue().alias("revenue"),
        *means_by_weather(col("fare_amount"), "fare"),
    )


def _surge_by_zone_and_period(
    trips: DataFrame, period_name: str, period: Column
) -> DataFrame:
    zone_columns = ["pickup_borough", "pickup_zone_name"]
    metrics = trips.groupBy(*zone_columns, period.alias(period_name)).agg(
        *trip_counts_by_weather(),
        *means_by_weather(col("fare_amount"), "fare"),
        *means_by_weather(col("surge_multiplier"), "surge"),
    )
    fare_columns = ["fare_good", "fare_bad", fare_uplift().alias("fare_uplift_pct")]
    return metrics.select(
        *zone_columns,
        period_name,
        "trips_good",
        "trips_bad",
        *fare_columns,
        "surge_good",
        "surge_bad",
    )
