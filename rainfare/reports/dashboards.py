"""Aggregations for the main dashboard panels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
    when,
)

from rainfare.functions.times import hour_of_day
from rainfare.functions.trips import (
    DAYPARTS,
    daypart,
    payment_label,
    revenue,
    tip_rate,
    trip_count,
)


def uplift_by_borough(surge: DataFrame) -> DataFrame:
    """Compute the unweighted mean fare uplift over each borough's surge mart rows, highest first."""
    return (
        surge.groupBy("pickup_borough")
        .agg(
            count("fare_uplift_pct").alias("cells"),
            avg("fare_uplift_pct").alias("avg_uplift"),
        )
        .orderBy(desc_nulls_last("avg_uplift"), "pickup_borough")
    )


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Return an hourly time series of trip counts."""
    return trips.groupBy("pickup_hour").agg(trip_count()).orderBy("pickup_hour")


def trips_per_hour_of_day(trips: DataFrame) -> DataFrame:
    """Compute the daily demand profile: trip count and share of all trips per hour of day."""
    counts = trips.groupBy(hour_of_day("pickup_ts").alias("hour_of_day")).agg(
        trip_count()
    )
    return counts.withColumn("trip_share", _share_of_trips()).orderBy("hour_of_day")


def top_zones(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by revenue, breaking ties by lowest zone id."""
    order = [desc("revenue"), asc_nulls_last("pickup_zone_id")]
    top_n = (
        trips.groupBy("pickup_zone_id")
        .agg(F.round(revenue(), 2).alias("revenue"))
        .orderBy(*order)
        .limit(limit)
    )
    return top_n.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def tip_rate_by_daypart(trips: DataFrame) -> DataFrame:
    """Compute the mean tip rate per daypart."""
    grouped = trips.groupBy(daypart("pickup_ts").alias("daypart"))
    return grouped.agg(trip_count(), avg(tip_rate()).alias("avg_tip_rate"))


def bad_weather_share(silver: DataFrame) -> DataFrame:
    """Compute the daily share of bad-weather trips among trips with known weather."""
    known_count = count("is_bad_weather")
    share = avg(col("is_bad_weather").cast("int"))
    daily = silver.groupBy("pickup_date").agg(
        trip_count(), known_count.alias("trips_known"), share.alias("bad_share")
    )
    return daily.orderBy("pickup_date")


def fare_heatmap(trips: DataFrame) -> DataFrame:
    """Pivot mean fares into one row per pickup zone and one column per daypart."""
    fares = [
        avg(when(col("daypart") == name, col("fare_amount"))).alias(name)
        for name in DAYPARTS
    ]
    return (
        trips.withColumn("daypart", daypart("pickup_ts"))
        .groupBy("pickup_zone_id")
        .agg(trip_count(), *fares)
    )


def surge_scatter(silver: DataFrame) -> DataFrame:
    """Compute mean surge and fare per zone and clock hour, with precipitation and wind (constant within each group)."""
    return silver.groupBy(
        "pickup_borough", "pickup_zone_name", "pickup_hour", "is_bad_weather"
    ).agg(
        trip_count(),
        avg("fare_amount").alias("avg_fare"),
        avg("surge_multiplier").alias("avg_surge"),
        F.max("precipitation_mm").alias("avg_precip_mm"),
        F.max("wind_speed_kmh").alias("avg_wind_kmh"),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tip rate per borough and payment method."""
    return (
        trips.groupBy("pickup_borough", payment_label().alias("payment_label"))
        .agg(
            trip_count(),
            revenue().alias("revenue"),
            avg(tip_rate()).alias("avg_tip_rate"),
        )
        .withColumn("trip_share", _share_of_trips("pickup_borough"))
        .select(
            "pickup_borough",
            "payment_label",
            "trips",
            "trip_share",
            "revenue",
            "avg_tip_rate",
        )
    )


def _share_of_trips(*partition_by: str) -> Column:
    return col("trips") / F.sum("trips").over(Window.partitionBy(*partition_by))
