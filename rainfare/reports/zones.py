"""Revenue and trip volume reports by zone and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    rank,
    unix_date,
    when,
)

from rainfare.functions.trips import ROUTE_KEYS, revenue, trip_count
from rainfare.functions.weather import means_by_weather, trip_counts_by_weather
from rainfare.session import materialize


def running_revenue(trips: DataFrame) -> DataFrame:
    """Return daily revenue per zone with its rolling average over seven calendar days and its running total."""
    cumulative_window = Window.partitionBy("pickup_zone_id").orderBy(
        unix_date("pickup_date")
    )
    rolling_7d_window = cumulative_window.rangeBetween(-6, 0)
    daily_revenue = trips.groupBy("pickup_zone_id", "pickup_date").agg(
        revenue().alias("revenue")
    )
    return daily_revenue.withColumns(
        {
            "window_days": count("revenue").over(rolling_7d_window).cast("int"),
            "avg_revenue_7d": avg("revenue").over(rolling_7d_window),
            "running_revenue": F.sum("revenue").over(cumulative_window),
        }
    )


def revenue_rank(trips: DataFrame) -> DataFrame:
    """Rank pickup zones within each borough by revenue rounded to the cent."""
    rank_window = Window.partitionBy("pickup_borough").orderBy(desc("revenue"))
    return (
        trips.groupBy("pickup_borough", "pickup_zone_id")
        .agg(trip_count(), F.round(revenue(), 2).alias("revenue"))
        .withColumns(
            {
                "revenue_rank": rank().over(rank_window),
                "dense_revenue_rank": dense_rank().over(rank_window),
            }
        )
    )


def flow_matrix(silver: DataFrame) -> DataFrame:
    """Return trip counts, revenue and mean travel time by weather for each route that has trips."""
    valid_duration = when(col("trip_duration_min") > 0, col("trip_duration_min"))
    return (
        silver.dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(
            trip_count(),
            *trip_counts_by_weather(),
            revenue().alias("revenue"),
            *means_by_weather(valid_duration, "minutes")
        )
    )


def frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least 1/`support_denominator` of all trips.

    Zone-pair cardinality is low enough for every task to keep a counter per pair, so the estimate is an exact
    count at the same cost as a frequent-items sketch.
    """
    route_counts = materialize(
        trips.dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(trip_count().alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        col("estimated_trips") * support_denominator >= col("total_trips")
    )
