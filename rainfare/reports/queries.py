"""Report queries over all trips in a data directory, cleaned from its bronze tables.

To query the persisted silver table instead, pass `lake.read(SILVER_TRIPS)` to the underlying report function.
"""

from pyspark.sql import DataFrame, SparkSession

from rainfare.catalog import (
    BRONZE_TRIPS,
    BRONZE_WEATHER,
    CALENDAR_EVENTS,
    WEATHER_SITES,
)
from rainfare.plans import gold, marts, silver
from rainfare.plans.cleaning import borough_weather, hourly_weather
from rainfare.reports import dashboards, events, panels, weather_impact, zones
from rainfare.sources.lake import Lake


def surge_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metric: bad-weather fare uplift per zone and hour of day."""
    return marts.surge_by_hour_of_day(silver.build_from_bronze(Lake(spark, data_dir)))


def uplift_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean bad-weather fare uplift per borough, in descending order."""
    return dashboards.uplift_by_borough(surge_by_hour_of_day(spark, data_dir))


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hourly bucket."""
    return dashboards.trips_per_hour(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def trips_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of day across all dates."""
    return dashboards.trips_per_hour_of_day(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return dashboards.top_zones(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def tip_rate_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip rate per daypart."""
    return dashboards.tip_rate_by_daypart(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def bad_weather_share_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of trips that started in bad weather."""
    return dashboards.bad_weather_share(silver.build_from_bronze(Lake(spark, data_dir)))


def gold_serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold in a sandbox, then return the five main panels from gold as one DataFrame."""
    lake = Lake.sandbox(spark, data_dir, BRONZE_TRIPS, BRONZE_WEATHER)
    silver.rebuild(lake)
    gold.rebuild(lake)
    gold.register_views(lake)
    return panels.serve_dashboard(lake)


def fare_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fares by pickup zone and daypart."""
    return dashboards.fare_heatmap(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def surge_vs_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surge and fare alongside precipitation and wind, per zone and hourly bucket."""
    return dashboards.surge_scatter(silver.build_from_bronze(Lake(spark, data_dir)))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by borough and payment method."""
    return dashboards.payment_mix(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def event_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on each holiday or event with non-event days of the same weekday."""
    lake = Lake(spark, data_dir)
    return events.event_demand(
        silver.build_trips_without_weather(lake), lake.read(CALENDAR_EVENTS)
    )


def zone_revenue_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per zone with its 7-day rolling average and running total."""
    return zones.running_revenue(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by revenue within each borough."""
    return zones.revenue_rank(silver.build_trips_without_weather(Lake(spark, data_dir)))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and travel time by origin-destination zone pair."""
    return zones.flow_matrix(silver.build_from_bronze(Lake(spark, data_dir)))


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all trips."""
    return zones.frequent_routes(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def zone_weather_surge_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their ratio of bad-weather to good-weather surge."""
    return weather_impact.surge_ranking(silver.build_from_bronze(Lake(spark, data_dir)))


def zone_weather_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's ratio of bad-weather to good-weather hourly demand."""
    lake = Lake(spark, data_dir)
    return weather_impact.demand_lift(
        silver.build_trips_without_weather(lake),
        hourly_weather(lake.read(BRONZE_WEATHER)),
    )


def surge_precipitation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between hourly surge and precipitation per zone."""
    return weather_impact.rain_correlation(
        silver.build_from_bronze(Lake(spark, data_dir))
    )


def bad_weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each episode of consecutive bad-weather hours."""
    lake = Lake(spark, data_dir)
    return weather_impact.bad_weather_episodes(
        silver.build_trips_without_weather(lake),
        hourly_weather(lake.read(BRONZE_WEATHER)),
    )


def weather_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often borough-level and citywide weather flags disagree for each borough's trips."""
    lake = Lake(spark, data_dir)
    readings = lake.read(BRONZE_WEATHER)
    weather_by_borough = borough_weather(readings, lake.read(WEATHER_SITES))
    return weather_impact.flag_agreement(
        silver.build_trips_without_weather(lake),
        hourly_weather(readings),
        weather_by_borough,
    )


def surge_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's ratio of bad-weather to good-weather surge, with a 95% confidence interval."""
    return weather_impact.surge_interval(
        silver.build_from_bronze(Lake(spark, data_dir))
    )


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 fares by borough and weather flag."""
    return weather_impact.fare_percentiles(
        silver.build_from_bronze(Lake(spark, data_dir))
    )
