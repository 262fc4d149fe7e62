"""Entry points that clean the trips in a data directory's bronze tables and fit a model to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainfare.models import (
    anomalies,
    demand,
    network,
    surge_probability,
    tariffs,
    weather_effect,
)
from rainfare.plans import silver
from rainfare.sources.lake import Lake

DEFAULT_FIRST_PREDICTED_DAY = date(2026, 3, 9)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's long-run share of vehicles using PageRank on the trip graph."""
    return network.compute_flow_rank(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between all connected zones, in good and in bad weather."""
    return network.compute_shortest_travel_times(
        silver.build_from_bronze(Lake(spark, data_dir))
    )


def weather_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of bad weather on fare, surge and duration, controlling for zone, hour and weekday."""
    return weather_effect.estimate_adjusted_effects(
        silver.build_from_bronze(Lake(spark, data_dir))
    )


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's tariff from its trips."""
    return tariffs.fit_tariffs(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def surge_probability_model(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the surge probability of each trip on or after `day`, training on earlier trips."""
    trips = silver.build_materialized(
        Lake(spark, data_dir), surge_probability.INPUT_COLUMNS
    )
    return surge_probability.train_and_score_trips(trips, day)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast each zone's hourly pickups for the week starting on `day`, using the previous three weeks."""
    return demand.forecast_week(
        silver.build_trips_without_weather(Lake(spark, data_dir)), day
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into up to four clusters by hourly demand profile."""
    return demand.cluster_zones(
        silver.build_trips_without_weather(Lake(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip is for its route, daypart and weather."""
    return anomalies.score_trips(
        silver.build_materialized(Lake(spark, data_dir), anomalies.INPUT_COLUMNS)
    )
