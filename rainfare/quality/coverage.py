"""Weather feed audits: coverage gaps that leave trips without a weather flag, and forecast accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, count, lead, lit, when

from rainfare.functions.columns import evaluate_once, sum_or_zero
from rainfare.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    elapsed,
    parse_timestamp,
)
from rainfare.operators.joins import broadcast_if_small
from rainfare.operators.latest import latest_by, latest_values
from rainfare.plans.cleaning import INGESTION_ORDER, with_observation_hour

_MAE_COLUMN_NAMES = {
    "temperature_c": "temperature_mae",
    "precipitation_mm": "precipitation_mae",
    "wind_speed_kmh": "wind_mae",
}


def weather_gaps(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours in the weather series with no usable flag, and count the pickups in each.

    The windows process one row per clock hour, regardless of trip volume. No rows are generated for
    missing hours, so an outlier timestamp years away adds no cost.
    """
    pickups = trips.groupBy(col("pickup_hour").alias("hour")).count()
    hours = weather.select(
        col("obs_hour").alias("hour"), "obs_hour", "is_bad_weather"
    ).join(pickups, "hour", "full")
    is_unknown = col("is_bad_weather").isNull()
    global_window = Window.partitionBy()
    last_known = F.max(when(~is_unknown, col("hour"))).over(Window.orderBy("hour"))
    # A candidate gap starts after every hour with known weather. It is empty if the next hour is also known.
    gaps = (
        hours.withColumn(
            "gap_start",
            coalesce(add_hours(last_known, 1), F.min("obs_hour").over(global_window)),
        )
        .withColumn("series_end", add_hours(F.max("obs_hour").over(global_window), 1))
        .filter(
            ~is_unknown
            | ((col("hour") >= col("gap_start")) & (col("hour") < col("series_end")))
        )
        .groupBy("gap_start", "series_end")
        .agg(
            count(when(is_unknown, col("obs_hour"))).alias("hours_with_rows"),
            sum_or_zero(when(is_unknown, col("count"))).alias("trips"),
        )
    )
    next_known = add_hours(lead("gap_start").over(Window.orderBy("gap_start")), -1)
    return (
        gaps.withColumn("gap_end", coalesce(next_known, col("series_end")))
        .withColumn(
            "hours", elapsed("gap_start", "gap_end", SECONDS_PER_HOUR).cast("int")
        )
        .withColumn(
            "missing_hours", (col("hours") - col("hours_with_rows")).cast("int")
        )
        .filter(col("hours") > 0)
        .select("gap_start", "gap_end", "hours", "missing_hours", "trips")
    )


def forecast_error(bronze_weather: DataFrame) -> DataFrame:
    """Compute the mean absolute error of forecasts against the latest observations, per hour of lead time."""
    join_keys = ["obs_hour", "latitude", "longitude"]
    readings = (
        with_observation_hour(bronze_weather.dropna(subset=["latitude", "longitude"]))
        .withColumn("fetched", evaluate_once(parse_timestamp(col("ingested_at"))))
        .select(*join_keys, "fetched", *INGESTION_ORDER, *_MAE_COLUMN_NAMES)
    )
    is_forecast = col("fetched") < col("obs_hour")
    observations = (
        readings.filter(~is_forecast)
        .groupBy(*join_keys)
        .agg(
            latest_values(["fetched", *INGESTION_ORDER], list(_MAE_COLUMN_NAMES)).alias(
                "outcome"
            )
        )
        .select(
            *join_keys,
            *[
                col(f"outcome.{name}").alias(f"observed_{name}")
                for name in _MAE_COLUMN_NAMES
            ],
        )
    )
    errors = [
        avg(F.abs(col(name) - col(f"observed_{name}"))).alias(mae)
        for name, mae in _MAE_COLUMN_NAMES.items()
    ]
    return (
        latest_by(
            readings.filter(is_forecast), ["fetched", *join_keys], INGESTION_ORDER
        )
        .join(broadcast_if_small(observations), join_keys)
        .groupBy(
            ceil(elapsed("fetched", "obs_hour", SECONDS_PER_HOUR))
            .cast("int")
            .alias("lead_hours")
        )
        .agg(count(lit(1)).alias("forecasts"), *errors)
    )
