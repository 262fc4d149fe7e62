"""Reports on the impact of bad weather on surge, fares and demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    percentile_approx,
    rank,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from rainfare.functions.columns import sum_or_zero, snap_to_zero
from rainfare.functions.times import add_hours, hour_of_day
from rainfare.functions.trips import weighted_avg_surge, surge_totals, trip_count
from rainfare.functions.weather import (
    in_bad_weather,
    in_good_weather,
    means_by_weather,
    trip_counts_by_weather,
)
from rainfare.plans.cleaning import attach_weather
from rainfare.session import materialize

FARE_PERCENTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96
# Smaller relative differences between means are floating-point error caused by summation order.
_RELATIVE_TOLERANCE = 1e-12


def surge_ranking(silver: DataFrame) -> DataFrame:
    """Rank zones by their ratio of bad-weather to good-weather surge, matched on hour of day."""
    zone_hour_stats = (
        silver.filter(col("pickup_zone_id").isNotNull() & (col("surge_multiplier") > 0))
        .groupBy("pickup_zone_id", hour_of_day("pickup_ts").alias("hour_of_day"))
        .agg(
            *trip_counts_by_weather(),
            *means_by_weather(col("surge_multiplier"), "surge"),
            *means_by_weather(col("fare_amount"), "fare"),
        )
    )
    weight = col("trips_bad")
    ratios = [
        (
            F.sum(weight * col(f"{metric}_bad")) / F.sum(weight * col(f"{metric}_good"))
        ).alias(f"{metric}_ratio")
        for metric in ("surge", "fare")
    ]
    return (
        zone_hour_stats.filter((weight > 0) & (col("trips_good") > 0))
        .groupBy("pickup_zone_id")
        .agg(F.sum(weight).alias("matched_trips"), *ratios)
        .withColumn(
            "surge_rank", rank().over(Window.orderBy(F.round("surge_ratio", 9).desc()))
        )
    )


def demand_lift(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each zone's ratio of bad-weather to good-weather pickups per hour, including hours with no trips."""
    weather = materialize(weather)
    is_bad = col("is_bad_weather")
    hour_counts = {
        "good_hours": weather.agg(count_if(~is_bad)).scalar(),
        "bad_hours": weather.agg(count_if(is_bad)).scalar(),
    }
    ratio = try_divide(
        try_divide("trips_bad", "bad_hours"), try_divide("trips_good", "good_hours")
    )
    return (
        attach_weather(trips.select("pickup_zone_id", "pickup_hour").dropna(), weather)
        .groupBy("pickup_zone_id")
        .agg(*trip_counts_by_weather())
        .withColumns(hour_counts)
        .select(
            "pickup_zone_id",
            *hour_counts,
            "trips_good",
            "trips_bad",
            ratio.alias("demand_ratio"),
        )
    )


def rain_correlation(silver: DataFrame) -> DataFrame:
    """Return the Pearson correlation between hourly precipitation and mean surge per zone."""
    hourly_stats = (
        silver.dropna(subset=["pickup_zone_id", "precipitation_mm", "surge_multiplier"])
        .groupBy("pickup_zone_id", "pickup_hour")
        .agg(
            F.max("precipitation_mm").alias("rain"),
            avg("surge_multiplier").alias("surge"),
        )
    )
    pearson = try_divide(
        covar_pop("rain", "surge"), stddev_pop("rain") * stddev_pop("surge")
    )
    return hourly_stats.groupBy("pickup_zone_id").agg(
        count(lit(1)).alias("points"),
        avg("rain").alias("avg_precip_mm"),
        avg("surge").alias("avg_surge"),
        when(
            _has_variance("rain") & _has_variance("surge"), snap_to_zero(pearson, 1e-9)
        ).alias("correlation"),
    )


def bad_weather_episodes(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return severity, trip count and mean surge for each episode of consecutive bad-weather hours."""
    hourly_pickups = trips.groupBy(col("pickup_hour").alias("obs_hour")).agg(
        trip_count(), *surge_totals()
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    episode_key = add_hours("obs_hour", -row_number().over(Window.orderBy("obs_hour")))
    return (
        weather.filter("is_bad_weather")
        .join(hourly_pickups, "obs_hour", "left")
        .withColumn("run", episode_key)
        .groupBy("run")
        .agg(
            F.min("obs_hour").alias("episode_start"),
            add_hours(F.max("obs_hour"), 1).alias("episode_end"),
            count(lit(1)).cast("int").alias("hours"),
            F.sum("precipitation_mm").alias("total_precip_mm"),
            F.max("wind_speed_kmh").alias("max_wind_kmh"),
            sum_or_zero("trips").alias("trips"),
            weighted_avg_surge(),
        )
        .drop("run")
    )


def flag_agreement(
    trips: DataFrame, city_weather: DataFrame, borough_weather: DataFrame
) -> DataFrame:
    """Return trip count and mean surge by borough, citywide weather flag and borough-level weather flag.

    Shows how many trips a single citywide reading misclassifies, and which flag better explains surge.
    """
    hourly_stats = trips.groupBy("pickup_borough", "pickup_hour").agg(
        trip_count(), *surge_totals()
    )
    with_city_flag = attach_weather(hourly_stats, city_weather).select(
        *hourly_stats.columns, col("is_bad_weather").alias("bad_in_city")
    )
    return (
        attach_weather(with_city_flag, borough_weather, by_borough=True)
        .groupBy(
            "pickup_borough",
            "bad_in_city",
            col("is_bad_weather").alias("bad_in_borough"),
        )
        .agg(F.sum("trips").alias("trips"), weighted_avg_surge())
    )


def surge_interval(silver: DataFrame, min_trips: int = 40) -> DataFrame:
    """Return each borough's bad-to-good-weather mean surge ratio, with a 95% confidence interval (delta method)."""
    surge = col("surge_multiplier")
    surge_good = in_good_weather(surge)
    surge_bad = in_bad_weather(surge)
    relative_variances = [
        var_samp(sample) / (count(sample) * avg(sample) ** 2)
        for sample in (surge_good, surge_bad)
    ]
    ratio = avg(surge_bad) / avg(surge_good)
    margin = _Z_95 * ratio * sqrt(sum(relative_variances))
    return (
        silver.filter(surge > 0)
        .groupBy("pickup_borough")
        .agg(
            *trip_counts_by_weather(),
            ratio.alias("surge_ratio"),
            (ratio - margin).alias("ratio_low"),
            (ratio + margin).alias("ratio_high"),
        )
        .filter(least("trips_good", "trips_bad") >= min_trips)
    )


def fare_percentiles(silver: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate fare percentiles by borough and weather flag, using mergeable sketches with rank error 1/`accuracy`."""
    estimates = percentile_approx(
        "fare_amount", list(FARE_PERCENTILES.values()), accuracy
    )
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(FARE_PERCENTILES)
    ]
    return silver.groupBy("pickup_borough", "is_bad_weather").agg(
        trip_count(), *percentile_cols
    )


def _has_variance(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) > _RELATIVE_TOLERANCE * F.max(
        F.abs(col_name)
    )
