"""Zone demand models: week-ahead pickup forecasts and clustering by hourly demand profile."""

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    zip_with,
)

from rainfare.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    elapsed,
    hour_of_day,
    utc_date,
)
from rainfare.functions.trips import trip_count
from rainfare.session import materialize, run_concurrently

HOURS_PER_WEEK = 168

# A slot is an hour of the day on weekdays (0-23) or on weekends (24-47).
_NUM_TIME_SLOTS = 48
# Prior pseudo-counts for smoothing zone profiles towards the city's, and the city's towards a uniform profile.
_ZONE_PRIOR_TRIPS = 100
_CITY_PRIOR_TRIPS = 500
# To damp spikes, a slot's highest hourly count is capped at this many Poisson standard deviations above the next.
_SPIKE_SIGMAS = 4
_KMEANS_RUNS = 4


def forecast_week(
    trips: DataFrame, start_date: date, history_weeks: int = 3
) -> DataFrame:
    """Forecast each zone's `predicted_trips` for the 168 hours from `start_date`, with the `actual_trips` so far.

    A zone's weekly volume is distributed by its seasonal profile, smoothed towards the city's when data is sparse.
    """
    start = lit(datetime.combine(start_date, time(), UTC))
    hours_ahead = elapsed(start, "pickup_hour", SECONDS_PER_HOUR)
    counts = materialize(
        trips.dropna(subset=["pickup_zone_id"])
        .filter(datediff("pickup_date", lit(start_date)).between(-7 * history_weeks, 6))
        .groupBy("pickup_zone_id", "pickup_hour")
        .agg(trip_count())
    )
    forecast_hours = transform(
        sequence(lit(0), lit(HOURS_PER_WEEK - 1)),
        lambda offset: add_hours(start, offset),
    )
    return (
        _hourly_rates(counts.filter(hours_ahead < 0), history_weeks)
        .withColumn(
            "pickup_hour",
            explode(
                F.filter(forecast_hours, lambda hour: _time_slot(hour) == col("slot"))
            ),
        )
        .join(
            counts.filter(hours_ahead >= 0), ["pickup_zone_id", "pickup_hour"], "left"
        )
        .select(
            "pickup_zone_id",
            "pickup_hour",
            "predicted_trips",
            coalesce("trips", lit(0)).alias("actual_trips"),
        )
    )


def _time_slot(hour: Column) -> Column:
    return hour_of_day(hour) + when(weekday(utc_date(hour)) >= 5, 24).otherwise(0)


def _hourly_rates(history: DataFrame, history_weeks: int) -> DataFrame:
    """Estimate hourly `predicted_trips` for each zone and slot from the hourly counts in `history`."""
    sorted_counts = sort_array(collect_list("trips"), asc=False)
    second_highest = coalesce(get(sorted_counts, 1), lit(0))
    spike_excess = greatest(
        F.max("trips") - second_highest - _SPIKE_SIGMAS * sqrt(second_highest + 1),
        lit(0),
    )
    baseline_by_slot = map_from_entries(collect_list(struct("slot", "usual")))
    zones = (
        history.groupBy("pickup_zone_id", _time_slot(col("pickup_hour")).alias("slot"))
        .agg((F.sum("trips") - spike_excess).alias("usual"))
        .groupBy("pickup_zone_id")
        .agg(F.sum("usual").alias("volume"), baseline_by_slot.alias("seen"))
    )
    slots = zones.withColumn(
        "slot", explode(sequence(lit(0), lit(_NUM_TIME_SLOTS - 1)))
    )
    slots = slots.withColumn("seen", coalesce(try_element_at("seen", "slot"), lit(0)))

    def smooth_share(
        count: Column, volume: Column, prior_share: Column, prior_trips: int
    ) -> Column:
        return (count + prior_trips * prior_share) / (volume + prior_trips)

    hours_in_slot = when(col("slot") < 24, 5).otherwise(2)
    city_count, city_volume = (
        F.sum(name).over(Window.partitionBy("slot")) for name in ("seen", "volume")
    )
    city_share = smooth_share(
        city_count, city_volume, hours_in_slot / HOURS_PER_WEEK, _CITY_PRIOR_TRIPS
    )
    zone_share = smooth_share(col("seen"), col("volume"), city_share, _ZONE_PRIOR_TRIPS)
    rate = col("volume") / history_weeks * zone_share / hours_in_slot
    return slots.select("pickup_zone_id", "slot", rate.alias("predicted_trips"))


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster zones with k-means on their share of trips per hour of day. `distance` is measured to the centroid."""
    shares = [count_if(col("hour") == hour) / F.count(lit(1)) for hour in range(24)]
    profiles = materialize(
        trips.dropna(subset=["pickup_zone_id"])
        .withColumn("hour", hour_of_day("pickup_ts"))
        .groupBy("pickup_zone_id")
        .agg(trip_count(), array(*shares).alias("profile"))
        .filter(col("trips") >= min_trips)
        .sortWithinPartitions("pickup_zone_id")
    ).withColumn("features", array_to_vector(col("profile")))

    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.select(
            "pickup_zone_id",
            "trips",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("distance"),
        )
    model = _fit_best_kmeans(profiles, num_clusters)
    centroid = array(*[lit(centroid) for centroid in model.clusterCenters()])[
        col("cluster_id")
    ]
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(profiles).select(
        "pickup_zone_id", "trips", "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds to avoid poor local optima. Prefer most non-empty clusters, then lowest cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=500,
            tol=1e-12,
            predictionCol="cluster_id",
        ).fit(profiles)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, model.summary.trainingCost, model

    runs = run_concurrently(
        profiles.sparkSession,
        *[partial(fit_with_seed, seed) for seed in range(_KMEANS_RUNS)]
    )
    return min(runs, key=lambda run: run[:2])[2]
