"""Anomaly scoring to detect meter faults in trips that pass the validation rules.

On a log scale, each measure is modelled as a route mean, plus a daypart and weather effect, plus noise.
Route means are leave-one-out, so a trip is never compared with itself. For routes with few trips, the
estimate shrinks towards the citywide mean and the predictive variance grows accordingly.

Outliers in the training data would inflate the variance and mask each other. Baselines are therefore fitted only
on inliers: trips whose price is typical of their route according to robust, median-based statistics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
)

from rainfare.functions.trips import ROUTE_KEYS, daypart, expected_fare, trip_count
from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize

# Meter readings. The derived measure `price` is the ratio of the fare to that expected for the distance and duration.
MEASURE_COLUMNS = {
    "distance": "trip_distance",
    "duration": "trip_duration_min",
    "fare": "fare_amount",
}
MEASURES = (*MEASURE_COLUMNS, "price")
INPUT_COLUMNS = (
    "trip_id",
    "pickup_ts",
    "vendor_id",
    *ROUTE_KEYS,
    "is_bad_weather",
    *MEASURE_COLUMNS.values(),
)

# Variance floor: differences below about 1% are never flagged, even among otherwise identical trips.
_MIN_VARIANCE = 1e-4
# Median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.455
_MEDIAN_ACCURACY = 100
# With fewer trips, a route's median could itself be an outlier, so the tariff is used instead.
_MIN_TRIPS_FOR_MEDIAN = 10


def score_trips(silver: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute a z-score per trip and measure. `anomaly_score` is the trip's largest absolute z-score.

    Trips scoring at least `threshold` are flagged `is_suspect`. `suspect_measure` then names the most anomalous
    reading, or is `price` if the readings are individually normal but inconsistent, as when a meter reports kilometres.
    """
    # Score non-positive durations as half a minute.
    minutes = when(col("trip_duration_min") <= 0, 0.5).otherwise(
        col("trip_duration_min")
    )
    id_columns = ("trip_id", "pickup_ts", "vendor_id", *ROUTE_KEYS)
    log_measures = silver.withColumn("trip_duration_min", minutes).select(
        *id_columns,
        concat_ws(
            "/", daypart("pickup_ts"), col("is_bad_weather").cast("string")
        ).alias("conditions"),
        *[log(column).alias(name) for name, column in MEASURE_COLUMNS.items()],
        log(col("fare_amount") / expected_fare()).alias("price"),
    )
    trips = _flag_inliers(log_measures, threshold)
    route_stats, condition_stats = _fit_baselines(trips.filter("is_example"))

    score = greatest(lit(0.0), *[F.abs(f"{name}_z") for name in MEASURES])
    max_z = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
            for name in MEASURE_COLUMNS
        ]
    )
    suspect_measure = when(max_z["size"] >= threshold, max_z["name"]).when(
        score >= threshold, "price"
    )
    return (
        trips.join(broadcast_if_small(route_stats), ROUTE_KEYS, "left")
        .join(broadcast_if_small(condition_stats), "conditions", "left")
        .withColumns({f"{name}_z": _z_score(name) for name in MEASURES})
        .select(
            *id_columns,
            coalesce("route_trips", lit(0)).alias("route_trips"),
            *[f"{name}_z" for name in MEASURES],
            score.alias("anomaly_score"),
            (score >= threshold).alias("is_suspect"),
            suspect_measure.alias("suspect_measure"),
        )
    )


def _flag_inliers(trips: DataFrame, threshold: float) -> DataFrame:
    """Add `is_example`: whether the price is within `threshold` robust standard deviations of the route median."""
    median = when(
        count("price") >= _MIN_TRIPS_FOR_MEDIAN,
        percentile_approx("price", 0.5, _MEDIAN_ACCURACY),
    )
    medians = trips.groupBy(*ROUTE_KEYS).agg(
        median.otherwise(0.0).alias("median_price")
    )
    with_medians = trips.join(broadcast_if_small(medians), ROUTE_KEYS, "left")
    squared_deviation = (col("price") - col("median_price")) ** 2
    variance = with_medians.agg(
        percentile_approx(squared_deviation, 0.5, _MEDIAN_ACCURACY)
        / _CHI_SQUARED_MEDIAN
    ).first()[0]
    is_inlier = squared_deviation <= threshold**2 * max(variance or 0.0, _MIN_VARIANCE)
    return with_medians.withColumn("is_example", is_inlier.eqNullSafe(True))


def _fit_baselines(inliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-route sums, and per-condition effects with the citywide mean and variance components."""
    group_stats = materialize(
        inliers.groupBy(*ROUTE_KEYS, "conditions").agg(
            trip_count(),
            *[avg(name).alias(name) for name in MEASURES],
            *[var_pop(name).alias(f"{name}_variance") for name in MEASURES],
        )
    )
    weight = col("trips")
    route_stats = group_stats.groupBy(*ROUTE_KEYS).agg(
        F.sum(weight).alias("route_trips"),
        *[F.sum(weight * col(name)).alias(f"{name}_sum") for name in MEASURES],
    )

    def sum_citywide(value: Column) -> Column:
        """Return the trip-weighted sum across all conditions. The unpartitioned window has at most 15 rows."""
        return F.sum(F.sum(weight * value)).over(Window.partitionBy())

    num_trips = sum_citywide(lit(1))
    num_routes = sum_citywide(1 / col("route_trips"))
    estimates = []
    for name in MEASURES:
        route_mean = col(f"{name}_sum") / col("route_trips")
        residual = col(name) - route_mean
        city_mean = sum_citywide(route_mean) / num_trips
        total_variance = (
            sum_citywide(col(name) ** 2 + col(f"{name}_variance")) / num_trips
            - city_mean**2
        )
        noise_variance = (
            sum_citywide(residual**2 + col(f"{name}_variance")) + total_variance
        ) / (num_trips - num_routes + 1)
        estimates += [
            (F.sum(weight * residual) / F.sum(weight)).alias(f"{name}_effect"),
            city_mean.alias(f"{name}_mean"),
            greatest(noise_variance, lit(_MIN_VARIANCE)).alias(f"{name}_noise"),
            greatest(total_variance - noise_variance, lit(_MIN_VARIANCE)).alias(
                f"{name}_between"
            ),
        ]
    return route_stats, group_stats.join(route_stats, ROUTE_KEYS).groupBy(
        "conditions"
    ).agg(*estimates)


def _z_score(name: str) -> Column:
    """Return a trip's residual from its leave-one-out route baseline, in predictive standard deviations."""
    value = col(name)
    noise_variance = col(f"{name}_noise")
    own_weight = col("is_example").cast("int")
    peer_count = coalesce(col("route_trips") - own_weight, lit(0))
    peer_sum = coalesce(col(f"{name}_sum") - own_weight * value, lit(0))
    prior_weight = noise_variance / col(f"{name}_between")
    route_mean = (peer_sum + prior_weight * col(f"{name}_mean")) / (
        peer_count + prior_weight
    )
    return (value - route_mean - col(f"{name}_effect")) / sqrt(
        noise_variance + noise_variance / (peer_count + prior_weight)
    )
