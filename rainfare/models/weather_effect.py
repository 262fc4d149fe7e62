"""Estimate the effect of bad weather, controlling for zone, hour of day and weekday.

The model is least squares with three sets of fixed effects. Zone effects are absorbed on the cluster
(Frisch-Waugh-Lovell), leaving normal equations with 32 terms regardless of the number of zones and trips.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from rainfare.functions.times import hour_of_day
from rainfare.functions.trips import trip_count
from rainfare.session import materialize
from rainfare.sources.tables import literal_df

MEASURES = ("fare_amount", "surge_multiplier", "trip_duration_min")

# Term order: 24 hour indicators, 7 weekday indicators, the bad weather indicator, then the outcome.
_HOURS_PER_DAY = 24
_BAD_WEATHER_INDEX = _HOURS_PER_DAY + 7
_OUTCOME_INDEX = _BAD_WEATHER_INDEX + 1


def estimate_adjusted_effects(silver: DataFrame) -> DataFrame:
    """Return each measure's sample size (`trips`) and bad weather `effect`, which is null if not identifiable."""
    group_stats = materialize(
        silver.dropna(subset=["pickup_zone_id", "is_bad_weather"])
        .withColumns(
            {"hour": hour_of_day("pickup_ts"), "weekday": F.weekday("pickup_date")}
        )
        .unpivot(
            ["pickup_zone_id", "hour", "weekday", "is_bad_weather"],
            list(MEASURES),
            "measure",
            "value",
        )
        .filter(col("value") > 0)
        .groupBy("measure", "pickup_zone_id", "hour", "weekday", "is_bad_weather")
        .agg(trip_count(), F.sum("value").alias("total"))
    )
    moments = {
        measure: np.zeros((_OUTCOME_INDEX + 1, _OUTCOME_INDEX + 1))
        for measure in MEASURES
    }
    trip_counts = dict.fromkeys(MEASURES, 0)
    # Within-zone cross-products are the totals over all trips minus the part explained by the zone means.
    total_moments = _between_group_moments(
        group_stats, "hour", "weekday", "is_bad_weather"
    ).withColumn("sign", lit(1))
    zone_moments = _between_group_moments(group_stats, "pickup_zone_id").withColumn(
        "sign", lit(-1)
    )
    for entry in total_moments.unionByName(zone_moments).collect():
        moments[entry.measure][entry.row, entry.column] += entry.sign * entry.product
        trip_counts[entry.measure] = entry.trips

    results = [
        (
            measure,
            trip_counts[measure],
            _solve_effect(moments[measure], trip_counts[measure]),
        )
        for measure in MEASURES
    ]
    return literal_df(
        silver.sparkSession,
        {"measure": "string", "trips": "bigint", "effect": "double"},
        results,
    )


def _between_group_moments(group_stats: DataFrame, *keys: str) -> DataFrame:
    """Compute the matrix `sum over groups of s s' / n`, where `s` holds a group's term sums and `n` its trip count."""

    def count_trips_where(condition: Column) -> Column:
        return F.sum(when(condition, col("trips")).otherwise(0))

    term_sums = array(
        *[count_trips_where(col("hour") == hour) for hour in range(_HOURS_PER_DAY)],
        *[
            count_trips_where(col("weekday") == weekday)
            for weekday in range(_BAD_WEATHER_INDEX - _HOURS_PER_DAY)
        ],
        count_trips_where(col("is_bad_weather")),
        F.sum("total"),
    )
    return (
        group_stats.groupBy("measure", *keys)
        .agg(term_sums.alias("sums"), F.sum("trips").alias("trips"))
        .select("*", posexplode("sums").alias("row", "left"))
        .select("*", posexplode("sums").alias("column", "right"))
        .groupBy("measure", "row", "column")
        .agg(
            F.sum(col("left") * col("right") / col("trips")).alias("product"),
            F.sum("trips").alias("trips"),
        )
    )


def _solve_effect(moments: np.ndarray, num_trips: int) -> float | None:
    """Partial out hour and weekday effects, then regress the outcome residuals on the bad weather residuals."""
    tolerance = max(1e-8, 1e-13 * num_trips)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments[:_BAD_WEATHER_INDEX, :_BAD_WEATHER_INDEX]
    )
    is_nonzero = eigenvalues > tolerance
    loadings = (
        eigenvectors[:, is_nonzero].T
        @ moments[:_BAD_WEATHER_INDEX, _BAD_WEATHER_INDEX:]
        / np.sqrt(eigenvalues[is_nonzero, None])
    )
    (weather_sum_squares, cross_product), _ = (
        moments[_BAD_WEATHER_INDEX:, _BAD_WEATHER_INDEX:] - loadings.T @ loadings
    )
    return (
        float(cross_product / weather_sum_squares)
        if weather_sum_squares > tolerance
        else None
    )
