"""Estimate each vendor's tariff to detect meters that charge different rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, sqrt, var_pop, when

from rainfare.functions.columns import snap_to_zero
from rainfare.functions.trips import MAX_PLAUSIBLE_FARE, trip_count

MAX_PLAUSIBLE_MINUTES = 240

# Miles and minutes are treated as collinear if one minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-10
# Residual variance below this fraction of the fare variance is lost to floating-point cancellation.
_CANCELLATION_TOLERANCE = 1e-13
_ZERO_TOLERANCE = 1e-6


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit `base_fare`, `per_mile` and `per_minute` for each vendor by least squares, and report the `rmse`.

    The fit is solved in closed form from centred moments. Results are null where there is no unique solution.
    """
    miles = col("trip_distance")
    minutes = col("trip_duration_min")
    fare = col("fare_amount")
    is_valid = (
        col("vendor_id").isNotNull()
        & minutes.between(1, MAX_PLAUSIBLE_MINUTES)
        & (fare <= MAX_PLAUSIBLE_FARE)
    )

    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    predictors_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    divisor = when(
        predictors_vary
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )

    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_variance = F.abs(
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    estimates = {
        "base_fare": avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(
            snap_to_zero(residual_variance, _CANCELLATION_TOLERANCE * var_pop(fare))
        ),
    }
    return (
        trips.filter(is_valid)
        .groupBy("vendor_id")
        .agg(trip_count(), *[value.alias(name) for name, value in estimates.items()])
        .filter(col("trips") >= min_trips)
        .withColumns(
            {name: snap_to_zero(col(name), _ZERO_TOLERANCE) for name in estimates}
        )
    )
