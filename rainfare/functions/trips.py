"""Column expressions for trip business rules and metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from rainfare.functions.columns import sum_or_zero
from rainfare.functions.times import hour_of_day
from rainfare.schemas import PAYMENT_LABELS

ROUTE_KEYS = ["pickup_zone_id", "dropoff_zone_id"]

# Fields used to validate a trip.
VALIDITY_FIELDS = ("fare_amount", "passenger_count", "trip_distance")
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6

# Fares above this threshold are treated as meter errors.
MAX_PLAUSIBLE_FARE = 1000

# Alert when the fraction of invalid trips exceeds this threshold.
MAX_REJECT_SHARE = 0.01

# Fare rates before surge, in dollars.
BASE_FARE = 2.50
FARE_PER_MILE = 2.75
FARE_PER_MINUTE = 0.35

# UTC hours for each daypart.
DAYPARTS = {
    "morning_rush": range(6, 10),
    "midday": range(10, 16),
    "evening_rush": range(16, 20),
    "night": range(20, 24),
    "late_night": range(0, 6),
}


def validity_rules() -> dict[str, Column]:
    """Return the rules a row must pass to be a valid trip version, keyed by name."""
    return {
        "fare": col("fare_amount") > 0,
        "passengers": col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS),
        "distance": col("trip_distance") > 0,
    }


def is_valid() -> Column:
    """Check whether a row passes every validity rule."""
    return reduce(and_, validity_rules().values())


def violates_rule(rule: Column) -> Column:
    """Check whether a row violates a rule. A null result counts as a violation."""
    return ~rule.eqNullSafe(True)


def daypart(timestamp: Column | str) -> Column:
    """Return the daypart of a timestamp, treating null as midnight."""
    daypart_by_hour = {hour: name for name, hours in DAYPARTS.items() for hour in hours}
    return get(
        lit([daypart_by_hour[hour] for hour in range(24)]),
        coalesce(hour_of_day(timestamp), lit(0)),
    )


def payment_label() -> Column:
    """Return the payment method name, or null for an unknown code."""
    labels = map_from_arrays(
        lit(list(PAYMENT_LABELS)), lit(list(PAYMENT_LABELS.values()))
    )
    return try_element_at(labels, col("payment_type"))


def tip_rate() -> Column:
    """Return the tip as a fraction of the fare."""
    return _divide_if_positive("tip_amount", "fare_amount")


def revenue_per_mile() -> Column:
    """Return the total amount paid per mile."""
    return _divide_if_positive("total_amount", "trip_distance")


def expected_fare() -> Column:
    """Compute the expected pre-surge fare from the trip's distance and duration."""
    return (
        BASE_FARE
        + FARE_PER_MILE * col("trip_distance")
        + FARE_PER_MINUTE * col("trip_duration_min")
    )


def expected_total() -> Column:
    """Compute the expected total from the trip's recorded fare, surge multiplier, tip and tolls."""
    return (
        col("fare_amount") * col("surge_multiplier")
        + col("tip_amount")
        + col("tolls_amount")
    )


def trip_count() -> Column:
    """Count the rows in a group, aliased as `trips`."""
    return count(lit(1)).alias("trips")


def revenue() -> Column:
    """Sum `total_amount` over a group of trips, including refunds and ignoring nulls."""
    return sum_or_zero("total_amount")


def surge_totals() -> list[Column]:
    """Return the aggregates `surge_sum` and `surge_count`, which, unlike a mean, are additive across groups."""
    return [
        sum_or_zero("surge_multiplier").alias("surge_sum"),
        count("surge_multiplier").alias("surge_count"),
    ]


def weighted_avg_surge() -> Column:
    """Compute `avg_surge` from the partial aggregates produced by `surge_totals`."""
    return try_divide(F.sum("surge_sum"), F.sum("surge_count")).alias("avg_surge")


def _divide_if_positive(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, col(numerator) / col(denominator))
