"""Bad-weather classification, and aggregates that compare good-weather and bad-weather hours.

The `is_bad_weather` flag is nullable. Hours with unknown weather count as neither good nor bad.
"""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count_if, when

# An hour has bad weather if precipitation or wind speed is at or above its threshold.
BAD_PRECIPITATION_MM = 1.0
BAD_WIND_KMH = 30.0


def is_bad_weather(
    precipitation_mm: float = BAD_PRECIPITATION_MM, wind_kmh: float = BAD_WIND_KMH
) -> Column:
    """Return true if precipitation or wind speed reaches its threshold, false if both are below, otherwise null."""
    return (col("precipitation_mm") >= precipitation_mm) | (
        col("wind_speed_kmh") >= wind_kmh
    )


def in_good_weather(value: Column) -> Column:
    """Return `value` for good-weather rows, otherwise null."""
    return when(~col("is_bad_weather"), value)


def in_bad_weather(value: Column) -> Column:
    """Return `value` for bad-weather rows, otherwise null."""
    return when(col("is_bad_weather"), value)


def trip_counts_by_weather() -> list[Column]:
    """Count trips in good and bad weather, aliased as `trips_good` and `trips_bad`."""
    is_bad = col("is_bad_weather")
    return [count_if(~is_bad).alias("trips_good"), count_if(is_bad).alias("trips_bad")]


def means_by_weather(value: Column, prefix: str) -> list[Column]:
    """Average `value` in good and bad weather, aliased as `<prefix>_good` and `<prefix>_bad`."""
    return [
        avg(in_good_weather(value)).alias(f"{prefix}_good"),
        avg(in_bad_weather(value)).alias(f"{prefix}_bad"),
    ]


def fare_uplift() -> Column:
    """Return the relative increase of `fare_bad` over `fare_good`, as a fraction."""
    fare_good = col("fare_good")
    return when(fare_good > 0, (col("fare_bad") - fare_good) / fare_good)
