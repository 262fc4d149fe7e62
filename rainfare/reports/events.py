"""Demand on holidays and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, median, try_divide, when

from rainfare.functions.columns import sum_or_zero
from rainfare.functions.trips import surge_totals, trip_count

# Days before and after an event that fall on the same weekday and serve as its baseline.
BASELINE_DAY_OFFSETS = (-21, -14, -7, 7, 14, 21)

_EVENT_KEYS = ("event_date", "event_name", "borough")
_SUM_COLUMNS = ("trips", "surge_sum", "surge_count")


def event_demand(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each event's trip count, in its borough or citywide, with the median of same-weekday baseline days.

    The baseline excludes days that have any event or have no trips citywide.
    """
    daily = trips.groupBy("pickup_date", "pickup_borough").agg(
        trip_count(), *surge_totals()
    )
    is_event_day = col("offset") == 0
    event_dates = events.select(col("event_date").alias("special_day"))
    comparison_dates = (
        events.select(*_EVENT_KEYS)
        .distinct()
        .withColumn("offset", explode(lit([0, *BASELINE_DAY_OFFSETS])))
        .withColumn("pickup_date", date_add("event_date", "offset"))
        .join(
            event_dates,
            (col("pickup_date") == col("special_day")) & ~is_event_day,
            "left_anti",
        )
    )
    in_area = col("borough").isNull() | (col("borough") == col("pickup_borough"))
    area_sums = [
        sum_or_zero(when(in_area, col(name))).alias(name) for name in _SUM_COLUMNS
    ]
    return (
        comparison_dates.join(daily, "pickup_date", "left")
        .filter(is_event_day | col("trips").isNotNull())
        .groupBy(*_EVENT_KEYS, "offset")
        .agg(*area_sums)
        .groupBy(*_EVENT_KEYS)
        .agg(
            F.max(when(is_event_day, col("trips"))).alias("trips"),
            F.max(when(is_event_day, try_divide("surge_sum", "surge_count"))).alias(
                "avg_surge"
            ),
            median(when(~is_event_day, col("trips"))).alias("baseline_trips"),
        )
        .withColumn("demand_ratio", try_divide("trips", "baseline_trips"))
    )
