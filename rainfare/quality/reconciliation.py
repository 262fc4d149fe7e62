"""Reconcile the stored marts against stored silver to find dates that are stale after corrections."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    explode,
    lit,
    struct,
    when,
)

from rainfare.catalog import FCT_TRIPS, SILVER_TRIPS, SURGE_METRICS, ZONE_DAILY
from rainfare.functions.columns import sum_or_zero
from rainfare.functions.times import utc_date
from rainfare.functions.trips import revenue, trip_count
from rainfare.sources.lake import Lake


def reconcile(lake: Lake) -> DataFrame:
    """Compare trip counts and revenue between silver and each mart, per pickup date.

    `status` is `missing` if only silver has the date, `surplus` if only the mart has it, `stale` if trip counts or
    revenue (rounded to cents) differ, and otherwise `ok`. The surge mart has no revenue and only covers hours with
    known weather. A table that was never built is treated as empty. Each table is scanned once, and nothing is written.
    """
    silver, facts, surge, daily = (
        lake.table(spec).read_or_empty()
        for spec in (SILVER_TRIPS, FCT_TRIPS, SURGE_METRICS, ZONE_DAILY)
    )
    totals = [
        trip_count(),
        revenue().alias("revenue"),
        count("is_bad_weather").alias("known"),
    ]
    trips_col = col("trips")
    revenue_col = col("revenue")
    null_revenue = lit(None).cast("double")
    expected = array(
        _totals_struct(FCT_TRIPS.name, "silver", trips_col, revenue_col),
        _totals_struct(SURGE_METRICS.name, "silver", col("known"), null_revenue),
        _totals_struct(ZONE_DAILY.name, "silver", trips_col, revenue_col),
    )
    trips_with_weather = col("trips_good") + col("trips_bad")
    entries = [
        silver.groupBy("pickup_date")
        .agg(*totals)
        .select("pickup_date", explode(expected).alias("entry")),
        facts.groupBy("pickup_date")
        .agg(*totals)
        .select(
            "pickup_date",
            _totals_struct(FCT_TRIPS.name, "gold", trips_col, revenue_col),
        ),
        surge.select(
            utc_date("pickup_hour"),
            _totals_struct(
                SURGE_METRICS.name, "gold", trips_with_weather, null_revenue
            ),
        ),
        daily.select(
            "pickup_date",
            _totals_struct(ZONE_DAILY.name, "gold", trips_col, revenue_col),
        ),
    ]

    def sum_layer(layer: str, value: Column) -> Column:
        return sum_or_zero(when(col("side") == layer, value))

    layers = ("silver", "gold")
    has_revenue = col("mart") != SURGE_METRICS.name
    counts = {f"{layer}_trips": sum_layer(layer, trips_col) for layer in layers}
    revenues = {
        f"{layer}_revenue": when(has_revenue, F.round(sum_layer(layer, revenue_col), 2))
        for layer in layers
    }
    status = (
        when(sum_layer("gold", lit(1)) == 0, "missing")
        .when(sum_layer("silver", lit(1)) == 0, "surplus")
        .when(equal_null(*counts.values()) & equal_null(*revenues.values()), "ok")
        .otherwise("stale")
    )
    grouped = (
        reduce(DataFrame.union, entries)
        .select("pickup_date", "entry.*")
        .groupBy("mart", "pickup_date")
    )
    return grouped.agg(
        *[
            value.alias(name)
            for name, value in (counts | revenues | {"status": status}).items()
        ]
    )


def _totals_struct(
    mart: str, layer: str, trips_col: Column, revenue_col: Column
) -> Column:
    return struct(
        lit(mart).alias("mart"),
        lit(layer).alias("side"),
        trips_col.alias("trips"),
        revenue_col.alias("revenue"),
    )
