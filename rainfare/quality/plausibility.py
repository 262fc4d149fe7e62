"""Trip plausibility audits: producer rules, fares, zone references and distribution drift."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collate,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    trim,
    when,
)

from rainfare.functions.columns import null_safe_equal, sum_or_zero
from rainfare.functions.trips import (
    expected_fare,
    expected_total,
    trip_count,
    validity_rules,
)
from rainfare.operators.distributions import ks_distance
from rainfare.operators.joins import broadcast_if_small
from rainfare.plans.dimensions import join_zone_as_of
from rainfare.schemas import REQUIRED_TRIP_FIELDS, SURGE_STEPS

# Amounts are rounded to whole cents, so allow this much rounding error in their sums.
CENT_TOLERANCE = 0.016
DRIFT_MEASURES = ("fare_amount", "trip_distance", "trip_duration_min")


def check_producer_rules(
    bronze_trips: DataFrame, zone_snapshots: DataFrame
) -> DataFrame:
    """Count the raw rows that violate each producer rule, per vendor."""
    zones = broadcast_if_small(zone_snapshots.select("zone_id").distinct())
    trips, unknown_zone_conditions = bronze_trips, []
    for zone_key in ("pickup_zone_id", "dropoff_zone_id"):
        trips = trips.join(
            zones.toDF(f"listed_{zone_key}"),
            col(zone_key) == col(f"listed_{zone_key}"),
            "left",
        )
        unknown_zone_conditions.append(
            col(zone_key).isNotNull() & col(f"listed_{zone_key}").isNull()
        )
    rules = validity_rules()
    violations = {
        "missing_required": reduce(or_, map(isnull, REQUIRED_TRIP_FIELDS)),
        "fare_not_positive": ~rules["fare"],
        "total_below_fare": col("total_amount") < col("fare_amount"),
        "unknown_zone": reduce(or_, unknown_zone_conditions),
        "passengers_out_of_range": ~rules["passengers"],
        "surge_not_allowed": ~col("surge_multiplier").isin(*SURGE_STEPS),
    }
    counts = [count_if(condition).alias(name) for name, condition in violations.items()]
    return trips.groupBy("vendor_id").agg(count(lit(1)).alias("row_count"), *counts)


def fare_mismatches(trips: DataFrame) -> DataFrame:
    """Return trips whose fare differs from the tariff or whose total differs from the sum of its components."""

    def exceeds_tolerance(actual: str, expected: str) -> Column:
        return (F.abs(col(actual) - col(expected)) > CENT_TOLERANCE).eqNullSafe(True)

    return (
        trips.withColumns(
            {"expected_fare": expected_fare(), "expected_total": expected_total()}
        )
        .select(
            "trip_id", "fare_amount", "expected_fare", "total_amount", "expected_total"
        )
        .withColumn("fare_off", exceeds_tolerance("fare_amount", "expected_fare"))
        .withColumn("total_off", exceeds_tolerance("total_amount", "expected_total"))
        .filter(col("fare_off") | col("total_off"))
    )


def dropoff_orphans(trips: DataFrame, zone_snapshots: DataFrame) -> DataFrame:
    """Find dropoff-only zones, which are missing from the derived zone dimension, and flag those in the lookup."""
    trip_zones = trips.unpivot(
        "pickup_date", ["pickup_zone_id", "dropoff_zone_id"], "role", "zone_id"
    )
    orphans = (
        trip_zones.dropna(subset=["zone_id"])
        .groupBy("zone_id")
        .agg(
            trip_count(),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
            bool_or(col("role") == "pickup_zone_id").alias("has_pickups"),
        )
        .filter(~col("has_pickups"))
        .drop("has_pickups")
    )
    lookup_zones = zone_snapshots.select(
        "zone_id", lit(True).alias("in_lookup")
    ).distinct()
    return (
        orphans.join(lookup_zones, "zone_id", "left")
        .fillna(False)
        .withColumnRenamed("zone_id", "dropoff_zone_id")
    )


def label_conflicts(trips: DataFrame, zone_versions: DataFrame) -> DataFrame:
    """Find pickup labels that differ from the zone lookup as of the pickup date, and count the affected trips.

    `conflict` is `unlisted` if the lookup had no labels, `missing` if the trip lacks one, `spelling` if only case,
    surrounding spaces or Unicode form differ, and otherwise `different`. Any conflict splits a zone into multiple
    groups in the surge marts.
    """
    trip_labels = ["pickup_zone_name", "pickup_borough"]
    lookup_labels = ["zone_name", "borough"]

    def normalize(label: str) -> Column:
        return collate(trim(label), "UNICODE_CI")

    is_equivalent = reduce(
        and_,
        (
            normalize(a) == normalize(b)
            for a, b in zip(trip_labels, lookup_labels, strict=True)
        ),
    )
    conflict = (
        when(reduce(and_, map(isnull, lookup_labels)), "unlisted")
        .when(reduce(or_, map(isnull, trip_labels)), "missing")
        .when(is_equivalent, "spelling")
        .otherwise("different")
    )
    daily = (
        trips.dropna(subset=["pickup_zone_id"])
        .groupBy("pickup_zone_id", *trip_labels, "pickup_date")
        .agg(trip_count())
    )
    return (
        join_zone_as_of(daily, zone_versions)
        .filter(~null_safe_equal(trip_labels, lookup_labels))
        .groupBy("pickup_zone_id", *trip_labels, *lookup_labels)
        .agg(
            conflict.alias("conflict"),
            F.sum("trips").alias("trips"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )


def distribution_drift(trips: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the pooled preceding days, per date and measure."""
    value_counts = (
        trips.unpivot("pickup_date", list(DRIFT_MEASURES), "measure", "value")
        .dropna()
        .groupBy("pickup_date", "measure", "value")
        .count()
    )
    is_same_day = col("days_later") == 0
    samples = (
        value_counts.withColumn(
            "days_later", explode(lit(list(range(baseline_days + 1))))
        )
        .groupBy(
            date_add("pickup_date", "days_later").alias("pickup_date"),
            "measure",
            "value",
        )
        .agg(
            sum_or_zero(when(is_same_day, col("count"))).alias("day_values"),
            sum_or_zero(when(~is_same_day, col("count"))).alias("baseline_values"),
        )
    )
    return ks_distance(
        samples, ["pickup_date", "measure"], "value", "day_values", "baseline_values"
    )
