"""Data quality check suites for the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rainfare.functions.columns import evaluate_once
from rainfare.functions.times import parse_timestamp
from rainfare.functions.trips import MAX_PASSENGERS, MAX_PLAUSIBLE_FARE, MIN_PASSENGERS
from rainfare.quality.checks import (
    accepted_range,
    accepted_values,
    later_than,
    matches,
    not_null,
    not_all_null,
    relationships,
    run_checks,
    unique,
    unique_across_groups,
)
from rainfare.schemas import BOROUGHS, PAYMENT_LABELS, TRIP_FIELDS

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def bronze_report(bronze_trips: DataFrame) -> DataFrame:
    """Check raw trips for missing fields, nulls in essential columns and out-of-range values."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in TRIP_FIELDS.items()
        if name not in bronze_trips.columns
    }
    checks = [
        *[not_all_null(name) for name in TRIP_FIELDS],
        *[not_null(name) for name in ("trip_id", "pickup_datetime", "fare_amount")],
        accepted_range("passenger_count", MIN_PASSENGERS, MAX_PASSENGERS).named(
            "between"
        ),
        accepted_range("fare_amount", 0, MAX_PLAUSIBLE_FARE).named("between"),
    ]
    report = run_checks(bronze_trips.withColumns(missing), checks)
    return report.withColumnsRenamed(
        {"test": "expectation", "checked": "filled_rows", "failures": "failing_rows"}
    )


def silver_report(trips: DataFrame) -> DataFrame:
    """Check that ids are unique, dates are well formed and dropoffs follow pickups, per pickup date."""
    checks = [
        unique_across_groups("trip_id").named("unique_trip_id"),
        matches("pickup_date", ISO_DATE_PATTERN).named("date_format"),
        later_than("dropoff_ts", "pickup_ts").named("dropoff_after_pickup"),
    ]
    parsed_trips = trips.withColumn(
        "dropoff_ts", evaluate_once(parse_timestamp(col("dropoff_datetime")))
    )
    report = run_checks(parsed_trips, checks, by=["pickup_date"]).drop("column_name")
    return report.withColumnsRenamed(
        {"test": "expectation", "checked": "checked_rows", "failures": "failing_rows"}
    )


def gold_report(
    silver: DataFrame,
    fct_trips: DataFrame,
    dim_zones: DataFrame,
    surge_metrics: DataFrame,
) -> DataFrame:
    """Run data tests on the gold tables and their silver source. All tests run even if some fail."""
    silver_checks = [
        not_null("trip_id"),
        unique("trip_id"),
        not_null("pickup_date"),
        not_null("fare_amount"),
        accepted_range("fare_amount", low=0),
    ]
    fact_checks = [
        not_null("trip_id"),
        unique("trip_id"),
        not_null("pickup_zone_id"),
        relationships("pickup_zone_id", dim_zones, "zone_id"),
        not_null("total_amount"),
        accepted_range("total_amount", low=0),
        accepted_range("passenger_count", MIN_PASSENGERS, MAX_PASSENGERS),
        accepted_values("payment_type", PAYMENT_LABELS),
    ]
    zone_checks = [
        not_null("zone_id"),
        unique("zone_id"),
        accepted_values("borough", BOROUGHS),
    ]
    reports = {
        "silver": run_checks(silver, silver_checks),
        "fct_trips": run_checks(fct_trips, fact_checks),
        "dim_zones": run_checks(dim_zones, zone_checks),
        "surge_metrics": run_checks(surge_metrics, [not_null("pickup_zone_name")]),
    }
    labelled = (
        report.withColumn("model", lit(model)) for model, report in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled).select(
        "model", "column_name", "test", "failures", "passed"
    )
