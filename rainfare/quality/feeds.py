"""Audits of the topics' upstream sources: weather API responses and monthly taxi files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, regexp_substr

from rainfare.functions.columns import to_exact_int
from rainfare.functions.times import truncate_to_hour, utc_date
from rainfare.functions.trips import violates_rule, is_valid
from rainfare.plans.publish import RESPONSE_FAILURE_REASONS, parse_responses

_FILE_MONTH_PATTERN = r"\d{4}-\d\d"


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Count fetch outcomes per site and day. `failed_hours` counts the clock hours in which every attempt failed."""
    site_keys = ["latitude", "longitude"]
    failure = col("failure")
    outcomes = {"fetches": lit(True), "usable": failure.isNull()}
    outcomes |= {reason: failure == reason for reason in RESPONSE_FAILURE_REASONS}
    return (
        parse_responses(responses)
        .groupBy(*site_keys, truncate_to_hour("fetched_at").alias("hour"))
        .agg(*[count_if(condition).alias(name) for name, condition in outcomes.items()])
        .groupBy(*site_keys, utc_date("hour").alias("fetch_date"))
        .agg(
            *[F.sum(name).alias(name) for name in outcomes],
            count_if(col("usable") == 0).alias("failed_hours")
        )
    )


def records_audit(records: DataFrame) -> DataFrame:
    """Count the rows in each monthly file that would fail cleaning, fall outside its month or are duplicates.

    Published ids are derived from row position, so silver would count each duplicate in `repeats` as a separate trip.
    """
    month = regexp_substr("source_file", lit(_FILE_MONTH_PATTERN))
    file_stats = (
        records.withColumn("passenger_count", to_exact_int(col("passenger_count")))
        .groupBy("source_file")
        .agg(
            count(lit(1)).alias("row_count"),
            count_if(violates_rule(is_valid()) | col("pickup_at").isNull()).alias(
                "rejected"
            ),
            count_if(~utc_date("pickup_at").cast("string").startswith(month)).alias(
                "outside_month"
            ),
        )
    )
    dedup_keys = [
        name for name in records.columns if name not in ("source_file", "row_no")
    ]
    distinct_counts = (
        records.groupBy(*dedup_keys)
        .agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file")
        .count()
    )
    duplicates = col("row_count") - coalesce("count", lit(0))
    return file_stats.join(distinct_counts, "source_file", "left").select(
        *file_stats.columns, duplicates.alias("repeats")
    )
