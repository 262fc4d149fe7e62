"""Audits of trip cleaning: rejected rows, superseded versions and partitions made stale by late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    first,
    greatest,
    lit,
    struct,
)

from rainfare.functions.times import parse_timestamp, utc_date
from rainfare.functions.trips import (
    MAX_REJECT_SHARE,
    violates_rule,
    is_valid,
    validity_rules,
)
from rainfare.operators.joins import prefilter_by_keys
from rainfare.operators.latest import latest_by
from rainfare.plans.cleaning import (
    INGESTION_ORDER,
    latest_valid_versions,
    with_pickup_times,
)
from rainfare.schemas import TRIP_FIELDS


def reject_report(
    bronze_trips: DataFrame, max_share: float = MAX_REJECT_SHARE
) -> DataFrame:
    """Reconcile row counts per ingestion date: `rows_in = rejected + superseded + bad_time + rows_out`."""
    violations = {
        f"bad_{name}": violates_rule(rule) for name, rule in validity_rules().items()
    }
    input_counts = bronze_trips.groupBy("ingestion_date").agg(
        count(lit(1)).alias("rows_in"),
        *[
            count_if(is_violated).alias(name)
            for name, is_violated in violations.items()
        ],
        count_if(violates_rule(is_valid())).alias("rejected"),
    )
    deduplicated_counts = (
        latest_valid_versions(bronze_trips)
        .groupBy("ingestion_date")
        .agg(
            count_if(col("pickup_ts").isNull()).alias("bad_time"),
            count("pickup_ts").alias("rows_out"),
        )
    )
    reject_share = col("rejected") / col("rows_in")
    superseded = col("rows_in") - col("rejected") - col("bad_time") - col("rows_out")
    return (
        input_counts.join(deduplicated_counts, "ingestion_date", "left")
        .fillna(0)
        .withColumns(
            {
                "reject_share": reject_share,
                "alert": reject_share > max_share,
                "superseded": superseded,
            }
        )
        .select(
            *input_counts.columns,
            "reject_share",
            "alert",
            "superseded",
            "bad_time",
            "rows_out",
        )
    )


def revision_audit(bronze_trips: DataFrame) -> DataFrame:
    """Report the trips with more than one version, valid or not, and how much the versions differ."""
    trips_with_id = bronze_trips.filter(col("trip_id").isNotNull())
    duplicate_ids = trips_with_id.groupBy("trip_id").count().filter(col("count") > 1)
    return (
        prefilter_by_keys(trips_with_id, duplicate_ids, "trip_id")
        .groupBy("trip_id")
        .agg(
            count_distinct(struct(*TRIP_FIELDS)).alias("versions"),
            count_distinct("kafka_partition", "kafka_offset").alias("messages"),
            count_distinct(utc_date(parse_timestamp(col("pickup_datetime")))).alias(
                "pickup_dates"
            ),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
        .filter(col("versions") > 1)
    )


def staleness_audit(bronze_trips: DataFrame, build_delay_days: int = 1) -> DataFrame:
    """Per pickup date, compare current data with a partition built `build_delay_days` later and never rebuilt."""
    # Deduplicate to one row per id and ingestion date, so window partitions stay small even for heavily skewed ids.
    daily_versions = latest_by(
        bronze_trips.filter(is_valid()), ["trip_id", "ingestion_date"], INGESTION_ORDER
    )
    trip_window = Window.partitionBy("trip_id").orderBy(*map(desc, INGESTION_ORDER))
    newer_versions_window = trip_window.rowsBetween(Window.unboundedPreceding, -1)
    message_id = struct("kafka_partition", "kafka_offset")
    version_history = with_pickup_times(daily_versions).withColumns(
        {
            "superseded_on": F.min("ingestion_date").over(newer_versions_window),
            "newest_date": first("pickup_date").over(newer_versions_window),
            "newest_message": first(message_id).over(newer_versions_window),
        }
    )
    build_date = date_add("pickup_date", build_delay_days)
    is_current = col("superseded_on").isNull()
    is_stored = (col("ingestion_date") <= build_date) & (
        is_current | (col("superseded_on") > build_date)
    )
    is_date_unchanged = is_current | col("newest_date").eqNullSafe(col("pickup_date"))
    counts = (
        version_history.filter(
            col("pickup_date").isNotNull() & (is_stored | is_current)
        )
        .groupBy("pickup_date")
        .agg(
            count_if(is_stored).alias("stored_trips"),
            count_if(is_current).alias("current_trips"),
            (count_if(is_current) - count_if(is_stored & is_date_unchanged)).alias(
                "missing"
            ),
            count_if(is_stored & ~is_date_unchanged).alias("surplus"),
            count_if(
                is_stored & is_date_unchanged & (col("newest_message") != message_id)
            ).alias("outdated"),
        )
    )
    return counts.withColumn(
        "needs_rerun", greatest("missing", "surplus", "outdated") > 0
    )
