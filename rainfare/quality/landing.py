"""Ingestion audits for completeness, freshness and volume.

Windows here run over counts per day, ingestion run or hour of delay, so their size is bounded by the time range.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rainfare.functions.columns import evaluate_once
from rainfare.functions.times import SECONDS_PER_HOUR, elapsed, parse_timestamp
from rainfare.operators.joins import broadcast_if_small
from rainfare.operators.sequences import sequence_coverage
from rainfare.plans.cleaning import deduplicate_messages

# Theta sketches of this size are exact up to 2^14 distinct ids, with a standard error of 0.8% above that.
_SKETCH_SIZE_BITS = 14


def volume_baseline(bronze: DataFrame, days: int = 7, sigmas: float = 3) -> DataFrame:
    """Compare daily row counts with the mean and stddev of the preceding `days` days. Empty dates count as 0."""
    date_window = Window.orderBy("ingestion_date")
    days_to_next = coalesce(
        datediff(lead("ingestion_date").over(date_window), "ingestion_date"), lit(1)
    )
    daily_counts = (
        bronze.groupBy("ingestion_date")
        .count()
        .withColumn("days_to_next", days_to_next)
        .withColumn("step", explode(sequence(lit(0), col("days_to_next") - 1)))
        .select(
            date_add("ingestion_date", "step").alias("ingestion_date"),
            when(col("step") == 0, col("count")).otherwise(0).alias("row_count"),
        )
    )
    baseline_window = date_window.rowsBetween(-days, -1)
    has_baseline = count("row_count").over(baseline_window) == days
    return daily_counts.withColumns(
        {
            "baseline_mean": when(has_baseline, avg("row_count").over(baseline_window)),
            "baseline_stddev": when(
                has_baseline, stddev_samp("row_count").over(baseline_window)
            ),
        }
    ).withColumn(
        "is_anomaly",
        F.abs(col("row_count") - col("baseline_mean"))
        > sigmas * col("baseline_stddev"),
    )


def freshness(
    tables: Mapping[str, DataFrame],
    max_lag_seconds: int = SECONDS_PER_HOUR,
    max_gap_seconds: int = 25 * SECONDS_PER_HOUR,
    min_volume_ratio: float = 0.5,
) -> DataFrame:
    """Check each bronze table's ingestion runs against the lag, schedule and volume thresholds."""
    ingestion_runs = (
        _union_tables(tables, "ingestion_ts", "kafka_ts")
        .groupBy("table_name", "ingestion_ts")
        .agg(
            count(lit(1)).alias("row_count"), F.max("kafka_ts").alias("newest_message")
        )
    )
    run_window = Window.partitionBy("table_name").orderBy("ingestion_ts")
    return ingestion_runs.withColumns(
        {
            "lag_seconds": floor(elapsed("newest_message", "ingestion_ts")),
            "gap_seconds": floor(
                elapsed(lag("ingestion_ts").over(run_window), "ingestion_ts")
            ),
        }
    ).withColumns(
        {
            "is_fresh": col("lag_seconds") <= max_lag_seconds,
            "on_schedule": col("gap_seconds") <= max_gap_seconds,
            "volume_ok": col("row_count")
            >= min_volume_ratio * lag("row_count").over(run_window),
        }
    )


def offset_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing offsets and messages read by multiple ingestion runs, per bronze table and topic partition."""
    offsets = _union_tables(tables, "kafka_partition", "kafka_offset", "ingestion_ts")
    return sequence_coverage(
        offsets, ["table_name", "kafka_partition"], "kafka_offset", "ingestion_ts"
    ).select(
        "table_name",
        "kafka_partition",
        col("rows").alias("row_count"),
        col("numbers").alias("messages"),
        col("first").alias("first_offset"),
        col("last").alias("last_offset"),
        (col("last") - col("first") - col("numbers") + 1).alias("missing_offsets"),
        "gaps",
        "longest_gap",
        col("redelivered").alias("reread_messages"),
    )


def backlog(
    topics: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the messages `waiting` after the last ingested offset (consumer lag), per bronze table and topic partition.

    `expired_unread` counts the offsets that expired from the topic before they were ingested.
    """
    join_keys = ["table_name", "kafka_partition"]
    max_offsets = (
        _union_tables(tables, "kafka_partition", "kafka_offset")
        .groupBy(*join_keys)
        .max("kafka_offset")
    )
    is_pending = coalesce(col("msg_offset") > col("last_landed"), lit(True))
    return (
        _union_tables(topics, "msg_partition", "msg_offset", "msg_ts")
        .withColumnRenamed("msg_partition", "kafka_partition")
        .join(
            broadcast_if_small(max_offsets.toDF(*join_keys, "last_landed")),
            join_keys,
            "left",
        )
        .groupBy(*join_keys, "last_landed")
        .agg(
            count_if(is_pending).alias("waiting"),
            F.min(when(is_pending, col("msg_ts"))).alias("oldest_waiting"),
            greatest(F.min("msg_offset") - col("last_landed") - 1, lit(0)).alias(
                "expired_unread"
            ),
        )
    )


def arrival_lateness(bronze_trips: DataFrame) -> DataFrame:
    """Count messages by delay from pickup to send time, in whole hours; -1 means sent before pickup."""
    delay = floor(
        elapsed(parse_timestamp(col("pickup_datetime")), "kafka_ts", SECONDS_PER_HOUR)
    )
    delay_counts = (
        deduplicate_messages(bronze_trips)
        .select(evaluate_once(delay).alias("delay"))
        .dropna()
        .groupBy(greatest("delay", lit(-1)).alias("delay_hours"))
        .agg(count(lit(1)).alias("messages"))
    )
    cumulative, total = (
        F.sum("messages").over(w)
        for w in (Window.orderBy("delay_hours"), Window.partitionBy())
    )
    return delay_counts.withColumn("cumulative_share", cumulative / total)


def distinct_trips(bronze_trips: DataFrame) -> DataFrame:
    """Return row counts per ingestion date, with approximate distinct trip counts for the day and trailing week.

    A single scan builds a theta sketch per date. Weekly estimates union those sketches, so ids are never shuffled.
    """
    # Hash the ids first: sketches ignore empty strings, which count as ids here.
    hashed_id = when(col("trip_id").isNotNull(), xxhash64("trip_id"))
    daily_sketches = bronze_trips.groupBy("ingestion_date").agg(
        count(lit(1)).alias("row_count"),
        theta_sketch_agg(hashed_id, _SKETCH_SIZE_BITS).alias("ids"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("ingestion_date", "days_later").alias("ingestion_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, theta_sketch_estimate("ids"))).alias("trips_day"),
            theta_sketch_estimate(theta_union_agg("ids", _SKETCH_SIZE_BITS)).alias(
                "trips_7d"
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def _union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    labelled = (
        df.select(lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)
