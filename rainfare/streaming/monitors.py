"""Windowed streaming aggregations over the trip feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from rainfare.catalog import (
    LIVE_REJECT_ALERTS,
    LIVE_ZONE_HOURLY,
    OVERDUE_ZONE_HOURLY,
    TRIP_FEED,
)
from rainfare.functions.times import elapsed, utc_date
from rainfare.functions.trips import (
    MAX_REJECT_SHARE,
    VALIDITY_FIELDS,
    violates_rule,
    is_valid,
    revenue,
    surge_totals,
    trip_count,
)
from rainfare.operators.merge import merge_into_partitions
from rainfare.plans.cleaning import with_pickup_times
from rainfare.sources.lake import Lake
from rainfare.streaming import first_seen, sinks
from rainfare.streaming.ingest import (
    ALLOWED_LAG,
    MESSAGE_TIME_ORDER,
    read_decoded_stream,
    to_interval_string,
)

ALLOWED_LATENESS = timedelta(hours=6)

_ZONE_HOUR_KEYS = ("window_start", "window_end", "window_date", "pickup_zone_id")
_ZONE_HOUR_SUM_COLUMNS = ("trips", "revenue", "surge_sum", "surge_count")


def alert_on_rejects(
    lake: Lake, every: str | None = None, max_share: float = MAX_REJECT_SHARE
) -> StreamingQuery:
    """Track the share of invalid messages in one-hour windows sliding every 15 minutes, and alert above `max_share`.

    A replay can deliver messages of any age, so there is no watermark; state grows by 96 small rows per day. Each
    micro-batch reports its number of alerting windows in the observed metric `rejects`, for a query listener to act on.
    """
    reject_share = col("rejected") / col("messages")
    counts = (
        read_decoded_stream(lake, TRIP_FEED, *VALIDITY_FIELDS)
        .groupBy(window("msg_ts", "1 hour", "15 minutes"))
        .agg(
            count(lit(1)).alias("messages"),
            count_if(violates_rule(is_valid())).alias("rejected"),
        )
        .withColumns({"reject_share": reject_share, "alert": reject_share > max_share})
        .observe("rejects", count_if("alert").alias("alerts"))
    )
    return sinks.upsert_into(
        lake.table(LIVE_REJECT_ALERTS),
        _with_window_bounds(counts),
        ["window_start"],
        every,
    )


def count_zone_hours(
    lake: Lake,
    every: str | None = None,
    late_limit: timedelta = ALLOWED_LATENESS,
    lag: timedelta = ALLOWED_LAG,
) -> StreamingQuery:
    """Aggregate trip count, revenue and surge by pickup zone and hour, including windows that are still open.

    Trips are deduplicated within each hour, keeping the first message sent within `late_limit` of the pickup. Lateness
    is computed from each message's own timestamps, so it does not depend on micro-batch boundaries. Trip IDs stay in
    state for an additional `lag`; messages that arrive after that cannot be deduplicated and go to the overdue table.
    """
    first_seen.configure_state_store(lake.spark)
    table = lake.table(LIVE_ZONE_HOURLY)
    selected_fields = ("trip_id", "pickup_zone_id", "total_amount", "surge_multiplier")
    messages = read_decoded_stream(
        lake, TRIP_FEED, *selected_fields, *VALIDITY_FIELDS, "pickup_datetime"
    )
    on_time_df = (
        with_pickup_times(messages.filter(is_valid() & col("trip_id").isNotNull()))
        .filter(elapsed("pickup_ts", "msg_ts").between(0, late_limit.total_seconds()))
        .select("pickup_ts", *MESSAGE_TIME_ORDER, *selected_fields)
        .withWatermark("pickup_ts", to_interval_string(late_limit + lag))
    )
    windows = window("pickup_ts", "1 hour")
    first_seen_updates = first_seen.track_first_seen(
        on_time_df, windows, "trip_id", MESSAGE_TIME_ORDER
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        increments = (
            _with_window_bounds(first_seen.filter_newly_seen(updates))
            .groupBy(*_ZONE_HOUR_KEYS)
            .agg(trip_count(), revenue().alias("revenue"), *surge_totals())
        )
        merge_into_partitions(
            table,
            increments.withColumn("batch_id", lit(batch_id).cast("long")),
            _apply_increments_idempotently,
        )

    return first_seen.start_with_late_capture(
        table,
        lake.table(OVERDUE_ZONE_HOURLY),
        on_time_df,
        windows,
        first_seen_updates,
        process_batch,
        every,
    )


def _apply_increments_idempotently(
    stored: DataFrame, increments: DataFrame
) -> DataFrame:
    """Add a micro-batch's increments to the stored totals, skipping rows that already have the same `batch_id`."""
    combined_df = stored.withColumn("is_stored", lit(True)).unionByName(
        increments, allowMissingColumns=True
    )
    already_applied = (count(lit(1)) > 1) & (F.min("batch_id") == F.max("batch_id"))
    sum_exprs = [
        when(already_applied, F.sum(when(col("is_stored"), col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in _ZONE_HOUR_SUM_COLUMNS
    ]
    totals = combined_df.groupBy(*_ZONE_HOUR_KEYS).agg(
        *sum_exprs, F.max("batch_id").alias("batch_id")
    )
    return totals.withColumn("avg_surge", try_divide("surge_sum", "surge_count"))


def _with_window_bounds(df: DataFrame) -> DataFrame:
    start = col("window.start")
    end = col("window.end")
    return df.withColumns(
        {"window_start": start, "window_end": end, "window_date": utc_date(start)}
    )
