"""A single streaming query that incrementally updates bronze, silver and the fact table on top of the batch history.

Stop the nightly jobs before starting it. In silver, all streamed rows use the cutover timestamp as their
`ingestion_ts`. They therefore take precedence over historical rows and are ordered among themselves by send time, so
the result does not depend on micro-batch boundaries or on how the topics interleave.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rainfare.catalog import (
    CUTOVER_REMOVED_TRIPS,
    FCT_TRIPS,
    FEEDS,
    SILVER_WEATHER,
    Feed,
)
from rainfare.operators.merge import plan_merge
from rainfare.plans import bronze, corrections, marts, silver, weather
from rainfare.plans.cleaning import attach_weather, latest_valid_versions
from rainfare.session import materialize_with_metrics, run_concurrently
from rainfare.sources.lake import Lake
from rainfare.sources.tables import is_in_dates
from rainfare.streaming import sinks
from rainfare.streaming.ingest import read_combined_stream

JOB = "cutover"

_VERSION_ORDER = ("ingestion_ts", "kafka_ts", "kafka_offset", "kafka_partition")


def keep_lakehouse_current(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Ingest both topics into bronze exactly once, and propagate each micro-batch to silver and the fact table.

    Silver and the fact table must already be built from the historical data. Only affected date partitions are written.
    """
    cutover_ts = lit(_get_or_init_cutover_ts(lake))
    trips_table = silver.get_recovered_table(lake)
    fact_table = lake.table(FCT_TRIPS)
    weather_table = lake.table(SILVER_WEATHER)

    def ingest_feed(batch_df: DataFrame, feed: Feed) -> DataFrame:
        # Every action on a micro-batch rereads both topics, so materialize each parsed feed once for bronze and silver.
        fields = bronze.get_registered_fields(lake, feed)
        raw_df = batch_df.filter(col("topic") == feed.topic).drop("topic")
        messages, metrics = materialize_with_metrics(
            bronze.ensure_parsed(raw_df, fields), oldest=bronze.min_message_ts_micros()
        )
        bronze.append_new_messages(lake, feed, messages, metrics["oldest"])
        return bronze.to_bronze_rows(messages, fields, cutover_ts)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        trip_versions, readings = run_concurrently(
            lake.spark,
            *[partial(ingest_feed, batch_df, feed) for feed in FEEDS.values()]
        )
        revised_dates = weather.fold_readings(weather_table, readings)
        if revised_dates:
            corrections.restate_dates(
                trips_table, weather_table.read(), revised_dates, trips_table.rewrite
            )
        updates = attach_weather(
            latest_valid_versions(trip_versions, _VERSION_ORDER),
            weather_table.read_or_empty(),
        )
        merge_plan = plan_merge(
            trips_table,
            lake.table(CUTOVER_REMOVED_TRIPS),
            updates,
            "trip_id",
            _VERSION_ORDER,
        )
        # Record the pending dates first: once the trips are merged, a retried batch would no longer detect them.
        with lake.owing(JOB, [*merge_plan.dates, *revised_dates]) as pending_dates:
            merge_plan.apply()
            affected_trips = trips_table.read_or_empty().filter(
                is_in_dates("pickup_date", pending_dates)
            )
            fact_table.replace(
                marts.trip_facts(affected_trips), pending_dates, clustered=True
            )

    return sinks.for_each_batch(
        fact_table, read_combined_stream(lake), process_batch, every
    )


def _get_or_init_cutover_ts(lake: Lake) -> datetime:
    """Return the cutover timestamp, which is later than every historical ingestion timestamp.

    The first run refreshes the hourly weather from the historical data, then computes and persists the timestamp.
    """
    if "moment" not in lake.status(JOB):
        weather.refresh_hourly_weather(lake)
        cutover_ts = max(
            bronze.get_next_ingestion_ts(lake.table(feed.bronze))
            for feed in FEEDS.values()
        )
        lake.mark(JOB, "streaming", moment=cutover_ts.isoformat())
    return datetime.fromisoformat(lake.status(JOB)["moment"])
