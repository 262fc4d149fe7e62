"""Streaming queries that ingest, deduplicate and enrich messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, window
from pyspark.sql.streaming import StreamingQuery

from rainfare import catalog
from rainfare.catalog import FEEDS, TRIP_FEED, WEATHER_FEED, Feed
from rainfare.functions.times import utc_date
from rainfare.functions.trips import VALIDITY_FIELDS, is_valid
from rainfare.operators.merge import plan_merge
from rainfare.plans.bronze import append_new_messages
from rainfare.plans.cleaning import (
    attach_weather,
    hourly_weather,
    latest_valid_versions,
    with_pickup_times,
)
from rainfare.plans.weather import fold_readings
from rainfare.schemas import select_fields
from rainfare.sources.lake import Lake
from rainfare.sources.topics import decode
from rainfare.streaming import first_seen, sinks

# Sort keys: trip messages are ordered by send time, and weather messages with the same fetch time by offset.
MESSAGE_TIME_ORDER = ("msg_ts", "msg_offset", "msg_partition")
OFFSET_ORDER = ("msg_offset", "msg_partition")

TOPIC_RETENTION = timedelta(days=7)
# Maximum time that one topic partition may lag behind the others.
ALLOWED_LAG = timedelta(hours=12)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


def read_decoded_stream(lake: Lake, feed: Feed, *fields: str) -> DataFrame:
    """Read a topic as a stream of decoded messages, parsing only the given fields (all fields by default)."""
    messages = decode(
        lake.topic(feed).read_stream(),
        select_fields(feed.fields, *fields) or feed.fields,
    )
    return messages.drop("msg_key", "msg_value", "topic")


def read_combined_stream(lake: Lake) -> DataFrame:
    """Union both topics into one stream, so that tables which depend on both have a single writer."""
    trips, readings = (
        lake.topic(feed).read_stream().withColumn("topic", lit(feed.topic))
        for feed in FEEDS.values()
    )
    return trips.unionByName(readings)


def start_bronze_ingestion(
    lake: Lake, topic: str, every: str | None = None
) -> StreamingQuery:
    """Append each message of a topic to its bronze table exactly once, resuming where batch ingestion stopped."""
    feed = FEEDS[topic]
    messages = lake.topic(feed).read_stream()
    return sinks.for_each_batch(
        lake.table(feed.bronze),
        messages,
        lambda batch_df, _: append_new_messages(lake, feed, batch_df),
        every,
    )


def pass_first_seen(
    lake: Lake,
    every: str | None = None,
    horizon: timedelta = TOPIC_RETENTION,
    lag: timedelta = ALLOWED_LAG,
) -> StreamingQuery:
    """Deduplicate the trip stream by trip ID, keeping the first message.

    Each ID stays in state for one to two times `horizon`, plus `lag`. Messages that arrive after the state for their
    event time has been evicted go to the overdue table.
    """
    first_seen.configure_state_store(lake.spark)
    table = lake.table(catalog.LIVE_FIRST_SEEN)
    selected_fields = [name for name in table.spec.columns if name in TRIP_FEED.fields]
    messages = (
        read_decoded_stream(lake, TRIP_FEED, *selected_fields)
        .dropna(subset=["trip_id"])
        .withWatermark("msg_ts", to_interval_string(lag))
    )
    # Two messages at most one horizon apart always share one of these sliding windows.
    windows = window(
        "msg_ts", to_interval_string(2 * horizon), to_interval_string(horizon)
    )
    first_seen_updates = first_seen.track_first_seen(
        messages, windows, "trip_id", MESSAGE_TIME_ORDER
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        new_trips = first_seen.filter_newly_seen(
            first_seen.merge_window_updates(updates, "trip_id")
        )
        table.add_batch(new_trips.withColumn("msg_date", utc_date("msg_ts")), batch_id)

    overdue_table = lake.table(catalog.OVERDUE_FIRST_SEEN)
    return first_seen.start_with_late_capture(
        table,
        overdue_table,
        messages,
        windows,
        first_seen_updates,
        process_batch,
        every,
    )


def enrich_with_weather(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Join each valid trip message to the weather for its pickup hour and append the result.

    Before each micro-batch, new weather messages are merged incrementally into an hourly table. This way a long-running
    query never joins against stale weather, and each reading is parsed only once.
    """
    table = lake.table(catalog.LIVE_ENRICHED_TRIPS)
    weather_table = lake.table(catalog.ENRICHMENT_WEATHER)
    selected_fields = [name for name in table.spec.columns if name in TRIP_FEED.fields]
    valid_trips = read_decoded_stream(
        lake, TRIP_FEED, *selected_fields, *VALIDITY_FIELDS, "pickup_datetime"
    ).filter(is_valid())

    def merge_weather_batch(readings: DataFrame, _: int) -> None:
        fold_readings(weather_table, readings, OFFSET_ORDER)

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        sinks.for_each_batch(
            weather_table,
            read_decoded_stream(lake, WEATHER_FEED),
            merge_weather_batch,
            every=None,
        ).awaitTermination()
        enriched = attach_weather(trips, weather_table.read_or_empty())
        table.add_batch(enriched.withColumn("msg_date", utc_date("msg_ts")), batch_id)

    return sinks.for_each_batch(
        table,
        with_pickup_times(valid_trips).dropna(subset=["pickup_ts"]),
        process_batch,
        every,
    )


def upsert_trips(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Upsert the latest valid version of each trip, regardless of arrival order."""
    table = lake.table(catalog.LIVE_TRIPS)
    removed_table = lake.table(catalog.LIVE_REMOVED_TRIPS)

    def process_batch(messages: DataFrame, _: int) -> None:
        plan_merge(
            table,
            removed_table,
            latest_valid_versions(messages, MESSAGE_TIME_ORDER),
            "trip_id",
            MESSAGE_TIME_ORDER,
        ).apply()

    return sinks.for_each_batch(
        table, read_decoded_stream(lake, TRIP_FEED), process_batch, every
    )


def track_weather(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Upsert the most recently fetched weather reading for each hour.

    An hour may be revised at any time, so there is no watermark. The state holds one small row per observation hour.
    """
    reading_count = count(lit(1)).alias("readings")
    hourly_df = hourly_weather(
        read_decoded_stream(lake, WEATHER_FEED), reading_count, tiebreak=OFFSET_ORDER
    )
    hourly_with_date = hourly_df.withColumn("obs_date", utc_date("obs_hour"))
    return sinks.upsert_into(
        lake.table(catalog.LIVE_WEATHER), hourly_with_date, ["obs_hour"], every
    )
