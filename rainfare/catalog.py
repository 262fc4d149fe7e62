"""Lakehouse table definitions: names, schemas and date partition columns."""

from dataclasses import dataclass

from rainfare.schemas import (
    MESSAGE_COLUMNS,
    TRIP_FIELDS,
    WEATHER_FIELDS,
    WEATHER_MEASURES,
    ZONE_ATTRIBUTES,
    Schema,
    select_fields,
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition, independent of its storage location.

    If `fields_of` names a topic, the table stores all of that topic's message fields, and its schema evolves to
    include fields registered later.
    """

    name: str
    columns: Schema
    partition_by: str | None = None
    fields_of: str | None = None


@dataclass(frozen=True)
class Feed:
    """A topic with its message schema, its file-based alternative to Kafka and its target bronze table."""

    topic: str
    fields: Schema
    folder: TableSpec
    bronze: TableSpec


_KAFKA_METADATA_COLUMNS = {
    "kafka_key": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp",
}
_INGESTION_COLUMNS = {"ingestion_date": "date", "ingestion_ts": "timestamp"}
_INGESTION_ORDER_COLUMNS = select_fields(
    _KAFKA_METADATA_COLUMNS | _INGESTION_COLUMNS,
    "ingestion_ts",
    "kafka_offset",
    "kafka_partition",
)
_MESSAGE_POSITION_COLUMNS = select_fields(
    MESSAGE_COLUMNS, "msg_partition", "msg_offset", "msg_ts"
)
_PICKUP_TIME_COLUMNS = {
    "pickup_ts": "timestamp",
    "pickup_date": "date",
    "pickup_hour": "timestamp",
}
_WEATHER_MEASURE_COLUMNS = select_fields(WEATHER_FIELDS, *WEATHER_MEASURES)
_WEATHER_COLUMNS = _WEATHER_MEASURE_COLUMNS | {"is_bad_weather": "boolean"}
_WINDOW_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}
_FARE_UPLIFT_COLUMNS = {
    "trips_good": "bigint",
    "trips_bad": "bigint",
    "fare_good": "double",
    "fare_bad": "double",
    "fare_uplift_pct": "double",
}

# Inputs

TRIP_MESSAGES = TableSpec("trip_messages", MESSAGE_COLUMNS)
WEATHER_MESSAGES = TableSpec("weather_messages", MESSAGE_COLUMNS)
WEATHER_RESPONSES = TableSpec(
    "weather_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "http_status": "int",
        "body": "string",
    },
)
TRIP_RECORDS = TableSpec(
    "trip_records",
    {
        "source_file": "string",
        "row_no": "bigint",
        "vendor_id": "int",
        "pickup_at": "timestamp",
        "dropoff_at": "timestamp",
        "passenger_count": "double",
        "trip_distance": "double",
        "store_and_fwd_flag": "string",
        "pu_location_id": "int",
        "do_location_id": "int",
        "payment_type": "int",
        "fare_amount": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "total_amount": "double",
    },
)
ZONE_SNAPSHOTS = TableSpec(
    "zone_snapshots", {"zone_id": "int", "snapshot_date": "date"} | ZONE_ATTRIBUTES
)
WEATHER_SITES = TableSpec(
    "weather_sites",
    {
        "site_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "borough": "string",
    },
)
CALENDAR_EVENTS = TableSpec(
    "calendar_events",
    {
        "event_date": "date",
        "event_name": "string",
        "event_kind": "string",
        "borough": "string",
    },
)

# Bronze: all raw messages, typed but not cleaned

BRONZE_TRIPS = TableSpec(
    "bronze_trips",
    _KAFKA_METADATA_COLUMNS | TRIP_FIELDS | _INGESTION_COLUMNS,
    "ingestion_date",
    "trips_raw",
)
BRONZE_WEATHER = TableSpec(
    "bronze_weather",
    _KAFKA_METADATA_COLUMNS | WEATHER_FIELDS | _INGESTION_COLUMNS,
    "ingestion_date",
    "weather_raw",
)

TRIP_FEED = Feed("trips_raw", TRIP_FIELDS, TRIP_MESSAGES, BRONZE_TRIPS)
WEATHER_FEED = Feed("weather_raw", WEATHER_FIELDS, WEATHER_MESSAGES, BRONZE_WEATHER)
FEEDS = {feed.topic: feed for feed in (TRIP_FEED, WEATHER_FEED)}

# Silver: one valid row per trip, enriched with the weather for its pickup hour

SILVER_TRIPS = TableSpec(
    "silver_trips",
    BRONZE_TRIPS.columns | _PICKUP_TIME_COLUMNS | _WEATHER_COLUMNS,
    "pickup_date",
    "trips_raw",
)
SILVER_REMOVED_TRIPS = TableSpec(
    "silver_removed_trips", {"trip_id": "string"} | _INGESTION_ORDER_COLUMNS
)
SILVER_WEATHER = TableSpec(
    "silver_weather",
    {"obs_hour": "timestamp"}
    | _WEATHER_COLUMNS
    | {"ingested_at": "string"}
    | _INGESTION_ORDER_COLUMNS
    | {"obs_date": "date"},
    "obs_date",
)
QUARANTINED_TRIPS = TableSpec(
    "quarantined_trips",
    BRONZE_TRIPS.columns | {"reasons": "string"},
    "ingestion_date",
    "trips_raw",
)

# Gold: marts and dimensions

FCT_TRIPS = TableSpec(
    "fct_trips",
    {
        "trip_id": "string",
        **_PICKUP_TIME_COLUMNS,
        **select_fields(
            TRIP_FIELDS,
            "pickup_zone_id",
            "dropoff_zone_id",
            "pickup_borough",
            "dropoff_borough",
        ),
        "daypart": "string",
        **select_fields(
            TRIP_FIELDS, "passenger_count", "trip_distance", "trip_duration_min"
        ),
        **select_fields(
            TRIP_FIELDS,
            "fare_amount",
            "tip_amount",
            "tolls_amount",
            "total_amount",
            "surge_multiplier",
        ),
        "tip_rate": "double",
        "revenue_per_mile": "double",
        "payment_type": "int",
        **select_fields(
            _WEATHER_COLUMNS,
            "temperature_c",
            "precipitation_mm",
            "wind_speed_kmh",
            "is_bad_weather",
        ),
    },
    "pickup_date",
)
DIM_ZONES = TableSpec(
    "dim_zones", {"zone_id": "int", "zone_name": "string", "borough": "string"}
)
SURGE_METRICS = TableSpec(
    "surge_metrics",
    select_fields(
        SILVER_TRIPS.columns, "pickup_borough", "pickup_zone_name", "pickup_hour"
    )
    | _FARE_UPLIFT_COLUMNS
    | {"surge_good": "double", "surge_bad": "double"},
)
SURGE_BY_HOUR_OF_DAY = TableSpec(
    "surge_by_hour_of_day",
    {
        **select_fields(TRIP_FIELDS, "pickup_borough", "pickup_zone_name"),
        "hour_of_day": "int",
    }
    | _FARE_UPLIFT_COLUMNS
    | {"surge_good": "double", "surge_bad": "double"},
)
ZONE_DAILY = TableSpec(
    "zone_daily",
    {
        "pickup_date": "date",
        "pickup_zone_id": "int",
        "trips": "bigint",
        "trips_good": "bigint",
        "trips_bad": "bigint",
        "revenue": "double",
        "fare_good": "double",
        "fare_bad": "double",
    },
    "pickup_date",
)
ZONE_DAILY_TRIPS = TableSpec(
    "zone_daily_trips",
    {"trip_id": "string", **_INGESTION_ORDER_COLUMNS, "pickup_date": "date"},
    "pickup_date",
)
DIM_ZONES_LOOKUP = TableSpec(
    "dim_zones_lookup",
    {"zone_id": "int"}
    | ZONE_ATTRIBUTES
    | {"first_listed": "date", "last_listed": "date", "is_active": "boolean"},
)
DIM_ZONES_HISTORY = TableSpec(
    "dim_zones_history",
    {"zone_id": "int"}
    | ZONE_ATTRIBUTES
    | {
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "seen_on": "array<date>",
    },
)
DIM_WEATHER = TableSpec(
    "dim_weather",
    {"borough": "string", "obs_hour": "timestamp", "site_id": "bigint"}
    | _WEATHER_COLUMNS,
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "calendar_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day_of_month": "int",
        "iso_week": "int",
        "iso_weekday": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "has_event": "boolean",
    },
)

# Data quality: the latest report from each quality gate, and quarantined messages

GOLD_TEST_REPORT = TableSpec(
    "gold_test_report",
    {
        "model": "string",
        "column_name": "string",
        "test": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)
BRONZE_SUITE_REPORT = TableSpec(
    "bronze_suite_report",
    {
        "expectation": "string",
        "column_name": "string",
        "filled_rows": "bigint",
        "failing_rows": "bigint",
        "passed": "boolean",
    },
)
SILVER_SUITE_REPORT = TableSpec(
    "silver_suite_report",
    {
        "pickup_date": "date",
        "expectation": "string",
        "checked_rows": "bigint",
        "failing_rows": "bigint",
        "passed": "boolean",
    },
)
QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    MESSAGE_COLUMNS | {"violations": "array<struct<problem:string,field_name:string>>"},
)

# Live: tables maintained by streaming queries

LIVE_FIRST_SEEN = TableSpec(
    "live_first_seen",
    {"trip_id": "string"}
    | _MESSAGE_POSITION_COLUMNS
    | select_fields(
        TRIP_FIELDS, "pickup_datetime", "pickup_zone_id", "fare_amount", "total_amount"
    )
    | {"msg_date": "date"},
    "msg_date",
)
LIVE_ENRICHED_TRIPS = TableSpec(
    "live_enriched_trips",
    _MESSAGE_POSITION_COLUMNS
    | select_fields(
        SILVER_TRIPS.columns,
        "trip_id",
        "pickup_hour",
        "pickup_zone_id",
        "fare_amount",
        "surge_multiplier",
    )
    | _WEATHER_COLUMNS
    | {"msg_date": "date"},
    "msg_date",
)
LIVE_TRIPS = TableSpec(
    "live_trips",
    TRIP_FIELDS | _PICKUP_TIME_COLUMNS | _MESSAGE_POSITION_COLUMNS,
    "pickup_date",
)
LIVE_REMOVED_TRIPS = TableSpec(
    "live_removed_trips", {"trip_id": "string"} | _MESSAGE_POSITION_COLUMNS
)
LIVE_WEATHER = TableSpec(
    "live_weather",
    {"obs_hour": "timestamp"}
    | _WEATHER_MEASURE_COLUMNS
    | {
        "ingested_at": "string",
        "is_bad_weather": "boolean",
        "readings": "bigint",
        "obs_date": "date",
    },
    "obs_date",
)
LIVE_ZONE_HOURLY = TableSpec(
    "live_zone_hourly",
    _WINDOW_COLUMNS
    | {
        "pickup_zone_id": "int",
        "trips": "bigint",
        "revenue": "double",
        "avg_surge": "double",
    }
    | {
        "surge_sum": "double",
        "surge_count": "bigint",
        "batch_id": "bigint",
        "window_date": "date",
    },
    "window_date",
)
LIVE_REJECT_ALERTS = TableSpec(
    "live_reject_alerts",
    _WINDOW_COLUMNS
    | {
        "messages": "bigint",
        "rejected": "bigint",
        "reject_share": "double",
        "alert": "boolean",
        "window_date": "date",
    },
    "window_date",
)
OVERDUE_FIRST_SEEN = TableSpec(
    "overdue_first_seen",
    {"trip_id": "string", **_MESSAGE_POSITION_COLUMNS, "msg_date": "date"},
    "msg_date",
)
OVERDUE_ZONE_HOURLY = TableSpec(
    "overdue_zone_hourly", OVERDUE_FIRST_SEEN.columns, "msg_date"
)
LIVE_SURGE = TableSpec(
    "live_surge",
    {"pickup_borough": "string", "hour_of_day": "int"} | _FARE_UPLIFT_COLUMNS,
)

# Streaming state persisted between micro-batches

CUTOVER_REMOVED_TRIPS = TableSpec(
    "cutover_removed_trips", SILVER_REMOVED_TRIPS.columns | {"kafka_ts": "timestamp"}
)
ENRICHMENT_WEATHER = TableSpec(
    "live_enrichment_weather",
    {"obs_hour": "timestamp", **_WEATHER_COLUMNS, "ingested_at": "string"}
    | {"msg_offset": "bigint", "msg_partition": "int", "obs_date": "date"},
    "obs_date",
)
SURGE_TRIPS = TableSpec(
    "live_surge_trips",
    select_fields(
        SILVER_TRIPS.columns,
        "trip_id",
        "pickup_borough",
        "fare_amount",
        "pickup_hour",
        "pickup_date",
    )
    | _MESSAGE_POSITION_COLUMNS,
    "pickup_date",
)
SURGE_REMOVED_TRIPS = TableSpec("live_surge_removed_trips", LIVE_REMOVED_TRIPS.columns)
SURGE_HOURLY_FARES = TableSpec(
    "live_surge_hourly_fares",
    select_fields(SILVER_TRIPS.columns, "pickup_borough", "pickup_hour", "pickup_date")
    | {"trips": "bigint", "fares": "double"},
    "pickup_date",
)
SURGE_WEATHER = TableSpec(
    "live_surge_weather",
    {"obs_hour": "timestamp", "is_bad_weather": "boolean", "ingested_at": "string"}
    | {"msg_offset": "bigint", "msg_partition": "int", "obs_date": "date"},
    "obs_date",
)
