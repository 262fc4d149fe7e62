"""Message schemas and reference values.

A schema is an ordered mapping of column name to Spark type, so schemas can be merged with `|`.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MESSAGE_COLUMNS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_ts": "timestamp",
}

# Trip message fields, in serialization order.
TRIP_FIELDS = {
    "trip_id": "string",
    "vendor_id": "int",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "trip_duration_min": "int",
    "pickup_zone_id": "int",
    "dropoff_zone_id": "int",
    "pickup_zone_name": "string",
    "pickup_borough": "string",
    "dropoff_borough": "string",
    "fare_amount": "double",
    "surge_multiplier": "double",
    "total_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "payment_type": "int",
}

# Optional fields that some vendors send in addition to the trip fields.
BOOKING_FIELDS = {"booking_channel": "string", "wait_time_min": "int"}

# Fields that must be populated in every trip message.
REQUIRED_TRIP_FIELDS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "trip_distance",
)

# Weather message fields, in serialization order.
WEATHER_FIELDS = {
    "observation_time": "string",
    "latitude": "double",
    "longitude": "double",
    "temperature_c": "double",
    "precipitation_mm": "double",
    "wind_speed_kmh": "double",
    "weather_code": "int",
    "ingested_at": "string",
}
WEATHER_MEASURES = (
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "weather_code",
)

ZONE_ATTRIBUTES = {"zone_name": "string", "borough": "string", "service_area": "string"}

# Reference values for the trip feed: boroughs, payment methods and allowed surge multipliers.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR")
PAYMENT_LABELS = {1: "credit", 2: "cash", 3: "no charge", 4: "dispute"}
SURGE_STEPS = (1.0, 1.25, 1.5, 2.0)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return the named fields of a schema, in the order given."""
    return {name: schema[name] for name in names}
