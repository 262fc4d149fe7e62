"""Builders for synthetic test rows and tables."""

import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_offsets = itertools.count()


def utc(iso_string):
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_trip(trip_id, pickup="2026-03-05T10:15:00Z", **overrides):
    return {
        "trip_id": trip_id,
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": "2026-12-31T00:00:00Z",
        "passenger_count": 1,
        "trip_distance": 2.0,
        "trip_duration_min": 10,
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "pickup_zone_name": "Mill Quay",
        "pickup_borough": "Queens",
        "dropoff_borough": "Bronx",
        "fare_amount": 11.5,
        "surge_multiplier": 1.0,
        "total_amount": 12.5,
        "tip_amount": 1.0,
        "tolls_amount": 0.0,
        "payment_type": 1,
    } | overrides


def make_reading(hour="2026-03-05T10:00", **overrides):
    return {
        "observation_time": hour,
        "latitude": 1.0,
        "longitude": 2.0,
        "temperature_c": 5.0,
        "precipitation_mm": 0.0,
        "wind_speed_kmh": 10.0,
        "weather_code": 0,
        "ingested_at": "2026-03-05T23:00:00Z",
    } | overrides


def landed(fields, drain="2026-03-06T00:05", offset=None, partition=0):
    """Build a bronze row with `drain` as its ingestion timestamp. Offsets auto-increment by default."""
    return fields | {
        "kafka_key": next(iter(fields.values())),
        "kafka_partition": partition,
        "kafka_offset": next(_offsets) if offset is None else offset,
        "kafka_ts": utc(drain),
        "ingestion_date": utc(drain).date(),
        "ingestion_ts": utc(drain),
    }


def message(payload, sent="2026-03-05T11:00", offset=None, partition=0):
    """Build a topic message. A dict payload is serialized as JSON and keyed by its first field; raw text is used as is."""
    key = next(iter(payload.values()), None) if isinstance(payload, dict) else None
    value = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "msg_key": None if key is None else str(key).encode(),
        "msg_value": None if value is None else value.encode(),
        "topic": "test",
        "msg_partition": partition,
        "msg_offset": next(_offsets) if offset is None else offset,
        "msg_ts": utc(sent),
    }


def make_arrow_table(columns, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from dicts, or from tuples in the order of `columns`."""
    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(columns, rows))


def add_file(root, spec, rows):
    """Atomically add a Parquet file to an input table or topic, simulating an external producer."""
    table_dir = Path(root) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_writing"
    final_path = table_dir / f"{len(list(table_dir.iterdir())):05}.parquet"
    pq.write_table(make_arrow_table(spec.columns, rows), temp_path)
    temp_path.rename(final_path)


def append(lake, spec, rows):
    lake.table(spec).append(make_df(lake.spark, spec.columns, rows).coalesce(1))
