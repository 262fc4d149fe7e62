"""Bronze layer: every message of a topic, typed but uncleaned, in an append-only table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from rainfare.catalog import FEEDS, QUARANTINED_TRIPS, SILVER_TRIPS, Feed
from rainfare.functions.times import DateLike, format_iso_micros, utc_date
from rainfare.operators.joins import null_safe_anti_join
from rainfare.schemas import MESSAGE_COLUMNS, TRIP_FIELDS, Schema
from rainfare.sources.lake import Lake
from rainfare.sources.tables import Table
from rainfare.sources.topics import decode

log = logging.getLogger(__name__)

MIN_INGESTION_TS = "1970-01-01T00:00:00+00:00"

_KAFKA_POSITION_FIELDS = ("partition", "offset", "ts")
_DERIVED_COLUMNS = {
    *SILVER_TRIPS.columns,
    *QUARANTINED_TRIPS.columns,
    *MESSAGE_COLUMNS,
} - {*TRIP_FIELDS}
# How far a producer's clock may run ahead of the ingestion time of its message.
_MAX_CLOCK_SKEW_DAYS = 1


@dataclass(frozen=True)
class Bookmark:
    """A job's high-water mark: the last ingestion timestamp it processed, stored in the job's status."""

    lake: Lake
    job: str

    def get(self) -> datetime:
        return datetime.fromisoformat(
            self.lake.status(self.job).get("seen", MIN_INGESTION_TS)
        )

    def set(self, ingestion_ts: datetime) -> None:
        self.lake.mark(self.job, "caught up", seen=ingestion_ts.isoformat())

    def rewind(self, ingestion_ts: datetime) -> None:
        """Move the bookmark back so that all batches after `ingestion_ts` are reprocessed."""
        if ingestion_ts < self.get():
            self.set(ingestion_ts)


def ensure_parsed(messages: DataFrame, fields: Schema) -> DataFrame:
    """Replace the message payload with typed fields. Already parsed messages are returned unchanged."""
    return (
        decode(messages, fields).drop("msg_value")
        if "msg_value" in messages.columns
        else messages
    )


def min_message_ts_micros() -> Column:
    """Return an aggregate expression for the earliest message timestamp, in epoch microseconds."""
    return unix_micros(F.min("msg_ts"))


def to_bronze_rows(
    messages: DataFrame, fields: Schema, ingestion_ts: Column
) -> DataFrame:
    """Convert raw or parsed messages to bronze rows with Kafka metadata, typed fields and ingestion time."""
    return ensure_parsed(messages, fields).select(
        col("msg_key").cast("string").alias("kafka_key"),
        *[
            col(f"msg_{field}").alias(f"kafka_{field}")
            for field in _KAFKA_POSITION_FIELDS
        ],
        *fields,
        utc_date(ingestion_ts).alias("ingestion_date"),
        ingestion_ts.alias("ingestion_ts"),
    )


def register_fields(lake: Lake, topic: str, fields: Schema) -> None:
    """Add fields to a topic's bronze schema, to be ingested by later batches and streams and propagated downstream.

    Existing rows are not rewritten; they read as null in the new columns.
    """
    if conflicts := {name.lower() for name in fields} & _DERIVED_COLUMNS:
        raise ValueError(
            f"These names are taken by derived columns: {sorted(conflicts)}"
        )
    lake.table(FEEDS[topic].bronze).widen(fields)


def get_registered_fields(lake: Lake, feed: Feed) -> Schema:
    """Return a feed's base fields plus any registered later."""
    return {**feed.fields, **lake.table(feed.bronze).added_columns()}


def drain(lake: Lake, topic: str, extra_fields: Schema | None = None) -> int:
    """Append all messages in a topic to its bronze table and return the row count.

    Rerunning ingests duplicates, which silver tolerates. `extra_fields` are registered first.
    """
    register_fields(lake, topic, extra_fields or {})
    messages = lake.topic(FEEDS[topic]).read()
    return 0 if messages.isEmpty() else _append_to_bronze(lake, FEEDS[topic], messages)


def drain_new(lake: Lake, topic: str, sent_by: DateLike | None = None) -> int:
    """Like `drain`, but only for messages not yet in bronze and, if given, sent by the end of the UTC day `sent_by`."""
    messages = lake.topic(FEEDS[topic]).read()
    return append_new_messages(
        lake,
        FEEDS[topic],
        messages.filter(utc_date("msg_ts") <= str(sent_by)) if sent_by else messages,
    )


def append_new_messages(
    lake: Lake, feed: Feed, messages: DataFrame, min_ts_micros: int | None = None
) -> int:
    """Append the messages not yet in bronze and return their count.

    Bronze itself records what was ingested, so an interrupted write can be retried, and batch and streaming ingestion
    can alternate. Only the Kafka positions of bronze rows sent no earlier than these messages are read.
    Passing a precomputed `min_message_ts_micros` as `min_ts_micros` saves a scan of the messages.
    """
    table = lake.table(feed.bronze)
    min_ts_micros = (
        messages.agg(min_message_ts_micros()).first()[0]
        if min_ts_micros is None
        else min_ts_micros
    )
    if min_ts_micros is None:
        return 0
    if table.exists():
        min_ts = timestamp_micros(lit(min_ts_micros))
        existing = table.read().filter(col("kafka_ts") >= min_ts)
        if not table.inherited and (partition_dates := table.dates()):
            start_date = least(
                date_sub(utc_date(min_ts), _MAX_CLOCK_SKEW_DAYS),
                lit(partition_dates[-1]).cast("date"),
            )
            existing = existing.filter(col("ingestion_date") >= start_date)
        positions = existing.select(
            [
                col(f"kafka_{field}").alias(f"msg_{field}")
                for field in _KAFKA_POSITION_FIELDS
            ]
        )
        messages = null_safe_anti_join(messages, positions, positions.columns)
    return _append_to_bronze(lake, feed, messages)


def landed(
    table: Table,
    *,
    after: datetime | None = None,
    through: datetime | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Return the rows ingested in the interval (`after`, `through`]. Bronze is append-only, so this provides time travel.

    Rows are partitioned by ingestion date, so in a table with date partitions those outside the interval are pruned.
    """
    df = table.read_or_empty() if missing_ok else table.read()
    ingestion_ts = col("ingestion_ts")
    ingestion_date = col("ingestion_date")
    if table.inherited or not table.dates():
        ingestion_date = utc_date(ingestion_ts)
    if after:
        df = df.filter(
            (ingestion_ts > lit(after)) & (ingestion_date >= utc_date(lit(after)))
        )
    if through:
        df = df.filter(
            (ingestion_ts <= lit(through)) & (ingestion_date <= utc_date(lit(through)))
        )
    return df


def get_last_ingestion_ts(
    bronze_df: DataFrame, during: Callable[[DataFrame], list[str]] | None = None
) -> datetime | None:
    """Return the latest ingestion timestamp, or None if there are no rows.

    To save a scan, the timestamp can be observed `during` a job that reads every row and returns the dates it wrote.
    If it wrote none, Spark may have dropped the observation along with an empty stage, so fall back to an aggregation.
    """
    max_ts_expr = format_iso_micros(F.max("ingestion_ts")).alias("newest")
    observation = Observation()
    written_dates = (
        during(bronze_df.observe(observation, max_ts_expr)) if during else []
    )
    latest_ts = (
        observation.get["newest"]
        if written_dates
        else bronze_df.agg(max_ts_expr).first()[0]
    )
    return datetime.fromisoformat(latest_ts) if latest_ts else None


def get_next_ingestion_ts(table: Table) -> datetime:
    """Return the current time, or just after the last ingestion timestamp if a clock ran ahead.

    Timestamps must strictly increase so that a later batch always takes precedence in silver.
    """
    now = datetime.now(UTC)
    if not table.exists():
        return now
    one_microsecond = timedelta(microseconds=1)
    future_ts = get_last_ingestion_ts(landed(table, after=now - one_microsecond))
    return future_ts + one_microsecond if future_ts else now


def _append_to_bronze(lake: Lake, feed: Feed, messages: DataFrame) -> int:
    table = lake.table(feed.bronze)
    row_count = table.append(
        to_bronze_rows(
            messages,
            get_registered_fields(lake, feed),
            lit(get_next_ingestion_ts(table)),
        )
    )
    log.info("Landed %d messages of %s in %s", row_count, feed.topic, feed.bronze.name)
    return row_count
