"""Maintain the hourly weather table incrementally, so jobs do not have to re-aggregate every reading."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainfare.catalog import BRONZE_WEATHER, SILVER_WEATHER
from rainfare.functions.times import DateLike, date_pushdown_filter, utc_date
from rainfare.operators.latest import latest_by
from rainfare.operators.merge import merge_into_partitions
from rainfare.plans.bronze import Bookmark, landed, get_last_ingestion_ts
from rainfare.plans.cleaning import INGESTION_ORDER, hourly_weather
from rainfare.sources.lake import Lake
from rainfare.sources.tables import Table, is_in_dates


def get_hourly_weather(
    lake: Lake, dates: Sequence[DateLike] | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Return hourly weather for the given dates (default: all) from data ingested up to `as_of` (default: now).

    The stored hourly table serves the daily case: specific dates, no `as_of`, and a bronze table that this lake
    ingested rather than inherited. Otherwise the result is computed from bronze.
    """
    table = lake.table(BRONZE_WEATHER)
    if dates is not None and not as_of and not table.inherited and table.dates():
        return refresh_hourly_weather(lake).filter(is_in_dates("obs_date", dates))
    readings = landed(table, through=as_of, missing_ok=True)
    return hourly_weather(
        readings
        if dates is None
        else readings.filter(date_pushdown_filter(col("observation_time"), dates))
    )


def refresh_hourly_weather(lake: Lake) -> DataFrame:
    """Upsert the readings ingested since the last refresh and return the most recently fetched reading per hour."""
    table = lake.table(SILVER_WEATHER)
    bookmark = Bookmark(lake, SILVER_WEATHER.name)
    table.recover()
    readings = landed(
        lake.table(BRONZE_WEATHER),
        after=bookmark.get() if table.exists() else None,
        missing_ok=True,
    )
    if last_ingestion_ts := get_last_ingestion_ts(
        readings, during=partial(fold_readings, table)
    ):
        bookmark.set(last_ingestion_ts)
    return table.read_or_empty()


def fold_readings(
    table: Table, readings: DataFrame, tiebreak: Sequence[str] = INGESTION_ORDER
) -> list[str]:
    """Idempotently upsert readings, keeping the most recently fetched per hour, and return the affected dates."""

    def keep_latest_per_hour(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_by(
            existing.unionByName(incoming), ["obs_hour"], ["ingested_at", *tiebreak]
        )

    hourly_readings = hourly_weather(readings, tiebreak=tiebreak).withColumn(
        "obs_date", utc_date("obs_hour")
    )
    return merge_into_partitions(
        table, hourly_readings.select(*table.spec.columns), keep_latest_per_hour
    )
