"""A data-skipping index over bronze trips, so that a job reads only the partitions relevant to its pickup dates.

For each ingestion date, the index stores the latest ingestion timestamp of its valid rows, and the earliest per pickup
date. Full rows are read only from ingestion dates that contain a target pickup date. Any other can only hold a later
version that supersedes a trip, so only its id, version and validity columns are scanned, until it is known to hold none.

Ingestion always appends to the newest partition or creates a new one, so entries for older dates remain valid. The same
applies to inherited rows until their source table grows. If bronze has no date partitions, nothing can be assumed
and the index is rebuilt for each job.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from rainfare.catalog import BRONZE_TRIPS
from rainfare.functions.times import DateLike, date_pushdown_filter
from rainfare.functions.trips import VALIDITY_FIELDS, is_valid
from rainfare.operators.joins import broadcast_if_small
from rainfare.plans.cleaning import INGESTION_ORDER, with_pickup_times
from rainfare.session import materialize_with_metrics
from rainfare.sources.lake import Lake
from rainfare.sources.tables import is_in_dates, to_partition_values, collect_date_set

_INDEX_NAME = "bronze_trips_index"


def read_bronze_for_dates(lake: Lake, dates: Sequence[DateLike]) -> DataFrame:
    """Read a subset of bronze trips that gives the same result as a full scan for the given pickup dates."""
    table, dates = lake.table(BRONZE_TRIPS), to_partition_values(dates)
    partition_dates = table.dates()
    saved_state = lake.status(_INDEX_NAME)
    inherited_bytes = (
        table.inherited.size() if table.inherited and partition_dates else 0
    )
    bronze_df = table.read()
    index = (
        saved_state.get("days", {})
        if saved_state.get("inherited_bytes", 0) == inherited_bytes
        else {}
    )
    index = {
        day: entry
        for day, entry in index.items()
        if inherited_bytes or day in partition_dates
    }
    unindexed = bronze_df.filter(~is_in_dates("ingestion_date", index))
    if inherited_bytes and index:
        # Inherited files may not be date-partitioned, and file statistics can skip on a range but not on a long IN list.
        unindexed = unindexed.filter(col("ingestion_date") >= partition_dates[0])
    index = (
        {day: _new_index_entry(last=0) for day in partition_dates}
        | index
        | _build_index_entries(unindexed)
    )

    first_ts_by_day = {
        day: _earliest_ingestion_for_dates(entry, dates) for day, entry in index.items()
    }
    relevant_rows = bronze_df.filter(
        is_in_dates(
            "ingestion_date",
            [day for day, ts in first_ts_by_day.items() if ts < math.inf],
        )
    )
    earliest_ts = min(first_ts_by_day.values(), default=math.inf)
    days_to_scan = [
        day
        for day, entry in index.items()
        if first_ts_by_day[day] == math.inf
        and entry["last"] >= earliest_ts
        and not set(dates) <= set(entry["clear_of"])
    ]
    if days_to_scan:
        earlier_rows = relevant_rows.filter(
            unix_micros("ingestion_ts")
            <= max(index[day]["last"] for day in days_to_scan)
        )
        related_versions, metrics = materialize_with_metrics(
            _find_related_versions(
                bronze_df.filter(is_in_dates("ingestion_date", days_to_scan)),
                earlier_rows,
                dates,
            ),
            days=collect_date_set("ingestion_date"),
        )
        relevant_rows = relevant_rows.unionByName(
            related_versions, allowMissingColumns=True
        )
        for day in set(days_to_scan).difference(metrics["days"]):
            index[day]["clear_of"] = sorted({*index[day]["clear_of"], *dates})
    if partition_dates:
        finalized_entries = {
            day: entry
            for day, entry in index.items()
            if day and day < partition_dates[-1]
        }
        lake.mark(
            _INDEX_NAME,
            "complete",
            days=finalized_entries,
            inherited_bytes=inherited_bytes,
        )
    return relevant_rows


def _new_index_entry(last: int) -> dict:
    return {"firsts": {}, "last": last, "clear_of": []}


def _earliest_ingestion_for_dates(entry: dict, dates: Sequence[str]) -> float:
    return min(
        (entry["firsts"][day] for day in dates if day in entry["firsts"]),
        default=math.inf,
    )


def _build_index_entries(bronze_df: DataFrame) -> dict[str, dict]:
    """Build index entries with timestamps in microseconds. The collect is bounded by the number of distinct date pairs."""
    ingestion_micros = unix_micros("ingestion_ts")
    ts_ranges = (
        with_pickup_times(bronze_df.filter(is_valid()))
        .groupBy(
            col("ingestion_date").cast("string"), col("pickup_date").cast("string")
        )
        .agg(F.min(ingestion_micros), F.max(ingestion_micros))
    )
    index = {}
    for ingestion_date, pickup_date, first_ts, last_ts in ts_ranges.collect():
        entry = index.setdefault(ingestion_date, _new_index_entry(last_ts))
        entry["last"] = max(entry["last"], last_ts)
        if pickup_date:
            entry["firsts"][pickup_date] = first_ts
    return index


def _find_related_versions(
    search_df: DataFrame, reference_df: DataFrame, dates: Sequence[str]
) -> DataFrame:
    """Return the valid rows of `search_df` whose trip id has a version on one of `dates` in `reference_df`.

    Only the id, ingestion and validity columns are selected.
    """
    candidates = reference_df.filter(
        is_valid() & date_pushdown_filter(col("pickup_datetime"), dates)
    )
    ids = (
        with_pickup_times(candidates)
        .filter(is_in_dates("pickup_date", dates))
        .select(col("trip_id").alias("wanted"))
        .distinct()
    )
    versions = search_df.filter(is_valid()).select(
        "trip_id", "ingestion_date", *INGESTION_ORDER, *VALIDITY_FIELDS
    )
    return versions.join(
        broadcast_if_small(ids), col("trip_id").eqNullSafe(col("wanted")), "left_semi"
    )
