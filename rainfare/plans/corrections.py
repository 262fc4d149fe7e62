"""Incremental silver updates for late-arriving trips, corrected trips and revised weather."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    count,
    explode,
    lit,
    when,
)

from rainfare.catalog import BRONZE_TRIPS, SILVER_REMOVED_TRIPS
from rainfare.functions.columns import null_safe_equal
from rainfare.operators.merge import classify_updates, plan_merge
from rainfare.plans import silver
from rainfare.plans.bronze import Bookmark, landed, get_last_ingestion_ts
from rainfare.plans.cleaning import (
    INGESTION_ORDER,
    attach_weather,
    latest_valid_versions,
)
from rainfare.plans.weather import refresh_hourly_weather
from rainfare.schemas import WEATHER_MEASURES
from rainfare.session import materialize, materialize_with_metrics
from rainfare.sources.lake import Lake
from rainfare.sources.tables import (
    RewriteFn,
    Table,
    is_in_dates,
    collect_date_set,
    distinct_dates,
)

log = logging.getLogger(__name__)


def changes_by_date(late_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Count, per pickup date, the trips `added`, `removed` and `replaced` in `existing` by late-arriving bronze rows.

    A trip whose date changes is removed from one date and added to another. Only ids, versions and dates of `existing` are read.
    """
    classified = classify_updates(
        latest_valid_versions(late_rows),
        existing,
        "trip_id",
        INGESTION_ORDER,
        "pickup_date",
    )
    transitions = (
        classified.filter(col("merge_action") != "stale")
        .groupBy("stored_dates", "pickup_date")
        .count()
    )
    transitions = transitions.toDF("old", "new", "trips")
    is_old_date = array_contains("old", col("pickup_date"))
    is_new_date = col("new").eqNullSafe(col("pickup_date"))
    conditions = {
        "added": is_new_date & ~is_old_date,
        "removed": is_old_date & ~is_new_date,
        "replaced": is_old_date & is_new_date,
    }
    return (
        transitions.withColumn(
            "pickup_date", explode(array_compact(array_union("old", array("new"))))
        )
        .groupBy("pickup_date")
        .agg(
            *[
                F.sum(when(condition, col("trips")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def rebuild_late_dates(lake: Lake, since: datetime) -> DataFrame:
    """Rebuild the silver partitions affected by trips ingested after `since`, and return a report covering every date.

    The dates are recorded as pending before the write, so a retry after an interruption rebuilds them all.
    """
    table = silver.get_recovered_table(lake)
    existing = table.read_or_empty()
    counts_before = existing.groupBy("pickup_date").agg(
        count(lit(1)).alias("trips_before")
    )
    changes = changes_by_date(
        landed(lake.table(BRONZE_TRIPS), after=since), existing
    ).withColumn("rebuilt", lit(True))
    report, metrics = materialize_with_metrics(
        counts_before.join(changes, "pickup_date", "full"),
        dates=collect_date_set(when(col("rebuilt"), col("pickup_date"))),
    )
    with lake.owing(silver.LATE_TRIPS_JOB, metrics["dates"]) as pending_dates:
        silver.rebuild(lake, pending_dates)

    counts_after = (
        table.read_or_empty()
        .groupBy("pickup_date")
        .agg(count(lit(1)).alias("trips_after"))
    )
    return (
        report.join(counts_after, "pickup_date", "left")
        .select(
            "pickup_date",
            "trips_before",
            "trips_after",
            "added",
            "removed",
            "replaced",
            "rebuilt",
        )
        .fillna(0)
        .fillna(False)
    )


def upsert_late_trips(lake: Lake, since: datetime) -> DataFrame:
    """Upsert the trips ingested after `since` into silver by id, without reading older bronze rows.

    Returns `trip_id` and `merge_action` (inserted, updated or removed) for each trip that changed.
    """
    latest_trips = latest_valid_versions(landed(lake.table(BRONZE_TRIPS), after=since))
    updates = attach_weather(latest_trips, refresh_hourly_weather(lake))
    plan = plan_merge(
        silver.get_recovered_table(lake),
        lake.table(SILVER_REMOVED_TRIPS),
        updates,
        "trip_id",
        INGESTION_ORDER,
    )
    plan.apply(partial(silver.overwrite, lake))
    log.info("Merged late trips into %d silver dates", len(plan.dates))
    return plan.changes.select("trip_id", "merge_action")


def apply_late_trips(
    lake: Lake, since: datetime | None = None, *, merge: bool = False
) -> DataFrame:
    """Apply late-arriving trips by rebuild or upsert as a scheduled job. Without `since`, resume from the bookmark.

    A `since` later than the bookmark leaves a gap, so the bookmark is not advanced and the next scheduled run covers it.
    """
    bookmark = Bookmark(lake, silver.LATE_TRIPS_JOB)
    last_applied_ts = bookmark.get()
    since = since or last_applied_ts
    latest_ts = get_last_ingestion_ts(landed(lake.table(BRONZE_TRIPS), after=since))
    report = (
        upsert_late_trips(lake, since) if merge else rebuild_late_dates(lake, since)
    )
    if latest_ts and since <= last_applied_ts:
        bookmark.set(latest_ts)
    return report


def restate_weather(lake: Lake) -> DataFrame:
    """Update silver trips with the latest bronze weather for their pickup hour, and return those that changed.

    Only silver partitions with an hour whose latest reading was ingested since the previous run are read.
    """
    weather = refresh_hourly_weather(lake)
    bookmark = Bookmark(lake, silver.LATE_WEATHER_JOB)
    revised_weather = materialize(
        weather.filter(col("ingestion_ts") > lit(bookmark.get()))
    )
    dates = distinct_dates(revised_weather, "obs_date")
    changed_trips = restate_dates(
        silver.get_recovered_table(lake),
        weather,
        dates,
        partial(silver.overwrite, lake),
    )
    if latest_ts := get_last_ingestion_ts(revised_weather):
        bookmark.set(latest_ts)
    return changed_trips


def restate_dates(
    table: Table, weather: DataFrame, dates: Sequence[str], rewrite_fn: RewriteFn
) -> DataFrame:
    """Update the existing trips on `dates` with hourly `weather`, rewriting only partitions that change.

    Returns the changed trips with their new measures and their old and new bad-weather flags.
    """
    table.recover()
    old_names = {name: f"old_{name}" for name in WEATHER_MEASURES}
    existing = table.read_or_empty().filter(is_in_dates("pickup_date", dates))
    restated = attach_weather(
        existing.withColumnsRenamed(old_names | {"is_bad_weather": "was_bad_weather"}),
        weather.filter(is_in_dates("obs_date", dates)),
    )
    changed_trips, metrics = materialize_with_metrics(
        restated.filter(
            ~null_safe_equal(WEATHER_MEASURES, list(old_names.values()))
        ).select(
            "trip_id",
            "pickup_date",
            "pickup_hour",
            *WEATHER_MEASURES,
            "was_bad_weather",
            "is_bad_weather",
        ),
        dates=collect_date_set("pickup_date"),
    )
    rewrite_fn(
        restated.filter(is_in_dates("pickup_date", metrics["dates"])), metrics["dates"]
    )
    log.info("Restated the weather of %d silver dates", len(metrics["dates"]))
    return changed_trips.drop("pickup_date")
