"""The zone, weather and date dimensions, and the joins that enrich trips with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_from_unix_date,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from rainfare.catalog import (
    BRONZE_WEATHER,
    CALENDAR_EVENTS,
    DIM_DATE,
    DIM_WEATHER,
    DIM_ZONES_HISTORY,
    DIM_ZONES_LOOKUP,
    WEATHER_SITES,
    ZONE_SNAPSHOTS,
)
from rainfare.functions.trips import payment_label
from rainfare.operators import history
from rainfare.operators.joins import broadcast_if_small
from rainfare.operators.latest import latest_values
from rainfare.plans import silver
from rainfare.plans.cleaning import borough_weather
from rainfare.schemas import ZONE_ATTRIBUTES, to_ddl
from rainfare.sources.lake import Lake

# RFC 4180 files with a header. An empty field is null, while `""` is an empty string.
LOOKUP_CSV_FORMAT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

_SATURDAY = 6


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Read zone snapshots from CSV files. A mismatched header or a malformed line fails the load."""
    options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\0",
    }
    return (
        spark.read.schema(to_ddl(ZONE_SNAPSHOTS.columns))
        .options(**LOOKUP_CSV_FORMAT, **options)
        .csv(path)
    )


def current_zones(snapshots: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return the latest snapshot record for each zone, merged with the `existing` dimension if given.

    Zones missing from the newest snapshot are retained with `is_active` set to false.
    """
    snapshot_date = col("snapshot_date")
    zone_records = snapshots.withColumns(
        {
            "first_listed": snapshot_date,
            "last_listed": snapshot_date,
            "is_new": lit(True),
        }
    )
    if existing is not None:
        zone_records = zone_records.unionByName(existing, allowMissingColumns=True)
    latest_snapshot_date = zone_records.agg(F.max("last_listed")).scalar()
    return (
        zone_records.groupBy("zone_id")
        .agg(
            F.min("first_listed").alias("first_listed"),
            latest_values(["last_listed", "is_new"], list(ZONE_ATTRIBUTES)).alias(
                "latest"
            ),
        )
        .select("zone_id", "first_listed", "latest.*")
        .withColumn("is_active", col("last_listed") == latest_snapshot_date)
        .select(*DIM_ZONES_LOOKUP.columns)
    )


def load_zone_lookup(lake: Lake, snapshots: DataFrame) -> int:
    """Merge snapshots into the current zone dimension. Loads are idempotent and order-independent."""
    table = lake.table(DIM_ZONES_LOOKUP)
    table.recover()
    return table.rewrite(current_zones(snapshots, table.read_or_empty()))


def zone_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 zone history, with a new version for each attribute change."""
    return history.build_scd2_history(
        snapshots, "zone_id", list(ZONE_ATTRIBUTES), "snapshot_date"
    )


def load_zone_history(lake: Lake, snapshots: DataFrame) -> int:
    """Merge snapshots into the SCD Type 2 history, closing changed versions. Loads are idempotent and order-independent."""
    table = lake.table(DIM_ZONES_HISTORY)
    table.recover()
    existing = table.read_or_empty()
    return table.rewrite(
        history.merge_snapshots(
            existing, snapshots, "zone_id", list(ZONE_ATTRIBUTES), "snapshot_date"
        )
    )


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_zone`, `dropoff_zone` and their boroughs from a dimension with one row per zone."""
    zone_lookup = broadcast_if_small(zones.select("zone_id", "zone_name", "borough"))
    for role in ("pickup_zone", "dropoff_zone"):
        trips = trips.join(
            zone_lookup.toDF(f"{role}_id", role, f"{role}_borough"),
            f"{role}_id",
            "left",
        )
    return trips


def star_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a reporting view of trips with both zones and the payment method resolved to names."""
    zone_cols = [
        f"{role}{suffix}"
        for role in ("pickup_zone", "dropoff_zone")
        for suffix in ("_id", "", "_borough")
    ]
    return join_zones(trips, zones).select(
        "trip_id", *zone_cols, payment_label().alias("payment_label"), "total_amount"
    )


def join_zone_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the attributes of each trip's pickup zone as of its pickup date."""
    versions = broadcast_if_small(
        versions.select("zone_id", *ZONE_ATTRIBUTES, "valid_from", "valid_to")
    )
    join_condition = (col("pickup_zone_id") == col("zone_id")) & history.is_valid_on(
        col("pickup_date")
    )
    return trips.join(versions, join_condition, "left").drop(
        "zone_id", "valid_from", "valid_to"
    )


def join_calendar(df: DataFrame, events: DataFrame, date_col: str) -> DataFrame:
    """Add `is_holiday` and `has_event` for `date_col`. Multiple events on one date never duplicate a row."""
    flags = events.groupBy(col("event_date").alias(date_col)).agg(
        bool_or(col("event_kind") == "holiday").alias("is_holiday"),
        bool_or(col("event_kind") == "event").alias("has_event"),
    )
    return df.join(broadcast_if_small(flags), date_col, "left").fillna(
        False, ["is_holiday", "has_event"]
    )


def date_dimension(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Build the date dimension, with one row for every date from the first pickup to the last."""
    date_range = trips.agg(
        sequence(
            unix_date(F.min("pickup_date")), unix_date(F.max("pickup_date"))
        ).alias("days")
    )
    calendar_date = date_from_unix_date("day")
    iso_weekday = weekday(calendar_date) + 1
    calendar = date_range.select(explode("days").alias("day")).select(
        calendar_date.alias("calendar_date"),
        year(calendar_date).alias("year"),
        quarter(calendar_date).alias("quarter"),
        month(calendar_date).alias("month"),
        dayofmonth(calendar_date).alias("day_of_month"),
        weekofyear(calendar_date).alias("iso_week"),
        iso_weekday.alias("iso_weekday"),
        (iso_weekday >= _SATURDAY).alias("is_weekend"),
    )
    return join_calendar(calendar, events, "calendar_date")


def rebuild_date_dimension(lake: Lake) -> int:
    """Rebuild and overwrite the date dimension."""
    return lake.table(DIM_DATE).replace(
        date_dimension(
            silver.build_trips_without_weather(lake), lake.read(CALENDAR_EVENTS)
        )
    )


def rebuild_weather_dimension(lake: Lake) -> int:
    """Rebuild and overwrite the weather dimension, with one row per borough and hour."""
    return lake.table(DIM_WEATHER).replace(
        borough_weather(lake.read(BRONZE_WEATHER), lake.read(WEATHER_SITES))
    )
