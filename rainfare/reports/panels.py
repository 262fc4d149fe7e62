"""The five dashboard panels as one long-format table for BI tools, built only from stored gold tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from rainfare.catalog import FCT_TRIPS, SURGE_BY_HOUR_OF_DAY
from rainfare.functions.times import format_iso_seconds
from rainfare.reports import dashboards
from rainfare.sources.lake import Lake


def serve_dashboard(lake: Lake) -> DataFrame:
    """Return one row per data point: `panel`, 1-based `position`, string `label` and `value`. Nulls sort last."""
    facts = lake.read(FCT_TRIPS)
    surge = lake.read(SURGE_BY_HOUR_OF_DAY)
    uplift_desc = F.round("avg_uplift", 9).desc_nulls_last()
    panels = [
        _build_panel(
            "uplift_by_borough",
            dashboards.uplift_by_borough(surge),
            "pickup_borough",
            "avg_uplift",
            uplift_desc,
        ),
        _build_panel(
            "trips_per_hour",
            dashboards.trips_per_hour(facts),
            format_iso_seconds("pickup_hour"),
            "trips",
        ),
        _build_panel(
            "top_zones_by_revenue",
            dashboards.top_zones(facts),
            "pickup_zone_id",
            "revenue",
            col("position"),
        ),
        _build_panel(
            "tip_rate_by_daypart",
            dashboards.tip_rate_by_daypart(facts),
            "daypart",
            "avg_tip_rate",
        ),
        _build_panel(
            "bad_weather_share_by_date",
            dashboards.bad_weather_share(facts),
            "pickup_date",
            "bad_share",
        ),
    ]
    return reduce(DataFrame.union, panels)


def _build_panel(
    name: str, points: DataFrame, label: Column | str, value: str, *order: Column
) -> DataFrame:
    """Format a panel. Rows are numbered in a single task, as there is at most one per borough, zone, date or hour."""
    label_text = (col(label) if isinstance(label, str) else label).cast("string")
    return points.select(
        lit(name).alias("panel"),
        row_number()
        .over(Window.orderBy(*order, label_text.asc_nulls_last()))
        .alias("position"),
        label_text.alias("label"),
        col(value).cast("double").alias("value"),
    )
