"""Graph models of the city, with zones as nodes and trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainfare.functions.trips import ROUTE_KEYS
from rainfare.operators.distributions import exact_median_by_key
from rainfare.operators.graphs import page_rank, shortest_paths


def compute_flow_rank(trips: DataFrame) -> DataFrame:
    """Estimate each zone's long-run share of vehicles using PageRank weighted by trip count."""
    edges = (
        trips.dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "zone_id", "weight_out": "trips_out", "weight_in": "trips_in"}
    )


def compute_shortest_travel_times(silver: DataFrame) -> DataFrame:
    """Compute shortest paths between zones, weighted by median trip duration, separately for good and bad weather."""
    valid_trips = silver.filter(
        col("is_bad_weather").isNotNull()
        & (col("trip_duration_min") > 0)
        & (col("pickup_zone_id") != col("dropoff_zone_id"))
    )
    edges = exact_median_by_key(
        valid_trips, ["is_bad_weather", *ROUTE_KEYS], "trip_duration_min"
    )
    paths = shortest_paths(
        edges.toDF("is_bad_weather", "source", "target", "weight"),
        by=["is_bad_weather"],
    )
    return paths.withColumnsRenamed(
        {
            "source": "from_zone_id",
            "target": "to_zone_id",
            "weight": "minutes",
            "direct": "direct_minutes",
        }
    )
