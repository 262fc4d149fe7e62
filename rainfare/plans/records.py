"""End-to-end pipeline from monthly taxi files to validated gold tables."""

from collections.abc import Sequence

from rainfare.catalog import BRONZE_TRIPS, SILVER_TRIPS, TRIP_FEED, WEATHER_FEED
from rainfare.plans import bronze, corrections, gold, publish, silver
from rainfare.quality.gates import GateResult, run_gated_job
from rainfare.session import run_concurrently
from rainfare.sources.lake import Lake

JOB = "load_records"


def load_records(lake: Lake, source_files: Sequence[str] = ()) -> GateResult:
    """Publish and ingest the given files (default: all), update silver, then rebuild and validate gold.

    A record's id is its file and row number, so loads are idempotent: they can run in any order, repeat or be retried.
    New weather messages are also ingested and applied to previously loaded trips.
    """

    def publish_and_ingest_trips() -> None:
        publish.publish_trip_records(lake, source_files)
        bronze.drain_new(lake, TRIP_FEED.topic)
        lake.table(BRONZE_TRIPS).create()

    def run_pipeline() -> GateResult:
        run_concurrently(
            lake.spark,
            publish_and_ingest_trips,
            lambda: bronze.drain_new(lake, WEATHER_FEED.topic),
        )
        if lake.table(SILVER_TRIPS).exists():
            corrections.apply_late_trips(lake)
            corrections.restate_weather(lake)
        else:
            silver.backfill(lake)
        return gold.rebuild_and_test(lake)

    return run_gated_job(lake, JOB, run_pipeline)
