"""The end-to-end daily pipeline, from topic ingestion to tested gold tables."""

from functools import partial

from rainfare.catalog import FEEDS
from rainfare.functions.times import DateLike
from rainfare.plans import bronze, gold, silver
from rainfare.quality.gates import GateResult, check_bronze, check_silver, run_gated_job
from rainfare.session import run_concurrently
from rainfare.sources.lake import Lake
from rainfare.streaming.ingest import start_bronze_ingestion


def daily_job_name(day: DateLike) -> str:
    """Return the job name under which a day is marked running, failed or complete."""
    return f"daily-{day}"


def run_day(
    lake: Lake,
    day: DateLike,
    *,
    strict: bool = False,
    incremental: bool = False,
    until_day: bool = False,
) -> GateResult:
    """Ingest both topics, overwrite one silver partition, then rebuild and test gold. Safe to restart at any point.

    A failed stage stops the downstream ones. With `strict`, the day's bronze and silver rows must also pass their
    data quality checks before the next layer is built. The day is marked complete only if every gold test passes.

    An `incremental` run ingests only new messages. With `until_day` it also skips messages sent after the day,
    as in a scheduled backfill of missed days.
    """
    ingest_fn = (
        partial(bronze.drain_new, sent_by=day)
        if until_day
        else _ingest_new_messages if incremental else bronze.drain
    )

    def run_stages() -> GateResult:
        run_concurrently(
            lake.spark, *[partial(ingest_fn, lake, topic) for topic in FEEDS]
        )
        if strict:
            check_bronze(lake, day).enforce()
        silver.rebuild_day(lake, day)
        if strict:
            check_silver(lake, [day]).enforce()
        return gold.rebuild_and_test(lake)

    return run_gated_job(lake, daily_job_name(day), run_stages)


def _ingest_new_messages(lake: Lake, topic: str) -> None:
    start_bronze_ingestion(lake, topic).awaitTermination()
