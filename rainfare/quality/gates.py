"""Quality gates: run a check suite on a lake, save its report and mark the run as passed or failed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, inline, lit

from rainfare import catalog
from rainfare.functions.times import DateLike
from rainfare.operators.joins import prefilter_by_keys
from rainfare.quality import messages, suites
from rainfare.sources.lake import Lake
from rainfare.sources.tables import is_in_dates

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails and downstream stages must not run."""


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate. The report is available whether or not the gate passed."""

    gate: str
    failures: int
    report: DataFrame

    @property
    def passed(self) -> bool:
        return self.failures == 0

    @property
    def summary(self) -> str:
        return (
            f"{self.gate} passed"
            if self.passed
            else f"{self.gate} failed with {self.failures} findings"
        )

    def enforce(self) -> None:
        """Raise `QualityGateError` if the gate failed."""
        if not self.passed:
            raise QualityGateError(self.summary)


def run_gated_job(
    lake: Lake, job_name: str, run_stages: Callable[[], GateResult]
) -> GateResult:
    """Run a job that ends in a quality gate. Mark it complete only if all stages succeed and the gate passes."""
    lake.mark(job_name, "running")
    try:
        result = run_stages()
    except Exception as error:
        lake.mark(job_name, "failed", error=str(error))
        raise
    if result.passed:
        lake.mark(job_name, "complete")
        log.info("%s is complete", job_name)
    else:
        lake.mark(job_name, "failed", error=result.summary)
    return result


def check_messages(lake: Lake) -> GateResult:
    """Validate the trip topic against its message contract. Each invalid message is quarantined once, unchanged."""
    table = lake.table(catalog.QUARANTINED_MESSAGES)
    invalid_count = table.replace(
        messages.find_invalid_messages(lake.topic(catalog.TRIP_FEED).read())
    )
    report = table.read().select("msg_partition", "msg_offset", inline("violations"))
    return _finalize_gate(lake, GateResult("message_check", invalid_count, report))


def check_bronze(lake: Lake, first_day: DateLike | None = None) -> GateResult:
    """Validate raw trips before building silver, optionally only those ingested on or after `first_day`."""
    bronze_trips = lake.read(catalog.BRONZE_TRIPS)
    if first_day:
        bronze_trips = bronze_trips.filter(col("ingestion_date") >= str(first_day))
    return _save_report(
        lake,
        "bronze_suite",
        catalog.BRONZE_SUITE_REPORT,
        suites.bronze_report(bronze_trips),
    )


def check_silver(
    lake: Lake, dates: Sequence[DateLike] | None = None, trips: DataFrame | None = None
) -> GateResult:
    """Validate `trips` (default: the stored silver table) for `dates` (default: all) before building gold.

    Trip ids on the selected dates are checked for uniqueness across all dates.
    """
    trips = lake.read(catalog.SILVER_TRIPS) if trips is None else trips
    in_scope = lit(True) if dates is None else is_in_dates("pickup_date", dates)
    if dates is not None:
        other_trips = trips.filter(~in_scope).select("trip_id", "pickup_date")
        trips = trips.filter(in_scope)
        trips = trips.unionByName(
            prefilter_by_keys(other_trips, trips, "trip_id"), allowMissingColumns=True
        )
    return _save_report(
        lake,
        "silver_suite",
        catalog.SILVER_SUITE_REPORT,
        suites.silver_report(trips).filter(in_scope),
    )


def check_gold(lake: Lake) -> GateResult:
    """Run data tests on the stored silver and gold tables."""
    specs = (
        catalog.SILVER_TRIPS,
        catalog.FCT_TRIPS,
        catalog.DIM_ZONES,
        catalog.SURGE_METRICS,
    )
    return _save_report(
        lake,
        "gold_tests",
        catalog.GOLD_TEST_REPORT,
        suites.gold_report(*map(lake.read, specs)),
    )


def _save_report(
    lake: Lake, gate: str, spec: catalog.TableSpec, report: DataFrame
) -> GateResult:
    observation = Observation()
    table = lake.table(spec)
    table.replace(report.observe(observation, count_if(~col("passed")).alias("failed")))
    return _finalize_gate(
        lake, GateResult(gate, observation.get["failed"], table.read())
    )


def _finalize_gate(lake: Lake, result: GateResult) -> GateResult:
    lake.mark(
        result.gate, "passed" if result.passed else "failed", failures=result.failures
    )
    log.log(logging.INFO if result.passed else logging.WARNING, result.summary)
    return result
