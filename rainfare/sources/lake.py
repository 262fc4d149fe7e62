"""Data lake access: tables, topics and job status files under a single root directory."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rainfare.catalog import Feed, TableSpec
from rainfare.session import get_shared_dir
from rainfare.sources.files import Location, ManagedFolder
from rainfare.sources.tables import Table
from rainfare.sources.topics import FolderTopic, KafkaTopic, Topic


@dataclass(frozen=True)
class Lake:
    """A data lake with tables under `root`. Topics use `kafka_servers` if set, otherwise directories under `root`.

    The `inherited` tables also include their rows from the lake at `base`. Micro-batch size is limited
    by `files_per_batch` for file-backed topics and by `messages_per_batch` for Kafka topics.
    """

    spark: SparkSession
    root: str
    kafka_servers: str | None = None
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    base: str | None = None
    inherited: tuple[TableSpec, ...] = ()

    @classmethod
    def sandbox(cls, spark: SparkSession, base: str, *inherited: TableSpec) -> "Lake":
        """Create a lake in the shared directory for running jobs on tables from `base` without modifying them."""
        root = ManagedFolder(
            Location(spark, f"{get_shared_dir(spark)}/rainfare-sandboxes")
        )
        return cls(spark, root.path, base=base, inherited=inherited)

    def table(self, spec: TableSpec) -> Table:
        base = Location(self.spark, self.base) if spec in self.inherited else None
        return Table(spec, Location(self.spark, self.root), base)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def topic(self, feed: Feed) -> Topic:
        if self.kafka_servers:
            return KafkaTopic(
                feed.topic, self.spark, self.kafka_servers, self.messages_per_batch
            )
        return FolderTopic(feed.topic, self.table(feed.folder), self.files_per_batch)

    def mark(self, job: str, state: str, **details: object) -> None:
        """Write a job's status to `_status/<job>.json`, for schedulers and the job's next run."""
        status = {"state": state, "at": datetime.now(UTC).isoformat(), **details}
        self._status_file(job).write_text(json.dumps(status))

    def status(self, job: str) -> dict:
        """Return a job's last recorded status, or an empty dict if there is none."""
        file = self._status_file(job)
        return json.loads(file.read_text() or "{}") if file.exists() else {}

    @contextmanager
    def owing(self, job: str, dates: Iterable[str]) -> Iterator[list[str]]:
        """Mark dates as pending until the block succeeds. Yield them with any left pending by an interrupted run."""
        status_key = f"{job}-dates"
        previous_dates = self.status(status_key).get("dates", [])
        pending_dates = sorted({*dates, *previous_dates})
        if pending_dates != previous_dates:
            self.mark(status_key, "owed", dates=pending_dates)
        yield pending_dates
        if pending_dates:
            self.mark(status_key, "settled")

    def _status_file(self, job: str) -> Location:
        return Location(self.spark, f"{self.root}/_status/{job}.json")
