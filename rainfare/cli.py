"""Command-line interface for schedulers, with one subcommand per job. Exits with status 1 if a quality gate fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rainfare.catalog import FEEDS, TRIP_FEED, WEATHER_FEED
from rainfare.plans import (
    bronze,
    corrections,
    daily,
    dimensions,
    gold,
    publish,
    records,
    silver,
)
from rainfare.quality import gates, reconciliation
from rainfare.queries import QUERIES
from rainfare.reports import panels
from rainfare.session import build_session
from rainfare.sources.lake import Lake
from rainfare.streaming import ingest, lakehouse, monitors, surge

Job = Callable[[Lake, argparse.Namespace], object]

QUALITY_GATES = {
    "messages": gates.check_messages,
    "bronze": gates.check_bronze,
    "silver": gates.check_silver,
    "gold": gates.check_gold,
}
STREAMS = {
    "bronze-trips": lambda lake, interval: ingest.start_bronze_ingestion(
        lake, TRIP_FEED.topic, interval
    ),
    "bronze-weather": lambda lake, interval: ingest.start_bronze_ingestion(
        lake, WEATHER_FEED.topic, interval
    ),
    "first-seen": ingest.pass_first_seen,
    "enriched-trips": ingest.enrich_with_weather,
    "trips": ingest.upsert_trips,
    "weather": ingest.track_weather,
    "zone-hourly": monitors.count_zone_hours,
    "reject-alerts": monitors.alert_on_rejects,
    "surge": surge.track_surge,
    "lakehouse": lakehouse.keep_lakehouse_current,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainfare").setLevel(logging.INFO)
    spark = spark or build_session(f"rainfare {args.command}")
    lake = Lake(
        spark, args.lake, args.kafka, args.files_per_batch, args.messages_per_batch
    )
    result = args.job(lake, args)

    if isinstance(result, gates.GateResult):
        _write_or_show(result.report, args)
        print(result.summary)
        return 0 if result.passed else 1
    if isinstance(result, DataFrame):
        _write_or_show(result, args)
    elif result is not None:
        print(result)
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainfare", description=__doc__)
    parser.add_argument("--lake", required=True, help="the root folder of the lake")
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use Kafka topics instead of topic folders in the lake",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="limit a stream's batches from a folder",
    )
    parser.add_argument(
        "--messages-per-batch",
        type=int,
        metavar="N",
        help="limit a stream's batches from Kafka",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write resulting rows to a new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="rows to print when there is no --output",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        return subparser

    for add_command_group in (
        _add_feed_commands,
        _add_build_commands,
        _add_correction_commands,
        _add_query_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_feed_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(
        "publish-weather",
        "send the weather service's responses as messages",
        _publish_weather,
    )
    parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="only the responses fetched after this moment",
    )

    parser = command(
        "publish-records",
        "send the rows of monthly taxi files as messages",
        _publish_records,
    )
    parser.add_argument(
        "files", nargs="*", help="values of source_file, by default all"
    )

    command(
        "replay-trips",
        "refill the trip topic from bronze",
        lambda lake, _: publish.republish_trips(lake),
    )


def _add_build_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(
        "daily",
        "drain the topics, replace a silver date, rebuild and test gold",
        _run_day,
    )
    parser.add_argument(
        "--date", type=date.fromisoformat, help="today in UTC by default"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="also gate on the bronze and silver suites",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="land only messages that are new since the last run",
    )
    parser.add_argument(
        "--until-day",
        action="store_true",
        help="land only new messages sent by the end of the date",
    )

    parser = command(
        "load-records",
        "take monthly taxi files through bronze and silver to tested gold",
        _load_records,
    )
    parser.add_argument(
        "files", nargs="*", help="values of source_file, by default all"
    )

    parser = command(
        "declare-field",
        "land one more field of a topic's messages from now on",
        _declare_field,
    )
    parser.add_argument("topic", choices=FEEDS)
    parser.add_argument("name")
    parser.add_argument("type", help="a Spark type, such as string or int")

    parser = command(
        "drain", "append all that a topic holds to its bronze table", _ingest_topic
    )
    parser.add_argument("topic", choices=FEEDS)
    parser.add_argument(
        "--field",
        nargs=2,
        action="append",
        metavar=("NAME", "TYPE"),
        help="declare this field first",
    )

    parser = command(
        "silver", "replace dates of silver, by default today in UTC", _rebuild_silver
    )
    date_group = parser.add_mutually_exclusive_group()
    date_group.add_argument("--date", type=date.fromisoformat, nargs="+")
    date_group.add_argument(
        "--all", action="store_true", help="replace the whole table"
    )
    parser.add_argument(
        "--as-of", type=_parse_timestamp, help="use only what had landed by this moment"
    )

    command(
        "gold",
        "rebuild the marts and test them",
        lambda lake, _: gold.rebuild_and_test(lake),
    )
    command(
        "zone-daily",
        "refresh the daily zone mart",
        lambda lake, _: gold.refresh_zone_daily(lake),
    )
    command(
        "dim-date",
        "rebuild the date dimension",
        lambda lake, _: dimensions.rebuild_date_dimension(lake),
    )
    command(
        "dim-weather",
        "rebuild the weather dimension",
        lambda lake, _: dimensions.rebuild_weather_dimension(lake),
    )
    command(
        "dim-zones",
        "load lookup files into the zone dimension and its history",
        _load_zones,
    ).add_argument("csv")

    parser = command("stream", "keep a table current from the topics", _run_stream)
    parser.add_argument("table", choices=STREAMS)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; otherwise catch up and stop",
    )


def _add_correction_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(
        "late-trips", "bring late and corrected trips into silver", _apply_late_trips
    )
    parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="by default, the last drain that this job applied",
    )
    parser.add_argument(
        "--merge",
        action="store_true",
        help="merge by trip id instead of rebuilding the touched dates",
    )

    command(
        "late-weather",
        "give stored trips revised weather",
        lambda lake, _: corrections.restate_weather(lake),
    )

    parser = command(
        "quarantine", "set rejected bronze rows aside with their reasons", _quarantine
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        nargs="+",
        help="ingestion dates, by default all",
    )


def _add_query_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = command(
        "check", "run a quality gate", lambda lake, args: QUALITY_GATES[args.gate](lake)
    )
    parser.add_argument("gate", choices=QUALITY_GATES)

    command(
        "reconcile",
        "compare the marts with silver by date",
        lambda lake, _: reconciliation.reconcile(lake),
    )
    command(
        "dashboard",
        "answer the dashboard's panels from stored gold",
        lambda lake, _: panels.serve_dashboard(lake),
    )

    parser = command(
        "query",
        "run a ready-made query",
        lambda lake, args: QUERIES[args.name](lake.spark, lake.root),
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )

    command(
        "sql", "run Spark SQL over the silver and gold tables", _run_sql
    ).add_argument("statement")


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _publish_weather(
    lake: Lake, args: argparse.Namespace
) -> publish.WeatherPublishResult:
    return publish.publish_weather(lake, args.since)


def _publish_records(lake: Lake, args: argparse.Namespace) -> int:
    return publish.publish_trip_records(lake, args.files)


def _run_day(lake: Lake, args: argparse.Namespace) -> gates.GateResult:
    run_date = args.date or datetime.now(UTC).date()
    return daily.run_day(
        lake,
        run_date,
        strict=args.strict,
        incremental=args.incremental,
        until_day=args.until_day,
    )


def _load_records(lake: Lake, args: argparse.Namespace) -> gates.GateResult:
    return records.load_records(lake, args.files)


def _declare_field(lake: Lake, args: argparse.Namespace) -> None:
    bronze.register_fields(lake, args.topic, {args.name: args.type})


def _ingest_topic(lake: Lake, args: argparse.Namespace) -> int:
    return bronze.drain(lake, args.topic, dict(args.field or []))


def _rebuild_silver(lake: Lake, args: argparse.Namespace) -> int:
    return silver.rebuild(
        lake, None if args.all else args.date or [datetime.now(UTC).date()], args.as_of
    )


def _load_zones(lake: Lake, args: argparse.Namespace) -> int:
    snapshots_df = dimensions.read_lookup_files(lake.spark, args.csv)
    dimensions.load_zone_history(lake, snapshots_df)
    return dimensions.load_zone_lookup(lake, snapshots_df)


def _run_stream(lake: Lake, args: argparse.Namespace) -> None:
    STREAMS[args.table](lake, args.every).awaitTermination()


def _apply_late_trips(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return corrections.apply_late_trips(lake, args.since, merge=args.merge)


def _quarantine(lake: Lake, args: argparse.Namespace) -> int:
    return silver.quarantine_rejects(lake, args.date)


def _run_sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    gold.register_views(lake)
    return lake.spark.sql(args.statement)
