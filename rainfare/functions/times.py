"""Parse, truncate and format timestamps in UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    least,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECOND_PATTERN = _ISO_MINUTE_PATTERN + r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_END_ANCHOR = r"\z"

# Each date listed in a filter adds three comparisons per row.
_MAX_LISTED_DAYS = 7

# Dates are passed as ISO strings, as in partition names, because dirty data can have years outside the `date` range.
DateLike = date | str


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Return null if it is invalid.

    The format is validated first because a plain cast also accepts strings such as `2026` or `10:15`.
    """
    text_with_tz = (
        when(text.rlike(_ISO_SECOND_PATTERN + _TIMEZONE_PATTERN + _END_ANCHOR), text)
        .when(text.rlike(_ISO_MINUTE_PATTERN + _END_ANCHOR), concat(text, lit(":00Z")))
        .when(text.rlike(_ISO_SECOND_PATTERN + _END_ANCHOR), concat(text, lit("Z")))
    )
    return text_with_tz.try_cast("timestamp")


def date_pushdown_filter(text: Column, dates: Iterable[DateLike]) -> Column:
    """Build a pushdown predicate that matches at least all timestamp strings whose UTC date is in `dates`.

    UTC offsets are less than a day, so a one-day margin on each side is enough.

    Parquet evaluates range predicates against row group min/max statistics, so one malformed timestamp can force a
    scan of the whole row group. Short date lists therefore also get prefix predicates, which use dictionary filtering.
    """
    dates = [str(day) for day in dates]
    target_dates = lit(dates).cast("array<date>")
    start_date = date_sub(array_min(target_dates), 1).cast("string")
    end_date = least(date_add(array_max(target_dates), 1), lit(date.max)).cast("string")
    in_range = text.between(start_date, concat(end_date, lit("T24")))
    if not 0 < len(dates) <= _MAX_LISTED_DAYS:
        return in_range
    prefixes = [
        date_add(lit(day).cast("date"), offset).cast("string")
        for day in dates
        for offset in (0, -1, 1)
    ]
    return in_range & reduce(or_, map(text.startswith, prefixes))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(SECONDS_PER_HOUR)))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add the given number of hours to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(SECONDS_PER_HOUR * MICROS_PER_SECOND) * hours
    )


def elapsed(start: Column | str, end: Column | str, unit_seconds: int = 1) -> Column:
    """Return the duration from `start` to `end` in units of `unit_seconds`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / (unit_seconds * MICROS_PER_SECOND)


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp like `2026-03-05T07:08:09Z`, truncating fractional seconds."""
    return concat(_format_utc_datetime(timestamp), lit("Z"))


def format_iso_micros(timestamp: Column | str) -> Column:
    """An instant as text like `2026-03-05T07:08:09.000120+00:00`, whose text order is its time order."""
    micros = lpad(
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return concat(_format_utc_datetime(timestamp), lit("."), micros, lit("+00:00"))


def _format_utc_datetime(timestamp: Column | str) -> Column:
    utc_datetime = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(utc_datetime.cast("string"), lit(" "), lit("T"))
