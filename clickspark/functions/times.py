"""Timestamp parsing and bucketing. All times are in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Matches a date, optionally followed by a time with optional fractional seconds and UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp. Return null for any other string.

    The format is validated first because Spark's cast is lenient: it parses '12:30:00' as a time on the current date.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def day_key(text: Column) -> Column:
    """Return the grouping key for daily counts: the first ten characters of the unparsed timestamp string."""
    return F.substring(text, 1, 10)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC, regardless of the system time zone."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def add_interval(timestamp: Column, duration: timedelta) -> Column:
    """Add `duration` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return F.date_trunc("hour", timestamp)
