"""Strict timestamp parsing and bucketing, always in UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.numeric import as_column, integer_divide
from churnlake.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Spark's casts validate calendar dates but accept many formats, so a regex checks the format first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_LOCAL = rf"{_DATE}T{_TIME}(?:\.\d+)?"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return F.lit(to_utc(dt))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; return null if invalid."""
    return F.when(matches(text, _DATE), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds and offset; return null if invalid."""
    with_zone = F.when(matches(text, rf"{_ISO_LOCAL}(?:Z|[+-]\d\d:\d\d)"), text)
    return with_zone.when(
        matches(text, _ISO_LOCAL), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_log_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator; return null if invalid."""
    return F.when(
        matches(text, f"{_DATE}[ T]{_TIME}"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def format_log_time(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``; the inverse of :func:`parse_log_time`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(ts))).cast("string")


def to_period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of periods from the epoch to the timestamp, rounded down."""
    micros = F.unix_micros(as_column(ts))
    period_micros = period_seconds * MICROS_PER_SECOND
    return integer_divide(micros - F.pmod(micros, F.lit(period_micros)), period_micros)


def from_period_index(number: Column, period_seconds: int) -> Column:
    """Return the start timestamp for a period index from :func:`to_period_index`."""
    return F.timestamp_seconds(number * period_seconds)


def floor_time(ts: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return from_period_index(to_period_index(ts, period_seconds), period_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_period_index(ts, DAY).cast("int"))


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS_PER_SECOND
