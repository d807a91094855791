"""UTC date and timestamp expressions.

These operate on epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A point in time, either as a datetime or as microseconds since the epoch.
TimestampLike = datetime | int

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
_PARTIAL_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN})(?:[T ]({_HOUR_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_TIMEZONE_PATTERN})?)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: TimestampLike) -> int:
    """Convert a timestamp to microseconds since the epoch."""
    return (
        timestamp
        if isinstance(timestamp, int)
        else duration_micros(as_utc(timestamp) - EPOCH)
    )


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def processing_time(now: Column | None = None) -> Column:
    """Return `now` if given, otherwise the timestamp of the current query or micro-batch."""
    return F.current_timestamp() if now is None else now


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Return null for any other input.

    A plain Spark cast would also accept a bare number as a year and a bare time as today, and
    would default to the session time zone.
    """

    def extract(group: int, default: str) -> Column:
        value = F.regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group)
        return F.when(value == "", default).otherwise(value)

    with_defaults = F.concat(
        extract(1, ""),
        F.lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    normalised = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_PARTIAL_TIMESTAMP_PATTERN), with_defaults
    )
    return normalised.try_cast("timestamp_ltz")


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of size `width`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration_micros(width))))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(days.cast("int"))
