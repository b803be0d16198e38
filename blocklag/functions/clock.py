"""Time utilities based on integer epoch microseconds, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_micros,
)

from blocklag.functions.arithmetic import floor_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# As range endpoints these mean "unbounded", since Spark supports a wider timestamp range than Python.
EARLIEST = datetime.min.replace(tzinfo=timezone.utc)
LATEST = datetime.max.replace(tzinfo=timezone.utc)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds."""
    delta = value if isinstance(value, timedelta) else to_utc(value) - _EPOCH
    return delta // timedelta(microseconds=1)


def from_micros(epoch_us: int) -> datetime:
    """Convert epoch microseconds to a datetime, clamped between `EARLIEST` and `LATEST`."""
    return _EPOCH + timedelta(
        microseconds=min(max(epoch_us, to_micros(EARLIEST)), to_micros(LATEST))
    )


def add_clamped(dt: datetime, delta: timedelta) -> datetime:
    """Return `dt + delta`, clamping on overflow so that one extreme timestamp in the data cannot fail a job."""
    return from_micros(to_micros(dt) + to_micros(delta))


def timestamp_lit(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal that supports Parquet predicate pushdown."""
    return timestamp_micros(lit(to_micros(dt)))


def in_date_range(timestamp: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp column's UTC date is between `first_day` and `last_day`, inclusive."""
    end = midnight(last_day) + timedelta(days=1)
    return (col(timestamp) >= timestamp_lit(midnight(first_day))) & (
        col(timestamp) < timestamp_lit(end)
    )


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / SECOND_US


def period_index(timestamp: Column | str, period_us: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned time bucket containing `timestamp`."""
    return floor_div(unix_micros(timestamp), period_us)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY_US).cast("int"))
