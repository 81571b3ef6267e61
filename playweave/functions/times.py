"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    timestamp_seconds,
    trunc,
    unix_micros,
)

from playweave.functions.numbers import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor_div(unix_micros(timestamp), to_microseconds(period))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(periods_since_epoch(timestamp, HOUR) * HOUR.seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return trunc(utc_date(timestamp), "week")
