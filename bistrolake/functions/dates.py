"""Date and time parts in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
HOURS_PER_WEEK = 7 * 24

# 1 January 1970 was a Thursday, and weekdays are numbered from Monday = 0.
_EPOCH_WEEKDAY = 3


def _periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_periods_since_epoch(timestamp, 3600) * 3600)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_periods_since_epoch(timestamp, 86_400).cast("int"))


def utc_quarter(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar quarter in UTC."""
    return trunc(utc_date(timestamp), "quarter")


def minute_of_week(timestamp: Column) -> Column:
    """Return the number of whole minutes since Monday 00:00 UTC."""
    minutes = _periods_since_epoch(timestamp, 60) + _EPOCH_WEEKDAY * MINUTES_PER_DAY
    return pmod(minutes, MINUTES_PER_WEEK).cast("int")
