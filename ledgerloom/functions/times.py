"""UTC date arithmetic and timestamp formatting.

Spark's built-in date functions depend on the session time zone. These helpers work from Unix epoch
seconds instead, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayname,
    floor,
    format_string,
    lit,
    month,
    monthname,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds; negative when block times are out of order."""
    return unix_seconds(end) - unix_seconds(start)


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. `2023-07-01T08:05:09+00:00`."""
    return format_string(
        "%sT%s+00:00", utc_day(timestamp).cast("string"), _format_time_of_day(timestamp)
    )


def format_month_first(timestamp: Column | str) -> Column:
    """Format a timestamp with the month first, e.g. `07/31/2023 18:05:09 +00:00`."""
    day = utc_day(timestamp)
    return format_string(
        "%02d/%02d/%d %s +00:00",
        month(day),
        F.day(day),
        year(day),
        _format_time_of_day(timestamp),
    )


def format_weekday_first(timestamp: Column | str) -> Column:
    """Format a timestamp with the weekday first, e.g. `Sat Mar 02 08:05:09 UTC 2024`."""
    day = utc_day(timestamp)
    parts = (
        dayname(day),
        monthname(day),
        F.day(day),
        _format_time_of_day(timestamp),
        year(day),
    )
    return format_string("%s %s %02d %s UTC %d", *parts)


def _format_time_of_day(timestamp: Column | str) -> Column:
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    return format_string(
        "%02d:%02d:%02d",
        floor(second_of_day / HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
