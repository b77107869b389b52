"""Date and time functions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY).try_cast("int"))


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_date(unix_seconds(timestamp))


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds`` since the epoch."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(interval_seconds)))


def month_label(date: Column) -> Column:
    """Format a date's month as a shard name, such as ``2017_04``."""
    return when(date.isNotNull(), format_string("%04d_%02d", year(date), month(date)))
