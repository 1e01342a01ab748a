"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, lit, timestamp_add, unix_micros

from snapdrift.functions.columns import ColumnOrName, as_column

EPOCH = "1970-01-01"


def timestamp_lit(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO 8601 string."""
    return lit(text).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(timestamp_lit(EPOCH), timestamp)


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), timestamp_lit(EPOCH))


def utc_now() -> Column:
    """Return the query's current timestamp in UTC."""
    return to_utc(current_timestamp())
