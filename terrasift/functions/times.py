"""Timestamp arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, rounded towards negative infinity."""
    microseconds = (unix_micros(end) - unix_micros(start)).cast("decimal(20, 0)")
    return floor(microseconds / MICROSECONDS_PER_SECOND).cast("bigint")
