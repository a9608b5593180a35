"""Helpers for dates and timezone-naive UTC timestamps.

``date_trunc`` and ``timestampdiff`` interpret a ``timestamp_ntz`` in the session time zone and return incorrect
results around daylight saving transitions. These functions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TYPE = "timestamp_ntz"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like every timestamp in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_TYPE)


def sale_month() -> Column:
    """Truncate ``sale_date`` to the first day of the month."""
    return F.trunc("sale_date", "month").alias("sale_month")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def floor_time(timestamp: Column, bucket_minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket, with buckets aligned to midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast(TIMESTAMP_TYPE)
    return midnight + minutes(minute_of_day - minute_of_day % bucket_minutes)
