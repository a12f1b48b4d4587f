"""Trip duration and cyclic time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Whole-second difference: each time is cut to its second before subtracting."""
    return F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Duration in minutes; ``.9 s`` to ``1.1 s`` is 1/60 minute."""
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def hour_of_day(ts: Column) -> Column:
    """0-23 in the session time zone (UTC in the jobs)."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """0 = Monday to 6 = Sunday in the session time zone (UTC in the jobs)."""
    return F.weekday(ts)
