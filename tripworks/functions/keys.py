"""Readable trip identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP_STAMP_FORMAT = "yyyyMMddHHmmss"


def trip_id(driver_id: Column, pickup: Column, sequence: Column) -> Column:
    """``<driver>_<yyyyMMddHHmmss>_<sequence>``; null parts and their separator drop out.

    ``sequence`` must be unique per row (for example
    ``monotonically_increasing_id`` or a source row key); the timestamp is
    rendered in the session time zone, which the jobs pin to UTC.
    """
    return F.concat_ws(
        "_",
        driver_id,
        F.date_format(pickup, PICKUP_STAMP_FORMAT),
        sequence.cast("string"),
    )
