"""Declared schemas for every table the jobs read or write.

Raw files are read with these schemas instead of inferring types, so a
changed source type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw trips with location IDs (the current source shape).
YELLOW_TRIPS = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("total_amount", DoubleType()),
)

# Raw trips with GPS points and text-typed values (the older export shape).
LEGACY_TRIPS = _schema(
    ("VendorID", StringType()),
    ("tpep_pickup_datetime", StringType()),
    ("tpep_dropoff_datetime", StringType()),
    ("passenger_count", StringType()),
    ("trip_distance", StringType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("payment_type", StringType()),
    ("fare_amount", StringType()),
)

ZONE_CENTROIDS = _schema(
    ("location_id", IntegerType()),
    ("zone_name", StringType()),
    ("borough", StringType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
)

ZONE_BOXES = _schema(
    ("zone_id", IntegerType()),
    ("zone_name", StringType()),
    ("min_longitude", DoubleType()),
    ("max_longitude", DoubleType()),
    ("min_latitude", DoubleType()),
    ("max_latitude", DoubleType()),
    ("priority", IntegerType()),
)

ZONE_POINTS = _schema(
    ("pickup_zone", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

_COORDS = (
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
)

BRONZE = _schema(
    ("trip_id", StringType()),
    ("pickup_datetime", TimestampType()),
    ("dropoff_datetime", TimestampType()),
    *_COORDS,
    ("passenger_count", DoubleType()),
    ("trip_distance_km", DoubleType()),
    ("fare_amount", DoubleType()),
    ("payment_type", StringType()),
    ("driver_id", StringType()),
)

# Legacy bronze keeps times, passengers and fare as their source text.
BRONZE_TEXT = _schema(
    ("trip_id", StringType()),
    ("pickup_datetime", StringType()),
    ("dropoff_datetime", StringType()),
    *_COORDS,
    ("passenger_count", StringType()),
    ("trip_distance_km", DoubleType()),
    ("fare_amount", StringType()),
    ("payment_type", StringType()),
    ("driver_id", StringType()),
)

SILVER = _schema(
    ("trip_id", StringType()),
    ("pickup_datetime", TimestampType()),
    ("dropoff_datetime", TimestampType()),
    *_COORDS,
    ("passenger_count", IntegerType()),
    ("trip_distance_km", DoubleType()),
    ("fare_amount", DoubleType()),
    ("payment_type", StringType()),
    ("driver_id", StringType()),
    ("trip_duration_min", DoubleType()),
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
)

GOLD = StructType(
    SILVER.fields
    + [
        StructField("pickup_zone", StringType(), True),
        StructField("pickup_zone_id", IntegerType(), True),
        StructField("dropoff_zone", StringType(), True),
        StructField("dropoff_zone_id", IntegerType(), True),
    ]
)

BRONZE_COLUMNS = BRONZE.fieldNames()
SILVER_COLUMNS = SILVER.fieldNames()
GOLD_COLUMNS = GOLD.fieldNames()

REPORTS: dict[str, StructType] = {
    "demand_by_hour": _schema(
        ("hour_of_day", IntegerType()), ("trips", LongType()), ("avg_fare", DoubleType())
    ),
    "demand_by_day": _schema(
        ("day_of_week", IntegerType()),
        ("trips", LongType()),
        ("avg_fare", DoubleType()),
        ("day_name", StringType()),
        ("is_weekend", BooleanType()),
    ),
    "top_zones_origin": _schema(
        ("pickup_zone", StringType()), ("trips", LongType()), ("total_fare", DoubleType())
    ),
    "top_zones_destination": _schema(
        ("dropoff_zone", StringType()), ("trips", LongType()), ("total_fare", DoubleType())
    ),
    "revenue_by_zone": _schema(
        ("pickup_zone", StringType()),
        ("total_fare", DoubleType()),
        ("avg_fare", DoubleType()),
        ("trips", LongType()),
    ),
    "avg_duration_by_hour": _schema(
        ("hour_of_day", IntegerType()),
        ("avg_duration_min", DoubleType()),
        ("avg_distance_km", DoubleType()),
        ("trips", LongType()),
    ),
    "avg_duration_by_zone": _schema(
        ("pickup_zone", StringType()),
        ("avg_duration_min", DoubleType()),
        ("avg_distance_km", DoubleType()),
        ("trips", LongType()),
    ),
    "revenue_by_payment_type": _schema(
        ("payment_type", StringType()),
        ("total_fare", DoubleType()),
        ("avg_fare", DoubleType()),
        ("trips", LongType()),
    ),
}

REPORT_NAMES = list(REPORTS)
