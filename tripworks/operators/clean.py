"""Cleaning bronze trips into the silver layer.

Order matters: rows with a null or NaN key are dropped *before* the range
filter, because ``NaN > 0`` is true in Spark.  Everything here is a
projection or a filter, so the silver step is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.functions import timeparts
from tripworks.functions.text import read_number, read_time, read_whole_number

KEY_TIMES = ("pickup_datetime", "dropoff_datetime")
KEY_AMOUNTS = ("trip_distance_km", "fare_amount")
KEY_COLUMNS = KEY_TIMES + KEY_AMOUNTS

# Longest trip kept, in minutes.
MAX_DURATION_MIN = 180.0

# Reasons a bronze row is rejected, in the order the rules are checked.
REJECT_REASONS = ("missing_key", "distance", "fare", "duration", "passengers")


def has_keys() -> Column:
    """Both times present and distance and fare neither null nor NaN."""
    cond = F.lit(True)
    for c in KEY_TIMES:
        cond = cond & F.col(c).isNotNull()
    for c in KEY_AMOUNTS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def drop_null_keys(bronze: DataFrame) -> DataFrame:
    """Keep rows with all four key values; coordinates and passengers may be null."""
    return bronze.filter(has_keys())


def type_bronze(bronze: DataFrame) -> DataFrame:
    """Give bronze columns their silver types.

    Passenger counts are cut toward zero (1.9 gives 1); NaN and values out of
    int range become null.  Text-valued legacy columns are read by the strict
    text rules.
    """
    types = dict(bronze.dtypes)
    typed: dict[str, Column] = {}
    for c in KEY_TIMES:
        if types.get(c) == "string":
            typed[c] = read_time(F.col(c))
    if types.get("fare_amount") == "string":
        typed["fare_amount"] = read_number(F.col("fare_amount"))
    if types.get("passenger_count") == "string":
        typed["passenger_count"] = read_whole_number(F.col("passenger_count"))
    else:
        typed["passenger_count"] = F.col("passenger_count").try_cast("int")
    return bronze.withColumns(typed)


def add_time_fields(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, ``hour_of_day`` and ``day_of_week`` (from pickup)."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return trips.withColumns(
        {
            "trip_duration_min": timeparts.duration_minutes(pickup, dropoff),
            "hour_of_day": timeparts.hour_of_day(pickup),
            "day_of_week": timeparts.day_of_week(pickup),
        }
    )


def is_valid_trip() -> Column:
    """Positive distance and fare, 0 < duration <= 180 minutes, passengers > 0.

    A null passenger count fails.  Apply after :func:`drop_null_keys`.
    """
    duration = F.col("trip_duration_min")
    return (
        (F.col("trip_distance_km") > 0)
        & (F.col("fare_amount") > 0)
        & (duration > 0)
        & (duration <= MAX_DURATION_MIN)
        & F.coalesce(F.col("passenger_count") > 0, F.lit(False))
    )


def filter_outliers(trips: DataFrame) -> DataFrame:
    return trips.filter(is_valid_trip())


def to_silver(bronze: DataFrame) -> DataFrame:
    """Type, null-check, derive time fields and filter: the silver layer."""
    silver = filter_outliers(add_time_fields(drop_null_keys(type_bronze(bronze))))
    return silver.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER.fields]
    )


def rejection_reason() -> Column:
    """First cleaning rule a typed bronze row breaks, or null when it is kept.

    Expects the typed columns of :func:`type_bronze` plus ``trip_duration_min``.
    """
    duration = F.col("trip_duration_min")
    return (
        F.when(~has_keys(), F.lit("missing_key"))
        .when(~(F.col("trip_distance_km") > 0), F.lit("distance"))
        .when(~(F.col("fare_amount") > 0), F.lit("fare"))
        .when(~((duration > 0) & (duration <= MAX_DURATION_MIN)), F.lit("duration"))
        .when(~F.coalesce(F.col("passenger_count") > 0, F.lit(False)), F.lit("passengers"))
    )


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Bronze rows, values unchanged, plus ``reason`` (null for rows silver keeps).

    The rules are evaluated on typed copies of the columns, so the output
    keeps the bronze values exactly.
    """
    original = bronze.columns
    saved = [F.col(c).alias(f"_bronze_{c}") for c in original]
    return (
        bronze.select(*original, *saved)
        .transform(type_bronze)
        .transform(add_time_fields)
        .withColumn("reason", rejection_reason())
        .select(*[F.col(f"_bronze_{c}").alias(c) for c in original], "reason")
    )


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Every bronze row silver does not keep, with the first rule it breaks."""
    return with_rejection_reason(bronze).filter(F.col("reason").isNotNull())


def outlier_candidates(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a non-positive distance, fare or passenger count.

    Null and NaN never satisfy a comparison here, and the duration rule is not
    checked, so these are a subset of the rows cleaning removes.
    """
    def non_positive(c: str) -> Column:
        return F.coalesce((F.col(c) <= 0) & ~F.isnan(F.col(c)), F.lit(False))

    return bronze.filter(
        non_positive("trip_distance_km") | non_positive("fare_amount") | non_positive("passenger_count")
    ).select("trip_distance_km", "fare_amount", "passenger_count")
