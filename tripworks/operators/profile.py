"""Profiling and audit views over raw and bronze trips.

All of these are single-pass aggregations (or filters) with map-side
partial aggregation, so skewed keys are combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.text import read_number, read_time, read_whole_number
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.operators.clean import has_keys, is_valid_trip, add_time_fields, type_bronze


def _rows_of(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs))


def null_counts(bronze: DataFrame, columns: tuple[str, ...] = (
        "pickup_datetime", "dropoff_datetime", "trip_distance_km", "fare_amount", "passenger_count")) -> DataFrame:
    """Nulls per column in one row; NaN is a value and is not counted."""
    return bronze.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])


STATISTICS = ("count", "mean", "stddev", "min", "max")


def describe_numeric(bronze: DataFrame, columns: tuple[str, ...] = (
        "trip_distance_km", "fare_amount", "passenger_count")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as rows.

    NaN is a value: it counts, makes mean and deviation NaN, and is the
    maximum.  Unlike ``DataFrame.describe`` the statistics stay doubles.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = bronze.agg(*aggs)
    rows = _rows_of([
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{c}__{s}").alias(c) for c in columns])
        for s in STATISTICS
    ])
    return one.select(rows.alias("r")).select("r.*")


def raw_hour_histogram(bronze: DataFrame) -> DataFrame:
    """Trips per pickup hour before cleaning; null pickups form their own row."""
    return (
        bronze.groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def pickup_month_profile(bronze: DataFrame) -> DataFrame:
    """Trips per pickup calendar month (``yyyy-MM``), exposing out-of-period rows."""
    return bronze.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def row_funnel(raw: DataFrame, bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows entering and leaving each stage: raw, bronze, not_null, silver, gold.

    One aggregation over bronze with the cleaning predicates gives the
    bronze, not-null and silver counts; raw and gold are counted from their
    own plans, so a stage that dropped or repeated rows would show.
    """
    typed = add_time_fields(type_bronze(bronze))
    kept = has_keys()
    parts = (
        raw.agg(F.count(F.lit(1)).alias("raw"))
        .unionByName(typed.agg(
            F.count(F.lit(1)).alias("bronze"),
            F.count_if(kept).alias("not_null"),
            F.count_if(kept & is_valid_trip()).alias("silver"),
        ), allowMissingColumns=True)
        .unionByName(gold.agg(F.count(F.lit(1)).alias("gold")), allowMissingColumns=True)
    )
    stages = ("raw", "bronze", "not_null", "silver", "gold")
    combined = parts.agg(*[F.max(c).alias(c) for c in stages])
    rows = []
    previous = None
    for s in stages:
        removed = F.lit(0).cast("long") if previous is None else F.col(previous) - F.col(s)
        rows.append(F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"),
                             removed.cast("long").alias("removed")))
        previous = s
    return combined.select(_rows_of(rows).alias("r")).select("r.*")


def _canonical(df: DataFrame, name: str) -> Column:
    """Column value as grouping sees it: -0.0 as 0.0 (NaN is already canonical)."""
    col = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return F.when(col == 0, F.lit(0.0).cast(dict(df.dtypes)[name])).otherwise(col)
    return col


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Combinations of all column values held by two or more rows, with ``copies``.

    Nulls match nulls and NaN matches NaN, as in any Spark grouping.

    Grouping on every column would shuffle whole rows.  Instead a first pass
    groups a 64-bit hash of the row, so only hashes cross the shuffle; rows
    whose hash occurs twice or more are then picked out and grouped exactly.
    """
    row_hash = F.xxhash64(*[_canonical(raw, c) for c in raw.columns])
    repeated = (
        raw.select(row_hash.alias("_row_hash"))
        .groupBy("_row_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select("_row_hash")
    )
    picked = raw.withColumn("_row_hash", row_hash).join(repeated, "_row_hash", "left_semi")
    return picked.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


# Legacy text columns and the reader that defines "readable" for each.
_TEXT_READERS = {
    "tpep_pickup_datetime": read_time,
    "tpep_dropoff_datetime": read_time,
    "passenger_count": read_whole_number,
    "trip_distance": read_number,
    "fare_amount": read_number,
}


def cast_failures(legacy: DataFrame) -> DataFrame:
    """Per text column: values present, and how many of them do not read."""
    aggs = []
    for c, reader in _TEXT_READERS.items():
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__present"),
            F.count_if(present & reader(F.col(c)).isNull()).alias(f"{c}__unreadable"),
        ]
    one = legacy.agg(*aggs)
    rows = _rows_of([
        F.struct(F.lit(c).alias("source_column"), F.col(f"{c}__present").cast("long").alias("present"),
                 F.col(f"{c}__unreadable").cast("long").alias("unreadable"))
        for c in _TEXT_READERS
    ])
    return one.select(rows.alias("r")).select("r.*")


def unmatched_locations(raw: DataFrame, centroids: DataFrame) -> DataFrame:
    """Location IDs used by trips without a centroid, with pickup and dropoff counts.

    Each trip contributes its two IDs; IDs with a centroid are removed by a
    broadcast anti-join *before* aggregating, so only unmatched rows are
    grouped.
    """
    ids = raw.select(
        _rows_of([
            F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
            F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
        ]).alias("r")
    ).select("r.*")
    known = bounded_broadcast(centroids.select("location_id"))
    unmatched = ids.join(known, "location_id", "left_anti")
    return unmatched.groupBy("location_id").agg(
        F.sum("pu").cast("long").alias("pickup_trips"),
        F.sum("do").cast("long").alias("dropoff_trips"),
    )


QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_MEASURES = ("trip_duration_min", "trip_distance_km", "fare_amount")
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def trip_quantiles(silver: DataFrame, probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
                   measures: tuple[str, ...] = QUANTILE_MEASURES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks).

    One row per (measure, q); no rows when silver is empty.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    one = silver.agg(*[
        F.percentile_approx(F.col(m), probs, accuracy).alias(m) for m in measures
    ])
    rows = []
    for m in measures:
        for i, p in enumerate(probabilities):
            rows.append(F.struct(F.lit(m).alias("measure"), F.lit(float(p)).alias("q"),
                                 F.get(F.col(m), i).cast("double").alias("value")))
    return one.select(_rows_of(rows).alias("r")).select("r.*").filter(F.col("value").isNotNull())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows for a quick look."""
    return df.limit(n)
