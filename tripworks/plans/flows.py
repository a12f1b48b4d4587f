"""Lazy raw -> bronze -> silver -> gold plans over a folder of source tables.

Nothing here runs a job except the small size checks behind broadcasts.
The whole chain to gold is narrow: a scan, projections, filters and
broadcast joins against the centroid table and the zone index, so Catalyst
fuses it into one stage and reports aggregate straight out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.operators import clean, conform, zones
from tripworks.session import ensure_utc
from tripworks.sources.layers import spread
from tripworks.sources.tables import read_optional_source, read_source


def yellow_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_source(spark, source_dir, "yellow_trips")


def legacy_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_source(spark, source_dir, "legacy_trips")


# Dimension columns the zone and coordinate steps need.
BOX_COLUMNS = ("zone_id", "zone_name", "min_longitude", "max_longitude", "min_latitude", "max_latitude", "priority")
CENTROID_COLUMNS = ("location_id", "longitude", "latitude")


def zone_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "zone_boxes", required=BOX_COLUMNS)


def zone_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "zone_centroids", required=CENTROID_COLUMNS)


# Near-unique raw columns used to spread an under-split input over the cores.
SPREAD_KEYS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def bronze(
    spark: SparkSession, source_dir: str, use_centroids: bool = True, spread_input: bool = False
) -> DataFrame:
    """Bronze trips from ``yellow_trips``.

    With ``use_centroids`` the centroid table is used when it exists, and
    coordinates are imputed from location IDs when it does not; without it
    they are always imputed.  ``spread_input`` spreads a source with fewer
    splits than cores before conforming (see :func:`layers.spread`).
    """
    centroids = read_optional_source(spark, source_dir, "zone_centroids", CENTROID_COLUMNS) if use_centroids else None
    raw = yellow_trips(spark, source_dir)
    return conform.to_bronze(spread(raw, *SPREAD_KEYS) if spread_input else raw, centroids)


def bronze_legacy(spark: SparkSession, source_dir: str, spread_input: bool = False) -> DataFrame:
    """Bronze trips from the text-typed ``legacy_trips``."""
    raw = legacy_trips(spark, source_dir)
    return conform.to_bronze_text(spread(raw, *SPREAD_KEYS) if spread_input else raw)


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.to_silver(bronze(spark, source_dir))


def silver_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.to_silver(bronze_legacy(spark, source_dir))


def gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return zones.assign_trip_zones(silver(spark, source_dir), zone_boxes(spark, source_dir))


def gold_of(spark: SparkSession, raw: DataFrame, source_dir: str) -> DataFrame:
    """Gold trips of another raw table, by the centroids and boxes in ``source_dir``."""
    ensure_utc(spark)
    bronze_trips = conform.to_bronze(raw, zone_centroids(spark, source_dir))
    return zones.assign_trip_zones(clean.to_silver(bronze_trips), zone_boxes(spark, source_dir))


def gold_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return zones.assign_trip_zones(silver_legacy(spark, source_dir), zone_boxes(spark, source_dir))
