"""Single pipeline stages, each from any input place to any output place.

A run can start in the middle, after a rule for cleaning or a zone box has changed,
say.  The layers that a stage reads stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripworks import schemas
from tripworks.operators import clean, conform, zones
from tripworks.session import ensure_utc
from tripworks.sources.layers import read_layer, write_layer
from tripworks.sources.tables import scan_dimension, scan_parquet


def conform_source(spark: SparkSession, raw_path: str, centroids_path: str | None = None) -> DataFrame:
    """Conform raw location-ID trips; without centroids, points are imputed."""
    centroids = scan_dimension(spark, centroids_path, schemas.ZONE_CENTROIDS) if centroids_path else None
    return conform.to_bronze(scan_parquet(spark, raw_path, schemas.YELLOW_TRIPS), centroids)


def clean_layer(spark: SparkSession, bronze_path: str, dimension_path: str | None = None) -> DataFrame:
    """Clean an existing bronze layer; no dimension is needed."""
    return clean.to_silver(clean.type_bronze(read_layer(spark, bronze_path)))


def enrich_layer(spark: SparkSession, silver_path: str, boxes_path: str | None = None) -> DataFrame:
    """Assign zones to an existing silver layer."""
    if boxes_path is None:
        raise ValueError("assigning zones needs zone boxes")
    boxes = scan_dimension(spark, boxes_path, schemas.ZONE_BOXES)
    gold = zones.assign_trip_zones(read_layer(spark, silver_path, schemas.SILVER, required=True), boxes)
    return gold.select(*schemas.GOLD_COLUMNS)


STAGES: dict[str, Callable[[SparkSession, str, str | None], DataFrame]] = {
    "conform": conform_source,
    "clean": clean_layer,
    "enrich": enrich_layer,
}


def run_stage(spark: SparkSession, stage: str, source: str, target: str, dimension: str | None = None) -> int:
    """Run one stage and replace the layer at ``target``; returns its rows.

    ``dimension`` is the table of centroids or zone boxes that the stage joins, as
    Parquet or as CSV with a header.
    """
    ensure_utc(spark)
    return write_layer(STAGES[stage](spark, source, dimension), target)["rows"]
