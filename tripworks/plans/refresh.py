"""Writing the layers, the report set and the collections, stage by stage.

Each stage reads what the previous one wrote, so a failed run can be
restarted from the start and simply replaces every output; a second run on
the same input writes the same rows.  Row counts come from
``DataFrame.observe`` during each write, not from extra jobs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripworks import schemas
from tripworks.operators import clean, reports, zones
from tripworks.plans import flows
from tripworks.session import ensure_checkpoint_dir, ensure_utc, work_root
from tripworks.sources import documents
from tripworks.sources.layers import read_layer, write_layer


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Where one pipeline keeps its layers, reports and collections."""

    root: str

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str, name: str = "yellow") -> "Workspace":
        """A workspace in the shared folder, distinct per source folder and name."""
        return cls(work_root(spark, source_dir, name))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver_rejected"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def collections(self) -> str:
        return f"{self.root}/collections"

    @property
    def samples(self) -> str:
        return f"{self.root}/samples"


def in_parallel(fn, items: list, workers: int = 8) -> list:
    """``[fn(x) for x in items]`` with the calls submitted from a thread pool.

    For independent small jobs (one per report): Spark runs jobs from
    different threads concurrently, so their fixed per-job latency overlaps.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(items)))) as pool:
        return list(pool.map(fn, items))


STAGE_ROWS = StructType([StructField("stage", StringType()), StructField("rows", LongType())])
REPORT_ROWS = StructType([StructField("report_name", StringType()), StructField("rows", LongType())])


def write_bronze(spark: SparkSession, source_dir: str, ws: Workspace, use_centroids: bool = True) -> int:
    """Conform ``yellow_trips`` and replace the bronze layer; returns its rows."""
    return write_layer(flows.bronze(spark, source_dir, use_centroids, spread_input=True), ws.bronze)["rows"]


def write_bronze_legacy(spark: SparkSession, source_dir: str, ws: Workspace) -> int:
    """Conform ``legacy_trips`` and replace the (text-typed) bronze layer."""
    return write_layer(flows.bronze_legacy(spark, source_dir, spread_input=True), ws.bronze)["rows"]


def read_bronze(spark: SparkSession, ws: Workspace, legacy: bool = False) -> DataFrame:
    """The bronze layer, typed; missing layer columns are named before any work runs."""
    return read_layer(spark, ws.bronze, schemas.BRONZE_TEXT if legacy else schemas.BRONZE, required=True)


def write_silver(spark: SparkSession, ws: Workspace, legacy: bool = False) -> dict[str, int]:
    """Clean the bronze layer into silver.

    Returns the silver ``rows`` with ``bronze`` (rows read),
    ``removed_null_keys`` and ``removed_by_filter``, all observed during the
    one write.
    """
    ensure_utc(spark)
    seen = Observation("bronze_in")
    typed = clean.type_bronze(read_bronze(spark, ws, legacy)).observe(
        seen, F.count(F.lit(1)).alias("bronze"), F.count_if(clean.has_keys()).alias("not_null")
    )
    rows = write_layer(clean.to_silver(typed), ws.silver)["rows"]
    counts = {k: int(v) for k, v in seen.get.items()}
    stats = {
        "bronze": counts["bronze"],
        "rows": rows,
        "removed_null_keys": counts["bronze"] - counts["not_null"],
        "removed_by_filter": counts["not_null"] - rows,
    }
    log.info("silver %s: %s", ws.silver, stats)
    return stats


def write_quarantine(spark: SparkSession, ws: Workspace, legacy: bool = False) -> int:
    """Write the rows cleaning removes, with their reason, beside the silver layer."""
    ensure_utc(spark)
    return write_layer(clean.rejected_trips(read_bronze(spark, ws, legacy)), ws.quarantine)["rows"]


def read_silver(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_layer(spark, ws.silver, schemas.SILVER, required=True)


def write_gold(spark: SparkSession, source_dir: str, ws: Workspace) -> int:
    """Assign zones to the silver layer and replace the gold layer."""
    ensure_utc(spark)
    boxes = flows.zone_boxes(spark, source_dir)
    gold = zones.assign_trip_zones(read_silver(spark, ws), boxes)
    return write_layer(gold.select(*schemas.GOLD_COLUMNS), ws.gold)["rows"]


def read_gold(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_layer(spark, ws.gold, schemas.GOLD, required=True)


def write_report_set(spark: SparkSession, gold: DataFrame, reports_root: str) -> DataFrame:
    """Compute the eight standard reports in one pass and store each under the root.

    The shared partial sums are checkpointed to the shared folder, so the
    eight writes read a few hundred rows instead of rescanning gold.
    """
    ensure_checkpoint_dir(spark)
    partials = reports.report_partials(gold).checkpoint(eager=True)
    frames = reports.reports_from_partials(partials)

    def store(name: str) -> tuple[str, int]:
        return name, write_layer(frames[name], f"{reports_root.rstrip('/')}/{name}", files=1)["rows"]

    return spark.createDataFrame(in_parallel(store, list(frames)), REPORT_ROWS)


def full_refresh(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Ingest, clean, enrich, report and publish, in order, replacing every output."""
    ws = ws or Workspace.for_sources(spark, source_dir, "yellow")
    raw = flows.yellow_trips(spark, source_dir).count()
    bronze = write_bronze(spark, source_dir, ws)
    silver = write_silver(spark, ws)["rows"]
    gold = write_gold(spark, source_dir, ws)
    report_rows = write_report_set(spark, read_gold(spark, ws), ws.reports).collect()
    published = documents.publish_report_set(spark, ws.reports, ws.collections).collect()
    stages = [
        ("raw", raw), ("bronze", bronze), ("silver", silver), ("gold", gold),
        ("reports", sum(r["rows"] for r in report_rows)),
        ("documents", sum(r["documents"] for r in published)),
    ]
    return spark.createDataFrame(stages, STAGE_ROWS)


def full_refresh_legacy(spark: SparkSession, source_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Backfill from the legacy coordinate-shape trips: layers and the eight reports."""
    ws = ws or Workspace.for_sources(spark, source_dir, "legacy")
    raw = flows.legacy_trips(spark, source_dir).count()
    bronze = write_bronze_legacy(spark, source_dir, ws)
    silver = write_silver(spark, ws, legacy=True)["rows"]
    gold = write_gold(spark, source_dir, ws)
    report_rows = write_report_set(spark, read_gold(spark, ws), ws.reports).collect()
    stages = [
        ("raw", raw), ("bronze", bronze), ("silver", silver), ("gold", gold),
        ("reports", sum(r["rows"] for r in report_rows)),
    ]
    return spark.createDataFrame(stages, STAGE_ROWS)
