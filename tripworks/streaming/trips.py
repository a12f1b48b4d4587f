"""Streaming ingest of raw trips into gold, and running report totals.

Raw trips are read as a stream of appended Parquet files with a declared
schema; the centroid table and the zone boxes are static.

* :func:`stream_gold` conforms, cleans and zones each micro-batch and writes
  it to its own ``batch=<epoch>`` folder of the gold table, replacing that
  folder.  A batch replayed after a failure (Spark replays the same files
  for the same epoch from the checkpoint's offset log) therefore replaces
  its earlier output instead of adding to it, so every source row lands
  exactly once however often the job is stopped and restarted.
* :func:`stream_report` keeps a report's partial sums in Spark's state
  store (checkpointed with the query), and after every batch replaces the
  stored report with the finished totals.

Both run with an ``availableNow`` trigger by default: consume what is there,
then stop; call again to pick up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks import schemas
from tripworks.operators import clean, conform, reports, zones
from tripworks.session import ensure_utc
from tripworks.sources.layers import write_layer
from tripworks.sources.tables import is_file


def read_trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw location-ID trips at ``path`` as a stream, with the declared schema.

    ``path`` is a folder that receives new Parquet files, or a single file;
    a single file is streamed as the only matching file of its folder.  Integers
    may be stored 32 or 64 bits wide; those out of the declared range become null.
    """
    wide = [T.StructField(f.name, T.LongType() if f.dataType == T.IntegerType() else f.dataType) for f in schemas.YELLOW_TRIPS]
    reader = spark.readStream.schema(T.StructType(wide))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.YELLOW_TRIPS])


def _batch_sequence(epoch_id: int):
    """Row numbers unique across batches: ``<epoch + 1><19-digit row id>``."""
    return F.concat(
        F.lit(str(epoch_id + 1)), F.lpad(F.monotonically_increasing_id().cast("string"), 19, "0")
    )


def stream_gold(
    spark: SparkSession,
    source_path: str,
    centroids_path: str,
    boxes_path: str,
    gold_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the raw-to-gold stream; returns the ``StreamingQuery``."""
    ensure_utc(spark)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        centroids = session.read.schema(schemas.ZONE_CENTROIDS).parquet(centroids_path)
        boxes = session.read.schema(schemas.ZONE_BOXES).parquet(boxes_path)
        bronze = conform.to_bronze(batch, centroids, sequence=_batch_sequence(epoch_id))
        gold = zones.assign_trip_zones(clean.to_silver(bronze), boxes)
        write_layer(gold.select(*schemas.GOLD_COLUMNS), f"{gold_path.rstrip('/')}/batch={epoch_id}")

    writer = (
        read_trip_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The gold rows written so far by :func:`stream_gold`."""
    return spark.read.schema(schemas.GOLD).parquet(gold_path).select(*schemas.GOLD_COLUMNS)


def stream_report(
    spark: SparkSession,
    name: str,
    source_path: str,
    centroids_path: str,
    boxes_path: str,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start a stream keeping one standard report current; returns the query.

    Running partial sums live in the state store; each batch replaces the
    stored report with the finished, sorted totals.
    """
    ensure_utc(spark)
    spec = reports.STANDARD_REPORTS[name]
    centroids = spark.read.schema(schemas.ZONE_CENTROIDS).parquet(centroids_path)
    raw = read_trip_stream(spark, source_path, max_files_per_trigger)
    silver = clean.to_silver(conform.to_bronze(raw, centroids, number_rows=False))
    if spec.key in ("pickup_zone", "dropoff_zone"):
        boxes = spark.read.schema(schemas.ZONE_BOXES).parquet(boxes_path)
        silver = zones.assign_trip_zones(silver, boxes)
    totals = silver.groupBy(spec.key).agg(*reports.partial_aggregates(spec.columns))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        finished = spec.finish(batch.select(*reports.final_columns((spec.key,), spec.columns)))
        write_layer(finished, result_path, files=1)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
