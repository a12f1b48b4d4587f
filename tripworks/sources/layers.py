"""Writing and reading the bronze, silver and gold layers and report tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripworks.sources.tables import file_schema, require_columns

#: Folders of a partitioned table that one task fills side by side.
OPEN_FOLDERS = 100


@contextmanager
def _folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks fill the folders of a partitioned table without sorting their rows first.

    A sort would hold all rows of a task in memory.  Only a task that meets more than
    ``OPEN_FOLDERS`` folders still sorts what is left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_layer(
    df: DataFrame,
    path: str,
    metrics: dict[str, Column] | None = None,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> dict[str, int]:
    """Replace the table at ``path`` with ``df`` and return metrics gathered while writing.

    ``rows`` is always collected; ``metrics`` adds named aggregate columns.
    They are computed by ``DataFrame.observe`` in the same pass as the
    write, with no second job over the data.  ``files`` coalesces to that
    many output files (for small tables such as reports).
    """
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")] + [
        expr.alias(name) for name, expr in (metrics or {}).items()
    ]
    observed = df.observe(obs, *exprs)
    if files is not None:
        observed = observed.coalesce(files)
    writer = observed.write.mode("overwrite")
    if partition_by:
        with _folders_side_by_side(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return {k: (int(v) if v is not None else 0) for k, v in obs.get.items()}


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread ``df`` over the session's default parallelism when it has fewer partitions.

    A layer written from a source with fewer splits than cores (one file
    holding one row group, say) would otherwise be one file, and every
    later stage reading it one task.  Sources with at least that many
    splits, as any large input has, are returned unchanged: no shuffle.
    ``keys`` hash-partition the rows (cheaper than round-robin, which sorts
    each partition first to stay repeatable); pick near-unique columns.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    if current >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None, required: bool = False
) -> DataFrame:
    """Read a written layer, typed by ``schema`` when given.

    With ``required`` every ``schema`` column must be stored in the layer;
    missing ones raise :class:`MissingColumnsError` (naming them) before any
    task runs, instead of reading as nulls.
    """
    if schema is None:
        return spark.read.parquet(path)
    if required:
        require_columns(file_schema(spark, path).fieldNames(), schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)
