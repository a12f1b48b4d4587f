"""Scanning raw tables and dimensions with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripworks import schemas

SOURCE_SCHEMAS: dict[str, StructType] = {
    "yellow_trips": schemas.YELLOW_TRIPS,
    "legacy_trips": schemas.LEGACY_TRIPS,
    "zone_centroids": schemas.ZONE_CENTROIDS,
    "zone_boxes": schemas.ZONE_BOXES,
    "zone_points": schemas.ZONE_POINTS,
}


class MissingColumnsError(ValueError):
    """A source lacks columns a job needs; raised before any work runs."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.source = source
        self.missing = sorted(missing)
        super().__init__(f"{source} is missing required columns: {', '.join(self.missing)}")


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table (one Parquet file or folder) inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def file_schema(spark: SparkSession, path: str) -> StructType:
    """Schema stored in the Parquet footer (no data is read)."""
    return spark.read.parquet(path).schema


def require_columns(present: Iterable[str], required: Iterable[str], source: str) -> None:
    missing = set(required) - set(present)
    if missing:
        raise MissingColumnsError(source, missing)


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a Parquet table, typing known columns by ``schema``.

    A column stored with another type, such as a wider integer, is cast to the
    declared one; values outside its range become null.

    Columns the file has but ``schema`` does not name keep their file types;
    columns ``schema`` names but the file lacks are left out rather than
    filled with nulls.  ``required`` columns that are absent raise
    :class:`MissingColumnsError` before any task runs.
    """
    stored = file_schema(spark, path)
    require_columns(stored.fieldNames(), required, path)
    if schema is None:
        return spark.read.parquet(path)
    declared = {f.name: f.dataType for f in schema.fields}
    columns = [
        F.col(f"`{f.name}`").try_cast(declared[f.name]).alias(f.name)
        if declared.get(f.name, f.dataType) != f.dataType
        else F.col(f"`{f.name}`")
        for f in stored.fields
    ]
    return spark.read.parquet(path).select(*columns)


def read_source(
    spark: SparkSession, source_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read one of the known source tables from ``source_dir`` by name."""
    return scan_parquet(spark, table_path(source_dir, name), SOURCE_SCHEMAS.get(name), required)


def read_optional_source(
    spark: SparkSession, source_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame | None:
    """Like :func:`read_source`, but ``None`` when the table does not exist."""
    try:
        return read_source(spark, source_dir, name, required)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def scan_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dimension kept as CSV with a header row, typed by ``schema``.

    Columns are found by their header names, in any order; other columns are left
    out, and missing ones are named in an error.  An empty field is null.
    """
    text = spark.read.option("header", True).csv(path)
    require_columns(text.columns, schema.fieldNames(), path)
    return text.select(*[F.trim(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema])


def scan_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dimension from Parquet, or from CSV if the path ends in ``.csv``."""
    if path.rstrip("/").endswith(".csv"):
        return scan_dimension_csv(spark, path, schema)
    return scan_parquet(spark, path, schema, required=schema.fieldNames())


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through Spark's file system layer.

    Sessions without JVM access (Spark Connect) fall back to listing the
    path with a file-listing reader, which fails only for a missing path.
    """
    try:
        fs, hadoop_path = _file_system(spark, path)
    except Exception:
        try:
            spark.read.format("binaryFile").load(path)
            return True
        except AnalysisException as err:
            if _is_missing_path(err):
                return False
            raise
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing plain file (not a folder).

    Without JVM access the path is listed instead: a plain file lists as
    exactly itself.
    """
    try:
        fs, hadoop_path = _file_system(spark, path)
    except Exception:
        if not path_exists(spark, path):
            return False
        listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
        return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())
