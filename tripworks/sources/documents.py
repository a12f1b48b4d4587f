"""Publishing reports as document collections and reading them back.

A collection is a folder of JSON Lines files, one document per report row
with one field per column; null values are written as explicit nulls.
Writing happens on the executors (no rows pass through the Spark driver), and
``format``/``options`` let a deployment with a document-store connector
publish to it instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripworks import schemas
from tripworks.sources.tables import _is_missing_path, path_exists

DEFAULT_FORMAT = "json"


def collection_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_options(fmt: str) -> dict[str, str]:
    return {"ignoreNullFields": "false"} if fmt == "json" else {}


def publish_documents(
    report: DataFrame,
    root: str,
    collection: str,
    fmt: str = DEFAULT_FORMAT,
    clear_when_empty: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``collection`` with one document per report row; return its count.

    An empty report writes nothing and leaves an existing collection as it
    was (returning 0) unless ``clear_when_empty`` is set.  The count is read
    back from the stored collection after writing.  ``options`` go to the
    connector, for writing and for reading back.
    """
    spark = report.sparkSession
    path = collection_path(root, collection)
    if report.isEmpty() and not clear_when_empty:
        documents = 0
    else:
        report.write.mode("overwrite").format(fmt).options(**_write_options(fmt) | (options or {})).save(path)
        documents = read_documents(spark, root, collection, report.schema, fmt, options).count()
    return spark.createDataFrame(
        [(collection, documents)],
        StructType([StructField("collection", StringType()), StructField("documents", LongType())]),
    )


def read_documents(
    spark: SparkSession,
    root: str,
    collection: str,
    schema: StructType,
    fmt: str = DEFAULT_FORMAT,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A collection as a typed table; a missing collection gives no rows."""
    path = collection_path(root, collection)
    try:
        return spark.read.schema(schema).format(fmt).options(**options or {}).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_report_documents(
    spark: SparkSession, root: str, name: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """A published standard report, typed by its declared schema."""
    return read_documents(spark, root, name, schemas.REPORTS[name], fmt)


def load_report(
    spark: SparkSession, reports_root: str, collections_root: str, name: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """A stored report table, or its published collection when the table is missing."""
    schema = schemas.REPORTS[name]
    table = collection_path(reports_root, name)
    if path_exists(spark, table):
        stored = spark.read.parquet(table)
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return read_report_documents(spark, collections_root, name, fmt)


PUBLISH_STATUS = StructType(
    [
        StructField("report_name", StringType()),
        StructField("status", StringType()),
        StructField("documents", LongType()),
    ]
)


def publish_report_set(
    spark: SparkSession,
    reports_root: str,
    collections_root: str,
    names: list[str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish each stored report as the collection of the same name.

    Status per report: ``published`` with the stored document count,
    ``skipped_missing`` when the stored report does not exist, or
    ``skipped_empty`` when it has no rows (its old collection is kept).
    A missing reports root is an error.
    """
    if not path_exists(spark, reports_root):
        raise FileNotFoundError(f"report root does not exist: {reports_root}")

    def publish(name: str) -> tuple[str, str, int]:
        table = collection_path(reports_root, name)
        if not path_exists(spark, table):
            return name, "skipped_missing", 0
        stored = publish_documents(spark.read.parquet(table), collections_root, name, fmt, options=options).first()
        documents = int(stored["documents"])
        # Only an empty report stores no documents; publishing left it untouched.
        return name, ("published" if documents > 0 else "skipped_empty"), documents

    names = list(names or schemas.REPORT_NAMES)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        statuses = list(pool.map(publish, names))
    return spark.createDataFrame(statuses, PUBLISH_STATUS)


# One line per row with a header, as spreadsheets read it.
TEXT_FORMAT, TEXT_OPTIONS = "csv", {"sep": ";", "header": "true"}


def export_reports(
    spark: SparkSession, reports_root: str, target_root: str, fmt: str = TEXT_FORMAT, options: dict[str, str] | None = None
) -> DataFrame:
    """Publish each stored report as text; returns its ``header`` line and ``documents``.

    The options reach the storage unchanged, for writing and for counting what was
    written.  An empty report writes nothing and has no header.
    """
    options = TEXT_OPTIONS if options is None else options
    published = publish_report_set(spark, reports_root, target_root, fmt=fmt, options=options).collect()

    def first_line(name: str) -> str:
        return spark.read.text(collection_path(target_root, name)).first()["value"]

    rows = [(r["report_name"], first_line(r["report_name"]) if r["documents"] else None, r["documents"]) for r in published]
    return spark.createDataFrame(rows, "report_name string, header string, documents bigint")
