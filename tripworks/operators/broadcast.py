"""Broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side beyond either bound is joined by shuffle instead of broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20


def _width(field: T.StructField) -> Column:
    """Bytes of a column's value: eight, or the length of text and nested values."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BinaryType):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(field.dataType, (T.NumericType, T.BooleanType, T.DatetimeType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(column.cast("string")), F.lit(0)) + 8


def is_small(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> bool:
    """Whether ``df`` stays within both bounds now (reads at most ``max_rows + 1`` rows).

    The answer is never remembered, because the table behind a plan may grow.
    """
    width = sum((_width(field) for field in df.schema.fields), F.lit(8))
    found = df.select(width.cast("long").alias("width")).limit(max_rows + 1).agg(F.count("*"), F.sum("width")).first()
    return found[0] <= max_rows and (found[1] or 0) <= max_bytes


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within both bounds, else ``df`` unchanged.

    A larger side is left to the planner (sort-merge join, with adaptive skew
    handling).
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
