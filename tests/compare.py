"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ("yellow_trips", "legacy_trips", "zone_centroids", "zone_boxes", "zone_points", "fine_zones")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal", "int"):
        return int(v) if float(v) == int(v) else float(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result: tuple[list[str], list[tuple]], duck_result: tuple[list[str], list[tuple]],
         ignore: tuple[str, ...] = ()) -> str | None:
    """None when both hold the same rows (as multisets) over the same columns."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    keep = [c for c in s_cols if c not in ignore]
    if sorted(keep) != sorted(c for c in d_cols if c not in ignore):
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    s_idx = [s_cols.index(c) for c in keep]
    d_idx = [d_cols.index(c) for c in keep]
    s = Counter(tuple(_norm(r[i]) for i in s_idx) for r in s_rows)
    d = Counter(tuple(_norm(r[i]) for i in d_idx) for r in d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark-only={only_s} duckdb-only={only_d}"
