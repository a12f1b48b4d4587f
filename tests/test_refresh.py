"""The staged refresh: reruns replace every output with the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import _norm
from tripworks import schemas
from tripworks.plans import refresh
from tripworks.plans.refresh import Workspace


def _rows(df, drop=()):
    return Counter(tuple(_norm(v) for v in r) for r in df.drop(*drop).collect())


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_rerun_gives_the_same_outputs(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    ws = Workspace(f"{scratch}/ws")
    first = {r["stage"]: r["rows"] for r in refresh.full_refresh(spark, source, ws).collect()}
    gold_1 = _rows(refresh.read_gold(spark, ws), drop=("trip_id",))
    reports_1 = {n: _rows(spark.read.parquet(f"{ws.reports}/{n}")) for n in schemas.REPORT_NAMES}
    second = {r["stage"]: r["rows"] for r in refresh.full_refresh(spark, source, ws).collect()}
    assert first == second
    assert first["raw"] == first["bronze"] and first["silver"] == first["gold"]
    assert first["documents"] == first["reports"]
    assert _rows(refresh.read_gold(spark, ws), drop=("trip_id",)) == gold_1
    assert {n: _rows(spark.read.parquet(f"{ws.reports}/{n}")) for n in schemas.REPORT_NAMES} == reports_1
    ids = [r["trip_id"] for r in refresh.read_gold(spark, ws).select("trip_id").collect()]
    assert len(ids) == len(set(ids))


def test_silver_write_reports_its_drops(spark, tiny_dir, scratch):
    ws = Workspace(f"{scratch}/ws")
    bronze = refresh.write_bronze(spark, tiny_dir, ws)
    stats = refresh.write_silver(spark, ws)
    assert stats["bronze"] == bronze
    assert stats["bronze"] - stats["removed_null_keys"] - stats["removed_by_filter"] == stats["rows"]
    assert stats["removed_null_keys"] > 0 and stats["removed_by_filter"] > 0


def test_quarantine_and_silver_partition_bronze(spark, tiny_dir, scratch):
    ws = Workspace(f"{scratch}/ws")
    bronze = refresh.write_bronze(spark, tiny_dir, ws)
    silver = refresh.write_silver(spark, ws)["rows"]
    rejected = refresh.write_quarantine(spark, ws)
    assert silver + rejected == bronze
    reasons = {r["reason"] for r in spark.read.parquet(ws.quarantine).select("reason").distinct().collect()}
    assert reasons <= {"missing_key", "distance", "fare", "duration", "passengers"}
