"""Streaming gold and running totals survive stops and restarts."""

from __future__ import annotations

import os

from tests.compare import diff, spark_rows
from tripworks import schemas
from tripworks.operators import reports
from tripworks.plans import flows
from tripworks.streaming import trips


def _split_source(spark, tiny_dir, scratch, parts=4):
    """The tiny trip table split into ``parts`` files, written in two rounds."""
    raw = flows.yellow_trips(spark, tiny_dir)
    staged = f"{scratch}/staged"
    raw.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _move(staged, files, incoming):
    os.makedirs(incoming, exist_ok=True)
    for f in files:
        os.link(f"{staged}/{f}", f"{incoming}/{f}")


def test_gold_stream_resumes_without_loss_or_repeat(spark, tiny_dir, scratch):
    staged, files = _split_source(spark, tiny_dir, scratch)
    incoming = f"{scratch}/incoming"
    gold, ckpt = f"{scratch}/gold", f"{scratch}/ckpt"
    cent, boxes = f"{tiny_dir}/zone_centroids.parquet", f"{tiny_dir}/zone_boxes.parquet"
    _move(staged, files[:2], incoming)
    trips.stream_gold(spark, incoming, cent, boxes, gold, ckpt, max_files_per_trigger=1).awaitTermination()
    first = trips.read_stream_gold(spark, gold).count()
    _move(staged, files[2:], incoming)
    for _ in range(2):
        trips.stream_gold(spark, incoming, cent, boxes, gold, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = trips.read_stream_gold(spark, gold)
    batch = flows.gold(spark, tiny_dir)
    assert 0 < first < streamed.count()
    assert diff(spark_rows(streamed), spark_rows(batch), ignore=("trip_id",)) is None
    assert streamed.select("trip_id").distinct().count() == streamed.count()


def test_running_totals_resume_from_state(spark, tiny_dir, scratch):
    staged, files = _split_source(spark, tiny_dir, scratch)
    incoming = f"{scratch}/incoming"
    result, ckpt = f"{scratch}/by_hour", f"{scratch}/ckpt"
    cent, boxes = f"{tiny_dir}/zone_centroids.parquet", f"{tiny_dir}/zone_boxes.parquet"
    _move(staged, files[:1], incoming)
    trips.stream_report(spark, "demand_by_hour", incoming, cent, boxes, result, ckpt).awaitTermination()
    partial = sum(r["trips"] for r in spark.read.parquet(result).collect())
    _move(staged, files[1:], incoming)
    trips.stream_report(spark, "demand_by_hour", incoming, cent, boxes, result, ckpt).awaitTermination()
    trips.stream_report(spark, "demand_by_hour", incoming, cent, boxes, result, ckpt).awaitTermination()
    stored = spark.read.schema(schemas.REPORTS["demand_by_hour"]).parquet(result)
    expected = reports.demand_by_hour(flows.gold(spark, tiny_dir))
    assert 0 < partial < sum(r["trips"] for r in stored.collect())
    assert diff(spark_rows(stored), spark_rows(expected)) is None
