"""Stored days, single stages, fare estimates and large zone indexes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows, spark_rows
from tripworks import schemas
from tripworks.operators import distribution
from tripworks.plans import flows, jobs, stages
from tripworks.plans.expected_sql import ZONE_ASSIGNMENT_LARGE_INDEX_SQL
from tripworks.sources import layers
from tripworks.sources.tables import MissingColumnsError, scan_dimension_csv
from tripworks.streaming import trips


def files(path: str) -> dict[str, float]:
    return {f"{folder}/{name}": os.path.getmtime(f"{folder}/{name}") for folder, _, names in os.walk(path) for name in names}


def test_dimension_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/boxes.csv", "w") as file:
        file.write("max_longitude,zone_name,extra,min_longitude,priority,zone_id,max_latitude,min_latitude\n-73.5,Airport,x,-74.5,,7,41.5,40.5\n")
    (box,) = scan_dimension_csv(spark, f"{scratch}/boxes.csv", schemas.ZONE_BOXES).collect()
    assert (box.zone_id, box.zone_name, box.priority) == (7, "Airport", None)
    assert (box.min_longitude, box.max_longitude, box.min_latitude, box.max_latitude) == (-74.5, -73.5, 40.5, 41.5)
    with open(f"{scratch}/short.csv", "w") as file:
        file.write("zone_id,zone_name\n1,a\n")
    with pytest.raises(MissingColumnsError, match="min_longitude"):
        scan_dimension_csv(spark, f"{scratch}/short.csv", schemas.ZONE_BOXES)


def test_every_stage_runs_from_place_to_place(spark, tiny_dir, scratch):
    flows.zone_centroids(spark, tiny_dir).coalesce(1).write.option("header", True).csv(f"{scratch}/centroids.csv")
    raw = stages.run_stage(spark, "conform", f"{tiny_dir}/yellow_trips.parquet", f"{scratch}/bronze", f"{scratch}/centroids.csv")
    silver = stages.run_stage(spark, "clean", f"{scratch}/bronze", f"{scratch}/silver")
    gold = stages.run_stage(spark, "enrich", f"{scratch}/silver", f"{scratch}/gold", f"{tiny_dir}/zone_boxes.parquet")
    assert raw == flows.yellow_trips(spark, tiny_dir).count() and silver == gold
    found = spark.read.parquet(f"{scratch}/gold").drop("trip_id")
    assert diff(spark_rows(found), spark_rows(flows.gold(spark, tiny_dir).select(*schemas.GOLD_COLUMNS).drop("trip_id"))) is None


def test_streams_accept_wider_integers(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/yellow_trips.parquet")
    raw.where("PULocationID % 2 = 0").coalesce(1).write.parquet(f"{scratch}/in")
    wide = [F.col(n).cast("bigint") if t == "int" else F.col(n) for n, t in raw.dtypes]
    raw.where("PULocationID % 2 = 1").select(*wide).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    places = (f"{scratch}/in", f"{tiny_dir}/zone_centroids.parquet", f"{tiny_dir}/zone_boxes.parquet", f"{scratch}/gold", f"{scratch}/checkpoint")
    trips.stream_gold(spark, *places).awaitTermination()
    assert trips.read_stream_gold(spark, f"{scratch}/gold").count() == flows.gold(spark, tiny_dir).count()


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_fare_estimates_beat_plain_means(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = jobs.fare_estimates(spark, source).checkpoint()
    given = flows.gold(spark, source).select(*[c for c in found.columns if c != "estimated_fare"])
    assert diff(spark_rows(found.drop("estimated_fare")), spark_rows(given)) is None
    half, km = F.day("pickup_datetime") % 2, F.floor("trip_distance_km")
    marked = found.select("fare_amount", "estimated_fare", half.alias("half"), km.alias("km"))
    means = marked.groupBy((1 - F.col("half")).alias("half"), "km").agg(F.avg("fare_amount").alias("near"))
    everywhere = marked.groupBy((1 - F.col("half")).alias("half")).agg(F.avg("fare_amount").alias("far"))
    plain = marked.join(means, ["half", "km"], "left").join(everywhere, "half")
    error = lambda estimate: F.avg(F.abs(estimate - F.col("fare_amount")))
    ours, theirs = plain.agg(error(F.col("estimated_fare")), error(F.coalesce("near", "far"))).first()
    assert ours <= theirs and found.where("estimated_fare is null").count() == 0
    one_half = flows.gold(spark, source).where("day(pickup_datetime) = 2")
    assert jobs.fares.with_fare_estimates(one_half).where("estimated_fare is not null").count() == 0


def test_quantiles_are_values_of_rows(spark):
    values = [(k, v) for k in (1, 2) for v in [-5.0, 0.0, 0.25, 7.0, 7.0, 7.0, 1e12][: 7 if k == 1 else 1]] + [(1, None)]
    frame = spark.createDataFrame(values, "k int, v double")
    got = {(r.k, r.percent): (r.rows, r.value) for r in distribution.exact_quantiles(frame, "k", "v", (1, 29, 50, 100)).collect()}
    assert got == {(1, 1): (7, -5.0), (1, 29): (7, 0.25), (1, 50): (7, 7.0), (1, 100): (7, 1e12)} | {(2, p): (1, -5.0) for p in (1, 29, 50, 100)}
    assert distribution.speed_profile(spark.createDataFrame([], schemas.SILVER)).collect() == []


def test_zones_from_thousands_of_boxes(spark, tiny_dir):
    expected = duckdb_rows(tiny_dir, ZONE_ASSIGNMENT_LARGE_INDEX_SQL)
    assert diff(spark_rows(jobs.zone_assignment_large_index(spark, tiny_dir)), expected, ignore=("trip_id",)) is None


def test_folders_are_filled_without_sorting_the_rows_of_a_task(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)
    monkeypatch.setattr(layers, "OPEN_FOLDERS", 5)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(setting)), write(self, path)))
    rows = spark.range(0, 900, 1, 1).withColumn("day", F.col("id") % 9)
    assert layers.write_layer(rows, str(tmp_path / "days"), partition_by=("day",))["rows"] == 900
    assert seen == ["5"] and spark.conf.get(setting) == before
    stored = spark.read.parquet(str(tmp_path / "days"))
    assert sorted((r.id, r.day) for r in stored.collect()) == [(i, i % 9) for i in range(900)]
