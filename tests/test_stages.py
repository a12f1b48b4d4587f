"""Stages run on their own over existing layers, and what report jobs leave behind."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tripworks import cli, session
from tripworks.operators import broadcast, sampling
from tripworks.plans import flows, jobs
from tripworks.sources.tables import read_source


def test_stages_rerun_from_the_command_line(spark, tiny_dir, scratch):
    flows.bronze(spark, tiny_dir).write.parquet(f"{scratch}/bronze")
    boxes = read_source(spark, tiny_dir, "zone_boxes")
    boxes.toPandas().astype({"priority": "Int64"}).to_csv(f"{scratch}/boxes.csv", index=False)
    assert cli.main(["clean", f"{scratch}/bronze", "--output", f"{scratch}/silver"]) == 0
    assert cli.main(["enrich", f"{scratch}/silver", "--boxes", f"{scratch}/boxes.csv", "--output", f"{scratch}/gold"]) == 0
    count = lambda df: sorted(map(tuple, df.groupBy("pickup_zone", "dropoff_zone").count().collect()))
    assert count(spark.read.parquet(f"{scratch}/gold")) == count(flows.gold(spark, tiny_dir))


def test_report_jobs_write_no_layers(spark, tiny_dir):
    assert jobs.load_report(spark, tiny_dir).count() == 7
    root = jobs._ws(spark, tiny_dir, "load_report").root.removeprefix("file:")
    assert os.path.isdir(f"{root}/reports") and not {"bronze", "silver", "gold"} & set(os.listdir(root))


def test_wider_integers_and_moved_tables(spark, tiny_dir, scratch):
    for folder in ("a", "b"):
        os.mkdir(f"{scratch}/{folder}")
    source = spark.read.parquet(f"{tiny_dir}/yellow_trips.parquet").withColumn("VendorID", F.col("VendorID").cast("long"))
    source.coalesce(1).write.parquet(f"{scratch}/a/yellow_trips.parquet")
    shutil.copytree(f"{scratch}/a/yellow_trips.parquet", f"{scratch}/b/yellow_trips.parquet")
    first, second = (read_source(spark, f"{scratch}/{f}", "yellow_trips") for f in "ab")
    assert dict(first.dtypes)["VendorID"] == "int"
    rows = [sorted(map(repr, sampling.exact_sample(t, 0.05).collect())) for t in (first, second)]
    assert rows[0] == rows[1]


def test_joins_that_nobody_needs_are_left_out(spark, tiny_dir):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan(jobs.demand_by_hour(spark, tiny_dir))
    assert "Join" not in plan(jobs.null_counts(spark, tiny_dir))


def test_a_grown_table_is_measured_again(spark, scratch):
    for rows, small in ((5, True), (1000, False)):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch}/t")
        assert broadcast.is_small(spark.read.parquet(f"{scratch}/t"), max_rows=10) is small
    assert not broadcast.is_small(spark.createDataFrame([("x" * 5000,)], "t string"), max_bytes=1000)


def test_workspace_of_a_uri_does_not_depend_on_the_working_folder(spark, scratch, monkeypatch):
    before = session.work_root(spark, "s3a://bucket/x")
    monkeypatch.chdir(scratch)
    assert session.work_root(spark, "s3a://bucket/x/") == before
