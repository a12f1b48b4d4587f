"""Layers, report tables and document collections: round trips and statuses."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.sources import documents
from tripworks.sources.layers import read_layer, write_layer

HOURS = [(0, 5, 10.5), (1, 3, None)]


def _hours(spark, rows=HOURS):
    return spark.createDataFrame(rows, schemas.REPORTS["demand_by_hour"])


def test_write_layer_replaces_and_counts(spark, scratch):
    path = f"{scratch}/layer"
    assert write_layer(_hours(spark), path)["rows"] == 2
    assert write_layer(_hours(spark, HOURS[:1]), path)["rows"] == 1
    assert read_layer(spark, path).count() == 1


def test_publish_round_trip_keeps_nulls(spark, scratch):
    got = documents.publish_documents(_hours(spark), scratch, "demand_by_hour").first()
    assert tuple(got) == ("demand_by_hour", 2)
    lines = "".join(open(p).read() for p in glob.glob(f"{scratch}/demand_by_hour/*.json"))
    assert '"avg_fare":null' in lines
    back = documents.read_report_documents(spark, scratch, "demand_by_hour")
    assert back.schema.simpleString() == schemas.REPORTS["demand_by_hour"].simpleString()
    assert sorted(back.collect()) == sorted(_hours(spark).collect())


def test_empty_report_leaves_collection(spark, scratch):
    documents.publish_documents(_hours(spark), scratch, "c")
    got = documents.publish_documents(_hours(spark, []), scratch, "c").first()
    assert got["documents"] == 0
    assert documents.read_documents(spark, scratch, "c", schemas.REPORTS["demand_by_hour"]).count() == 2


def test_missing_collection_is_empty_typed(spark, scratch):
    got = documents.read_report_documents(spark, scratch, "demand_by_day")
    assert got.count() == 0 and got.schema.simpleString() == schemas.REPORTS["demand_by_day"].simpleString()


def test_load_report_prefers_table_then_collection(spark, scratch):
    tables, colls = f"{scratch}/reports", f"{scratch}/collections"
    documents.publish_documents(_hours(spark), colls, "demand_by_hour")
    assert documents.load_report(spark, tables, colls, "demand_by_hour").count() == 2
    write_layer(_hours(spark, HOURS[:1]), f"{tables}/demand_by_hour")
    assert documents.load_report(spark, tables, colls, "demand_by_hour").count() == 1
    assert documents.load_report(spark, tables, colls, "demand_by_day").count() == 0


def test_publish_report_set_statuses(spark, scratch):
    tables, colls = f"{scratch}/reports", f"{scratch}/collections"
    write_layer(_hours(spark), f"{tables}/demand_by_hour")
    write_layer(spark.createDataFrame([], schemas.REPORTS["demand_by_day"]), f"{tables}/demand_by_day")
    documents.publish_documents(spark.createDataFrame([(0, 1, 2.0, "Lunes", False)], schemas.REPORTS["demand_by_day"]),
                                colls, "demand_by_day")
    got = {r["report_name"]: (r["status"], r["documents"]) for r in
           documents.publish_report_set(spark, tables, colls).collect()}
    assert got["demand_by_hour"] == ("published", 2)
    assert got["demand_by_day"] == ("skipped_empty", 0)
    assert got["revenue_by_zone"] == ("skipped_missing", 0)
    assert len(got) == 8
    assert documents.read_report_documents(spark, colls, "demand_by_day").count() == 1


def test_publish_report_set_needs_root(spark, scratch):
    with pytest.raises(FileNotFoundError):
        documents.publish_report_set(spark, f"{scratch}/nowhere", f"{scratch}/c")


def test_layer_read_names_missing_columns(spark, scratch):
    from tripworks.sources.tables import MissingColumnsError

    path = f"{scratch}/partial"
    write_layer(_hours(spark).drop("avg_fare"), path)
    with pytest.raises(MissingColumnsError) as err:
        read_layer(spark, path, schemas.REPORTS["demand_by_hour"], required=True)
    assert err.value.missing == ["avg_fare"]


def test_clear_when_empty_replaces_with_nothing(spark, scratch):
    documents.publish_documents(_hours(spark), scratch, "c")
    got = documents.publish_documents(_hours(spark, []), scratch, "c", clear_when_empty=True).first()
    assert got["documents"] == 0
    assert documents.read_documents(spark, scratch, "c", schemas.REPORTS["demand_by_hour"]).count() == 0


def test_partitioned_layer_round_trip(spark, scratch):
    path = f"{scratch}/by_hour"
    stats = write_layer(_hours(spark), path, partition_by=("hour_of_day",),
                        metrics={"fare_rows": F.count("avg_fare")})
    assert stats == {"rows": 2, "fare_rows": 1}
    back = spark.read.parquet(path)
    assert sorted(r["hour_of_day"] for r in back.collect()) == [0, 1]
    assert back.filter("hour_of_day = 1").count() == 1
