"""Conforming raw trips: renames, coordinates, bronze columns."""

from __future__ import annotations

import datetime as dt

import pytest

from tripworks import schemas
from tripworks.operators import conform
from tripworks.sources.tables import MissingColumnsError

T0 = dt.datetime(2024, 1, 1, 8, 5, 9)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.YELLOW_TRIPS)


def _row(**kw):
    base = dict(VendorID=2, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
                passenger_count=1.0, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N",
                PULocationID=1, DOLocationID=2, payment_type=1, fare_amount=10.0, tip_amount=0.0,
                tolls_amount=0.0, total_amount=10.0)
    base.update(kw)
    return tuple(base[f] for f in schemas.YELLOW_TRIPS.fieldNames())


@pytest.fixture
def centroids(spark):
    return spark.createDataFrame([(1, "a", "b", -73.9, 40.7), (2, "c", "d", -73.8, 40.6)], schemas.ZONE_CENTROIDS)


def test_adapt_columns_renames_present_and_skips_absent(spark):
    df = _raw(spark, [_row()]).drop("payment_type")
    out = conform.adapt_columns(df)
    assert "payment_type_code" not in out.columns and "payment_type" not in out.columns
    assert {"driver_id", "pickup_datetime", "dropoff_datetime", "trip_distance_miles", "RatecodeID"} <= set(out.columns)


def test_lookup_centroids_keeps_unmatched_rows(spark, centroids):
    df = _raw(spark, [_row(PULocationID=264, DOLocationID=2), _row(PULocationID=1, DOLocationID=265)])
    got = conform.lookup_centroids(df, centroids).orderBy("PULocationID").collect()
    assert got[0]["pickup_longitude"] == -73.9 and got[0]["dropoff_longitude"] is None
    assert got[1]["pickup_longitude"] is None and got[1]["dropoff_latitude"] == 40.6


def test_resolve_coordinates_four_branches(spark, centroids):
    with_points = spark.createDataFrame([(1.0, 2.0, 3)], "pickup_longitude double, pickup_latitude double, x int")
    assert conform.resolve_coordinates(with_points, centroids).collect() == with_points.collect()

    ids = _raw(spark, [_row(PULocationID=1, DOLocationID=1)])
    looked = conform.resolve_coordinates(ids, centroids).first()
    assert (looked["pickup_longitude"], looked["dropoff_latitude"]) == (-73.9, 40.7)

    hashed = conform.resolve_coordinates(ids, None).first()
    assert hashed["pickup_longitude"] == hashed["dropoff_longitude"]
    assert -74.25 <= hashed["pickup_longitude"] < -73.70 and 40.50 <= hashed["pickup_latitude"] < 40.92

    no_ids = ids.drop("DOLocationID")
    assert conform.resolve_coordinates(no_ids, centroids).columns == no_ids.columns


def test_hashed_point_for_id_one(spark):
    ids = _raw(spark, [_row(PULocationID=1, DOLocationID=1)])
    got = conform.hash_coordinates(ids).first()
    assert got["pickup_longitude"] == pytest.approx(-74.25 + 493151 / 1e6 * 0.55)
    assert got["pickup_latitude"] == pytest.approx(40.50 + 684692 / 1e6 * 0.42)


def test_bronze_columns_and_values(spark, centroids):
    rows = [_row(), _row(VendorID=None, payment_type=None), _row(payment_type=0), _row(trip_distance=None)]
    bronze = conform.to_bronze(_raw(spark, rows), centroids)
    assert bronze.schema.simpleString() == schemas.BRONZE.simpleString()
    got = bronze.collect()
    assert got[0]["trip_id"].startswith("2_20240101080509_")
    assert got[1]["trip_id"].startswith("20240101080509_") and got[1]["driver_id"] is None
    assert [r["payment_type"] for r in got] == ["tarjeta", "app", "app", "tarjeta"]
    assert got[0]["trip_distance_km"] == 1.60934 and got[3]["trip_distance_km"] is None
    assert len({r["trip_id"] for r in got}) == 4


def test_trip_ids_unique_for_repeated_rows(spark, centroids):
    raw = _raw(spark, [_row()] * 50).repartition(7)
    ids = [r["trip_id"] for r in conform.to_bronze(raw, centroids).collect()]
    assert len(set(ids)) == 50


def test_bronze_names_missing_columns_up_front(spark, centroids):
    raw = _raw(spark, [_row()]).drop("fare_amount", "tpep_dropoff_datetime")
    with pytest.raises(MissingColumnsError) as err:
        conform.to_bronze(raw, centroids)
    assert err.value.missing == ["dropoff_datetime", "fare_amount"]


def test_legacy_bronze_keeps_text(spark):
    # Made-up legacy export rows with the kinds of damage the real export has.
    rows = [(" VTS", "2016-06-01 10:00:00", "2016-06-01 10:10:00", " 2 ", "12,50", -73.9, 40.7, -73.8, 40.6, "N", "CRD", "$8.00"),
            ("CMT", "06/29/2016 01:02", "x", "1.0", "1e2", None, None, None, None, None, " 2 ", "9.5")]
    raw = spark.createDataFrame(rows, schemas.LEGACY_TRIPS)
    got = conform.to_bronze_text(raw).collect()
    assert got[0]["trip_id"].startswith(" VTS_20160601100000_")
    assert got[0]["passenger_count"] == " 2 " and got[0]["fare_amount"] == "$8.00"
    assert got[0]["trip_distance_km"] is None and got[0]["payment_type"] == "app"
    assert got[1]["trip_id"].startswith("CMT_") and got[1]["trip_id"].count("_") == 1
    assert got[1]["trip_distance_km"] == pytest.approx(160.934) and got[1]["payment_type"] == "efectivo"


def test_coerce_types(spark):
    rows = [("VTS", "2016-06-01T10:00:00", "0000-00-00 00:00:00", "1.5", "NaN", 1.0, 2.0, 3.0, 4.0, "Y", "1", "x")]
    out = conform.coerce_types(conform.adapt_columns(spark.createDataFrame(rows, schemas.LEGACY_TRIPS))).first()
    assert out["pickup_datetime"] == dt.datetime(2016, 6, 1, 10) and out["dropoff_datetime"] is None
    assert out["passenger_count"] is None and out["fare_amount"] is None
    assert out["trip_distance_miles"] != out["trip_distance_miles"]
    assert out["payment_type_code"] == "1"


def test_project_layer_keeps_order_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    assert conform.project_layer(df, ["a", "zz", "c"]).columns == ["a", "c"]
