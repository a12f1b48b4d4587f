"""Cleaning: null-key drop, range filter, rejection reasons, outliers."""

from __future__ import annotations

import datetime as dt

import pytest

from tripworks import schemas
from tripworks.operators import clean

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _bronze(spark, rows):
    cols = schemas.BRONZE.fieldNames()
    full = []
    for i, kw in enumerate(rows):
        base = dict(trip_id=f"t{i}", pickup_datetime=T0, dropoff_datetime=T0 + dt.timedelta(minutes=10),
                    pickup_longitude=-73.9, pickup_latitude=40.7, dropoff_longitude=-73.8, dropoff_latitude=40.6,
                    passenger_count=1.0, trip_distance_km=2.0, fare_amount=10.0, payment_type="app", driver_id="1")
        base.update(kw)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, schemas.BRONZE)


def _after(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_duration_bounds(spark):
    rows = [dict(dropoff_datetime=_after(s)) for s in (-60, 0, 1, 10800, 10801)]
    kept = {r["trip_id"] for r in clean.to_silver(_bronze(spark, rows)).collect()}
    assert kept == {"t2", "t3"}


def test_null_and_nan_keys_dropped_null_coordinates_kept(spark):
    nan = float("nan")
    rows = [dict(fare_amount=None), dict(fare_amount=nan), dict(trip_distance_km=nan), dict(pickup_datetime=None),
            dict(dropoff_datetime=None), dict(pickup_longitude=None, pickup_latitude=None, dropoff_longitude=None),
            dict(passenger_count=None)]
    df = _bronze(spark, rows)
    assert {r["trip_id"] for r in clean.drop_null_keys(df).collect()} == {"t5", "t6"}
    assert {r["trip_id"] for r in clean.to_silver(df).collect()} == {"t5"}


def test_passengers_cut_toward_zero(spark):
    rows = [dict(passenger_count=1.9), dict(passenger_count=0.5), dict(passenger_count=float("nan")),
            dict(passenger_count=1e12), dict(passenger_count=7.0)]
    got = {r["trip_id"]: r["passenger_count"] for r in clean.to_silver(_bronze(spark, rows)).collect()}
    assert got == {"t0": 1, "t4": 7}


def test_silver_schema(spark):
    assert clean.to_silver(_bronze(spark, [{}])).schema.simpleString() == schemas.SILVER.simpleString()


def test_rejection_reasons_in_rule_order(spark):
    rows = [dict(fare_amount=None, trip_distance_km=-1.0), dict(trip_distance_km=0.0, fare_amount=-1.0),
            dict(fare_amount=0.0, dropoff_datetime=T0), dict(dropoff_datetime=_after(10801), passenger_count=0.0),
            dict(passenger_count=None), dict(passenger_count=0.4), {}]
    bronze = _bronze(spark, rows)
    got = {r["trip_id"]: r["reason"] for r in clean.rejected_trips(bronze).collect()}
    assert got == {"t0": "missing_key", "t1": "distance", "t2": "fare", "t3": "duration",
                   "t4": "passengers", "t5": "passengers"}
    rejected = clean.rejected_trips(bronze)
    assert rejected.drop("reason").schema.simpleString() == bronze.schema.simpleString()
    assert rejected.count() + clean.to_silver(bronze).count() == bronze.count()
    assert rejected.filter("trip_id = 't5'").first()["passenger_count"] == 0.4


def test_outliers_are_a_subset_of_rejected(spark):
    rows = [dict(trip_distance_km=0.0), dict(fare_amount=-3.0), dict(passenger_count=0.0),
            dict(passenger_count=None), dict(fare_amount=float("nan")), dict(dropoff_datetime=T0), {}]
    bronze = _bronze(spark, rows)
    out = clean.outlier_candidates(bronze)
    assert out.columns == ["trip_distance_km", "fare_amount", "passenger_count"]
    assert out.count() == 3
    rejected = {r["trip_id"] for r in clean.rejected_trips(bronze).collect()}
    assert {"t0", "t1", "t2"} <= rejected


@pytest.mark.parametrize("legacy_fare, expected", [("12.50", 12.5), ("1e2", 100.0), ("$8.00", None)])
def test_text_bronze_is_typed(spark, legacy_fare, expected):
    row = ("t", "2016-06-01 10:00:00", "2016-06-01 10:20:00", -73.9, 40.7, -73.8, 40.6, " 2 ", 3.0,
           legacy_fare, "app", "VTS")
    df = spark.createDataFrame([row], schemas.BRONZE_TEXT)
    got = clean.to_silver(df).collect()
    if expected is None:
        assert got == []
    else:
        assert got[0]["fare_amount"] == expected and got[0]["passenger_count"] == 2
        assert got[0]["trip_duration_min"] == 20.0 and got[0]["hour_of_day"] == 10 and got[0]["day_of_week"] == 2
