"""Column expressions: text readers, codes, identifiers, hashing, time and rounding."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.murmur3 import bucket
from tripworks.functions import codes, exact, geo, keys, text, timeparts


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("12.5", 12.5), (" 2 ", 2.0), ("1e2", 100.0), ("-5.15", -5.15), ("+3", 3.0), (".5", 0.5),
        ("12,50", None), ("$8.00", None), ("N/A", None), ("", None), ("x", None), ("--", None),
        ("Infinity", None), ("1.5d", None), (None, None),
    ],
)
def test_read_number(spark, raw, expected):
    assert _one(spark, text.read_number(F.col("t")), [(raw,)], "t string") == [expected]


def test_read_number_nan(spark):
    (value,) = _one(spark, text.read_number(F.col("t")), [(" NaN ",)], "t string")
    assert math.isnan(value)


@pytest.mark.parametrize(
    "raw, expected",
    [("1", 1), (" 2 ", 2), ("-3", -3), ("1.0", None), ("1.5", None), ("NA", None), ("", None),
     ("99999999999", None), (None, None)],
)
def test_read_whole_number(spark, raw, expected):
    assert _one(spark, text.read_whole_number(F.col("t")), [(raw,)], "t string") == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2016-06-14 14:56:58", dt.datetime(2016, 6, 14, 14, 56, 58)),
        ("2016-06-14T14:56:58", dt.datetime(2016, 6, 14, 14, 56, 58)),
        (" 2016-06-14 17:29:11.9", dt.datetime(2016, 6, 14, 17, 29, 11, 900000)),
        ("06/29/2016 01:02", None), ("0000-00-00 00:00:00", None), ("NULL", None), ("", None),
        ("2016-02-30 10:00:00", None), (None, None),
    ],
)
def test_read_time(spark, raw, expected):
    assert _one(spark, text.read_time(F.col("t")), [(raw,)], "t string") == [expected]


def test_payment_labels(spark):
    rows = [(1.0,), (2.0,), (3.0,), (6.0,), (0.0,), (None,), (7.0,)]
    got = _one(spark, codes.payment_label(F.col("c")), rows, "c double")
    assert got == ["tarjeta", "efectivo", "app", "app", "app", "app", "app"]


def test_payment_labels_from_text(spark):
    rows = [("1",), ("1.0",), (" 2 ",), ("CRD",), ("CSH",), ("",), (None,), ("3",)]
    got = _one(spark, codes.payment_label_from_text(F.col("c")), rows, "c string")
    assert got == ["tarjeta", "tarjeta", "efectivo", "app", "app", "app", "app", "app"]


def test_day_labels(spark):
    rows = [(0,), (5,), (6,), (None,), (9,)]
    names = _one(spark, codes.day_name(F.col("d")), rows, "d int")
    weekend = _one(spark, codes.is_weekend(F.col("d")), rows, "d int")
    assert names == ["Lunes", "Sabado", "Domingo", None, None]
    assert weekend == [False, True, True, False, True]


def test_trip_id_layout(spark):
    rows = [("2", dt.datetime(2024, 1, 1, 8, 5, 9), 7), (None, dt.datetime(2024, 1, 1, 8, 5, 9), 7), ("1", None, 3)]
    got = _one(spark, keys.trip_id(F.col("v"), F.col("p"), F.col("n")), rows, "v string, p timestamp, n long")
    assert got == ["2_20240101080509_7", "20240101080509_7", "1_3"]


@pytest.mark.parametrize("location_id", [1, 132, 264, 265, None, 7, 99])
def test_hash_buckets_match_plain_murmur3(spark, location_id):
    got = spark.createDataFrame([(location_id,)], "i int").select(
        geo.hash_bucket(F.col("i"), "lon").alias("lon"), geo.hash_bucket(F.col("i"), "lat").alias("lat")
    ).first()
    assert (got["lon"], got["lat"]) == (bucket(location_id, "lon"), bucket(location_id, "lat"))


def test_hash_bucket_examples(spark):
    got = spark.createDataFrame([(1,), (132,), (None,)], "i int").select(
        geo.hash_bucket(F.col("i"), "lon"), geo.hash_bucket(F.col("i"), "lat")
    ).collect()
    assert [tuple(r) for r in got] == [(493151, 684692), (212789, 82974), (42, 42)]


def test_duration_cuts_each_time_to_its_second(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    end = dt.datetime(2024, 1, 1, 0, 0, 1, 100000)
    got = _one(spark, timeparts.duration_minutes(F.col("a"), F.col("b")), [(start, end)], "a timestamp, b timestamp")
    assert got == [1 / 60]


def test_time_parts(spark):
    rows = [(dt.datetime(2024, 1, 1, 13),), (dt.datetime(2024, 1, 6),), (dt.datetime(2024, 1, 7, 23),)]
    hours = _one(spark, timeparts.hour_of_day(F.col("t")), rows, "t timestamp")
    days = _one(spark, timeparts.day_of_week(F.col("t")), rows, "t timestamp")
    assert hours == [13, 0, 23] and days == [0, 5, 6]


@pytest.mark.parametrize(
    "num, den, expected",
    [(101, 100, 1.01), (201, 200, 1.01), (1, 200, 0.01), (-1, 200, -0.01), (3, 2 * 100, 0.02),
     (1005, 1000, 1.01), (2, 3, 0.67), (0, 5, 0.0), (5, 0, None)],
)
def test_rounded_ratio_is_half_away_from_zero(spark, num, den, expected):
    got = _one(spark, exact.rounded_ratio(F.col("n"), F.col("d")), [(num, den)], "n long, d long")
    assert got == [expected]


def test_mean_money_of_one_and_one_cent_more(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "fare double")
    got = df.agg(exact.mean_money(F.sum(exact.cents(F.col("fare"))), F.count("fare"))).first()[0]
    assert got == 1.01
