"""Exact means and totals against ``decimal`` brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripworks.functions import exact

cents = st.integers(min_value=-50_000, max_value=500_000)


def _half_away(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(cents, min_size=1, max_size=60))
def test_mean_and_total_money(spark, amounts):
    fares = [c / 100 for c in amounts]
    df = spark.createDataFrame([(f,) for f in fares], "fare double").repartition(3)
    row = df.agg(
        exact.mean_money(F.sum(exact.cents(F.col("fare"))), F.count("fare")).alias("mean"),
        exact.money(F.sum(exact.cents(F.col("fare")))).alias("total"),
    ).first()
    total = sum(Decimal(c) for c in amounts) / 100
    assert row["total"] == float(total)
    assert row["mean"] == _half_away(total / len(amounts))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10_800), min_size=1, max_size=60))
def test_mean_minutes(spark, seconds):
    df = spark.createDataFrame([(s / 60,) for s in seconds], "minutes double")
    got = df.agg(exact.mean_minutes(F.sum(exact.whole_seconds(F.col("minutes"))), F.count("minutes"))).first()[0]
    assert got == _half_away(Decimal(sum(seconds)) / (60 * len(seconds)))


def test_half_cent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 200), (3, 200), (-1, 200), (-3, 200), (5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(exact.rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.01, 0.02, -0.01, -0.02, 0.01]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=9_999_999), min_size=1, max_size=60))
def test_mean_km_keeps_all_digits_of_converted_miles(spark, hundredths):
    km = [Decimal(m) / 100 * Decimal("1.60934") for m in hundredths]
    df = spark.createDataFrame([(float(k),) for k in km], "km double").repartition(3)
    got = df.agg(exact.mean_km(F.sum(exact.distance_units(F.col("km"))), F.count("km"))).first()[0]
    assert got == _half_away(sum(km) / len(km))


def test_junk_and_huge_totals_do_not_stop_a_sum(spark):
    # Made-up distances: one that rounds down only if every digit counts, and junk.
    df = spark.createDataFrame([(215.5549996,), (float("inf"),), (1e300,), (float("nan"),)], "km double")
    units = exact.distance_units(F.col("km"))
    assert df.agg(exact.mean_km(F.sum(units), F.count(units))).first()[0] == 215.55
    fares = spark.createDataFrame([(6e17,)] * 3, "fare double")
    assert fares.agg(exact.money(F.sum(exact.cents(F.col("fare"))))).first()[0] == 1.8e18
