"""Forecasts, shared rides and taxi stands."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duckdb_rows, spark_rows
from tripworks import schemas
from tripworks.operators import forecast, movement, stands
from tripworks.plans import flows, jobs
from tripworks.plans.expected_sql import EXPECTED_SQL

FIRST = date(2026, 3, 25)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_forecast_beats_the_mean_of_three_weeks(spark, request, folder):
    gold = flows.gold(spark, request.getfixturevalue(folder)).select("pickup_zone", "pickup_datetime")
    hours = Counter((r[0], r[1]) for r in gold.select("pickup_zone", F.unix_seconds(F.date_trunc("hour", "pickup_datetime"))).collect())
    start = int(datetime.fromisoformat(f"{FIRST}T00:00:00+00:00").timestamp())
    result = forecast.forecast_week(gold, FIRST)
    found = {(r[0], r[1]): (r[2], r[3]) for r in result.select("pickup_zone", F.unix_seconds("hour_start"), "forecast_trips", "trips").collect()}
    zones = {zone for zone, hour in hours if hour < start}
    assert set(found) == {(zone, start + 3600 * i) for zone in zones for i in range(168)} and result.count() == len(found)
    assert all(found[key][1] == hours[key] and found[key][0] >= 0 for key in found)
    plain = {(zone, hour): sum(hours[zone, hour - 604800 * w] for w in (1, 2, 3)) / 3 for zone, hour in found}
    assert sum((f - n) ** 2 for f, n in found.values()) <= sum((plain[key] - found[key][1]) ** 2 for key in found)
    earlier = forecast.forecast_week(gold.where(F.unix_seconds("pickup_datetime") < start), FIRST)
    assert {(r[0], r[1]): r[2] for r in earlier.select("pickup_zone", F.unix_seconds("hour_start"), "forecast_trips").collect()} == {
        key: f for key, (f, _) in found.items()
    }


def test_forecast_without_recent_trips(spark):
    assert forecast.forecast_week(spark.createDataFrame([], schemas.GOLD), FIRST).count() == 0
    old = spark.sql("SELECT 'A' AS pickup_zone, TIMESTAMP '2020-01-01 00:00:00' AS pickup_datetime")
    assert {(r.forecast_trips, r.trips) for r in forecast.forecast_week(old, FIRST).collect()} == {(0.0, 0)}


def most_pairs(times: tuple[int, ...], limit: int) -> int:
    """The largest number of pairs, by trying every partner of the first trip."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    paired = [1 + most_pairs(rest[:i] + rest[i + 1 :], limit) for i, t in enumerate(rest) if t - first <= limit]
    return max([most_pairs(rest, limit), *paired])


def test_shared_rides_are_the_most_possible(spark):
    # Made-up pickup minutes; 55 to 70 cross an hour.
    groups = {0.0: (0, 4, 8), 1.0: (0, 4, 8, 12), 2.0: (0, 6, 12), 3.0: (50, 55, 59, 61, 66, 70, 130), 4.0: (3, 3, 3, 9), 5.0: (58, 180, 184)}
    at = lambda m: datetime(2026, 3, 1) + timedelta(minutes=m)
    rows = [(f"{p}-{i}", at(m), p, 0.0, p, 1.0, 1, float(i), f"zone {p}", "B") for p, times in groups.items() for i, m in enumerate(times)]
    rows += [("again", *rows[0][1:]), ("full", *rows[0][1:6], 3, 9.0, *rows[0][8:]), ("lost", at(1), None, *rows[0][3:])]
    columns = "trip_id string, pickup_datetime timestamp, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    columns += "dropoff_latitude double, passenger_count int, fare_amount double, pickup_zone string, dropoff_zone string"
    for minutes in (0, 4, 5, 60):
        found = {r.pickup_zone: (r.trips, r.shared_rides) for r in movement.shareable_trips(spark.createDataFrame(rows, columns), minutes).collect()}
        assert found == {f"zone {p}": (len(times), most_pairs(times, minutes)) for p, times in groups.items()}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_shared_rides_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert diff(spark_rows(jobs.shareable_trips(spark, source)), duckdb_rows(source, EXPECTED_SQL["shareable_trips"])) is None


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    return math.hypot((a[0] - b[0]) * 84.3, (a[1] - b[1]) * 111.2)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_stands_are_near_their_pickups(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = jobs.taxi_stands(spark, source).collect()
    trips = flows.silver_legacy(spark, source).select("pickup_longitude", "pickup_latitude").dropna().collect()
    points = [(x, y) for x, y in trips if -74.25 <= x < -73.70 and 40.50 <= y < 40.92]
    places = [(s.longitude, s.latitude) for s in found]
    nearest = [min(range(len(places)), key=lambda i: km(places[i], p)) for p in points]
    assert [s.stand for s in found] == list(range(1, 21)) and sum(s.pickups for s in found) == len(points)
    assert [s.pickups for s in found] == sorted((s.pickups for s in found), reverse=True)
    for i, stand in enumerate(found):
        own = [p for p, n in zip(points, nearest, strict=True) if n == i]
        assert len(own) == stand.pickups
        assert km(places[i], (sum(x for x, _ in own) / len(own), sum(y for _, y in own) / len(own))) < 0.01
        assert stand.mean_distance_km == pytest.approx(sum(km(places[i], p) for p in own) / len(own), abs=1e-6)
    cells = Counter((math.floor(round(x * 1e6) / 1e4), math.floor(round(y * 1e6) / 1e4)) for x, y in points)
    centres = [((x + 0.5) / 100, (y + 0.5) / 100) for (x, y), _ in cells.most_common(20)]
    error = lambda at: sum(min(km(c, p) for c in at) ** 2 for p in points)
    assert error(places) <= error(centres)
    assert jobs.taxi_stands(spark, source).collect() == found


def test_stands_of_few_points(spark):
    points = [(-74.0, 40.7)] * 3 + [(-73.9, 40.8)] * 2 + [(-73.9001, 40.8), (0.0, 0.0), (None, None)]
    trips = spark.createDataFrame(points, "pickup_longitude double, pickup_latitude double")
    found = [(s.longitude, s.latitude, s.pickups, s.mean_distance_km) for s in stands.taxi_stands(trips, 5).collect()]
    assert found == [(-74.0, 40.7, 3, 0.0), (-73.9, 40.8, 2, 0.0), (-73.9001, 40.8, 1, 0.0)]
    assert [s.pickups for s in stands.taxi_stands(trips, 3).collect()] == [3, 2, 1]
    assert [s.pickups for s in stands.taxi_stands(trips, 2).collect()] == [3, 3]
    assert stands.taxi_stands(trips.limit(0)).collect() == []
