"""Jobs whose output is partly open, checked against brute force over the tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import _norm, duckdb_rows
from tests.murmur3 import bucket
from tripworks.operators.sampling import sample_size
from tripworks.plans import jobs

FOLDERS = ["tiny_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_ids_unique_and_readable(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = jobs.trip_ids(spark, source).collect()
    _, raw = duckdb_rows(source, "SELECT count(*) FROM yellow_trips")
    assert len(rows) == raw[0][0]
    assert len({r["trip_id"] for r in rows}) == len(rows)
    for r in rows[:2000]:
        parts = [p for p in (r["driver_id"], r["pickup_datetime"] and r["pickup_datetime"].strftime("%Y%m%d%H%M%S"))
                 if p is not None]
        prefix = "_".join(parts)
        rest = r["trip_id"][len(prefix) + 1:] if prefix else r["trip_id"]
        assert r["trip_id"].startswith(prefix) and rest.isdigit()


@pytest.mark.parametrize("folder", FOLDERS)
def test_hash_coordinates_match_plain_murmur3(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r["location_id"]: (r["longitude"], r["latitude"]) for r in jobs.hash_coordinates(spark, source).collect()}
    _, ids = duckdb_rows(source, "SELECT PULocationID FROM yellow_trips UNION SELECT DOLocationID FROM yellow_trips")
    assert set(got) == {i for (i,) in ids}
    for i, (lon, lat) in got.items():
        assert lon == -74.25 + bucket(i, "lon") / 1_000_000 * (-73.70 - -74.25)
        assert lat == 40.50 + bucket(i, "lat") / 1_000_000 * (40.92 - 40.50)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hashed_bronze_uses_imputed_points(spark, request, folder):
    source = request.getfixturevalue(folder)
    points = {r["location_id"]: (r["longitude"], r["latitude"]) for r in jobs.hash_coordinates(spark, source).collect()}
    bronze = jobs.bronze_trips_hashed(spark, source).collect()
    wanted = Counter(points.values())
    seen = Counter((r["pickup_longitude"], r["pickup_latitude"]) for r in bronze)
    assert set(seen) <= set(wanted)
    assert all(r["dropoff_longitude"] is not None for r in bronze)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_exact_and_drawn_from_source(spark, request, folder):
    source = request.getfixturevalue(folder)
    cols, raw = duckdb_rows(source, "SELECT * FROM yellow_trips")
    sample = Counter(tuple(_norm(v) for v in r) for r in jobs.sample_raw_trips(spark, source).collect())
    assert sum(sample.values()) == sample_size(len(raw), 0.05)
    available = Counter(tuple(_norm(v) for v in r) for r in raw)
    assert not (sample - available)
    again = Counter(tuple(_norm(v) for v in r) for r in jobs.sample_raw_trips(spark, source).collect())
    assert again == sample


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_rows_are_bronze_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    from tripworks.plans.expected_sql import BRONZE_TRIPS_SQL

    preview = jobs.preview_bronze(spark, source)
    cols, bronze = duckdb_rows(source, BRONZE_TRIPS_SQL)
    available = Counter(tuple(_norm(r[cols.index(c)]) for c in cols) for r in bronze)
    shown = Counter(tuple(_norm(r[c]) for c in cols) for r in preview.collect())
    assert sum(shown.values()) == 5 and not (shown - available)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_within_one_percent_of_rank(spark, request, folder):
    from tripworks.plans.expected_sql import SILVER_TRIPS_SQL

    source = request.getfixturevalue(folder)
    got = jobs.approx_trip_quantiles(spark, source).collect()
    cols, silver = duckdb_rows(source, SILVER_TRIPS_SQL)
    n = len(silver)
    assert len(got) == 15
    for r in got:
        values = sorted(row[cols.index(r["measure"])] for row in silver)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1, (r, n)
