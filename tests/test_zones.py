"""Zone assignment by prioritised boxes, against a brute-force check."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.operators import zones

# Invented boxes on a 1/64-degree grid: 3 and 9 nest inside 1 and 2 and
# outrank them; 4 and 5 overlap at equal priority; 6 has no priority.
BOXES = [
    (1, "one", 0.0, 10.0, 0.0, 10.0, 2),
    (2, "two", 8.0, 20.0, 0.0, 10.0, 2),
    (3, "three", 2.0, 4.0, 2.0, 4.0, 1),
    (4, "four", 0.0, 5.0, 20.0, 25.0, 2),
    (5, "five", 3.0, 8.0, 20.0, 25.0, 2),
    (6, "six", 10.0, 15.0, 20.0, 25.0, None),
    (7, "seven", 12.0, 18.0, 20.0, 25.0, 2),
    (9, "nine", 9.0, 9.5, 1.0, 2.0, 1),
]


def _boxes(spark, rows=BOXES):
    return spark.createDataFrame([(i, n, a / 64, b / 64, c / 64, d / 64, p) for i, n, a, b, c, d, p in rows],
                                 schemas.ZONE_BOXES)


def _expected(lon, lat, rows=BOXES):
    if lon is None or lat is None:
        return None
    hits = [(p is None, p or 0, i, n) for i, n, a, b, c, d, p in rows
            if a / 64 <= lon < b / 64 and c / 64 <= lat < d / 64]
    return min(hits)[2] if hits else None


def _assign(spark, points, cell=None, rows=BOXES):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "pid int, lon double, lat double")
    index = zones.ZoneIndex(_boxes(spark, rows), cell)
    out = zones.assign_zone(df, index, "lon", "lat", "zone").orderBy("pid").collect()
    return [(r["zone"], r["zone_id"]) for r in out]


def test_edges_priority_and_ties(spark):
    pts = [(0.0, 0.0), (10 / 64, 1 / 64), (8 / 64, 1 / 64), (2.5 / 64, 2.5 / 64), (4 / 64, 21 / 64),
           (12 / 64, 21 / 64), (11 / 64, 21 / 64), (30 / 64, 30 / 64), (None, 0.1), (9.2 / 64, 1.5 / 64)]
    got = _assign(spark, pts)
    assert got == [("one", 1), ("two", 2), ("one", 1), ("three", 3), ("four", 4), ("seven", 7), ("six", 6),
                   (zones.UNKNOWN_ZONE, None), (zones.UNKNOWN_ZONE, None), ("nine", 9)]


coords = st.one_of(st.none(), st.integers(-4, 84).map(lambda v: v / 256))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=40),
       st.sampled_from([0.5, 4.0, 2.0 ** -6, 2.0 ** -8, 2.0 ** -10, None]))
def test_grid_index_equals_brute_force(spark, points, cell):
    got = _assign(spark, points, cell)
    want = [_expected(x, y) for x, y in points]
    assert [z for _, z in got] == want
    assert len(got) == len(points)


def test_duplicate_rows_and_ids_all_kept(spark):
    df = spark.createDataFrame([("same", 1 / 64, 1 / 64)] * 3, "trip_id string, lon double, lat double")
    out = zones.assign_zone(df, zones.ZoneIndex(_boxes(spark)), "lon", "lat", "z")
    assert out.count() == 3


def test_location_zone_map_and_matches(spark):
    cents = spark.createDataFrame(
        [(1, "a", "b", 9.2 / 64, 1.5 / 64), (2, "a", "b", 40 / 64, 40 / 64), (3, "a", "b", 8.5 / 64, 1 / 64)],
        schemas.ZONE_CENTROIDS)
    mapped = {r["location_id"]: (r["zone_id"], r["zone_name"]) for r in
              zones.location_zone_map(cents, _boxes(spark)).collect()}
    assert mapped == {1: (9, "nine"), 2: (None, zones.UNKNOWN_ZONE), 3: (1, "one")}
    matches = sorted((r["location_id"], r["zone_id"] or 0) for r in
                     zones.centroid_zone_matches(cents, _boxes(spark)).collect())
    assert matches == [(1, 1), (1, 2), (1, 9), (2, 0), (3, 1), (3, 2)]


def test_conflicts_only_equal_priority_interiors(spark):
    got = {(r["zone_id_a"], r["zone_id_b"]): r["overlap_area"] for r in
           zones.zone_box_conflicts(_boxes(spark)).collect()}
    # 1/2 overlap 2x10 cells; 4/5 overlap 2x5; 6 (no priority) and 7 are not compared;
    # 3 and 9 are priority 1 and do not overlap each other.
    assert set(got) == {(1, 2), (4, 5)}
    assert abs(got[(1, 2)] - (2 / 64) * (10 / 64)) < 1e-15


def test_touching_boxes_do_not_conflict(spark):
    rows = [(1, "a", 0.0, 1.0, 0.0, 1.0, 2), (2, "b", 1.0, 2.0, 0.0, 1.0, 2)]
    assert zones.zone_box_conflicts(_boxes(spark, rows)).count() == 0


def test_gold_plan_does_not_shuffle_trips(spark):
    trips = spark.range(100).select((F.col("id") / 5000).alias("lon"), (F.col("id") / 4000).alias("lat"))
    out = zones.assign_zone(trips, zones.ZoneIndex(_boxes(spark)), "lon", "lat", "z")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan


def test_one_large_box_leaves_the_small_ones_on_their_fine_grid(spark):
    small = [(i, f"z{i}", i % 60 * 0.064, i % 60 * 0.064 + 0.05, i // 60 * 0.064, i // 60 * 0.064 + 0.05, 2)
             for i in range(3000)]
    large = (9999, "region", -75.0 * 32, 75.0 * 32, -75.0 * 32, 75.0 * 32, 3)
    before = zones.ZoneIndex(_boxes(spark, small))
    after = zones.ZoneIndex(_boxes(spark, [*small, large]))
    assert [g.side for g in before.grids] == [g.side for g in after.grids][:-1]
    assert max(r.n for g in after.grids for r in g.table.select(F.size("candidates").alias("n")).distinct().collect()) <= 9
    got = _assign(spark, [(0.001 / 64, 0.001 / 64), (0.055 / 64, 0.01 / 64)], rows=[*small, large])
    assert got == [("z0", 0), ("region", 9999)]
    points = spark.range(9).select((F.col("id") / 10).alias("lon"), (F.col("id") / 9).alias("lat"))
    plan = zones.assign_zone(points, after, "lon", "lat", "z")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_far_and_infinite_points_lie_in_no_zone(spark):
    far = [(-1e17, 0.0), (float("-inf"), 0.0), (0.0, float("inf")), (float("nan"), 0.0), (1e300, -1e300)]
    assert _assign(spark, far) == [(zones.UNKNOWN_ZONE, None)] * len(far)


def test_conflicts_between_boxes_of_different_size(spark):
    rows = [(1, "a", 0.0, 640.0, 0.0, 640.0, 2), (2, "b", 63.0, 65.0, 63.0, 65.0, 2), (3, "c", 700.0, 701.0, 0.0, 1.0, 2)]
    got = [(r.zone_id_a, r.zone_id_b) for r in zones.zone_box_conflicts(_boxes(spark, rows)).collect()]
    assert got == [(1, 2)]


def test_dimension_csv_reader(spark, scratch):
    from tripworks.sources.tables import scan_dimension_csv

    path = f"{scratch}/boxes.csv"
    with open(path, "w") as f:
        f.write("zone_id,zone_name,min_longitude,max_longitude,min_latitude,max_latitude,priority\n")
        f.write("1,Centro,-74.0,-73.9,40.7,40.8,2\n2,Aeropuerto,-73.8,-73.7,40.6,40.7,\n")
    got = scan_dimension_csv(spark, path, schemas.ZONE_BOXES).orderBy("zone_id").collect()
    assert [(r["zone_id"], r["priority"]) for r in got] == [(1, 2), (2, None)]


def test_settled_cells_agree_with_per_point_tests(spark):
    index = zones.ZoneIndex(_boxes(spark), 2.0 ** -9)
    assert index.grids[0].table.filter("settled").count() > index.grids[0].table.filter("NOT settled").count()
    points = [(x / 512, y / 512) for x in range(-8, 40 * 8, 7) for y in range(-8, 30 * 8, 5)]
    got = _assign(spark, points, cell=2.0 ** -9)
    assert [z for _, z in got] == [_expected(x, y) for x, y in points]


def test_settled_cells_on_all_sides_of_the_origin(spark):
    # The test boxes moved so that they straddle both the equator and the meridian.
    shifted = [(i, n, a - 16, b - 16, c - 12, d - 12, p) for i, n, a, b, c, d, p in BOXES]
    for cell in (2.0 ** -9, 2.0 ** -7, None):
        points = [(x / 256, y / 256) for x in range(-40, 40, 3) for y in range(-30, 30, 3)]
        got = _assign(spark, points, cell=cell, rows=shifted)
        assert [z for _, z in got] == [_expected(x, y, shifted) for x, y in points]
