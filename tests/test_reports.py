"""Reports and the figures derived from them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tripworks import schemas
from tripworks.operators import insights, reports

MONDAY = dt.datetime(2024, 1, 1)


def _gold(spark, rows):
    cols = schemas.GOLD.fieldNames()
    full = []
    for i, kw in enumerate(rows):
        base = dict(trip_id=f"t{i}", pickup_datetime=MONDAY, dropoff_datetime=MONDAY, pickup_longitude=None,
                    pickup_latitude=None, dropoff_longitude=None, dropoff_latitude=None, passenger_count=1,
                    trip_distance_km=1.0, fare_amount=10.0, payment_type="app", driver_id="1",
                    trip_duration_min=10.0, hour_of_day=8, day_of_week=0, pickup_zone="Z", pickup_zone_id=1,
                    dropoff_zone="Z", dropoff_zone_id=1)
        base.update(kw)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, schemas.GOLD)


def test_half_cent_mean_rounds_up(spark):
    got = reports.demand_by_hour(_gold(spark, [dict(fare_amount=1.00), dict(fare_amount=1.01)])).collect()
    assert [tuple(r) for r in got] == [(8, 2, 1.01)]


def test_schemas_and_order(spark):
    gold = _gold(spark, [dict(hour_of_day=h, day_of_week=h % 7) for h in (5, 3, 3, 9)])
    for name in schemas.REPORT_NAMES:
        assert reports.report(gold, name).schema.simpleString() == schemas.REPORTS[name].simpleString(), name
    assert [r["hour_of_day"] for r in reports.demand_by_hour(gold).collect()] == [3, 5, 9]


def test_top_zones_break_ties_by_name(spark):
    names = [f"zone_{c}" for c in "kjihgfedcba"]
    got = reports.top_zones_origin(_gold(spark, [dict(pickup_zone=n) for n in names])).collect()
    assert [r["pickup_zone"] for r in got] == sorted(names)[:10]


def test_shared_pass_equals_single_reports(spark):
    rows = [dict(hour_of_day=h % 24, day_of_week=h % 7, pickup_zone=f"p{h % 5}", dropoff_zone=f"d{h % 3}",
                 payment_type=("tarjeta", "efectivo", "app")[h % 3], fare_amount=3.0 + h / 100,
                 trip_duration_min=(60 + h) / 60, trip_distance_km=0.3 * h) for h in range(60)]
    gold = _gold(spark, rows)
    shared = reports.standard_reports(gold)
    for name in schemas.REPORT_NAMES:
        assert shared[name].collect() == reports.report(gold, name).collect(), name
    assert sum(r["trips"] for r in shared["demand_by_hour"].collect()) == 60


def test_overview_uses_unweighted_hourly_mean(spark):
    gold = _gold(spark, [dict(hour_of_day=1, trip_duration_min=10.0)] +
                 [dict(hour_of_day=2, trip_duration_min=20.0)] * 3)
    r = reports.standard_reports(gold)
    got = insights.overview_kpis(r["demand_by_hour"], r["revenue_by_payment_type"],
                                 r["avg_duration_by_hour"], r["revenue_by_zone"]).first()
    assert got["avg_duration"] == 15.0 and got["total_trips"] == 4 and got["zones_count"] == 1
    assert got["total_revenue"] == 40.0


def test_overview_empty_gives_no_row(spark):
    r = reports.standard_reports(_gold(spark, [{}]).limit(0))
    got = insights.overview_kpis(r["demand_by_hour"], r["revenue_by_payment_type"],
                                 r["avg_duration_by_hour"], r["revenue_by_zone"])
    assert got.count() == 0


def test_peak_hour_tie_takes_earliest(spark):
    by_hour = reports.demand_by_hour(_gold(spark, [dict(hour_of_day=18), dict(hour_of_day=8)]))
    assert tuple(insights.peak_hour(by_hour).first()) == (8, 1)


def test_marker_radius_scales_to_kept_zones(spark):
    rows = [dict(pickup_zone="a")] * 50 + [dict(pickup_zone="b")] * 100 + [dict(pickup_zone="Desconocida")] * 500
    by_zone = reports.revenue_by_zone(_gold(spark, rows))
    points = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0), ("c", 5.0, 6.0)], schemas.ZONE_POINTS)
    got = {r["pickup_zone"]: r["radius"] for r in insights.zone_markers(by_zone, points).collect()}
    assert got == {"a": 24.0, "b": 40.0}


def test_payment_share_and_split(spark):
    gold = _gold(spark, [dict(payment_type="tarjeta", fare_amount=30.0, day_of_week=5),
                         dict(payment_type="app", fare_amount=10.0)])
    shares = {r["payment_type"]: r["share"] for r in
              insights.payment_share(reports.revenue_by_payment_type(gold)).collect()}
    assert shares == {"tarjeta": 0.75, "app": 0.25}
    split = insights.weekday_weekend_split(reports.demand_by_day(gold)).first()
    assert tuple(split) == (1, 1)


def test_airport_trip_counted_once(spark):
    boxes = spark.createDataFrame([(1, "air", 0.0, 1.0, 0.0, 1.0, 1), (2, "city", 0.0, 1.0, 0.0, 1.0, 2)],
                                  schemas.ZONE_BOXES)
    gold = _gold(spark, [dict(pickup_zone_id=1, dropoff_zone_id=1, trip_duration_min=30.0), dict(pickup_zone_id=2, dropoff_zone_id=2, trip_duration_min=10.0)])
    got = {r["trip_group"]: (r["trips"], r["avg_duration_min"]) for r in
           insights.airport_vs_average(gold, boxes).collect()}
    assert got == {"airport": (1, 30.0), "all": (2, 20.0)}


def test_reports_do_not_depend_on_partitioning(spark):
    rows = [dict(hour_of_day=h % 24, pickup_zone=f"p{h % 7}", payment_type=("tarjeta", "app")[h % 2],
                 fare_amount=round(2.05 + (h * 37 % 1000) / 100, 2), trip_duration_min=(30 + h * 13 % 600) / 60,
                 trip_distance_km=(h * 7919 % 1000) * 0.0160934) for h in range(400)]
    gold = _gold(spark, rows)
    for name in schemas.REPORT_NAMES:
        base = reports.report(gold, name).collect()
        assert reports.report(gold.repartition(7), name).collect() == base, name
        assert reports.report(gold.coalesce(1), name).collect() == base, name


def test_overview_from_partials_equals_overview_from_reports(spark):
    rows = [dict(hour_of_day=h % 5, pickup_zone=f"p{h % 3}", payment_type=("tarjeta", "app")[h % 2],
                 fare_amount=1.0 + h * 0.37, trip_duration_min=(60 + 7 * h) / 60) for h in range(50)]
    gold = _gold(spark, rows)
    r = reports.standard_reports(gold)
    from_reports = insights.overview_kpis(r["demand_by_hour"], r["revenue_by_payment_type"],
                                          r["avg_duration_by_hour"], r["revenue_by_zone"]).collect()
    assert insights.overview_kpis_from_partials(reports.report_partials(gold)).collect() == from_reports


def test_fine_first_rollup_equals_grouping_sets(spark):
    rows = [dict(hour_of_day=h % 24, day_of_week=h % 7, pickup_zone=f"p{h % 5}", dropoff_zone=f"d{h % 4}",
                 payment_type=("tarjeta", "efectivo", "app")[h % 3], fare_amount=2.5 + h / 100,
                 trip_duration_min=(90 + h) / 60, trip_distance_km=0.7 * h) for h in range(120)]
    gold = _gold(spark, rows)
    direct = Counter(tuple(r) for r in reports.report_partials(gold).collect())
    rolled = Counter(tuple(r) for r in reports.report_partials(gold, fine_first=True).collect())
    assert direct == rolled and sum(direct.values()) == 24 + 7 + 5 + 4 + 3
