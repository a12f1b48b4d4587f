"""Headline figures and views derived from reports or gold trips.

Report-level inputs are small (one row per hour, day, zone or payment
label), so whole-table windows over them touch at most a dimension's worth
of rows.  Gold-level breakdowns are ordinary group-bys with map-side
partial aggregation, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.functions import exact
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.operators.reports import summarize
from tripworks.operators.zones import UNKNOWN_ZONE


def _top(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n is not None else ordered


def peak_hour(by_hour: DataFrame) -> DataFrame:
    """The hour with the most trips; the earliest hour wins a tie."""
    return _top(by_hour, 1, F.col("trips").desc(), F.col("hour_of_day").asc()).select(
        "hour_of_day", "trips"
    )


def busiest_day(by_day: DataFrame) -> DataFrame:
    """The weekday with the most trips; the lowest day wins a tie."""
    return _top(by_day, 1, F.col("trips").desc(), F.col("day_of_week").asc()).select(
        "day_of_week", "day_name", "trips"
    )


def top_revenue_zones(by_zone: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the highest rounded total fare."""
    return _top(by_zone, n, F.col("total_fare").desc(), F.col("pickup_zone").asc()).select(
        "pickup_zone", "total_fare", "avg_fare", "trips"
    )


def longest_duration_zones(by_zone_duration: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the longest rounded average duration."""
    return _top(
        by_zone_duration, n, F.col("avg_duration_min").desc(), F.col("pickup_zone").asc()
    ).select("pickup_zone", "avg_duration_min", "avg_distance_km", "trips")


def _hundredths(value: Column) -> Column:
    """A two-decimal double as an exact integer count of hundredths."""
    return F.round(value * F.lit(100.0)).cast("long")


def _overview(rows: DataFrame, trips_of: Column, revenue_of: Column, duration_of: Column, zone_of: Column) -> DataFrame:
    """The four headline figures from report rows, in one aggregation.

    ``*_of`` select the rows each figure reads: hourly demand rows for the
    trip total, payment rows for revenue, hourly duration rows for the mean
    duration and pickup-zone rows for the zone count.
    """
    duration_h = _hundredths(F.col("avg_duration_min"))
    agg = rows.agg(
        F.count(F.when(trips_of, 1)).alias("_hours"),
        F.sum(F.when(trips_of, F.col("trips"))).alias("total_trips"),
        F.sum(F.when(revenue_of, _hundredths(F.col("total_fare")))).alias("_revenue_h"),
        F.sum(F.when(duration_of, duration_h)).alias("_duration_h"),
        F.count(F.when(duration_of, duration_h)).alias("_duration_n"),
        F.count_distinct(F.when(zone_of, F.col("pickup_zone"))).alias("zones_count"),
    )
    return agg.filter(F.col("_hours") > 0).select(
        F.col("total_trips").cast("long").alias("total_trips"),
        F.coalesce(F.col("_revenue_h").cast("double") / F.lit(100.0), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(
            F.col("_duration_h").cast("double") / (F.lit(100.0) * F.col("_duration_n")), F.lit(0.0)
        ).alias("avg_duration"),
        F.col("zones_count").cast("long").alias("zones_count"),
    )


def overview_kpis(
    by_hour: DataFrame, by_payment: DataFrame, by_hour_duration: DataFrame, by_zone: DataFrame
) -> DataFrame:
    """Headline figures computed from four reports, not from trips.

    * ``total_trips``: sum of trips per hour;
    * ``total_revenue``: sum of the rounded per-payment totals;
    * ``avg_duration``: the *unweighted* mean of the rounded hourly mean
      durations, one value per hour, not a mean over trips;
    * ``zones_count``: distinct pickup zones, the unknown zone included.

    No row when the hourly demand report is empty; another empty report
    gives 0.  Sums of rounded values are taken exactly in hundredths.
    """
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        cols = {"trips": "long", "total_fare": "double", "avg_duration_min": "double", "pickup_zone": "string"}
        return df.select(F.lit(kind).alias("_kind"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()
        ])

    rows = (tagged(by_hour, "trips").unionByName(tagged(by_payment, "revenue"))
            .unionByName(tagged(by_hour_duration, "duration")).unionByName(tagged(by_zone, "zone")))
    kind = F.col("_kind")
    return _overview(rows, kind == "trips", kind == "revenue", kind == "duration", kind == "zone")


def overview_kpis_from_partials(partials: DataFrame) -> DataFrame:
    """:func:`overview_kpis` over the shared report partial sums, in one plan.

    Each partial row is finished into its report row (the same rounding as
    the stored reports), and one conditional aggregation reads the hourly,
    payment and pickup-zone rows, so gold is scanned once.
    """
    from tripworks.operators.reports import final_columns

    finished = partials.select(
        "_set", *final_columns(("pickup_zone",), ("pickup_zone", "trips", "total_fare", "avg_duration_min"))
    )
    kind = F.col("_set")
    return _overview(finished, kind == "hour_of_day", kind == "payment_type", kind == "hour_of_day",
                     kind == "pickup_zone")


def weekday_weekend_split(by_day: DataFrame) -> DataFrame:
    """Trips on weekdays and on weekends; an empty side gives 0."""
    return by_day.agg(
        F.coalesce(F.sum(F.when(~F.col("is_weekend"), F.col("trips"))), F.lit(0)).cast("long").alias("weekday_trips"),
        F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col("trips"))), F.lit(0)).cast("long").alias("weekend_trips"),
    )


def zone_markers(by_zone: DataFrame, points: DataFrame) -> DataFrame:
    """Revenue per pickup zone placed at its display point, with a radius.

    Zones without a point (the unknown zone among them) are dropped; the
    radius is ``8 + 32 * trips / max(m, 1)`` with ``m`` the most trips among
    the kept zones.  One row per zone, so the whole-table window is small.
    """
    located = by_zone.join(bounded_broadcast(points.select("pickup_zone", "lon", "lat")), "pickup_zone", "inner")
    most = F.max("trips").over(Window.partitionBy())
    return located.select(
        "pickup_zone", "trips", "total_fare", "avg_fare", "lon", "lat",
        (F.lit(8.0) + F.lit(32.0) * F.col("trips") / F.greatest(most, F.lit(1))).alias("radius"),
    )


def payment_share(by_payment: DataFrame) -> DataFrame:
    """Each payment label's share of total revenue; null when the total is 0."""
    total_h = F.sum(_hundredths(F.col("total_fare"))).over(Window.partitionBy())
    return by_payment.select(
        "payment_type",
        "total_fare",
        F.try_divide(F.col("total_fare"), total_h.cast("double") / F.lit(100.0)).alias("share"),
    )


def airport_vs_average(gold: DataFrame, boxes: DataFrame, airport_priority: int = 1) -> DataFrame:
    """Mean duration, distance and fare of trips touching an airport zone vs all trips.

    Airport zones are the boxes of ``airport_priority``.  A trip touching two
    airports counts once.  Both groups come from a single aggregation.
    """
    airports = bounded_broadcast(
        boxes.filter(F.col("priority") == airport_priority).select(F.col("zone_id").alias("_airport_id")).distinct()
    )
    flagged = gold
    for side in ("pickup", "dropoff"):
        ids = airports.select(F.col("_airport_id").alias(f"_{side}_airport"))
        flagged = flagged.join(ids, flagged[f"{side}_zone_id"] == ids[f"_{side}_airport"], "left")
    is_airport = F.col("_pickup_airport").isNotNull() | F.col("_dropoff_airport").isNotNull()
    grouped = flagged.withColumn(
        "_groups",
        F.when(is_airport, F.array(F.lit("airport"), F.lit("all"))).otherwise(F.array(F.lit("all"))),
    ).withColumn("trip_group", F.explode("_groups"))
    return summarize(
        grouped, ("trip_group",),
        ("trip_group", "trips", "avg_duration_min", "avg_distance_km", "avg_fare"),
    )


def revenue_by_zone_weekday(gold: DataFrame) -> DataFrame:
    return summarize(gold, ("pickup_zone", "day_of_week"),
                     ("pickup_zone", "day_of_week", "trips", "total_fare", "avg_fare"))


def od_zone_matrix(gold: DataFrame) -> DataFrame:
    return summarize(gold, ("pickup_zone", "dropoff_zone"),
                     ("pickup_zone", "dropoff_zone", "trips", "total_fare", "avg_duration_min"))


def hourly_zone_demand(gold: DataFrame) -> DataFrame:
    return summarize(gold, ("pickup_zone", "hour_of_day"), ("pickup_zone", "hour_of_day", "trips", "avg_fare"))


def day_hour_demand(gold: DataFrame) -> DataFrame:
    return summarize(gold, ("day_of_week", "hour_of_day"), ("day_of_week", "hour_of_day", "trips", "avg_fare"))


def driver_summary(gold: DataFrame) -> DataFrame:
    return summarize(gold, ("driver_id",),
                     ("driver_id", "trips", "total_fare", "avg_fare", "avg_duration_min", "avg_distance_km"))


def unknown_zone_rate(gold: DataFrame) -> DataFrame:
    """Per side, trips whose zone is unknown, and how many of them lack a point."""
    sums = []
    for side in ("pickup", "dropoff"):
        unknown = F.col(f"{side}_zone") == F.lit(UNKNOWN_ZONE)
        no_point = F.col(f"{side}_longitude").isNull() | F.col(f"{side}_latitude").isNull()
        sums += [
            F.count_if(unknown).alias(f"{side}_unknown"),
            F.count_if(unknown & no_point).alias(f"{side}_no_point"),
        ]
    totals = gold.agg(F.count(F.lit(1)).alias("trips"), *sums)
    rows = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(side).alias("side"),
                        F.col("trips").alias("trips"),
                        F.col(f"{side}_unknown").alias("unknown"),
                        F.col(f"{side}_no_point").alias("no_point"),
                    )
                    for side in ("pickup", "dropoff")
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.withColumn("unknown_share", F.try_divide(F.col("unknown").cast("double"), F.col("trips")))


# Average speed above which a trip is implausible for a city taxi, km/h.
MAX_PLAUSIBLE_SPEED_KMH = 120.0


def implausible_speed_trips(gold: DataFrame, max_kmh: float = MAX_PLAUSIBLE_SPEED_KMH) -> DataFrame:
    """Gold trips whose distance over duration exceeds ``max_kmh``.

    Cleaning only asks for a positive distance and a duration of at most
    three hours, so absurd odometer values survive into gold; this lists
    them with their speed for review.  ``speed_kmh`` is unrounded.
    """
    speed = F.col("trip_distance_km") / (F.col("trip_duration_min") / F.lit(60.0))
    return gold.select(
        "trip_id", "pickup_datetime", "pickup_zone", "dropoff_zone", "trip_distance_km",
        "trip_duration_min", speed.alias("speed_kmh"),
    ).filter(F.col("speed_kmh") > F.lit(max_kmh))


def fare_per_km_by_zone(gold: DataFrame) -> DataFrame:
    """Total fare over total distance per pickup zone, with the totals.

    ``fare_per_km`` is the exact cent total over the exact distance total
    (billionths of a km), rounded half away from zero to 2 decimals.
    """
    totals = gold.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact.cents(F.col("fare_amount"))).alias("_cents"),
        F.sum(exact.distance_units(F.col("trip_distance_km"))).alias("_units"),
    )
    return totals.select(
        "pickup_zone",
        "trips",
        exact.money(F.col("_cents")).alias("total_fare"),
        exact.rounded_ratio(F.col("_units"), F.lit(exact.DISTANCE_UNITS_PER_KM)).alias("total_km"),
        exact.rounded_ratio(F.col("_cents") * F.lit(exact.DISTANCE_UNITS_PER_KM), F.col("_units") * F.lit(100))
        .alias("fare_per_km"),
    )


def peak_zone_pairs(trips: DataFrame) -> DataFrame:
    """The busiest pair of known pickup and dropoff zones in each hour of the day.

    On a tie the first pickup zone wins, then the first dropoff zone.
    """
    known = trips.where((F.col("pickup_zone") != UNKNOWN_ZONE) & (F.col("dropoff_zone") != UNKNOWN_ZONE))
    pairs = known.groupBy("hour_of_day", "pickup_zone", "dropoff_zone").agg(F.count("*").alias("trips"))
    best = Window.partitionBy("hour_of_day").orderBy(F.desc("trips"), "pickup_zone", "dropoff_zone")
    return pairs.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
