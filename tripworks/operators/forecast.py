"""Trip forecasts per zone and clock hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.session import ensure_checkpoint_dir

WEEK_HOURS = 168
# The weeks before the forecast that it learns from.
LEARNED_WEEKS = 3


def _trust(cells: DataFrame) -> float:
    """How far a zone's own hours tell more than its size and the city's rhythm (0 to 1).

    What differs from the expected trips in the same way every week is the zone's own
    pattern; what differs from week to week is chance.  The products of different weeks'
    differences hold the first part only.
    """
    weeks = F.lit(LEARNED_WEEKS)
    total = F.col("learned") - weeks * F.col("expected")
    squares = F.col("squares") - 2 * F.col("expected") * F.col("learned") + weeks * F.col("expected") ** 2
    lasting, every = cells.agg(F.sum(total**2 - squares), F.sum(total**2)).first()
    share = LEARNED_WEEKS / (LEARNED_WEEKS - 1) * lasting / every if every else 0.0
    return round(min(max(share, 0.0), 1.0), 6)


def forecast_week(trips: DataFrame, first_day: date) -> DataFrame:
    """Expected and actual trips per pickup zone and clock hour of the week from ``first_day``.

    The forecast lies between the zone's mean in the same hour of the three weeks before
    and its mean trips per week dealt out as the whole city's are.  The weeks before also
    decide how near to which (:func:`_trust`).  Missing weeks count as weeks without trips.
    Every zone with a trip before ``first_day`` gets all 168 hours; a zone whose trips are
    all older than three weeks is forecast none.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    start = F.lit(first_day.isoformat()).cast("timestamp")
    ahead = F.floor((F.unix_micros("pickup_datetime") - F.unix_micros(start)) / 3_600_000_000)
    hourly = trips.groupBy("pickup_zone", ahead.alias("ahead")).agg(F.count("*").alias("n"))
    week, hour = F.floor(F.col("ahead") / WEEK_HOURS), F.pmod("ahead", F.lit(WEEK_HOURS)).cast("int")
    learned, asked = week.between(-LEARNED_WEEKS, -1), week == 0

    def total(which: Column, value: Column) -> Column:
        return F.sum(F.when(which, value).otherwise(0))

    found = hourly.where(week <= 0).groupBy("pickup_zone", hour.alias("hour")).agg(
        total(learned, F.col("n")).alias("learned"),
        total(learned, F.col("n") * F.col("n")).alias("squares"),
        total(asked, F.col("n")).alias("trips"),
        F.max(week < 0).alias("earlier"),
    ).checkpoint()
    zones = found.groupBy("pickup_zone").agg(F.sum("learned").alias("in_zone")).join(
        found.where("earlier").select("pickup_zone").distinct(), "pickup_zone", "left_semi"
    )
    city = found.where("earlier").groupBy("hour").agg(F.sum("learned").alias("in_hour"))
    city = city.withColumn("share", F.try_divide("in_hour", F.sum("in_hour").over(Window.partitionBy())))
    cells = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    cells = cells.join(F.broadcast(city), "hour", "left").join(found, ["pickup_zone", "hour"], "left")
    cells = cells.select(
        "pickup_zone",
        "hour",
        (F.col("in_zone") * F.coalesce("share", F.lit(0.0)) / LEARNED_WEEKS).alias("expected"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("learned", "squares", "trips")],
    )
    trust = _trust(cells)
    return cells.select(
        "pickup_zone",
        F.timestamp_micros(F.unix_micros(start) + F.col("hour") * F.lit(3_600_000_000)).alias("hour_start"),
        (trust * F.col("learned") / LEARNED_WEEKS + (1 - trust) * F.col("expected")).alias("forecast_trips"),
        "trips",
    )
