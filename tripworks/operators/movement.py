"""Taxis over time: how many are under way, and where they gather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """The most trips under way at once in each clock hour, when, and the mean number.

    A trip counts from its pickup up to its dropoff, not including it, in every hour
    that it touches.  ``peak_time`` is the first moment of the hour with
    ``peak_trips``.  Changes are summed per moment, then per minute, so that a running
    count never has to pass over more than the moments of one minute.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    hours = F.sequence(F.date_trunc("hour", pickup), F.date_trunc("hour", dropoff - F.expr("interval 1 microsecond")), F.expr("interval 1 hour"))
    parts = trips.where(pickup < dropoff).select(pickup, dropoff, F.explode(hours).alias("hour_start"))
    parts = parts.select(
        "hour_start",
        F.greatest(pickup, F.col("hour_start")).alias("start"),
        F.least(dropoff, F.col("hour_start") + F.expr("interval 1 hour")).alias("stop"),
    )
    busy = F.sum(F.unix_micros("stop") - F.unix_micros("start")) / F.lit(float(_HOUR_MICROS))
    means = parts.groupBy("hour_start").agg(busy.alias("mean_trips"))

    ends = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("change")))
    changes = parts.select("hour_start", F.explode(ends).alias("end")).groupBy("hour_start", F.col("end.moment").alias("moment"))
    changes = changes.agg(F.sum("end.change").alias("change")).withColumn("minute", F.date_trunc("minute", "moment"))
    minutes = changes.groupBy("hour_start", "minute").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("hour_start", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("hour_start", "minute").orderBy("moment"))
    counted = changes.withColumn("within", running).join(minutes, ["hour_start", "minute"])
    peak = F.max(F.struct((F.col("before") + F.col("within")).alias("trips"), (-F.unix_micros("moment")).alias("earliest")))
    peaks = counted.groupBy("hour_start").agg(peak.alias("peak"))
    return peaks.join(means, "hour_start").select(
        "hour_start",
        F.col("peak.trips").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_time"),
        "mean_trips",
    )


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and clock hour, and arrivals minus departures so far."""

    def event(zone: str, time: str, departures: int) -> Column:
        return F.struct(
            F.col(zone).alias("zone"),
            F.date_trunc("hour", time).alias("hour_start"),
            F.lit(departures).alias("departures"),
            F.lit(1 - departures).alias("arrivals"),
        )

    events = trips.select(F.inline(F.array(event("pickup_zone", "pickup_datetime", 1), event("dropoff_zone", "dropoff_datetime", 0))))
    hourly = events.groupBy("zone", "hour_start").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = Window.partitionBy("zone").orderBy("hour_start")
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def _chains(parts: DataFrame, minutes: int, *group: str) -> DataFrame:
    """Join parts of a group whose gap in time is at most ``minutes``."""
    in_time = Window.partitionBy(*group).orderBy("first")
    gap = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(in_time)
    parts = parts.withColumn("breaks", (gap > minutes * 60_000_000).cast("int"))
    parts = parts.withColumn("chain", F.sum(F.coalesce("breaks", F.lit(0))).over(in_time))
    return parts.groupBy(*group, "chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))


def shareable_trips(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Trips of one or two passengers per pair of zones, and how many pairs could share a taxi.

    Two trips can share when they have the same two points and start at most ``minutes``
    apart; each shares with one other at most.  Trips with a null coordinate are left
    out, and a trip reported twice counts once.  In a chain of trips without a longer gap,
    pairing neighbours is best, which leaves out one trip at most.  Chains are built
    per hour first, then joined across hours, so that no task has to sort all trips between two points.
    """
    zones = ("pickup_zone", "dropoff_zone")
    points = [f"{side}_{c}" for side in ("pickup", "dropoff") for c in ("longitude", "latitude")]
    once = trips.where(F.col("passenger_count").isin(1, 2)).dropna(subset=points).drop("trip_id").distinct()
    moment = F.col("pickup_datetime")
    moments = once.groupBy(*zones, *points, moment.alias("first"), moment.alias("last")).agg(F.count("*").alias("trips"))
    hourly = _chains(moments.withColumn("hour", F.date_trunc("hour", "first")), minutes, *zones, *points, "hour")
    chains = _chains(hourly.drop("chain"), minutes, *zones, *points)
    return chains.groupBy(*zones).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_rides"))
