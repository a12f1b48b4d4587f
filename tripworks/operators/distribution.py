"""Exact quantiles of large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are counted in bands whose width is this part of the value.
BANDS_PER_E = 1000


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Quantiles that are values of actual rows: ``key``, ``rows``, ``percent``, ``value``.

    A quantile is the lowest value such that at least ``percent`` of the group's rows
    are no higher; 100 gives the highest value.  A first pass counts the rows of
    each group in narrow bands of values, which tells the band that holds each
    quantile.  Only the rows of those bands are then sorted.

    ``key`` must not be null and have few values, such as hours: one row for each
    key and percent is broadcast.  Rows without a value are left out.
    """
    number = F.col(value)
    band = F.floor(F.signum(number) * F.log1p(F.abs(number)) * BANDS_PER_E)
    banded = rows.where(number.isNotNull()).select(F.col(key).alias("key"), number.alias("value"), band.alias("band"))

    group = Window.partitionBy("key")
    sizes = banded.groupBy("key", "band").agg(F.count("*").alias("n"))
    sizes = sizes.select("key", "band", "n", F.sum("n").over(group.orderBy("band")).alias("through"), F.sum("n").over(group).alias("rows"))
    ranks = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"({p} * rows + 99) div 100").alias("rank")) for p in percents]))
    wanted = sizes.select("key", "band", "n", "through", "rows", ranks.alias("at")).select(
        "key", "band", "rows", "at.percent", (F.col("at.rank") - F.col("through") + F.col("n")).alias("rank"), "n"
    )
    wanted = F.broadcast(wanted.where(F.col("rank").between(1, F.col("n"))).drop("n"))

    near = banded.join(wanted.select("key", "band").distinct(), ["key", "band"], "left_semi")
    counted = near.groupBy("key", "band", "value").agg(F.count("*").alias("n"))
    through = F.sum("n").over(Window.partitionBy("key", "band").orderBy("value"))
    found = counted.withColumn("through", through).join(wanted, ["key", "band"])
    found = found.where((F.col("rank") <= F.col("through")) & (F.col("rank") > F.col("through") - F.col("n")))
    return found.select(F.col("key").alias(key), "rows", "percent", "value")


def speed_profile(trips: DataFrame) -> DataFrame:
    """Average speeds of trips in km/h per pickup hour, from the slowest to the fastest.

    No trip is left out: a wrong odometer shows in the top columns, congestion in
    the middle ones.
    """
    speed = F.col("trip_distance_km") / (F.col("trip_duration_min") / F.lit(60.0))
    percents = (5, 25, 50, 75, 95, 99, 100)
    found = exact_quantiles(trips.select("hour_of_day", speed.alias("speed")), "hour_of_day", "speed", percents)
    names = [f"speed_p{p:02d}" if p < 100 else "speed_max" for p in percents]
    columns = [F.max(F.when(F.col("percent") == p, F.col("value"))).alias(name) for p, name in zip(percents, names, strict=True)]
    return found.groupBy("hour_of_day").agg(F.max("rows").alias("trips"), *columns)
