"""Fare estimates learned from the trips of other days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.operators.broadcast import bounded_broadcast
from tripworks.session import ensure_checkpoint_dir


def _medians(counts: DataFrame, *keys: str) -> DataFrame:
    """The median fare of each group, from the number of trips with each fare."""
    group = Window.partitionBy(*keys)
    through = F.sum("n").over(group.orderBy("fare"))
    ranked = counts.select(*keys, "fare", through.alias("through"), F.sum("n").over(group).alias("all"))
    return ranked.where(2 * F.col("through") >= F.col("all")).groupBy(*keys).agg(F.min("fare").alias("estimate"))


def with_fare_estimates(trips: DataFrame) -> DataFrame:
    """Add ``estimated_fare``: what trips of the same length cost on other days.

    Trips picked up on odd days of the month learn from those of even days, and the
    other way round.  The estimate is the median fare of the other half's trips with
    the same whole kilometres, or of all of them where it has none of that length.
    A median is not moved by mischarged trips.  It is null if the other half is empty.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    half, km = F.day("pickup_datetime") % 2, F.floor("trip_distance_km")
    learned = trips.groupBy((1 - half).alias("half"), km.alias("km"), F.col("fare_amount").alias("fare")).agg(F.count("*").alias("n")).checkpoint()
    by_length = _medians(learned, "half", "km").checkpoint()
    everywhere = _medians(learned.groupBy("half", "fare").agg(F.sum("n").alias("n")), "half")
    asked = trips.withColumns({"half": half, "km": km})
    found = asked.join(bounded_broadcast(by_length), ["half", "km"], "left").withColumnRenamed("estimate", "near")
    found = found.join(F.broadcast(everywhere), "half", "left")
    return found.select(*trips.columns, F.coalesce("near", "estimate").alias("estimated_fare"))
