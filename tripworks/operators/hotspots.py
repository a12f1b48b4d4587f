"""Busy areas that no zone box covers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.operators.zones import UNKNOWN_ZONE

# The area looked at, in degrees, and the cell side in millionths of a degree.
LONGITUDES, LATITUDES = (-74.25, -73.70), (40.50, 40.92)
CELL = 2000
# A cell is busy with one in so many stray points, so there are at most as many busy cells.
BUSY_SHARE = 1000


def _connect(cells: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each busy cell its hotspot: the first cell (by x, then y) connected to it."""
    found = pd.concat(cells)
    left = set(zip(found["x"], found["y"], strict=True))
    hotspots = {}
    for first in sorted(left):
        waiting = [first] if first in left else []
        while waiting:
            x, y = cell = waiting.pop()
            if cell in left:
                left.remove(cell)
                hotspots[cell] = first
                waiting += [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    firsts = [hotspots[cell] for cell in zip(found["x"], found["y"], strict=True)]
    yield found.assign(cell_x=[x for x, _ in firsts], cell_y=[y for _, y in firsts])


def uncovered_hotspots(trips: DataFrame) -> DataFrame:
    """Groups of adjoining busy cells of pickups and dropoffs outside all zone boxes.

    Points are counted in a grid over the city.  All cells are at most some 58,000,
    and busy ones at most :data:`BUSY_SHARE`, so one task can connect these.
    """
    sides = [F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("longitude", "latitude", "zone")]) for side in ("pickup", "dropoff")]
    points = trips.select(F.inline(F.array(*sides))).where(F.col("zone") == UNKNOWN_ZONE)
    for name, (low, high) in (("longitude", LONGITUDES), ("latitude", LATITUDES)):
        points = points.where((F.col(name) >= low) & (F.col(name) < high))
    x, y = (F.floor(F.round(F.col(c) * 1_000_000) / CELL).cast("int") for c in ("longitude", "latitude"))
    cells = points.groupBy(x.alias("x"), y.alias("y")).agg(F.count("*").alias("n"))
    busy = cells.withColumn("all", F.sum("n").over(Window.partitionBy())).where(F.col("n") * BUSY_SHARE >= F.col("all"))
    connected = busy.select("x", "y", "n").coalesce(1).mapInPandas(_connect, "x int, y int, n bigint, cell_x int, cell_y int")

    def edge(cell: Column) -> Column:
        return cell * CELL / F.lit(1_000_000.0)

    return connected.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("cells"),
        F.sum("n").alias("points"),
        edge(F.min("x")).alias("min_longitude"),
        edge(F.max("x") + 1).alias("max_longitude"),
        edge(F.min("y")).alias("min_latitude"),
        edge(F.max("y") + 1).alias("max_latitude"),
    )
