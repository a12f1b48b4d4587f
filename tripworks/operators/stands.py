"""Positions for taxi stands near the pickups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.exact import DISTANCE_UNITS_PER_KM, distance_units
from tripworks.operators.hotspots import LATITUDES, LONGITUDES
from tripworks.session import ensure_checkpoint_dir

KM_PER_DEGREE = (84.3, 111.2)
# Positions are sums of whole units of a degree, so that they do not depend on the order of rows.
UNITS_PER_DEGREE = 1_000_000_000
# Stands stay where they are once each is this close to the mean of its pickups.
SETTLED_KM = 0.008
# Small cells stand for their pickups at first: with this side, in millionths of a degree,
# the area has at most 231,000.
SMALL_CELL = 1000

Point = tuple[float, float]


def _squared_km(stand: Point) -> Column:
    x, y = ((F.col(c) - F.lit(at)) * F.lit(km) for c, at, km in zip(("x", "y"), stand, KM_PER_DEGREE, strict=True))
    return x * x + y * y


def _served(points: DataFrame, stands: list[Point]) -> DataFrame:
    """The points with their nearest stand and the squared distance to it."""
    distances = [F.struct(_squared_km(stand).alias("squared"), F.lit(i).alias("stand")) for i, stand in enumerate(stands)]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    return points.withColumn("nearest", nearest).select("x", "y", "n", "nearest.*")


def _busiest_cells(points: DataFrame, count: int) -> list[Point]:
    cell_x, cell_y = (F.floor(F.round(F.col(c) * 1_000_000) / 10_000).alias(f"cell_{c}") for c in ("x", "y"))
    cells = points.groupBy(cell_x, cell_y).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "cell_x", "cell_y").limit(count)
    return [((cell.cell_x + 0.5) / 100, (cell.cell_y + 0.5) / 100) for cell in cells.collect()]


def _mean(total: str) -> Column:
    units = F.round(F.col(total) * UNITS_PER_DEGREE).cast("decimal(20,0)")
    return F.sum(units * F.col("n")).cast("double") / F.sum("n") / UNITS_PER_DEGREE


def _settled_on_cells(points: DataFrame, stands: list[Point]) -> list[Point]:
    """Where the stands settle when every small cell counts as one place."""
    cell = [F.floor(F.round(F.col(c) * 1_000_000) / SMALL_CELL).alias(f"cell_{c}") for c in ("x", "y")]
    cells = points.groupBy(*cell).agg(_mean("x").alias("x"), _mean("y").alias("y"), F.sum("n").alias("n")).toPandas()
    cells = cells.sort_values(["cell_x", "cell_y"])
    places, n = cells[["x", "y"]].to_numpy() * KM_PER_DEGREE, cells["n"].to_numpy()
    at, moved = np.array(stands) * KM_PER_DEGREE, True
    while moved:
        nearest = np.argmin([((places - stand) ** 2).sum(axis=1) for stand in at], axis=0)
        served = np.bincount(nearest, n, len(at))
        means = np.stack([np.bincount(nearest, n * side, len(at)) for side in places.T], axis=1) / np.maximum(served, 1)[:, None]
        means = np.where(served[:, None] > 0, means, at)
        moved, at = np.abs(means - at).max() > SETTLED_KM / 8, means
    return [(float(x), float(y)) for x, y in at / KM_PER_DEGREE]


def _cost(points: DataFrame, stands: list[Point]) -> float:
    """The sum of squared distances to the nearest stand."""
    return _served(points, stands).agg(F.sum(distance_units(F.col("squared")) * F.col("n")).cast("double")).first()[0]


def taxi_stands(trips: DataFrame, count: int = 20) -> DataFrame:
    """``count`` stands that keep the mean squared distance to the pickups small.

    Stands start at the centres of the busiest cells of a hundredth of a degree.  Each then
    moves to the mean of the pickups nearest to it, until all have settled: first on
    the sums of small cells, whose number is bounded by the area, then on all pickups.  Every
    move shortens the squared distances.  A stand without pickups moves to the point
    farthest from any stand.  With no more distinct points than stands asked for, each point is
    a stand; without pickups there is none.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    spark = trips.sparkSession
    ensure_checkpoint_dir(spark)
    points = trips.select(F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))
    for name, (low, high) in (("x", LONGITUDES), ("y", LATITUDES)):
        points = points.where((F.col(name) >= low) & (F.col(name) < high))
    points = points.groupBy("x", "y").agg(F.count("*").alias("n")).checkpoint()
    few = points.limit(count + 1).collect()
    wanted = min(len(few), count)
    stands = [(p.x, p.y) for p in few]
    if len(few) > count:
        busiest = _busiest_cells(points, count)
        stands = min(_settled_on_cells(points, busiest), busiest, key=lambda at: _cost(points, at))
    distance = distance_units(F.sqrt("squared"))
    while wanted:
        served = _served(points, stands)
        found = served.groupBy("stand").agg(
            _mean("x").alias("x"),
            _mean("y").alias("y"),
            F.sum("n").alias("pickups"),
            (F.sum(distance * F.col("n")).cast("double") / F.sum("n") / DISTANCE_UNITS_PER_KM).alias("km"),
        ).collect()
        moves = [sum(((a - b) * km) ** 2 for a, b, km in zip(stands[s.stand], (s.x, s.y), KM_PER_DEGREE, strict=True)) for s in found]
        if len(found) == wanted and max(moves) <= SETTLED_KM**2:
            break
        far = served.orderBy(F.desc("squared"), "x", "y").limit(wanted - len(found)).collect() if len(found) < wanted else []
        stands = [(s.x, s.y) for s in sorted(found, key=lambda s: s.stand)] + [(p.x, p.y) for p in far]
    else:
        found = []
    ranked = sorted(((-s.pickups, *stands[s.stand], s.km) for s in found))
    rows = [(i, x, y, -pickups, km) for i, (pickups, x, y, km) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "stand int, longitude double, latitude double, pickups bigint, mean_distance_km double")
