"""Assigning points to prioritised, possibly overlapping zone boxes.

A box contains a point when ``min <= value < max`` on both axes.  Where boxes
overlap, the one with the lowest ``priority`` wins (a null priority ranks
after every number), then the lowest ``zone_id``.  A point in no box, or with
a null coordinate, gets the unknown zone name and a null ID.

Instead of a nested-loop range join followed by a per-trip window (one full
shuffle of the trips), the boxes are indexed on regular grids, one per box
size: each cell holds the boxes that touch it, pre-sorted by rank.  A trip
looks up its cells with equi-joins against the (small, broadcast) index and
keeps the best candidate that contains it.  The trips are never shuffled, and the
work per trip is bounded by the boxes in one cell, not by all boxes.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.geo import box_contains, grid_cell
from tripworks.operators.broadcast import DEFAULT_MAX_BROADCAST_BYTES, DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, is_small

UNKNOWN_ZONE = "Desconocida"

# Cell sides of the grids, in degrees.  Powers of two have exact cell edges.
GRID_SIDES = tuple(8.0**n for n in range(-6, 3))
# A box is indexed on the finest grid that cuts its longer side into this many
# cells at most.  Large boxes therefore never coarsen the grid of small ones.
CELLS_PER_BOX_SIDE = 16
# A box in a cell, without its name.
_BOX_BYTES = 120

_BOX_FIELDS = ("min_longitude", "max_longitude", "min_latitude", "max_latitude")


def _ranked_box() -> Column:
    """Box as a struct whose natural order is the assignment order."""
    return F.struct(
        F.col("priority").isNull().cast("int").alias("null_rank"),
        F.col("priority"),
        F.col("zone_id"),
        F.col("zone_name"),
        *[F.col(c) for c in _BOX_FIELDS],
    )


def box_cells(boxes: DataFrame, cell_degrees: float) -> DataFrame:
    """One row per (grid cell, box) pair where the box touches the cell.

    Cell ranges use the same floor as :func:`grid_cell`, so every point a box
    contains maps to one of that box's cells.  Boxes with a missing edge or
    with ``min > max`` touch no cell.  ``cell_x`` and ``cell_y`` are the
    cell's column and row; ``cell`` packs them into the join key.
    """
    def cell_range(lo: str, hi: str) -> Column:
        a = F.floor(F.col(lo) / F.lit(cell_degrees))
        b = F.floor(F.col(hi) / F.lit(cell_degrees))
        return F.when(b >= a, F.sequence(a, b))

    return (
        boxes.withColumn("cell_x", F.explode(cell_range("min_longitude", "max_longitude")))
        .withColumn("cell_y", F.explode(cell_range("min_latitude", "max_latitude")))
        .withColumn("cell", F.col("cell_x") * F.lit(1 << 31) + F.col("cell_y"))
    )


def grid_side() -> Column:
    """Cell side of the grid that suits a box."""
    extent = F.greatest(
        F.col("max_longitude") - F.col("min_longitude"), F.col("max_latitude") - F.col("min_latitude")
    )
    side = F.lit(GRID_SIDES[-1])
    for finer in reversed(GRID_SIDES[:-1]):
        side = F.when(extent <= F.lit(finer * CELLS_PER_BOX_SIDE), F.lit(finer)).otherwise(side)
    return side


def used_sides(boxes: DataFrame) -> list[float]:
    """The grids that a table of boxes needs, finest first; there are nine at most."""
    return sorted(row.side for row in boxes.select(grid_side().alias("side")).distinct().collect())


def _cell_bounds(cell_degrees: float) -> dict[str, Column]:
    """Edges of the cell in columns ``cell_x``, ``cell_y`` (exact for power-of-two sizes)."""
    size = F.lit(cell_degrees)
    return {
        "lo_x": F.col("cell_x") * size, "hi_x": (F.col("cell_x") + 1) * size,
        "lo_y": F.col("cell_y") * size, "hi_y": (F.col("cell_y") + 1) * size,
    }


class Grid(NamedTuple):
    """Boxes of similar size by grid cell: ``cell -> boxes sorted by rank``."""

    side: float
    table: DataFrame


class ZoneIndex:
    """Zone boxes on one grid per box size.

    Cell edges are exact, so a cell whose best-ranked box with points in it covers
    the whole cell (or that no box reaches into) is *settled*: every point in it
    gets the same zone, with no per-point test.  Only points in the remaining
    cells, along box edges, run the candidate filter.

    With ``cell_degrees``, a power of two, all boxes share one grid of that side.
    """

    def __init__(self, boxes: DataFrame, cell_degrees: float | None = None):
        if cell_degrees:
            self.grids = [_grid(boxes, cell_degrees, is_small(boxes))]
        else:
            self.grids = [_grid(boxes.where(grid_side() == side), side, small) for side, small in _grid_sizes(boxes).items()]


def _grid_sizes(boxes: DataFrame) -> dict[float, bool]:
    """The grids that the boxes need, and whether each is small enough to broadcast.

    Bounded by the number of cells that the boxes touch, counted in one pass over the
    boxes; no grid is built for it.
    """
    side = grid_side()
    width, height = (F.floor(F.col(f"max_{c}") / side) - F.floor(F.col(f"min_{c}") / side) + 1 for c in ("longitude", "latitude"))
    cells = F.greatest(width, F.lit(0)) * F.greatest(height, F.lit(0))
    size = cells * (_BOX_BYTES + F.coalesce(F.octet_length("zone_name"), F.lit(0)))
    found = boxes.groupBy(side.alias("side")).agg(F.sum(cells).alias("cells"), F.sum(size).alias("bytes")).orderBy("side").collect()
    small = {r["side"]: (r["cells"] or 0) <= DEFAULT_MAX_BROADCAST_ROWS and (r["bytes"] or 0) <= DEFAULT_MAX_BROADCAST_BYTES for r in found}
    return small or {GRID_SIDES[0]: True}


def _grid(boxes: DataFrame, side: float, small: bool) -> Grid:
    # Grouped by the join key alone, so that Spark can leave out a join whose
    # zone nobody reads.
    grouped = box_cells(boxes, side).groupBy("cell").agg(
        F.min("cell_x").alias("cell_x"),
        F.min("cell_y").alias("cell_y"),
        F.array_sort(F.collect_list(_ranked_box())).alias("candidates"),
    )
    if not math.log2(side).is_integer():
        raise ValueError(f"the cell side must be a power of two, not {side}")
    table = _settle(grouped, side).drop("cell_x", "cell_y")
    return Grid(side, F.broadcast(table) if small else table)


def _settle(grouped: DataFrame, cell_degrees: float) -> DataFrame:
    """Add ``settled`` and ``winner`` (the zone of every point of a settled cell)."""
    e = _cell_bounds(cell_degrees)

    def reaches(box: Column) -> Column:
        return ((box["min_longitude"] < e["hi_x"]) & (e["lo_x"] < box["max_longitude"])
                & (box["min_latitude"] < e["hi_y"]) & (e["lo_y"] < box["max_latitude"]))

    def covers(box: Column) -> Column:
        return ((box["min_longitude"] <= e["lo_x"]) & (e["hi_x"] <= box["max_longitude"])
                & (box["min_latitude"] <= e["lo_y"]) & (e["hi_y"] <= box["max_latitude"]))

    first = F.get(F.filter(F.col("candidates"), reaches), 0)
    return grouped.withColumns({
        "settled": first.isNull() | covers(first),
        "winner": first,
    })


def assign_zone(
    points: DataFrame, index: ZoneIndex, lon_col: str, lat_col: str, out_col: str
) -> DataFrame:
    """Add ``<out_col>`` (zone name or the unknown name) and ``<out_col>_id``.

    Exactly one output row per input row, duplicates included.  On each grid,
    points in a settled cell take its winner; others take the first candidate of
    their cell that contains them.  The best-ranked of these is the zone.
    """
    lon, lat = F.col(lon_col), F.col(lat_col)
    added, best = [], []
    for number, grid in enumerate(index.grids):
        side = grid.table.select(*[F.col(c).alias(f"_{out_col}_{c}_{number}") for c in grid.table.columns])
        cell, candidates, settled, winner = (F.col(c) for c in side.columns)
        points = points.join(side, grid_cell(lon, lat, grid.side) == cell, "left")
        tested = F.get(F.filter(candidates, lambda box: box_contains(box, lon, lat)), 0)
        best.append(F.when(settled, winner).otherwise(tested))
        added += side.columns
    zone = F.least(*best) if len(best) > 1 else best[0]
    return points.withColumns(
        {out_col: F.coalesce(zone["zone_name"], F.lit(UNKNOWN_ZONE)), f"{out_col}_id": zone["zone_id"]}
    ).drop(*added)


def assign_trip_zones(trips: DataFrame, boxes: DataFrame, index: ZoneIndex | None = None) -> DataFrame:
    """Pickup and dropoff zones for every trip (the gold columns)."""
    idx = index or ZoneIndex(boxes)
    out = assign_zone(trips, idx, "pickup_longitude", "pickup_latitude", "pickup_zone")
    return assign_zone(out, idx, "dropoff_longitude", "dropoff_latitude", "dropoff_zone")


def location_zone_map(centroids: DataFrame, boxes: DataFrame) -> DataFrame:
    """The single zone each location centroid falls in."""
    zoned = assign_zone(centroids, ZoneIndex(boxes), "longitude", "latitude", "zone")
    return zoned.select("location_id", F.col("zone_id").alias("zone_id"), F.col("zone").alias("zone_name"))


def centroid_zone_matches(centroids: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every box containing each centroid, before ranking; a centroid in no box
    gives one row with null ``zone_id`` and ``priority``."""
    lon, lat = F.col("longitude"), F.col("latitude")
    found = []
    for number, grid in enumerate(ZoneIndex(boxes).grids):
        side = grid.table.select(F.col("cell").alias(f"_cell_{number}"), F.col("candidates").alias(f"_candidates_{number}"))
        centroids = centroids.join(side, grid_cell(lon, lat, grid.side) == F.col(f"_cell_{number}"), "left")
        inside = F.filter(F.col(f"_candidates_{number}"), lambda box: box_contains(box, lon, lat))
        found.append(F.coalesce(inside, F.array()))
    matches = centroids.select("location_id", F.explode_outer(F.concat(*found)).alias("box"))
    return matches.select("location_id", "box.zone_id", "box.priority")


def zone_box_conflicts(boxes: DataFrame) -> DataFrame:
    """Pairs of boxes whose interiors overlap at the same non-null priority.

    Each box is compared, on its own grid, with the boxes of its size and the
    smaller ones in its cells.  A pair is emitted once: in the cell holding the
    lower-left corner of the overlap.
    """
    ranked = boxes.where(F.col("priority").isNotNull()).withColumn("side", grid_side())
    keep = ["cell", "side", "zone_id", "priority", *_BOX_FIELDS]
    parts = []
    for side in used_sides(boxes):
        own = box_cells(ranked.where(F.col("side") == side), side).select(*keep)
        others = box_cells(ranked.where(F.col("side") <= side), side).select(*keep)
        parts.append(_overlaps(bounded_broadcast(own).alias("a"), others.alias("b"), side))
    if not parts:
        return _overlaps(*(box_cells(ranked, 1.0).select(*keep).alias(name) for name in "ab"), 1.0)
    return reduce(DataFrame.unionByName, parts)


def _overlaps(a: DataFrame, b: DataFrame, side: float) -> DataFrame:
    def col(name: str, column: str) -> Column:
        return F.col(f"{name}.{column}")

    lo_x = F.greatest(col("a", "min_longitude"), col("b", "min_longitude"))
    hi_x = F.least(col("a", "max_longitude"), col("b", "max_longitude"))
    lo_y = F.greatest(col("a", "min_latitude"), col("b", "min_latitude"))
    hi_y = F.least(col("a", "max_latitude"), col("b", "max_latitude"))
    once = (col("b", "side") < col("a", "side")) | (col("a", "zone_id") < col("b", "zone_id"))
    same = (col("a", "cell") == col("b", "cell")) & (col("a", "priority") == col("b", "priority"))
    overlap = (lo_x < hi_x) & (lo_y < hi_y) & (col("a", "cell") == grid_cell(lo_x, lo_y, side))
    return a.join(b, same & once).where(overlap).select(
        F.least(col("a", "zone_id"), col("b", "zone_id")).alias("zone_id_a"),
        F.greatest(col("a", "zone_id"), col("b", "zone_id")).alias("zone_id_b"),
        col("a", "priority").alias("priority"),
        ((hi_x - lo_x) * (hi_y - lo_y)).alias("overlap_area"),
    )
