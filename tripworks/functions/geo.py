"""Points, boxes and imputed coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the imputed pseudo-coordinates, in degrees (a box around the city).
HASH_LONGITUDE_RANGE = (-74.25, -73.70)
HASH_LATITUDE_RANGE = (40.50, 40.92)
# Salts appended to the location ID text before hashing, one per axis.
LONGITUDE_SALT = "lon"
LATITUDE_SALT = "lat"
HASH_BUCKETS = 1_000_000


def hash_bucket(location_id: Column, salt: str) -> Column:
    """``pmod(murmur3(id text + salt), 10^6)``; a null ID hashes to 42."""
    return F.pmod(F.hash(F.concat(location_id.cast("string"), F.lit(salt))), F.lit(HASH_BUCKETS))


def hashed_axis(location_id: Column, salt: str, lo: float, hi: float) -> Column:
    """A repeatable pseudo-coordinate in ``[lo, hi)`` for a location ID."""
    return F.lit(lo) + hash_bucket(location_id, salt) / F.lit(float(HASH_BUCKETS)) * F.lit(hi - lo)


def hashed_longitude(location_id: Column) -> Column:
    return hashed_axis(location_id, LONGITUDE_SALT, *HASH_LONGITUDE_RANGE)


def hashed_latitude(location_id: Column) -> Column:
    return hashed_axis(location_id, LATITUDE_SALT, *HASH_LATITUDE_RANGE)


def box_contains(box: Column, lon: Column, lat: Column) -> Column:
    """Half-open containment: minimum edges inside, maximum edges outside.

    ``box`` is a struct with ``min_longitude``, ``max_longitude``,
    ``min_latitude`` and ``max_latitude``.  A null coordinate is outside.
    """
    return (
        (box["min_longitude"] <= lon)
        & (lon < box["max_longitude"])
        & (box["min_latitude"] <= lat)
        & (lat < box["max_latitude"])
    )


def grid_cell(lon: Column, lat: Column, cell_degrees: float) -> Column:
    """Grid cell key of a point; null when either coordinate is null, not finite or far off the map.

    Cells are ``cell_degrees`` squares; the key packs the column and row into
    one long so it can be used as an equi-join key.
    """
    # Compared before any rounding: far, infinite and NaN values are out of range.
    limit = F.lit(cell_degrees * (1 << 30))
    near = (F.abs(lon) < limit) & (F.abs(lat) < limit)
    x, y = F.floor(lon / F.lit(cell_degrees)), F.floor(lat / F.lit(cell_degrees))
    return F.when(near, x * F.lit(1 << 31) + y)
