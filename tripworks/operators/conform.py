"""Conforming raw trips to the bronze layer.

Two source shapes arrive: the current one with pickup and dropoff location
IDs, and an older export with GPS points and text-typed values.  Both end up
as the twelve bronze columns.  Every step here is narrow (projections and
broadcast joins against small dimensions), so ingest never shuffles trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.functions import codes, geo, keys
from tripworks.functions.text import read_number, read_time, read_whole_number
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.sources.tables import require_columns

# Source column -> project column.
RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "trip_distance": "trip_distance_miles",
    "payment_type": "payment_type_code",
    "VendorID": "driver_id",
}

# Statute miles to kilometres, as the source's own conversion uses it.
KM_PER_MILE = 1.60934

COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# Columns the bronze step needs after renaming (coordinates are resolved separately).
BRONZE_REQUIRED = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "fare_amount",
    "payment_type_code",
    "driver_id",
)


def adapt_columns(raw: DataFrame) -> DataFrame:
    """Rename the source columns that exist to the project's names.

    Absent source columns are skipped; every other column is kept as is.
    """
    present = {old: new for old, new in RENAMES.items() if old in raw.columns}
    return raw.withColumnsRenamed(present) if present else raw


def project_layer(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in that order, skipping the ones ``df`` lacks."""
    return df.select(*[c for c in columns if c in df.columns])


def centroid_points(centroids: DataFrame) -> DataFrame:
    """``location_id, longitude, latitude`` of the centroid table, broadcast when small.

    Grouped by ID, so that Spark can leave out a join whose coordinates nobody
    reads.  Of several points for one ID, the smallest counts.
    """
    points = centroids.groupBy("location_id").agg(F.min(F.struct("longitude", "latitude")).alias("point"))
    return bounded_broadcast(points.select("location_id", "point.longitude", "point.latitude"))


def lookup_centroids(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the four coordinates from the centroid of each trip's location IDs.

    Two left equi-joins against the broadcast centroid table; an ID without a
    centroid keeps its row with null coordinates.
    """
    points = centroid_points(centroids)
    out = trips
    for side, id_col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        key = f"_{side}_location"
        side_points = points.select(
            F.col("location_id").alias(key),
            F.col("longitude").alias(f"{side}_longitude"),
            F.col("latitude").alias(f"{side}_latitude"),
        )
        out = out.join(side_points, out[id_col] == side_points[key], "left").drop(key)
    return out


def hash_coordinates(trips: DataFrame) -> DataFrame:
    """Add the four coordinates imputed from location IDs by hashing.

    The same ID always gives the same point on both sides, and a null ID
    also gets one.
    """
    return trips.withColumns(
        {
            "pickup_longitude": geo.hashed_longitude(F.col("PULocationID")),
            "pickup_latitude": geo.hashed_latitude(F.col("PULocationID")),
            "dropoff_longitude": geo.hashed_longitude(F.col("DOLocationID")),
            "dropoff_latitude": geo.hashed_latitude(F.col("DOLocationID")),
        }
    )


def hashed_location_points(trips: DataFrame) -> DataFrame:
    """One imputed point per distinct pickup or dropoff location ID (one scan, partial distinct)."""
    ids = trips.select(F.explode(F.array(F.col("PULocationID"), F.col("DOLocationID"))).alias("location_id"))
    return (
        ids.distinct()
        .withColumns(
            {
                "longitude": geo.hashed_longitude(F.col("location_id")),
                "latitude": geo.hashed_latitude(F.col("location_id")),
            }
        )
        .select(F.col("location_id").cast("int"), "longitude", "latitude")
    )


def resolve_coordinates(trips: DataFrame, centroids: DataFrame | None = None) -> DataFrame:
    """Choose one coordinate source for the whole table, at planning time.

    Recorded points win; without location IDs the table is unchanged; with
    IDs, the centroid lookup is used when a centroid table is given and the
    hashed imputation otherwise.
    """
    if "pickup_longitude" in trips.columns:
        return trips
    if "PULocationID" not in trips.columns or "DOLocationID" not in trips.columns:
        return trips
    if centroids is not None:
        return lookup_centroids(trips, centroids)
    return hash_coordinates(trips)


def with_trip_id(trips: DataFrame, sequence: Column | None = None) -> DataFrame:
    """Add ``trip_id`` from ``driver_id``, the pickup time and a unique sequence.

    Without ``sequence`` the sequence is ``monotonically_increasing_id``,
    which is unique across the table (partition index in the high bits).
    """
    seq = sequence if sequence is not None else F.monotonically_increasing_id()
    pickup = F.col("pickup_datetime")
    if dict(trips.dtypes).get("pickup_datetime") == "string":
        pickup = read_time(pickup)
    return trips.withColumn("trip_id", keys.trip_id(F.col("driver_id"), pickup, seq))


def to_bronze(
    raw: DataFrame,
    centroids: DataFrame | None = None,
    sequence: Column | None = None,
    number_rows: bool = True,
) -> DataFrame:
    """Location-ID raw trips as the twelve bronze columns; one row per raw row.

    Missing required source columns are named before anything runs.  With
    ``number_rows=False`` the ``trip_id`` column is null, for plans that
    never use it (streaming aggregations cannot number rows).
    """
    adapted = adapt_columns(raw)
    require_columns(adapted.columns, BRONZE_REQUIRED, "raw trips")
    located = resolve_coordinates(adapted, centroids)
    require_columns(located.columns, COORDINATE_COLUMNS, "raw trips (coordinates or location IDs)")
    derived = located.withColumns(
        {
            "driver_id": F.col("driver_id").cast("string"),
            "trip_distance_km": F.col("trip_distance_miles") * F.lit(KM_PER_MILE),
            "payment_type": codes.payment_label(F.col("payment_type_code")),
        }
    )
    if number_rows:
        conformed = with_trip_id(derived, sequence)
    else:
        conformed = derived.withColumn("trip_id", F.lit(None).cast("string"))
    return conformed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BRONZE.fields]
    )


def to_bronze_text(raw: DataFrame, sequence: Column | None = None) -> DataFrame:
    """Text-typed coordinate trips as bronze; times, passengers and fare stay text.

    Distance is read as a number and converted; the payment label comes from
    the trimmed code text; the trip ID uses the pickup read as a time.
    """
    adapted = adapt_columns(raw)
    require_columns(adapted.columns, BRONZE_REQUIRED + COORDINATE_COLUMNS, "legacy trips")
    conformed = with_trip_id(
        adapted.withColumns(
            {
                "trip_distance_km": read_number(F.col("trip_distance_miles")) * F.lit(KM_PER_MILE),
                "payment_type": codes.payment_label_from_text(F.col("payment_type_code")),
            }
        ),
        sequence,
    )
    return conformed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BRONZE_TEXT.fields]
    )


def coerce_types(adapted: DataFrame) -> DataFrame:
    """Type the text-valued columns of renamed legacy trips.

    Times, distance, fare and passengers are read by the strict text rules;
    unreadable text becomes null.  Other columns are unchanged.
    """
    typed = {
        "pickup_datetime": read_time(F.col("pickup_datetime")),
        "dropoff_datetime": read_time(F.col("dropoff_datetime")),
        "passenger_count": read_whole_number(F.col("passenger_count")),
        "fare_amount": read_number(F.col("fare_amount")),
    }
    if "trip_distance_miles" in adapted.columns:
        typed["trip_distance_miles"] = read_number(F.col("trip_distance_miles"))
    return adapted.withColumns({k: v for k, v in typed.items() if k in adapted.columns})
