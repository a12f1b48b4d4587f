"""Named jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``yellow_trips``, ``legacy_trips``, ``zone_centroids``, ``zone_boxes``,
``zone_points``, one Parquet table each) and returns a DataFrame.  Jobs
that the pipeline defines as writing (layers, reports, collections, the
quarantine, samples) write into a workspace under the shared folder named
by ``spark.checkpoint.dir`` and return what they stored, read back.

Analytical jobs plan straight from the raw tables to their result; the
whole chain to gold is narrow, so each of them is one scan, one partial
aggregation per task and one small shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.functions.codes import payment_label_from_text
from tripworks.operators import clean, conform, distribution, fares, forecast, hotspots, insights, movement, profile, reports, sampling, stands, zones
from tripworks.plans import flows, history, refresh
from tripworks.plans.refresh import Workspace
from tripworks.session import ensure_utc
from tripworks.sources import documents
from tripworks.sources.layers import read_layer, write_layer
from tripworks.sources.tables import read_optional_source, read_source, table_path
from tripworks.streaming import trips


# ---------------------------------------------------------------- conforming

def adapt_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with the project's column names; every row and value kept."""
    return conform.adapt_columns(flows.yellow_trips(spark, source_dir))


def coerce_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy trips with times, distance, fare and passengers read from text."""
    typed = conform.coerce_types(conform.adapt_columns(flows.legacy_trips(spark, source_dir)))
    return typed.select(
        "driver_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance_miles",
        *conform.COORDINATE_COLUMNS, "store_and_fwd_flag", "payment_type_code", "fare_amount",
    )


def trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A unique, readable ``trip_id`` for every raw trip."""
    adapted = conform.adapt_columns(flows.yellow_trips(spark, source_dir))
    with_ids = conform.with_trip_id(adapted.withColumn("driver_id", F.col("driver_id").cast("string")))
    return with_ids.select("trip_id", "driver_id", "pickup_datetime")


def decode_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment label and trip count per distinct raw payment code text."""
    legacy = flows.legacy_trips(spark, source_dir)
    counted = legacy.groupBy(F.col("payment_type").alias("payment_type_code")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return counted.select(
        "payment_type_code",
        payment_label_from_text(F.col("payment_type_code")).alias("payment_type"),
        "trips",
    )


def hash_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imputed point of every location ID the trips use."""
    return conform.hashed_location_points(flows.yellow_trips(spark, source_dir))


def lookup_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with pickup and dropoff centroid coordinates by location ID."""
    trips = flows.yellow_trips(spark, source_dir).select("PULocationID", "DOLocationID")
    located = conform.lookup_centroids(trips, flows.zone_centroids(spark, source_dir))
    return located.select("PULocationID", "DOLocationID", *conform.COORDINATE_COLUMNS)


def resolve_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with coordinates from the one source chosen for the whole table."""
    trips = flows.yellow_trips(spark, source_dir)
    resolved = conform.resolve_coordinates(trips, read_optional_source(spark, source_dir, "zone_centroids"))
    keep = [c for c in ("PULocationID", "DOLocationID", *conform.COORDINATE_COLUMNS) if c in resolved.columns]
    return resolved.select(*keep)


def time_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration, pickup hour and weekday for every raw trip, nothing filtered."""
    adapted = conform.adapt_columns(flows.yellow_trips(spark, source_dir))
    return clean.add_time_fields(adapted).select(
        "pickup_datetime", "dropoff_datetime", "trip_duration_min", "hour_of_day", "day_of_week"
    )


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze trips that have both times, a distance and a fare."""
    return clean.drop_null_keys(flows.bronze(spark, source_dir))


# ------------------------------------------------------------ written layers

def _ws(spark: SparkSession, source_dir: str, job: str, legacy: bool = False) -> Workspace:
    """The job's own workspace, so jobs run side by side never replace each other's layers."""
    return Workspace.for_sources(spark, source_dir, f"{job}-legacy" if legacy else job)


def bronze_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bronze layer from location-ID trips and centroids; return it."""
    ws = _ws(spark, source_dir, "bronze_trips")
    refresh.write_bronze(spark, source_dir, ws)
    return refresh.read_bronze(spark, ws)


def bronze_trips_hashed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze with coordinates imputed from location IDs (no centroid table)."""
    ws = _ws(spark, source_dir, "bronze_trips_hashed")
    refresh.write_bronze(spark, source_dir, ws, use_centroids=False)
    return refresh.read_bronze(spark, ws)


def bronze_trips_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the text-typed bronze layer from legacy coordinate trips; return it."""
    ws = _ws(spark, source_dir, "bronze_trips_legacy", legacy=True)
    refresh.write_bronze_legacy(spark, source_dir, ws)
    return refresh.read_bronze(spark, ws, legacy=True)


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze, then clean it into the silver layer; return silver."""
    ws = _ws(spark, source_dir, "silver_trips")
    refresh.write_bronze(spark, source_dir, ws)
    refresh.write_silver(spark, ws)
    return refresh.read_silver(spark, ws)


def silver_trips_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write legacy bronze, then type and clean it into silver; return silver."""
    ws = _ws(spark, source_dir, "silver_trips_legacy", legacy=True)
    refresh.write_bronze_legacy(spark, source_dir, ws)
    refresh.write_silver(spark, ws, legacy=True)
    return refresh.read_silver(spark, ws)


def gold_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze, silver and gold; return the gold layer."""
    ws = _ws(spark, source_dir, "gold_trips")
    refresh.write_bronze(spark, source_dir, ws)
    refresh.write_silver(spark, ws)
    refresh.write_gold(spark, source_dir, ws)
    return refresh.read_gold(spark, ws)


def gold_trips_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the legacy layers through gold, zoning the recorded GPS points."""
    ws = _ws(spark, source_dir, "gold_trips_legacy", legacy=True)
    refresh.write_bronze_legacy(spark, source_dir, ws)
    refresh.write_silver(spark, ws, legacy=True)
    refresh.write_gold(spark, source_dir, ws)
    return refresh.read_gold(spark, ws)


def _stored_reports(spark: SparkSession, source_dir: str, job: str) -> tuple[Workspace, DataFrame]:
    ws = _ws(spark, source_dir, job)
    stored = refresh.write_report_set(spark, flows.gold(spark, source_dir), ws.reports)
    return ws, stored


def report_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the eight reports, straight from the raw trips; one row per stored report."""
    return _stored_reports(spark, source_dir, "report_set")[1]


def publish_report_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the reports, then publish each as a collection; status per report."""
    ws, _ = _stored_reports(spark, source_dir, "publish_report_set")
    return documents.publish_report_set(spark, ws.reports, ws.collections)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole pipeline over the location-ID trips; rows per stage."""
    return refresh.full_refresh(spark, source_dir)


def full_refresh_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backfill pipeline over the legacy trips; rows per stage."""
    return refresh.full_refresh_legacy(spark, source_dir)


def zone_assignment_large_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup and dropoff zones of legacy trips from thousands of overlapping boxes."""
    boxes = read_source(spark, source_dir, "fine_zones", required=flows.BOX_COLUMNS)
    return zones.assign_trip_zones(flows.silver_legacy(spark, source_dir), boxes)


def sample_raw_trips(
    spark: SparkSession, source_dir: str, fraction: float = sampling.DEFAULT_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Write an exact-size repeatable sample of the raw trips as a new raw table."""
    ensure_utc(spark)
    raw = read_source(spark, source_dir, "yellow_trips")
    ws = _ws(spark, source_dir, "sample_raw_trips")
    path = f"{ws.samples}/yellow_trips_f{fraction}_s{seed}"
    write_layer(sampling.exact_sample(raw, fraction, seed), path)
    return read_layer(spark, path, schemas.YELLOW_TRIPS)


# ------------------------------------------------------------------ profiling

def outlier_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze trips with a non-positive distance, fare or passenger count (the rows cleaning targets)."""
    return clean.outlier_candidates(flows.bronze(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the five key bronze columns, in one row; NaN is not counted."""
    return profile.null_counts(flows.bronze(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of bronze distance, fare and passengers."""
    return profile.describe_numeric(flows.bronze(spark, source_dir))


def raw_hour_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup hour before cleaning, with null pickups as their own row."""
    return profile.raw_hour_histogram(flows.bronze(spark, source_dir))


def row_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows entering and leaving each stage: raw, bronze, not-null, silver, gold."""
    return profile.row_funnel(
        flows.yellow_trips(spark, source_dir), flows.bronze(spark, source_dir), flows.gold(spark, source_dir)
    )


def report_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each stored report (the report set is written first)."""
    ws, _ = _stored_reports(spark, source_dir, "report_shapes")
    frames = []
    for name in schemas.REPORT_NAMES:
        stored = spark.read.parquet(f"{ws.reports}/{name}")
        frames.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report_name"), F.col("rows"), F.lit(len(stored.columns)).alias("columns")
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every bronze row cleaning removes, with its reason, beside silver."""
    ws = _ws(spark, source_dir, "rejected_trips")
    refresh.write_bronze(spark, source_dir, ws)
    refresh.write_quarantine(spark, ws)
    return read_layer(spark, ws.quarantine)


def duplicate_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip records held by two or more identical rows, with their copy count."""
    return profile.duplicate_rows(flows.yellow_trips(spark, source_dir))


def cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of the legacy export: values present and values that do not read."""
    return profile.cast_failures(flows.legacy_trips(spark, source_dir))


def unmatched_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location IDs the trips use that have no centroid, with pickup and dropoff counts."""
    return profile.unmatched_locations(flows.yellow_trips(spark, source_dir), flows.zone_centroids(spark, source_dir))


def preview_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five bronze rows for a quick look."""
    return profile.preview(flows.bronze(spark, source_dir), 5)


def pickup_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze trips per pickup month, exposing records dated outside the period."""
    return profile.pickup_month_profile(flows.bronze(spark, source_dir))


def approx_trip_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of silver duration, distance and fare."""
    return profile.trip_quantiles(flows.silver(spark, source_dir))


# -------------------------------------------------------------------- reports
# Gold has the rows of silver, so reports that read no zone start from silver.

def demand_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per pickup hour."""
    return reports.demand_by_hour(flows.silver(spark, source_dir))


def demand_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per pickup weekday, with day names and a weekend flag."""
    return reports.demand_by_day(flows.silver(spark, source_dir))


def top_zones_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with the most trips, with their total fare."""
    return reports.top_zones_origin(flows.gold(spark, source_dir))


def top_zones_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten dropoff zones with the most trips, with their total fare."""
    return reports.top_zones_destination(flows.gold(spark, source_dir))


def revenue_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fare, average fare and trips per pickup zone, by revenue."""
    return reports.revenue_by_zone(flows.gold(spark, source_dir))


def avg_duration_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration and distance per pickup hour."""
    return reports.avg_duration_by_hour(flows.silver(spark, source_dir))


def avg_duration_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration and distance per pickup zone, longest first."""
    return reports.avg_duration_by_zone(flows.gold(spark, source_dir))


def revenue_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fare, average fare and trips per payment label."""
    return reports.revenue_by_payment_type(flows.silver(spark, source_dir))


# ------------------------------------------------------------------- insights

def peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest pickup hour (earliest on a tie)."""
    return insights.peak_hour(demand_by_hour(spark, source_dir))


def busiest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest weekday (lowest day on a tie)."""
    return insights.busiest_day(demand_by_day(spark, source_dir))


def top_revenue_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with the highest total fare."""
    return insights.top_revenue_zones(revenue_by_zone(spark, source_dir))


def longest_duration_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with the longest mean trip."""
    return insights.longest_duration_zones(avg_duration_by_zone(spark, source_dir))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures from the hourly, payment and zone reports, in one pass over gold."""
    partials = reports.report_partials(
        flows.gold(spark, source_dir), ("hour_of_day", "payment_type", "pickup_zone"), fine_first=True
    )
    return insights.overview_kpis_from_partials(partials)


def weekday_weekend_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips on weekdays against trips on weekends."""
    return insights.weekday_weekend_split(demand_by_day(spark, source_dir))


def zone_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per pickup zone at its map point, with a marker radius scaled by trips."""
    points = read_source(spark, source_dir, "zone_points")
    return insights.zone_markers(revenue_by_zone(spark, source_dir), points)


def payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment label's share of total revenue."""
    return insights.payment_share(revenue_by_payment_type(spark, source_dir))


def airport_vs_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips touching an airport zone against all trips: duration, distance and fare."""
    return insights.airport_vs_average(flows.gold(spark, source_dir), flows.zone_boxes(spark, source_dir))


def revenue_by_zone_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fares per pickup zone and weekday."""
    return insights.revenue_by_zone_weekday(flows.gold(spark, source_dir))


def od_zone_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, fare and mean duration per pickup-to-dropoff zone pair."""
    return insights.od_zone_matrix(flows.gold(spark, source_dir))


def hourly_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per pickup zone and hour."""
    return insights.hourly_zone_demand(flows.gold(spark, source_dir))


def day_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per weekday and hour."""
    return insights.day_hour_demand(flows.silver(spark, source_dir))


def driver_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue, duration and distance per reporting vendor."""
    return insights.driver_summary(flows.silver(spark, source_dir))


def unknown_zone_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of gold trips whose pickup or dropoff lies in no zone, per side."""
    return insights.unknown_zone_rate(flows.gold(spark, source_dir))


def implausible_speed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold trips whose average speed is beyond what a taxi can do."""
    return insights.implausible_speed_trips(flows.gold(spark, source_dir))


def fare_per_km_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare earned per kilometre driven, per pickup zone."""
    return insights.fare_per_km_by_zone(flows.gold(spark, source_dir))


def fleet_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips under way at once in each clock hour, to size the fleet."""
    return movement.fleet_in_use(flows.silver(spark, source_dir))


def zone_taxi_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures and running balance of taxis per zone and clock hour."""
    return movement.zone_taxi_balance(flows.gold(spark, source_dir))


def trip_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of average trip speed per hour of day."""
    return distribution.speed_profile(flows.silver(spark, source_dir))


def fare_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with the fare that trips of other days suggest."""
    columns = ("pickup_datetime", "pickup_zone", "dropoff_zone", "trip_distance_km", "trip_duration_min", "fare_amount")
    return fares.with_fare_estimates(flows.gold(spark, source_dir).select(*columns))


def peak_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest origin and destination pair of each hour, to plan shared rides."""
    return insights.peak_zone_pairs(flows.gold(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str, first_day: date = date(2026, 3, 25)) -> DataFrame:
    """Expected trips per pickup zone and clock hour of a week, beside the actual ones."""
    return forecast.forecast_week(flows.gold(spark, source_dir), first_day)


def shareable_trips(spark: SparkSession, source_dir: str, minutes: int = 5) -> DataFrame:
    """How many pairs of trips could have shared a taxi, per pair of zones."""
    return movement.shareable_trips(flows.gold(spark, source_dir), minutes)


def taxi_stands(spark: SparkSession, source_dir: str, count: int = 20) -> DataFrame:
    """Positions for taxi stands near the pickups of legacy trips."""
    return stands.taxi_stands(flows.silver_legacy(spark, source_dir), count)


def trip_history_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store legacy and current trips as one gold history; compare them per pickup zone."""
    path = _ws(spark, source_dir, "trip_history_by_zone").gold
    history.store_periods(flows.gold_legacy(spark, source_dir), flows.gold(spark, source_dir), path)
    return history.compare_periods(history.read_periods(spark, path))


# ---------------------------------------------------------------------- zones

def uncovered_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busy areas of legacy trips that no zone box covers, as candidates for new boxes."""
    return hotspots.uncovered_hotspots(flows.gold_legacy(spark, source_dir))


def centroid_zone_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zone box containing each location centroid, before ranking."""
    return zones.centroid_zone_matches(flows.zone_centroids(spark, source_dir), flows.zone_boxes(spark, source_dir))


def location_zone_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single zone each location centroid falls in."""
    return zones.location_zone_map(flows.zone_centroids(spark, source_dir), flows.zone_boxes(spark, source_dir))


def zone_box_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of boxes overlapping at equal priority, where only the ID tie-break decides."""
    return zones.zone_box_conflicts(flows.zone_boxes(spark, source_dir))


# ---------------------------------------------------------- stored documents

def publish_documents(
    spark: SparkSession, source_dir: str, report_name: str = "revenue_by_zone", collection: str | None = None
) -> DataFrame:
    """Store the reports, then replace one collection with one stored report."""
    ws, _ = _stored_reports(spark, source_dir, "publish_documents")
    stored = spark.read.parquet(f"{ws.reports}/{report_name}")
    return documents.publish_documents(stored, ws.collections, collection or report_name)


def read_report_documents(spark: SparkSession, source_dir: str, name: str = "demand_by_hour") -> DataFrame:
    """Publish one report as a collection and read the collection back typed."""
    ws, _ = _stored_reports(spark, source_dir, "read_report_documents")
    documents.publish_documents(spark.read.parquet(f"{ws.reports}/{name}"), ws.collections, name)
    return documents.read_report_documents(spark, ws.collections, name)


def load_report(spark: SparkSession, source_dir: str, name: str = "demand_by_day") -> DataFrame:
    """A report from its stored table, or from its collection when the table is missing."""
    ws, _ = _stored_reports(spark, source_dir, "load_report")
    return documents.load_report(spark, ws.reports, ws.collections, name)


def ordered_report(spark: SparkSession, source_dir: str, name: str = "revenue_by_zone") -> DataFrame:
    """A stored report re-sorted into display order, with 1-based ``position``.

    The window has no partition key, but a report holds one row per hour,
    day, zone or payment label, so it is bounded by a dimension.
    """
    ws, _ = _stored_reports(spark, source_dir, "ordered_report")
    stored = documents.load_report(spark, ws.reports, ws.collections, name)
    spec = reports.STANDARD_REPORTS[name]
    position = F.row_number().over(Window.orderBy(*spec.sort_columns())).cast("int")
    numbered = stored.select(position.alias("position"), *stored.columns)
    if spec.limit is not None:
        numbered = numbered.filter(F.col("position") <= spec.limit)
    return numbered


def export_reports_text(
    spark: SparkSession, source_dir: str, fmt: str = documents.TEXT_FORMAT, options: dict[str, str] | None = None
) -> DataFrame:
    """Store the reports, then publish them as delimited text, or as the caller says."""
    ws, _ = _stored_reports(spark, source_dir, "export_reports_text")
    return documents.export_reports(spark, ws.reports, ws.collections, fmt, options)


# ------------------------------------------------------------------ streaming

# Bumped whenever the streamed output changes shape or rules, so a checkpoint
# left by an older build is never resumed into a newer one.
STREAM_LAYOUT = "stream-v3"


def _stream_workspace(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace.for_sources(spark, source_dir, STREAM_LAYOUT)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_gold_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw trips into the gold layer, resuming from the saved progress."""
    ws = _stream_workspace(spark, source_dir)
    _run(trips.stream_gold(
        spark, table_path(source_dir, "yellow_trips"), table_path(source_dir, "zone_centroids"),
        table_path(source_dir, "zone_boxes"), f"{ws.root}/gold", f"{ws.root}/checkpoints/gold",
    ))
    return trips.read_stream_gold(spark, f"{ws.root}/gold")


def _stream_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ws = _stream_workspace(spark, source_dir)
    result = f"{ws.root}/reports/{name}"
    _run(trips.stream_report(
        spark, name, table_path(source_dir, "yellow_trips"), table_path(source_dir, "zone_centroids"),
        table_path(source_dir, "zone_boxes"), result, f"{ws.root}/checkpoints/{name}",
    ))
    return read_layer(spark, result, schemas.REPORTS[name])


def stream_demand_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per hour, kept current by a streaming aggregation."""
    return _stream_report(spark, source_dir, "demand_by_hour")


def stream_revenue_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per pickup zone, kept current by a streaming aggregation."""
    return _stream_report(spark, source_dir, "revenue_by_zone")
