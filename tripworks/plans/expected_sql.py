"""DuckDB SQL stating what each job returns, as an independent check.

Each constant is a complete query over the source tables registered as
views under their own names (``yellow_trips``, ``legacy_trips``,
``zone_centroids``, ``zone_boxes``, ``zone_points``).  It is written from the
job's definition with plain SQL idioms (correlated subqueries for zones,
window ranking, row-by-row filters), not from the Spark plan, and the tests
compare every job with its query.  Jobs whose output is open by definition
(trip IDs, samples, previews, approximate quantiles) have no entry.

Sums and means use the same exact arithmetic the jobs document: money in
whole cents, durations in whole seconds, distances in millionths of a km,
and means rounded half away from zero with integer division.
"""

from __future__ import annotations

UNKNOWN = "'Desconocida'"


def _rounded(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to 2 decimals, as DOUBLE."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / 100 END)"
    )


CENTS = "CAST(round(fare_amount * 100) AS BIGINT)"
SECONDS = "CAST(round(trip_duration_min * 60) AS BIGINT)"
KM_UNITS = "CAST(round(trip_distance_km * 1000000000) AS HUGEINT)"

TRIPS = "CAST(count(*) AS BIGINT)"
TOTAL_FARE = f"CAST(sum({CENTS}) AS DOUBLE) / 100"
AVG_FARE = _rounded(f"sum({CENTS})", "100 * count(fare_amount)")
AVG_DURATION = _rounded(f"sum({SECONDS})", "60 * count(trip_duration_min)")
AVG_DISTANCE = _rounded(f"sum({KM_UNITS})", "1000000000 * count(trip_distance_km)")


def _number(text: str) -> str:
    t = f"trim({text})"
    return (
        f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _whole(text: str) -> str:
    t = f"trim({text})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _time(text: str) -> str:
    t = f"trim({text})"
    return (
        f"(CASE WHEN regexp_full_match({t}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_replace(replace({t}, 'T', ' '), '(\\.[0-9]{{6}})[0-9]+', '\\1') || '+00' AS TIMESTAMPTZ) END)"
    )


def _label(code: str) -> str:
    return f"(CASE WHEN {code} = 1 THEN 'tarjeta' WHEN {code} = 2 THEN 'efectivo' ELSE 'app' END)"


def _utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


BRONZE_CTE = f"""bronze AS (
    SELECT
        y.tpep_pickup_datetime AS pickup_datetime,
        y.tpep_dropoff_datetime AS dropoff_datetime,
        pc.longitude AS pickup_longitude,
        pc.latitude AS pickup_latitude,
        dc.longitude AS dropoff_longitude,
        dc.latitude AS dropoff_latitude,
        y.passenger_count,
        y.trip_distance * 1.60934 AS trip_distance_km,
        y.fare_amount,
        {_label('y.payment_type')} AS payment_type,
        CAST(y.VendorID AS VARCHAR) AS driver_id
    FROM yellow_trips y
    LEFT JOIN zone_centroids pc ON pc.location_id = y.PULocationID
    LEFT JOIN zone_centroids dc ON dc.location_id = y.DOLocationID
)"""

LEGACY_BRONZE_CTE = f"""bronze AS (
    SELECT
        {_time('tpep_pickup_datetime')} AS pickup_datetime,
        {_time('tpep_dropoff_datetime')} AS dropoff_datetime,
        pickup_longitude,
        pickup_latitude,
        dropoff_longitude,
        dropoff_latitude,
        {_whole('passenger_count')} AS passenger_count,
        {_number('trip_distance')} * 1.60934 AS trip_distance_km,
        {_number('fare_amount')} AS fare_amount,
        {_label(_number('payment_type'))} AS payment_type,
        VendorID AS driver_id
    FROM legacy_trips
)"""


def _zone_id(lon: str, lat: str) -> str:
    return f"""(SELECT z.zone_id FROM zone_boxes z
            WHERE z.min_longitude <= {lon} AND {lon} < z.max_longitude
              AND z.min_latitude <= {lat} AND {lat} < z.max_latitude
            ORDER BY z.priority NULLS LAST, z.zone_id LIMIT 1)"""


LAYER_CTES = f"""typed AS (
    SELECT * REPLACE (TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count),
        (epoch(date_trunc('second', dropoff_datetime))
         - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS trip_duration_min,
        CAST(hour({_utc('pickup_datetime')}) AS INTEGER) AS hour_of_day,
        CAST(isodow({_utc('pickup_datetime')}) - 1 AS INTEGER) AS day_of_week
    FROM bronze
),
not_null AS (
    SELECT * FROM typed
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND trip_distance_km IS NOT NULL AND NOT isnan(trip_distance_km)
      AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
),
silver AS (
    SELECT * FROM not_null
    WHERE trip_distance_km > 0 AND fare_amount > 0
      AND trip_duration_min > 0 AND trip_duration_min <= 180
      AND passenger_count > 0
),
zoned AS (
    SELECT s.*,
        {_zone_id('s.pickup_longitude', 's.pickup_latitude')} AS pickup_zone_id,
        {_zone_id('s.dropoff_longitude', 's.dropoff_latitude')} AS dropoff_zone_id
    FROM silver s
),
gold AS (
    SELECT zoned.*,
        coalesce(pz.zone_name, {UNKNOWN}) AS pickup_zone,
        coalesce(dz.zone_name, {UNKNOWN}) AS dropoff_zone
    FROM zoned
    LEFT JOIN zone_boxes pz ON pz.zone_id = zoned.pickup_zone_id
    LEFT JOIN zone_boxes dz ON dz.zone_id = zoned.dropoff_zone_id
)"""

GOLD_CTES = f"{BRONZE_CTE},\n{LAYER_CTES}"
LEGACY_GOLD_CTES = f"{LEGACY_BRONZE_CTE},\n{LAYER_CTES}"

DAY_NAMES = "['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo']"

# Report bodies over ``gold`` (no WITH clause), in display order.
REPORT_BODIES = {
    "demand_by_hour": f"""SELECT hour_of_day, {TRIPS} AS trips, {AVG_FARE} AS avg_fare
        FROM gold GROUP BY hour_of_day ORDER BY hour_of_day""",
    "demand_by_day": f"""SELECT day_of_week, {TRIPS} AS trips, {AVG_FARE} AS avg_fare,
            {DAY_NAMES}[day_of_week + 1] AS day_name, coalesce(day_of_week >= 5, false) AS is_weekend
        FROM gold GROUP BY day_of_week ORDER BY day_of_week""",
    "top_zones_origin": f"""SELECT pickup_zone, {TRIPS} AS trips, {TOTAL_FARE} AS total_fare
        FROM gold GROUP BY pickup_zone ORDER BY trips DESC, pickup_zone LIMIT 10""",
    "top_zones_destination": f"""SELECT dropoff_zone, {TRIPS} AS trips, {TOTAL_FARE} AS total_fare
        FROM gold GROUP BY dropoff_zone ORDER BY trips DESC, dropoff_zone LIMIT 10""",
    "revenue_by_zone": f"""SELECT pickup_zone, {TOTAL_FARE} AS total_fare, {AVG_FARE} AS avg_fare, {TRIPS} AS trips
        FROM gold GROUP BY pickup_zone ORDER BY total_fare DESC, pickup_zone""",
    "avg_duration_by_hour": f"""SELECT hour_of_day, {AVG_DURATION} AS avg_duration_min,
            {AVG_DISTANCE} AS avg_distance_km, {TRIPS} AS trips
        FROM gold GROUP BY hour_of_day ORDER BY hour_of_day""",
    "avg_duration_by_zone": f"""SELECT pickup_zone, {AVG_DURATION} AS avg_duration_min,
            {AVG_DISTANCE} AS avg_distance_km, {TRIPS} AS trips
        FROM gold GROUP BY pickup_zone ORDER BY avg_duration_min DESC, pickup_zone""",
    "revenue_by_payment_type": f"""SELECT payment_type, {TOTAL_FARE} AS total_fare, {AVG_FARE} AS avg_fare,
            {TRIPS} AS trips
        FROM gold GROUP BY payment_type ORDER BY total_fare DESC, payment_type""",
}


def _over_gold(body: str, legacy: bool = False) -> str:
    return f"WITH {LEGACY_GOLD_CTES if legacy else GOLD_CTES}\n{body}"


def _with_reports(body: str, legacy: bool = False) -> str:
    reports = ",\n".join(f"{name} AS ({sql})" for name, sql in REPORT_BODIES.items())
    return f"WITH {LEGACY_GOLD_CTES if legacy else GOLD_CTES},\n{reports}\n{body}"


_REPORT_ROWS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, {TRIPS} AS rows FROM {name}" for name in REPORT_BODIES
)
_REPORT_COLUMNS = {
    "demand_by_hour": 3, "demand_by_day": 5, "top_zones_origin": 3, "top_zones_destination": 3,
    "revenue_by_zone": 4, "avg_duration_by_hour": 4, "avg_duration_by_zone": 4, "revenue_by_payment_type": 4,
}

ADAPT_COLUMNS_SQL = """SELECT VendorID AS driver_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance AS trip_distance_miles,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type AS payment_type_code,
    fare_amount, tip_amount, tolls_amount, total_amount
FROM yellow_trips"""

COERCE_TYPES_SQL = f"""SELECT VendorID AS driver_id,
    {_time('tpep_pickup_datetime')} AS pickup_datetime,
    {_time('tpep_dropoff_datetime')} AS dropoff_datetime,
    {_whole('passenger_count')} AS passenger_count,
    {_number('trip_distance')} AS trip_distance_miles,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    store_and_fwd_flag, payment_type AS payment_type_code,
    {_number('fare_amount')} AS fare_amount
FROM legacy_trips"""

DECODE_PAYMENT_SQL = f"""SELECT payment_type AS payment_type_code,
    {_label(_number('payment_type'))} AS payment_type, {TRIPS} AS trips
FROM legacy_trips GROUP BY payment_type"""

LOOKUP_CENTROIDS_SQL = """SELECT y.PULocationID, y.DOLocationID,
    pc.longitude AS pickup_longitude, pc.latitude AS pickup_latitude,
    dc.longitude AS dropoff_longitude, dc.latitude AS dropoff_latitude
FROM yellow_trips y
LEFT JOIN zone_centroids pc ON pc.location_id = y.PULocationID
LEFT JOIN zone_centroids dc ON dc.location_id = y.DOLocationID"""

TIME_FIELDS_SQL = f"""SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    (epoch(date_trunc('second', tpep_dropoff_datetime))
     - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min,
    CAST(hour({_utc('tpep_pickup_datetime')}) AS INTEGER) AS hour_of_day,
    CAST(isodow({_utc('tpep_pickup_datetime')}) - 1 AS INTEGER) AS day_of_week
FROM yellow_trips"""

PEAK_HOUR_SQL = _with_reports(
    "SELECT hour_of_day, trips FROM demand_by_hour ORDER BY trips DESC, hour_of_day LIMIT 1")
BUSIEST_DAY_SQL = _with_reports(
    "SELECT day_of_week, day_name, trips FROM demand_by_day ORDER BY trips DESC, day_of_week LIMIT 1")
TOP_REVENUE_ZONES_SQL = _with_reports(
    "SELECT * FROM revenue_by_zone ORDER BY total_fare DESC, pickup_zone LIMIT 10")
LONGEST_DURATION_ZONES_SQL = _with_reports(
    "SELECT * FROM avg_duration_by_zone ORDER BY avg_duration_min DESC, pickup_zone LIMIT 10")

AIRPORT_VS_AVERAGE_SQL = _over_gold(f""",
flagged AS (
    SELECT *, coalesce(pickup_zone_id IN (SELECT zone_id FROM zone_boxes WHERE priority = 1), false)
           OR coalesce(dropoff_zone_id IN (SELECT zone_id FROM zone_boxes WHERE priority = 1), false) AS is_airport
    FROM gold
)
SELECT 'airport' AS trip_group, {TRIPS} AS trips, {AVG_DURATION} AS avg_duration_min,
       {AVG_DISTANCE} AS avg_distance_km, {AVG_FARE} AS avg_fare
FROM flagged WHERE is_airport HAVING count(*) > 0
UNION ALL
SELECT 'all', {TRIPS}, {AVG_DURATION}, {AVG_DISTANCE}, {AVG_FARE} FROM flagged HAVING count(*) > 0""")

REVENUE_BY_ZONE_WEEKDAY_SQL = _over_gold(f"""SELECT pickup_zone, day_of_week, {TRIPS} AS trips,
    {TOTAL_FARE} AS total_fare, {AVG_FARE} AS avg_fare FROM gold GROUP BY pickup_zone, day_of_week""")
OD_ZONE_MATRIX_SQL = _over_gold(f"""SELECT pickup_zone, dropoff_zone, {TRIPS} AS trips,
    {TOTAL_FARE} AS total_fare, {AVG_DURATION} AS avg_duration_min FROM gold GROUP BY pickup_zone, dropoff_zone""")
HOURLY_ZONE_DEMAND_SQL = _over_gold(f"""SELECT pickup_zone, hour_of_day, {TRIPS} AS trips, {AVG_FARE} AS avg_fare
    FROM gold GROUP BY pickup_zone, hour_of_day""")
DAY_HOUR_DEMAND_SQL = _over_gold(f"""SELECT day_of_week, hour_of_day, {TRIPS} AS trips, {AVG_FARE} AS avg_fare
    FROM gold GROUP BY day_of_week, hour_of_day""")
DRIVER_SUMMARY_SQL = _over_gold(f"""SELECT driver_id, {TRIPS} AS trips, {TOTAL_FARE} AS total_fare,
    {AVG_FARE} AS avg_fare, {AVG_DURATION} AS avg_duration_min, {AVG_DISTANCE} AS avg_distance_km
    FROM gold GROUP BY driver_id""")

REPORT_SET_SQL = _with_reports(_REPORT_ROWS)
PUBLISH_REPORT_SET_SQL = _with_reports(f"""SELECT report_name,
    CASE WHEN rows > 0 THEN 'published' ELSE 'skipped_empty' END AS status, rows AS documents
FROM ({_REPORT_ROWS})""")
REPORT_SHAPES_SQL = _with_reports(
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS report_name, {TRIPS} AS rows, {cols} AS columns FROM {name}"
        for name, cols in _REPORT_COLUMNS.items()
    )
)


def _stage_counts(legacy: bool) -> str:
    raw = "legacy_trips" if legacy else "yellow_trips"
    stages = [
        f"SELECT 'raw' AS stage, {TRIPS} AS rows FROM {raw}",
        f"SELECT 'bronze', {TRIPS} FROM bronze",
        f"SELECT 'silver', {TRIPS} FROM silver",
        f"SELECT 'gold', {TRIPS} FROM gold",
        f"SELECT 'reports', CAST(sum(rows) AS BIGINT) FROM ({_REPORT_ROWS})",
    ]
    if not legacy:
        stages.append(f"SELECT 'documents', CAST(sum(rows) AS BIGINT) FROM ({_REPORT_ROWS})")
    return "\nUNION ALL ".join(stages)


FULL_REFRESH_SQL = _with_reports(_stage_counts(False))
FULL_REFRESH_LEGACY_SQL = _with_reports(_stage_counts(True), legacy=True)

OUTLIER_CANDIDATES_SQL = f"""WITH {BRONZE_CTE}
SELECT trip_distance_km, fare_amount, passenger_count FROM bronze
WHERE trip_distance_km <= 0 OR fare_amount <= 0 OR passenger_count <= 0"""

NULL_COUNTS_SQL = f"""WITH {BRONZE_CTE}
SELECT {', '.join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in
                  ('pickup_datetime', 'dropoff_datetime', 'trip_distance_km', 'fare_amount', 'passenger_count'))}
FROM bronze"""

_DESCRIBED = ("trip_distance_km", "fare_amount", "passenger_count")
DESCRIBE_NUMERIC_SQL = f"""WITH {BRONZE_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{label}' AS summary, " + ", ".join(f"CAST({fn.format(c)} AS DOUBLE) AS {c}" for c in _DESCRIBED)
    + " FROM bronze"
    for label, fn in (("count", "count({})"), ("mean", "avg({})"), ("stddev", "stddev_samp({})"),
                      ("min", "min({})"), ("max", "max({})"))
)

RAW_HOUR_HISTOGRAM_SQL = f"""WITH {BRONZE_CTE}
SELECT CAST(hour({_utc('pickup_datetime')}) AS INTEGER) AS hour, {TRIPS} AS count
FROM bronze GROUP BY 1 ORDER BY 1"""

ROW_FUNNEL_SQL = _over_gold(f""",
counts AS (
    SELECT 1 AS i, 'raw' AS stage, (SELECT {TRIPS} FROM yellow_trips) AS rows
    UNION ALL SELECT 2, 'bronze', (SELECT {TRIPS} FROM bronze)
    UNION ALL SELECT 3, 'not_null', (SELECT {TRIPS} FROM not_null)
    UNION ALL SELECT 4, 'silver', (SELECT {TRIPS} FROM silver)
    UNION ALL SELECT 5, 'gold', (SELECT {TRIPS} FROM gold)
)
SELECT stage, rows, CAST(coalesce(lag(rows) OVER (ORDER BY i) - rows, 0) AS BIGINT) AS removed FROM counts""")

DUPLICATE_RAW_TRIPS_SQL = f"""SELECT *, {TRIPS} AS copies FROM yellow_trips GROUP BY ALL HAVING count(*) >= 2"""

CAST_FAILURES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS source_column, CAST(count({c}) AS BIGINT) AS present,
    CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {reader(c)} IS NULL) AS BIGINT) AS unreadable
FROM legacy_trips"""
    for c, reader in (("tpep_pickup_datetime", _time), ("tpep_dropoff_datetime", _time),
                      ("passenger_count", _whole), ("trip_distance", _number), ("fare_amount", _number))
)

UNMATCHED_LOCATIONS_SQL = """WITH ids AS (
    SELECT PULocationID AS location_id, 1 AS pu_n, 0 AS do_n FROM yellow_trips
    UNION ALL SELECT DOLocationID, 0, 1 FROM yellow_trips
)
SELECT location_id, CAST(sum(pu_n) AS BIGINT) AS pickup_trips, CAST(sum(do_n) AS BIGINT) AS dropoff_trips
FROM ids WHERE location_id NOT IN (SELECT location_id FROM zone_centroids)
GROUP BY location_id"""

PICKUP_MONTH_PROFILE_SQL = f"""WITH {BRONZE_CTE}
SELECT strftime({_utc('pickup_datetime')}, '%Y-%m') AS pickup_month, {TRIPS} AS trips
FROM bronze GROUP BY 1"""

OVERVIEW_KPIS_SQL = _with_reports("""SELECT
    CAST((SELECT sum(trips) FROM demand_by_hour) AS BIGINT) AS total_trips,
    coalesce(CAST((SELECT sum(CAST(round(total_fare * 100) AS BIGINT)) FROM revenue_by_payment_type) AS DOUBLE) / 100,
             0.0) AS total_revenue,
    coalesce(CAST((SELECT sum(CAST(round(avg_duration_min * 100) AS BIGINT)) FROM avg_duration_by_hour) AS DOUBLE)
             / (100.0 * (SELECT count(*) FROM avg_duration_by_hour)), 0.0) AS avg_duration,
    CAST((SELECT count(DISTINCT pickup_zone) FROM revenue_by_zone) AS BIGINT) AS zones_count
WHERE (SELECT count(*) FROM demand_by_hour) > 0""")

WEEKDAY_WEEKEND_SPLIT_SQL = _with_reports("""SELECT
    CAST(coalesce(sum(trips) FILTER (WHERE NOT is_weekend), 0) AS BIGINT) AS weekday_trips,
    CAST(coalesce(sum(trips) FILTER (WHERE is_weekend), 0) AS BIGINT) AS weekend_trips
FROM demand_by_day""")

ZONE_MARKERS_SQL = _with_reports("""SELECT r.pickup_zone, r.trips, r.total_fare, r.avg_fare, p.lon, p.lat,
    8 + 32 * r.trips / greatest(max(r.trips) OVER (), 1) AS radius
FROM revenue_by_zone r JOIN zone_points p ON p.pickup_zone = r.pickup_zone""")

PAYMENT_SHARE_SQL = _with_reports("""SELECT payment_type, total_fare,
    total_fare / nullif(CAST(sum(CAST(round(total_fare * 100) AS BIGINT)) OVER () AS DOUBLE) / 100, 0) AS share
FROM revenue_by_payment_type""")

PUBLISH_DOCUMENTS_SQL = _with_reports(
    f"SELECT 'revenue_by_zone' AS collection, {TRIPS} AS documents FROM revenue_by_zone")
ORDERED_REPORT_SQL = _with_reports("""SELECT CAST(row_number() OVER (ORDER BY total_fare DESC, pickup_zone) AS INTEGER)
    AS position, pickup_zone, total_fare, avg_fare, trips FROM revenue_by_zone""")

CENTROID_ZONE_MATCHES_SQL = """SELECT c.location_id, z.zone_id, z.priority
FROM zone_centroids c LEFT JOIN zone_boxes z
  ON z.min_longitude <= c.longitude AND c.longitude < z.max_longitude
 AND z.min_latitude <= c.latitude AND c.latitude < z.max_latitude"""

LOCATION_ZONE_MAP_SQL = f"""WITH picked AS (
    SELECT c.location_id, {_zone_id('c.longitude', 'c.latitude')} AS zone_id FROM zone_centroids c
)
SELECT p.location_id, p.zone_id, coalesce(z.zone_name, {UNKNOWN}) AS zone_name
FROM picked p LEFT JOIN zone_boxes z ON z.zone_id = p.zone_id"""

ZONE_BOX_CONFLICTS_SQL = """SELECT a.zone_id AS zone_id_a, b.zone_id AS zone_id_b, a.priority,
    (least(a.max_longitude, b.max_longitude) - greatest(a.min_longitude, b.min_longitude))
    * (least(a.max_latitude, b.max_latitude) - greatest(a.min_latitude, b.min_latitude)) AS overlap_area
FROM zone_boxes a JOIN zone_boxes b
  ON a.zone_id < b.zone_id AND a.priority = b.priority
 AND greatest(a.min_longitude, b.min_longitude) < least(a.max_longitude, b.max_longitude)
 AND greatest(a.min_latitude, b.min_latitude) < least(a.max_latitude, b.max_latitude)"""

UNKNOWN_ZONE_RATE_SQL = _over_gold("\nUNION ALL ".join(
    f"""SELECT '{side}' AS side, {TRIPS} AS trips,
    CAST(count(*) FILTER (WHERE {side}_zone = {UNKNOWN}) AS BIGINT) AS unknown,
    CAST(count(*) FILTER (WHERE {side}_zone = {UNKNOWN}
                          AND ({side}_longitude IS NULL OR {side}_latitude IS NULL)) AS BIGINT) AS no_point,
    CAST(count(*) FILTER (WHERE {side}_zone = {UNKNOWN}) AS DOUBLE) / nullif(count(*), 0) AS unknown_share
FROM gold""" for side in ("pickup", "dropoff")))


IMPLAUSIBLE_SPEED_TRIPS_SQL = _over_gold("""SELECT pickup_datetime, pickup_zone, dropoff_zone, trip_distance_km,
    trip_duration_min, trip_distance_km / (trip_duration_min / 60.0) AS speed_kmh
FROM gold WHERE trip_distance_km / (trip_duration_min / 60.0) > 120""")

FARE_PER_KM_BY_ZONE_SQL = _over_gold(f"""SELECT pickup_zone, {TRIPS} AS trips, {TOTAL_FARE} AS total_fare,
    {_rounded(f"sum({KM_UNITS})", "1000000000")} AS total_km,
    {_rounded(f"sum({CENTS}) * 1000000000", f"sum({KM_UNITS}) * 100")} AS fare_per_km
FROM gold GROUP BY pickup_zone""")

FLEET_IN_USE_SQL = _over_gold("""SELECT hour_start, CAST(max(busy) AS BIGINT) AS peak_trips, arg_max(moment, (busy, -epoch_us(moment))) AS peak_time,
    any_value(mean_trips) AS mean_trips
FROM (
    SELECT hour_start, moment, sum(sum(change)) OVER (PARTITION BY hour_start ORDER BY moment) AS busy,
        any_value(mean_trips) AS mean_trips
    FROM (
        SELECT hour_start, unnest([greatest(pickup_datetime, hour_start), least(dropoff_datetime, hour_start + INTERVAL 1 HOUR)]) AS moment,
            unnest([1, -1]) AS change,
            sum(epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_datetime, hour_start)))
                OVER (PARTITION BY hour_start) / 3600000000.0 AS mean_trips
        FROM (
            SELECT pickup_datetime, dropoff_datetime,
                unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
            FROM gold
        )
    )
    GROUP BY hour_start, moment
)
GROUP BY hour_start""")

ZONE_TAXI_BALANCE_SQL = _over_gold("""SELECT zone, hour_start, CAST(sum(departure) AS BIGINT) AS departures, CAST(sum(1 - departure) AS BIGINT) AS arrivals,
    CAST(sum(sum(1 - 2 * departure)) OVER (PARTITION BY zone ORDER BY hour_start) AS BIGINT) AS balance
FROM (
    SELECT pickup_zone AS zone, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS departure FROM gold
    UNION ALL SELECT dropoff_zone, date_trunc('hour', dropoff_datetime), 0 FROM gold
)
GROUP BY zone, hour_start""")

_SPEED_COLUMNS = ", ".join(f"speeds[({p} * trips + 99) // 100] AS speed_p{p:02d}" for p in (5, 25, 50, 75, 95, 99))
TRIP_SPEED_PROFILE_SQL = _over_gold(f"""SELECT hour_of_day, trips, {_SPEED_COLUMNS}, speeds[trips] AS speed_max
FROM (
    SELECT hour_of_day, {TRIPS} AS trips, list_sort(list(trip_distance_km / (trip_duration_min / 60.0))) AS speeds
    FROM gold GROUP BY hour_of_day
)""")

PEAK_ZONE_PAIRS_SQL = _over_gold(f"""SELECT hour_of_day, pickup_zone, dropoff_zone, {TRIPS} AS trips
FROM gold WHERE pickup_zone <> {UNKNOWN} AND dropoff_zone <> {UNKNOWN}
GROUP BY hour_of_day, pickup_zone, dropoff_zone
QUALIFY row_number() OVER (PARTITION BY hour_of_day ORDER BY count(*) DESC, pickup_zone, dropoff_zone) = 1""")

SHAREABLE_TRIPS_SQL = _over_gold("""SELECT pickup_zone, dropoff_zone, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_rides
FROM (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips
    FROM (
        SELECT *, sum(breaks) OVER (PARTITION BY pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
            ORDER BY pickup_datetime) AS chain
        FROM (
            SELECT *, CAST(pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY pickup_longitude, pickup_latitude,
                dropoff_longitude, dropoff_latitude ORDER BY pickup_datetime) > INTERVAL 5 MINUTE AS INTEGER) AS breaks
            FROM (SELECT DISTINCT * FROM gold)
            WHERE passenger_count IN (1, 2) AND pickup_longitude + pickup_latitude + dropoff_longitude + dropoff_latitude IS NOT NULL
        )
    )
    GROUP BY pickup_zone, dropoff_zone, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, coalesce(chain, 0)
)
GROUP BY pickup_zone, dropoff_zone""")

UNCOVERED_HOTSPOTS_SQL = f"""WITH RECURSIVE {LEGACY_GOLD_CTES},
points AS (
    SELECT pickup_longitude AS lon, pickup_latitude AS lat FROM gold WHERE pickup_zone = {UNKNOWN}
    UNION ALL SELECT dropoff_longitude, dropoff_latitude FROM gold WHERE dropoff_zone = {UNKNOWN}
),
cells AS (
    SELECT CAST(floor(round(lon * 1000000) / 2000) AS INTEGER) AS x, CAST(floor(round(lat * 1000000) / 2000) AS INTEGER) AS y, count(*) AS n
    FROM points WHERE lon >= -74.25 AND lon < -73.70 AND lat >= 40.50 AND lat < 40.92
    GROUP BY ALL
),
busy AS (SELECT * FROM cells WHERE 1000 * n >= (SELECT sum(n) FROM cells)),
reached AS (
    SELECT x, y, x AS other_x, y AS other_y FROM busy
    UNION SELECT r.x, r.y, b.x, b.y FROM reached r JOIN busy b ON abs(b.x - r.other_x) <= 1 AND abs(b.y - r.other_y) <= 1
),
firsts AS (SELECT x, y, min((other_x, other_y)) AS first FROM reached GROUP BY x, y)
SELECT first[1] AS cell_x, first[2] AS cell_y, {TRIPS} AS cells, CAST(sum(n) AS BIGINT) AS points,
    min(x) * 2000 / 1000000.0 AS min_longitude, (max(x) + 1) * 2000 / 1000000.0 AS max_longitude,
    min(y) * 2000 / 1000000.0 AS min_latitude, (max(y) + 1) * 2000 / 1000000.0 AS max_latitude
FROM busy JOIN firsts USING (x, y) GROUP BY first"""

_PERIOD_ZONES = f"SELECT pickup_zone, {TRIPS} AS trips, {AVG_FARE} AS avg_fare, count(*) / sum(count(*)) OVER () AS share FROM gold GROUP BY pickup_zone"
TRIP_HISTORY_BY_ZONE_SQL = f"""SELECT pickup_zone, coalesce(l.trips, 0) AS legacy_trips, coalesce(c.trips, 0) AS current_trips,
    coalesce(l.share, CASE WHEN (SELECT count(*) FROM legacy) > 0 THEN 0.0 END) AS legacy_share,
    coalesce(c.share, CASE WHEN (SELECT count(*) FROM current) > 0 THEN 0.0 END) AS current_share,
    l.avg_fare AS legacy_avg_fare, c.avg_fare AS current_avg_fare
FROM legacy l FULL JOIN current c USING (pickup_zone)"""
TRIP_HISTORY_BY_ZONE_SQL = f"""WITH legacy AS ({_over_gold(_PERIOD_ZONES, legacy=True)}),
current AS ({_over_gold(_PERIOD_ZONES)})
{TRIP_HISTORY_BY_ZONE_SQL}"""

_HEADERS = {
    "demand_by_hour": "hour_of_day;trips;avg_fare",
    "demand_by_day": "day_of_week;trips;avg_fare;day_name;is_weekend",
    "top_zones_origin": "pickup_zone;trips;total_fare",
    "top_zones_destination": "dropoff_zone;trips;total_fare",
    "revenue_by_zone": "pickup_zone;total_fare;avg_fare;trips",
    "avg_duration_by_hour": "hour_of_day;avg_duration_min;avg_distance_km;trips",
    "avg_duration_by_zone": "pickup_zone;avg_duration_min;avg_distance_km;trips",
    "revenue_by_payment_type": "payment_type;total_fare;avg_fare;trips",
}
EXPORT_REPORTS_TEXT_SQL = _with_reports("\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, CASE WHEN count(*) > 0 THEN '{header}' END AS header, {TRIPS} AS documents FROM {name}"
    for name, header in _HEADERS.items()
))

EXPECTED_SQL: dict[str, str] = {
    "fleet_in_use": FLEET_IN_USE_SQL,
    "zone_taxi_balance": ZONE_TAXI_BALANCE_SQL,
    "trip_speed_profile": TRIP_SPEED_PROFILE_SQL,
    "peak_zone_pairs": PEAK_ZONE_PAIRS_SQL,
    "shareable_trips": SHAREABLE_TRIPS_SQL,
    "uncovered_hotspots": UNCOVERED_HOTSPOTS_SQL,
    "trip_history_by_zone": TRIP_HISTORY_BY_ZONE_SQL,
    "export_reports_text": EXPORT_REPORTS_TEXT_SQL,
    "adapt_columns": ADAPT_COLUMNS_SQL,
    "coerce_types": COERCE_TYPES_SQL,
    "decode_payment": DECODE_PAYMENT_SQL,
    "lookup_centroids": LOOKUP_CENTROIDS_SQL,
    "resolve_coordinates": LOOKUP_CENTROIDS_SQL,
    "time_fields": TIME_FIELDS_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "busiest_day": BUSIEST_DAY_SQL,
    "top_revenue_zones": TOP_REVENUE_ZONES_SQL,
    "longest_duration_zones": LONGEST_DURATION_ZONES_SQL,
    "airport_vs_average": AIRPORT_VS_AVERAGE_SQL,
    "revenue_by_zone_weekday": REVENUE_BY_ZONE_WEEKDAY_SQL,
    "od_zone_matrix": OD_ZONE_MATRIX_SQL,
    "hourly_zone_demand": HOURLY_ZONE_DEMAND_SQL,
    "day_hour_demand": DAY_HOUR_DEMAND_SQL,
    "driver_summary": DRIVER_SUMMARY_SQL,
    "report_set": REPORT_SET_SQL,
    "publish_report_set": PUBLISH_REPORT_SET_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "full_refresh_legacy": FULL_REFRESH_LEGACY_SQL,
    "outlier_candidates": OUTLIER_CANDIDATES_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "raw_hour_histogram": RAW_HOUR_HISTOGRAM_SQL,
    "row_funnel": ROW_FUNNEL_SQL,
    "report_shapes": REPORT_SHAPES_SQL,
    "duplicate_raw_trips": DUPLICATE_RAW_TRIPS_SQL,
    "cast_failures": CAST_FAILURES_SQL,
    "unmatched_locations": UNMATCHED_LOCATIONS_SQL,
    "pickup_month_profile": PICKUP_MONTH_PROFILE_SQL,
    **{name: _with_reports(f"SELECT * FROM {name}") for name in REPORT_BODIES},
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "weekday_weekend_split": WEEKDAY_WEEKEND_SPLIT_SQL,
    "publish_documents": PUBLISH_DOCUMENTS_SQL,
    "read_report_documents": _with_reports("SELECT * FROM demand_by_hour"),
    "load_report": _with_reports("SELECT * FROM demand_by_day"),
    "ordered_report": ORDERED_REPORT_SQL,
    "stream_demand_by_hour": _with_reports("SELECT * FROM demand_by_hour"),
    "stream_revenue_by_zone": _with_reports("SELECT * FROM revenue_by_zone"),
    "centroid_zone_matches": CENTROID_ZONE_MATCHES_SQL,
    "location_zone_map": LOCATION_ZONE_MAP_SQL,
    "zone_markers": ZONE_MARKERS_SQL,
    "payment_share": PAYMENT_SHARE_SQL,
    "zone_box_conflicts": ZONE_BOX_CONFLICTS_SQL,
    "unknown_zone_rate": UNKNOWN_ZONE_RATE_SQL,
    "fare_per_km_by_zone": FARE_PER_KM_BY_ZONE_SQL,
}


# Layers and row-level jobs whose ``trip_id`` numbering is open: the SQL
# states every other column, and the tests compare all but ``trip_id``.
_BRONZE_COLUMNS = ("pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, "
                   "dropoff_latitude, passenger_count, trip_distance_km, fare_amount, payment_type, driver_id")

BRONZE_TRIPS_SQL = f"WITH {BRONZE_CTE}\nSELECT * FROM bronze"

BRONZE_TRIPS_LEGACY_SQL = f"""SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
    {_number('trip_distance')} * 1.60934 AS trip_distance_km, fare_amount,
    {_label(_number('payment_type'))} AS payment_type, VendorID AS driver_id
FROM legacy_trips"""

DROP_NULL_KEYS_SQL = f"""WITH {BRONZE_CTE}
SELECT * FROM bronze
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance_km IS NOT NULL AND NOT isnan(trip_distance_km)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)"""

SILVER_TRIPS_SQL = _over_gold("SELECT * FROM silver")
SILVER_TRIPS_LEGACY_SQL = _over_gold("SELECT * FROM silver", legacy=True)
GOLD_TRIPS_SQL = _over_gold("SELECT * FROM gold")
GOLD_TRIPS_LEGACY_SQL = _over_gold("SELECT * FROM gold", legacy=True)
ZONE_ASSIGNMENT_LARGE_INDEX_SQL = GOLD_TRIPS_LEGACY_SQL.replace("zone_boxes", "fine_zones")

REJECTED_TRIPS_SQL = f"""WITH {BRONZE_CTE},
checked AS (
    SELECT bronze.*,
        TRY_CAST(trunc(passenger_count) AS INTEGER) AS whole_passengers,
        (epoch(date_trunc('second', dropoff_datetime))
         - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS duration
    FROM bronze
),
reasoned AS (
    SELECT {_BRONZE_COLUMNS},
        CASE
            WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL
              OR trip_distance_km IS NULL OR isnan(trip_distance_km)
              OR fare_amount IS NULL OR isnan(fare_amount) THEN 'missing_key'
            WHEN NOT (trip_distance_km > 0) THEN 'distance'
            WHEN NOT (fare_amount > 0) THEN 'fare'
            WHEN NOT (duration > 0 AND duration <= 180) THEN 'duration'
            WHEN NOT coalesce(whole_passengers > 0, false) THEN 'passengers'
        END AS reason
    FROM checked
)
SELECT * FROM reasoned WHERE reason IS NOT NULL"""

EXPECTED_SQL_WITHOUT_TRIP_ID: dict[str, str] = {
    "bronze_trips": BRONZE_TRIPS_SQL,
    "bronze_trips_legacy": BRONZE_TRIPS_LEGACY_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "silver_trips": SILVER_TRIPS_SQL,
    "silver_trips_legacy": SILVER_TRIPS_LEGACY_SQL,
    "gold_trips": GOLD_TRIPS_SQL,
    "gold_trips_legacy": GOLD_TRIPS_LEGACY_SQL,
    "stream_gold_trips": GOLD_TRIPS_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "implausible_speed_trips": IMPLAUSIBLE_SPEED_TRIPS_SQL,
}
