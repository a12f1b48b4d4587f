"""Grouped reports over gold trips.

Every report is a group-by over gold with a few measures, finished with
exact rounding (see :mod:`tripworks.functions.exact`).  The measures are
built once here and named, so any grouping of gold can ask for them:

``trips``, ``total_fare``, ``avg_fare``, ``avg_duration_min`` and
``avg_distance_km``.

The eight standard reports are declared as data (:data:`STANDARD_REPORTS`).
:func:`standard_reports` computes all eight in one pass over gold with
grouping sets: one scan, one partial aggregation per task and one small
shuffle, instead of eight scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks import schemas
from tripworks.functions import codes, exact

# Partial sums carried through aggregation, and how each is built per row.
# Builders, not Columns, so importing this module needs no Spark session.
_PARTIALS: dict[str, Callable[[], Column]] = {
    "trips": lambda: F.count(F.lit(1)),
    "_fare_cents": lambda: F.sum(exact.cents(F.col("fare_amount"))),
    "_fare_n": lambda: F.count(exact.cents(F.col("fare_amount"))),
    "_seconds": lambda: F.sum(exact.whole_seconds(F.col("trip_duration_min"))),
    "_seconds_n": lambda: F.count("trip_duration_min"),
    "_km_units": lambda: F.sum(exact.distance_units(F.col("trip_distance_km"))),
    "_km_n": lambda: F.count(exact.distance_units(F.col("trip_distance_km"))),
}

# Final measures from the partial sums.
MEASURES: dict[str, Callable[[], Column]] = {
    "trips": lambda: F.col("trips"),
    "total_fare": lambda: exact.money(F.col("_fare_cents")),
    "avg_fare": lambda: exact.mean_money(F.col("_fare_cents"), F.col("_fare_n")),
    "avg_duration_min": lambda: exact.mean_minutes(F.col("_seconds"), F.col("_seconds_n")),
    "avg_distance_km": lambda: exact.mean_km(F.col("_km_units"), F.col("_km_n")),
}

# Extra columns derived from a group key.
DERIVED: dict[str, Callable[[], Column]] = {
    "day_name": lambda: codes.day_name(F.col("day_of_week")),
    "is_weekend": lambda: codes.is_weekend(F.col("day_of_week")),
}

_NEEDS = {
    "trips": ("trips",),
    "total_fare": ("_fare_cents",),
    "avg_fare": ("_fare_cents", "_fare_n"),
    "avg_duration_min": ("_seconds", "_seconds_n"),
    "avg_distance_km": ("_km_units", "_km_n"),
}


def partial_aggregates(columns: tuple[str, ...]) -> list[Column]:
    wanted = {p for c in columns for p in _NEEDS.get(c, ())}
    return [build().alias(name) for name, build in _PARTIALS.items() if name in wanted]


def final_columns(keys: tuple[str, ...], columns: tuple[str, ...]) -> list[Column]:
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in MEASURES:
            out.append(MEASURES[c]().alias(c))
        elif c in DERIVED:
            out.append(DERIVED[c]().alias(c))
        else:
            raise KeyError(f"unknown report column {c!r}")
    return out


def summarize(gold: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Group gold by ``keys`` and return ``columns`` (keys, measures, derived)."""
    grouped = gold.groupBy(*keys).agg(*partial_aggregates(columns))
    return grouped.select(*final_columns(keys, columns))


@dataclass(frozen=True)
class ReportSpec:
    """A standard report: its group key, output columns, display order and limit."""

    name: str
    key: str
    columns: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]  # (column, descending)
    limit: int | None = None

    def sort_columns(self) -> list[Column]:
        return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in self.order]

    def finish(self, df: DataFrame, ordered: bool = True) -> DataFrame:
        """Sort (and cut to the limit) and give the declared types.

        ``ordered=False`` skips the display sort for callers that only
        aggregate the rows; a limited report is always sorted, since the
        sort picks its rows.
        """
        schema = schemas.REPORTS[self.name]
        out = df
        if ordered or self.limit is not None:
            out = out.orderBy(*self.sort_columns())
        if self.limit is not None:
            out = out.limit(self.limit)
        return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


STANDARD_REPORTS: dict[str, ReportSpec] = {
    spec.name: spec
    for spec in (
        ReportSpec("demand_by_hour", "hour_of_day", ("hour_of_day", "trips", "avg_fare"),
                   (("hour_of_day", False),)),
        ReportSpec("demand_by_day", "day_of_week",
                   ("day_of_week", "trips", "avg_fare", "day_name", "is_weekend"),
                   (("day_of_week", False),)),
        ReportSpec("top_zones_origin", "pickup_zone", ("pickup_zone", "trips", "total_fare"),
                   (("trips", True), ("pickup_zone", False)), 10),
        ReportSpec("top_zones_destination", "dropoff_zone", ("dropoff_zone", "trips", "total_fare"),
                   (("trips", True), ("dropoff_zone", False)), 10),
        ReportSpec("revenue_by_zone", "pickup_zone", ("pickup_zone", "total_fare", "avg_fare", "trips"),
                   (("total_fare", True), ("pickup_zone", False))),
        ReportSpec("avg_duration_by_hour", "hour_of_day",
                   ("hour_of_day", "avg_duration_min", "avg_distance_km", "trips"),
                   (("hour_of_day", False),)),
        ReportSpec("avg_duration_by_zone", "pickup_zone",
                   ("pickup_zone", "avg_duration_min", "avg_distance_km", "trips"),
                   (("avg_duration_min", True), ("pickup_zone", False))),
        ReportSpec("revenue_by_payment_type", "payment_type",
                   ("payment_type", "total_fare", "avg_fare", "trips"),
                   (("total_fare", True), ("payment_type", False))),
    )
}


def report(gold: DataFrame, name: str) -> DataFrame:
    """One standard report over gold, sorted as it is displayed."""
    spec = STANDARD_REPORTS[name]
    return spec.finish(summarize(gold, (spec.key,), spec.columns))


def demand_by_hour(gold: DataFrame) -> DataFrame:
    return report(gold, "demand_by_hour")


def demand_by_day(gold: DataFrame) -> DataFrame:
    return report(gold, "demand_by_day")


def top_zones_origin(gold: DataFrame) -> DataFrame:
    return report(gold, "top_zones_origin")


def top_zones_destination(gold: DataFrame) -> DataFrame:
    return report(gold, "top_zones_destination")


def revenue_by_zone(gold: DataFrame) -> DataFrame:
    return report(gold, "revenue_by_zone")


def avg_duration_by_hour(gold: DataFrame) -> DataFrame:
    return report(gold, "avg_duration_by_hour")


def avg_duration_by_zone(gold: DataFrame) -> DataFrame:
    return report(gold, "avg_duration_by_zone")


def revenue_by_payment_type(gold: DataFrame) -> DataFrame:
    return report(gold, "revenue_by_payment_type")


REPORT_KEYS = ("hour_of_day", "day_of_week", "pickup_zone", "dropoff_zone", "payment_type")


def report_partials(gold: DataFrame, keys: tuple[str, ...] = REPORT_KEYS, fine_first: bool = False) -> DataFrame:
    """All partial sums for every key in ``keys``, in one aggregation.

    One row per (key, value) with ``_set`` naming the key.  Grouping sets
    expand each row once per key *before* the partial aggregation inside
    the scan's stage, so only per-task partial sums cross the shuffle.

    With ``fine_first`` the rows are first grouped on all ``keys`` together
    and the grouping sets roll up that small result instead: each trip is
    aggregated once rather than once per key.  That suits key sets whose
    combined cardinality stays small (hours x labels x zones), where every
    task's partial output is bounded by it.
    """
    every = tuple(_NEEDS)
    partial = partial_aggregates(every)
    if fine_first:
        fine = gold.groupBy(*keys).agg(*partial)
        names = [c for c in fine.columns if c not in keys]
        grouped = fine.groupingSets([[k] for k in keys], *keys).agg(
            *[F.sum(c).alias(c) for c in names], F.grouping_id().alias("_gid")
        )
    else:
        grouped = gold.groupingSets([[k] for k in keys], *keys).agg(*partial, F.grouping_id().alias("_gid"))
    width = len(keys)
    which = F.lit(None).cast("string")
    for i, key in enumerate(keys):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        which = F.when(F.col("_gid") == gid, F.lit(key)).otherwise(which)
    return grouped.withColumn("_set", which).drop("_gid")


def reports_from_partials(partials: DataFrame, ordered: bool = True) -> dict[str, DataFrame]:
    """The eight standard reports from :func:`report_partials` output."""
    out = {}
    for name, spec in STANDARD_REPORTS.items():
        rows = partials.filter(F.col("_set") == spec.key)
        out[name] = spec.finish(rows.select(*final_columns((spec.key,), spec.columns)), ordered)
    return out


def standard_reports(gold: DataFrame, materialize: bool = False, ordered: bool = True) -> dict[str, DataFrame]:
    """The eight standard reports sharing one aggregation pass.

    The shared partial sums are small (one row per key value).  Reports
    used together in one query prune different measures, so Spark cannot
    share the aggregation between them; ``materialize`` checkpoints the
    partial sums to the session's checkpoint folder so gold is scanned once.
    """
    partials = report_partials(gold)
    if materialize:
        partials = partials.checkpoint(eager=True)
    return reports_from_partials(partials, ordered)
