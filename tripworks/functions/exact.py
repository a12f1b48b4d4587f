"""Exact sums and half-away-from-zero rounding for report measures.

Report sums and means are rounded to two decimals from their exact values.
Summing doubles makes the last bits depend on partitioning, and rounding a
double at a half-cent tie can go either way, so measures are accumulated as
integers instead:

* fares as whole cents,
* durations as whole seconds,
* distances in billionths of a kilometre, which holds every digit of a distance
  converted from miles.

Sums are decimals of 38 digits, so they do not overflow.  A value that is not
finite, or has more than 28 digits in its unit, is left out.  Each group's mean is then rounded once, with integer arithmetic on ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTANCE_UNITS_PER_KM = 1_000_000_000


def _units(value: Column) -> Column:
    return F.round(value).try_cast("decimal(28,0)")


def cents(amount: Column) -> Column:
    """A money amount in whole cents (amounts are whole cents already)."""
    return _units(amount * F.lit(100.0))


def whole_seconds(minutes: Column) -> Column:
    """A duration given in minutes (whole seconds / 60) back as whole seconds."""
    return _units(minutes * F.lit(60.0))


def distance_units(km: Column) -> Column:
    """A distance in billionths of a kilometre."""
    return _units(km * F.lit(float(DISTANCE_UNITS_PER_KM)))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are integral.  The result is exact: with ``s = 10**digits``
    the rounded value in units of ``1/s`` is
    ``sign(n) * floor((2*s*|n| + d) / (2*d))``.  Null when the denominator is 0
    or null.
    """
    scale = 10**digits
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = F.abs(n) * F.lit(2 * scale) + d
    two_d = d * F.lit(2)
    units = ((top - F.pmod(top, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def money(total_cents: Column) -> Column:
    """A cent total as a double amount."""
    return total_cents.cast("double") / F.lit(100.0)


def mean_money(total_cents: Column, count: Column) -> Column:
    """Mean amount rounded to the cent."""
    return rounded_ratio(total_cents, count.cast("decimal(20,0)") * F.lit(100))


def mean_minutes(total_seconds: Column, count: Column) -> Column:
    """Mean duration in minutes, rounded to two decimals."""
    return rounded_ratio(total_seconds, count.cast("decimal(20,0)") * F.lit(60))


def mean_km(total_units: Column, count: Column) -> Column:
    """Mean distance in km, rounded to two decimals."""
    return rounded_ratio(total_units, count.cast("decimal(20,0)") * F.lit(DISTANCE_UNITS_PER_KM))
