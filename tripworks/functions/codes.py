"""Code tables: payment labels and weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripworks.functions.text import read_number

# Payment code to label: 1 is card, 2 is cash; every other code, a missing
# code included, is an app payment.
CARD_LABEL = "tarjeta"
CASH_LABEL = "efectivo"
OTHER_LABEL = "app"

# Weekday names for day_of_week 0 (Monday) to 6 (Sunday), without accents.
DAY_NAMES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]

# day_of_week values from this one on are the weekend (Saturday, Sunday).
FIRST_WEEKEND_DAY = 5


def payment_label(code: Column) -> Column:
    """Label for a numeric payment code; ``1.0`` matches 1 whatever its type."""
    return (
        F.when(code == 1, F.lit(CARD_LABEL))
        .when(code == 2, F.lit(CASH_LABEL))
        .otherwise(F.lit(OTHER_LABEL))
    )


def payment_label_from_text(text: Column) -> Column:
    """Label for a payment code kept as text (``' 2 '``, ``'1.0'``, ``'CRD'``)."""
    return payment_label(read_number(text))


def day_name(day_of_week: Column) -> Column:
    """Spanish weekday name; null for a null or out-of-range day."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.get(names, day_of_week)


def is_weekend(day_of_week: Column) -> Column:
    """True on Saturday and Sunday, false otherwise (a null day included)."""
    return F.coalesce(day_of_week >= FIRST_WEEKEND_DAY, F.lit(False))
