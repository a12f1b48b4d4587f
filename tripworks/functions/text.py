"""Reading text-typed values as times and numbers.

Older trip exports keep every value as text, with stray spaces, regional
formats and junk.  These readers accept only the documented forms and turn
everything else into null instead of guessing:

* numbers: optionally signed decimal text with an optional exponent
  (``1e2`` is 100), or ``NaN``; ``12,50``, ``$8.00``, ``N/A`` and empty text
  are null;
* whole numbers: an optionally signed run of digits within int range;
  ``1.0`` is null;
* times: ``yyyy-MM-dd HH:mm:ss``, or with ``T`` between date and time,
  optionally with a fraction of a second, cut to microseconds, read as UTC; impossible dates such
  as ``0000-00-00 00:00:00`` are null.

Text is trimmed of surrounding spaces first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def _trimmed(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(col)


def read_number(text: Column | str) -> Column:
    """Text as a double, or null when it is not a plain decimal number."""
    t = _trimmed(text)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def read_whole_number(text: Column | str) -> Column:
    """Text as an int, or null unless it is a run of digits within int range."""
    t = _trimmed(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def read_time(text: Column | str) -> Column:
    """Text as a UTC timestamp, or null unless it has the ISO-like layout."""
    t = _trimmed(text)
    to_micros = F.regexp_replace(t, r"(\.[0-9]{6})[0-9]+\z", "$1")
    return F.when(
        t.rlike(TIME_PATTERN), F.concat(to_micros, F.lit("Z")).try_cast("timestamp")
    ).otherwise(F.lit(None).cast("timestamp"))
