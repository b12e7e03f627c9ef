"""Strict parsing of timestamps and numbers from strings. Invalid values become null.

Spark's casts alone are too permissive: they accept `1d` as a number and `2024` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    zeroifnull,
)

from gridtide.functions.clock import MICROS
from gridtide.functions.numeric import ColumnOrName, as_column, finite_or_null

_ZONE = r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
TIME_PATTERN = rf"\A\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_ZONE}?)?\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Fast path: nearly all values include seconds and are explicitly UTC, so they can be cast directly.
_COMMON_TIME_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|\+00:00)\z"
)
_TIME_TEMPLATE = "0000-00-00T00:00:00"


def is_blank(cell: ColumnOrName) -> Column:
    """Return true if the cell is null, empty or contains only spaces."""
    return coalesce(trim(cell) == "", lit(True))


def parse_time(cell: ColumnOrName) -> Column:
    """Parse an ISO-8601 date or timestamp. Values without an offset are UTC, regardless of the session time zone."""
    cell, text = as_column(cell), trim(cell)
    wall_clock = overlay(
        lit(_TIME_TEMPLATE), regexp_replace(text, rf"{_ZONE}\z", ""), 1
    )
    wall_clock_as_utc = concat(wall_clock, lit("Z")).try_cast("timestamp")
    offset = nullif(regexp_extract(text, r"[+-]\d\d:\d\d\z", 0), lit(""))
    offset_minutes = zeroifnull(offset.try_cast("interval hour to minute").cast("long"))
    fallback = timestamp_micros(
        unix_micros(wall_clock_as_utc) - offset_minutes * 60 * MICROS
    )
    fast_path = when(cell.rlike(_COMMON_TIME_PATTERN), cell.try_cast("timestamp"))
    return fast_path.when(text.rlike(TIME_PATTERN), fallback)


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. The sign, decimal point and exponent are optional."""
    text = trim(cell)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
