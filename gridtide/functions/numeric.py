"""Arithmetic helpers for nullable numeric columns."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, since Spark would otherwise sum and sort them as numbers."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if all columns are non-null. With many computed columns, `dropna` takes seconds longer to plan."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def relative_delta(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return forecast minus actual as a percentage of actual; negative for an under-forecast."""
    return percent_of(as_column(forecast) - as_column(actual), actual)


def forecast_error(
    predicted: ColumnOrName = "forecast", actual: ColumnOrName = "actual"
) -> Column:
    """Return actual minus predicted, so a positive error is an under-forecast."""
    return as_column(actual) - as_column(predicted)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale
