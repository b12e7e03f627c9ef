"""Rolling means and standard deviations with a per-row cost independent of the window frame's width.

Spark recomputes a sliding frame for every row. Here the series is split into chunks as wide as the frame, so
every frame is a suffix of one chunk plus a prefix of the next. Both parts are running aggregates, merged with
Chan, Golub and LeVeque's pairwise formula. Values are never subtracted from an aggregate, so an outlier leaves
no rounding error once it exits the frame, and constant values give a standard deviation of exactly 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    pmod,
    sqrt,
    var_pop,
    when,
)

from gridtide.functions.clock import PERIODS_PER_DAY
from gridtide.operators.ordering import POSITION

WEEK_ROWS = 7 * PERIODS_PER_DAY
MIN_VALUES = 3 * PERIODS_PER_DAY

_CHUNK = "_chunk"
_RUNNING_AGGREGATES = {"n": count, "sum": F.sum, "var": var_pop, "max": F.max}


@dataclass(frozen=True)
class RollingSpec:
    """The `mean` and `std` output columns for `column`, over a frame ending `shift` rows before the current row."""

    column: str
    mean: str
    std: str
    shift: int = 0


def add_rolling(
    rows: DataFrame,
    partition: Sequence[str],
    frames: Sequence[RollingSpec],
    width: int = WEEK_ROWS,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Add means and sample standard deviations over `width` rows; null with fewer than `min_values` values.

    Use as a step in `apply_row_windows`, with a lookback of at least `width - 1` rows plus the largest shift.
    """
    chunk_window = Window.partitionBy(*partition, _CHUNK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = sorted({frame.column for frame in frames})
    suffix_aggs = _running_aggregates(
        columns, "older", chunk_window.orderBy(desc(POSITION))
    )
    prefix_aggs = _running_aggregates(columns, "newer", chunk_window.orderBy(POSITION))
    # The rows are already in this order after the last running aggregate, so Spark doesn't sort again.
    series_window = Window.partitionBy(*partition).orderBy(_CHUNK, POSITION)
    lagged_cols: dict[str, Column] = {}

    def register_lagged_stats(
        column: str, side: str, offset: int, condition: Column
    ) -> _PartialStats:
        names = [
            f"_{column}_{side}_{offset}_{field}" for field in _PartialStats._fields
        ]
        for name, value in zip(names, _running_partial_stats(column, side, condition)):
            lagged_cols[name] = lag(value, offset, 0.0).over(series_window)
        return _PartialStats(*map(col, names))

    output_cols = {}
    for frame in frames:
        # A frame that starts on a chunk boundary covers exactly that chunk, so it has no older part.
        older = register_lagged_stats(
            frame.column,
            "older",
            frame.shift + width - 1,
            condition=pmod(POSITION, width) != 0,
        )
        newer = register_lagged_stats(
            frame.column, "newer", frame.shift, condition=lit(True)
        )
        output_cols[frame.mean], output_cols[frame.std] = _merge_partial_stats(
            older, newer, min_values
        )
    return (
        rows.withColumn(_CHUNK, floor(col(POSITION) / width))
        .withColumns(suffix_aggs)
        .withColumns(prefix_aggs)
        .withColumns(lagged_cols)
        .withColumns(output_cols)
        .drop(_CHUNK, *suffix_aggs, *prefix_aggs, *lagged_cols)
    )


class _PartialStats(NamedTuple):
    """The count, sum, mean and sum of squared deviations of one part of a frame; all 0 if it has no values."""

    n: Column
    total: Column
    mean: Column
    squares: Column


def _running_aggregates(
    columns: Sequence[str], side: str, window: WindowSpec
) -> dict[str, Column]:
    return {
        f"_{column}_{side}_{name}": aggregate(column).over(window)
        for column in columns
        for name, aggregate in _RUNNING_AGGREGATES.items()
    }


def _running_partial_stats(column: str, side: str, condition: Column) -> _PartialStats:
    n, total, variance, max_value = (
        col(f"_{column}_{side}_{name}") for name in _RUNNING_AGGREGATES
    )
    # Use the max when all values are equal, since sum / count can introduce rounding error.
    mean = when(variance > 0, total / n).otherwise(max_value)
    return _PartialStats(
        *(
            when(condition & (n > 0), value).otherwise(0.0)
            for value in (n, total, mean, variance * n)
        )
    )


def _merge_partial_stats(
    older: _PartialStats, newer: _PartialStats, min_values: int
) -> tuple[Column, Column]:
    """Return the combined mean and std. Keep these expressions small: Spark inlines them into every filter on them."""
    n = older.n + newer.n
    delta = newer.mean - older.mean
    sum_of_squares = (
        older.squares + newer.squares + delta * delta * older.n * newer.n / n
    )
    mean = when(n >= max(min_values, 1), (older.total + newer.total) / n)
    std = when(n >= max(min_values, 2), sqrt(sum_of_squares / (n - 1)))
    return mean, std
