"""Order-dependent operations on series: row positions, windows, first and last rows, and train/validation splits.

Long series never need to fit in one task, and short series still take a single shuffle when long ones are present.
A null key identifies a series like any other value. Null start times sort last, and ties are broken by actual
and then by forecast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    explode_outer,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    when,
)

from gridtide.columns import KINDS
from gridtide.functions.clock import HALF_HOUR, grid_phase, interval_index
from gridtide.operators.joins import hash_join, salt
from gridtide.operators.layout import BUCKET, Layout
from gridtide.sources.files import materialize

VALIDATION_FRACTION = 0.2

POSITION = "_position"
LENGTH = "_length"
SLOT = "_slot"
_PHASE = "_phase"
_BLOCK = "_block"
_SHARE = "_share"

WindowStep = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Adds window columns to a DataFrame, given the columns that its windows must be partitioned by."""


def _order_columns(df: DataFrame, ties: Sequence[str] = KINDS) -> list[str]:
    """Return the sort columns. Within blocks, `POSITION` keeps identical rows in the order they were numbered."""
    final_tiebreaker = [POSITION] if _BLOCK in df.columns else []
    return [
        "start_time",
        *(name for name in (*ties, *final_tiebreaker) if name in df.columns),
    ]


def time_ordered_window(
    df: DataFrame, partition: Sequence[Column | str], ties: Sequence[str] = KINDS
) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(
        *map(asc_nulls_last, _order_columns(df, ties))
    )


def add_row_positions(
    df: DataFrame, layout: Layout, ties: Sequence[str] = KINDS
) -> DataFrame:
    """Add each row's zero-based `POSITION` in its series and the series' `LENGTH`."""
    return layout.route(
        df,
        short=lambda rows: _add_row_positions_unbucketed(rows, layout, ties),
        long=lambda rows: add_row_positions_bucketed(rows, layout, ties),
    )


def _add_row_positions_unbucketed(
    df: DataFrame, layout: Layout, ties: Sequence[str] = KINDS
) -> DataFrame:
    window = time_ordered_window(df, layout.keys, ties)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(window).cast("long") - 1
    return layout.deal(df).withColumns(
        {POSITION: position, LENGTH: count("*").over(unbounded_window)}
    )


def add_row_positions_bucketed(
    df: DataFrame, layout: Layout, ties: Sequence[str] = KINDS
) -> DataFrame:
    """Like `add_row_positions`, for any series length: number rows per time bucket, then add cumulative offsets."""
    bucket_keys = [*layout.keys, BUCKET]
    bucketed = layout.with_buckets(df)
    with_offsets = hash_join(
        bucketed,
        _bucket_offsets(bucketed, layout.keys).drop("_rows"),
        bucket_keys,
        n_rows=layout.n_rows,
    )
    index_in_bucket = row_number().over(time_ordered_window(df, bucket_keys, ties)) - 1
    return (
        layout.deal(with_offsets, bucket_keys)
        .withColumn(POSITION, col(POSITION) + index_in_bucket)
        .drop(BUCKET)
    )


def _bucket_offsets(bucketed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each bucket's row count (`_rows`), its starting `POSITION` and the `LENGTH` of its group."""
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("_rows").over(group_window.orderBy(BUCKET)) - col("_rows")
    counts = bucketed.groupBy(*group_cols, BUCKET).agg(count("*").alias("_rows"))
    return counts.withColumns(
        {POSITION: offset, LENGTH: F.sum("_rows").over(group_window)}
    )


def apply_row_windows(
    df: DataFrame, layout: Layout, step: WindowStep, before: int, after: int = 0
) -> DataFrame:
    """Apply windows that span at most `before` preceding and `after` following rows.

    `step` may use `POSITION` and `LENGTH`.
    """
    return layout.route(
        df,
        short=lambda rows: step(
            _add_row_positions_unbucketed(rows, layout), layout.keys
        ),
        long=lambda rows: _apply_in_overlapping_blocks(
            add_row_positions_bucketed(rows, layout),
            layout,
            layout.keys,
            POSITION,
            step,
            before,
            after,
        ),
    ).drop(POSITION, LENGTH)


def apply_period_windows(
    df: DataFrame, layout: Layout, step: WindowStep, before: int, after: int = 0
) -> DataFrame:
    """Apply windows over rows that are a whole number of half-hours apart, regardless of the rows in between.

    `step` orders its windows by `SLOT`, the half-hour index. Off-grid rows only share a window with rows that
    have the same offset from the grid.
    """
    keys = [*layout.keys, _PHASE]
    return layout.route(
        df.withColumns(
            {SLOT: interval_index("start_time", HALF_HOUR), _PHASE: grid_phase()}
        ),
        short=lambda rows: step(layout.deal(rows), keys),
        long=lambda rows: _apply_in_overlapping_blocks(
            rows, layout, keys, SLOT, step, before, after
        ),
    ).drop(SLOT, _PHASE)


def _apply_in_overlapping_blocks(
    df: DataFrame,
    layout: Layout,
    keys: Sequence[str],
    index_col: str,
    step: WindowStep,
    before: int,
    after: int,
) -> DataFrame:
    """Split series into blocks by `index_col` and apply `step`, padding each block with the rows its windows need."""
    block_size = max(layout.block_rows, before + after)

    def get_block_id(offset: int) -> Column:
        return floor((col(index_col) + offset) / block_size)

    partition = [*keys, _BLOCK]
    blocks = df.withColumn(
        _BLOCK, explode_outer(sequence(get_block_id(-after), get_block_id(before)))
    )
    computed = step(layout.deal(blocks, partition), partition)
    return computed.filter(col(_BLOCK).eqNullSafe(get_block_id(0))).drop(_BLOCK)


def _train_length(valid_share: float, min_train: int) -> Column:
    if not 0 <= valid_share <= 1:
        raise ValueError(
            f"The validation share must lie between 0 and 1, not {valid_share}"
        )
    return greatest(floor(col(LENGTH) * (1.0 - valid_share)), lit(min_train))


def split_label(valid_share: float = VALIDATION_FRACTION, min_train: int = 0) -> Column:
    """Label the earliest rows of a numbered series `train` and the last `valid_share` fraction `valid`."""
    return when(
        col(POSITION) < _train_length(valid_share, min_train), "train"
    ).otherwise("valid")


def split_by_time(
    df: DataFrame,
    layout: Layout,
    valid_share: float = VALIDATION_FRACTION,
    min_train: int = 0,
    ties: Sequence[str] = KINDS,
) -> DataFrame:
    """Add a `split` column with a chronological train/validation split of each series."""
    numbered = add_row_positions(df, layout, ties)
    return numbered.withColumn("split", split_label(valid_share, min_train)).drop(
        POSITION, LENGTH
    )


def split_subsets(
    numbered: DataFrame,
    layout: Layout,
    group_cols: Sequence[str],
    valid_share: float = VALIDATION_FRACTION,
    min_train: int = 0,
) -> DataFrame:
    """Like `split_by_time`, for the subsets that `group_cols` defines within numbered, materialized series.

    The rows keep their partitioning. Only the block containing a group's split boundary is sorted.
    """
    bucket_keys = [*group_cols, BUCKET]
    n_train = _train_length(valid_share, min_train)
    block_id = floor(col(POSITION) / layout.block_rows)
    positions = numbered.select(
        *group_cols,
        block_id.alias(BUCKET),
        col(POSITION).alias("_valid_from"),
        "start_time",
    )
    boundary_blocks = _bucket_offsets(positions, group_cols).filter(
        (n_train - col(POSITION)).between(0, col("_rows") - 1)
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy("_valid_from")) - 1
    )
    boundary_rows = layout.attach_stored(
        positions, materialize(boundary_blocks), bucket_keys
    ).withColumn(POSITION, col(POSITION) + index_in_block)
    validation_starts = materialize(
        boundary_rows.filter(col(POSITION) == n_train).select(
            *group_cols, "_valid_from"
        )
    )
    label = when(col(POSITION) >= col("_valid_from"), "valid").otherwise("train")
    return (
        layout.attach_stored(numbered, validation_starts, group_cols, "left")
        .withColumn("split", label)
        .drop("_valid_from")
    )


def is_train() -> Column:
    return col("split") == "train"


def is_valid() -> Column:
    return col("split") == "valid"


def first_rows(df: DataFrame, layout: Layout, n: int) -> DataFrame:
    """Return the earliest `n` rows of each series, numbered from 1 in `row_no`."""
    return _top_rows(df, layout, n, asc_nulls_last, "row_no")


def last_rows(df: DataFrame, layout: Layout, n: int) -> DataFrame:
    """Return the latest `n` rows of each series, numbered in reverse from 1 in `from_end`."""
    return _top_rows(df, layout, n, desc_nulls_first, "from_end")


def _top_rows(
    df: DataFrame,
    layout: Layout,
    n: int,
    sort_order: Callable[[str], Column],
    rank_col: str,
) -> DataFrame:
    def take_top_n(rows: DataFrame, *partition: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition).orderBy(*map(sort_order, _order_columns(df)))
        )
        return (
            layout.deal(rows, partition)
            .withColumn(rank_col, rank)
            .filter(col(rank_col) <= n)
        )

    candidates = (
        df
        if layout.fits_tasks
        else take_top_n(df.withColumn(_SHARE, salt("start_time")), *layout.keys, _SHARE)
    )
    return take_top_n(candidates, *layout.keys).drop(_SHARE)


def sort_by_series_and_time(df: DataFrame, layout: Layout) -> DataFrame:
    """Sort rows so that each partition holds contiguous ranges of series in time order."""
    sort_cols = [*layout.keys, asc_nulls_last("start_time")]
    return (
        layout.gather(df).sortWithinPartitions(*sort_cols)
        if layout.fits_tasks
        else df.orderBy(*sort_cols)
    )
