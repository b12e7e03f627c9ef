"""Cache series for reuse across operators, avoiding repeated reads and shuffles."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from gridtide.columns import KINDS
from gridtide.operators.joins import lookup_join
from gridtide.operators.layout import Layout
from gridtide.sources.files import materialize

Parts = Sequence[tuple[DataFrame, Layout]]
"""A table split into groups of whole series, each with its layout."""


@contextmanager
def arranged_once(wide: DataFrame, layout: Layout) -> Iterator[Parts]:
    """Yield the wide table as cached parts that can be reused across actions until the context exits.

    Short series are repartitioned, sorted by time and persisted to executor disk. Spark preserves the partitioning
    and sort order of a persisted table, so no action repeats that work. Long series, whose plans scan them many
    times, are materialized separately.
    """
    short_df, long_parts = wide, []
    if not layout.fits_tasks:
        short_df = lookup_join(
            wide, layout.long_series, layout.keys, "left_anti", layout.n_long
        )
        long_df = lookup_join(
            wide, layout.long_series, layout.keys, "left_semi", layout.n_long
        )
        long_parts = [(materialize(long_df), layout)]
    sort_cols = [*layout.keys, *map(asc_nulls_last, ("start_time", *KINDS))]
    cached_df = (
        layout.deal(short_df)
        .sortWithinPartitions(*sort_cols)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Populate the cache eagerly; concurrent actions would otherwise each compute the rows.
        cached_df.count()
        yield [
            (
                cached_df,
                replace(layout, long_series=None, n_long=0, crowded_buckets=()),
            ),
            *long_parts,
        ]
    finally:
        cached_df.unpersist()


def apply_and_union(
    parts: Parts, operator: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    """Apply a per-series operator to each part and union the results."""
    return reduce(DataFrame.unionByName, (operator(df, layout) for df, layout in parts))
