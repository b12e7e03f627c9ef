"""Read and write the feed directory tree: `<root>/<series>/<kind>/data.csv`, with a Parquet copy alongside."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridtide.columns import KINDS, SERIES_NAMES, require_columns
from gridtide.session import run_concurrently
from gridtide.sources.files import read_csv, write_both_formats, write_csv
from gridtide.sources.filesystem import exists
from gridtide.sources.tables import COMBINED, coerce_to_schema, standardize_columns

log = logging.getLogger(__name__)

Leaf = tuple[str, str]

FILE_NAME = "data.csv"
ALL_LEAVES: tuple[Leaf, ...] = tuple(product(SERIES_NAMES, KINDS))
DEMAND_LEAVES: tuple[Leaf, ...] = tuple(product(["demand"], KINDS))


def read_feed_tree(
    spark: SparkSession,
    root: str,
    leaves: Sequence[Leaf] = ALL_LEAVES,
    file_name: str = FILE_NAME,
    multiline: bool = True,
) -> DataFrame:
    """Union the CSV files in the given leaf directories into one typed table with `series` and `kind` columns.

    Each leaf is read with its own header, so columns match by name: missing ones are null and extra ones are kept.
    A missing leaf is skipped with a warning. Raises if a leaf has no `value_mw` column or no leaf is found.
    """

    def read_leaf(series: str, kind: str) -> DataFrame | None:
        path = f"{root}/{series}/{kind}/{file_name}"
        if not exists(spark, path):
            log.warning(
                "The %s %s feed is skipped: %s does not exist", series, kind, path
            )
            return None
        raw_rows = standardize_columns(read_csv(spark, path, multiline))
        require_columns(raw_rows, ["value_mw"], path)
        return raw_rows.withColumns({"series": lit(series), "kind": lit(kind)})

    results = run_concurrently(spark, *(partial(read_leaf, *leaf) for leaf in leaves))
    feed_dfs = [df for df in results if df is not None]
    if not feed_dfs:
        raise FileNotFoundError(f"The tree at {root} holds none of the requested feeds")
    return coerce_to_schema(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            feed_dfs,
        ),
        COMBINED,
    )


def write_feed_tree(
    feeds: DataFrame, root: str, file_name: str = FILE_NAME
) -> dict[Leaf, int]:
    """Overwrite the Parquet and CSV copies of every non-empty feed, and return the row count of each feed.

    `feeds` is scanned multiple times, so pass a materialized table.
    """
    counts = dict.fromkeys(ALL_LEAVES, 0)
    counts.update(
        {
            (series, kind): n
            for series, kind, n in feeds.groupBy("series", "kind").count().collect()
        }
    )
    stem = file_name.removesuffix(".csv")
    writes = [
        partial(
            write_both_formats,
            _filter_leaf_rows(feeds, series, kind),
            f"{root}/{series}/{kind}/{stem}",
        )
        for (series, kind), n_rows in counts.items()
        if n_rows
    ]
    run_concurrently(feeds.sparkSession, *writes)
    return counts


def restore_feed_tree(
    raw_rows: DataFrame, root: str, leaves: Sequence[Leaf] = ALL_LEAVES
) -> None:
    """Write archived CSV rows back to their leaf directories, preserving the raw values."""
    writes = [
        partial(
            write_csv,
            _filter_leaf_rows(raw_rows, series, kind),
            f"{root}/{series}/{kind}/{FILE_NAME}",
        )
        for series, kind in leaves
    ]
    run_concurrently(raw_rows.sparkSession, *writes)


def _filter_leaf_rows(df: DataFrame, series: str, kind: str) -> DataFrame:
    return df.filter((col("series") == series) & (col("kind") == kind)).drop(
        "series", "kind"
    )
