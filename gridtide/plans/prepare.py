"""Jobs that build the clean, wide, training and validation tables from the feed tree."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from gridtide.columns import KINDS, SERIES_NAMES
from gridtide.operators import audits, revisions
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import (
    VALIDATION_FRACTION,
    sort_by_series_and_time,
    is_train,
    is_valid,
    split_by_time,
)
from gridtide.plans.ingest import DEFAULT_TODAY, FEED_TREE, collect_feeds
from gridtide.plans.inputs import read_history_with_layout
from gridtide.session import run_concurrently
from gridtide.sources.feed_tree import (
    DEMAND_LEAVES,
    FILE_NAME,
    Leaf,
    read_feed_tree,
    restore_feed_tree,
)
from gridtide.sources.files import Outputs, write_both_formats
from gridtide.sources.tables import (
    COMBINED,
    load_combined,
    read_payloads,
    read_table,
    table_path,
)


@dataclass(frozen=True)
class PreparedTables:
    """Output tables of `preprocess`. `wide` includes the `split` column."""

    clean: DataFrame
    bad_days: DataFrame
    wide: DataFrame
    train: DataFrame
    valid: DataFrame


def save_combined(combined: DataFrame, out: Outputs) -> DataFrame:
    """Write the `combined` table as Parquet and CSV, and report row counts by series and by kind."""
    stored = write_both_formats(combined, out.path("combined"))
    out.report("combined_rows", audits.count_feeds(stored))
    return stored


def preprocess(
    spark: SparkSession,
    combined_path: str,
    out: Outputs,
    valid_share: float = VALIDATION_FRACTION,
) -> PreparedTables:
    """Deduplicate, audit, pivot and split a stored combined table, writing each stage partitioned by series."""
    clean = out.table(
        "clean", revisions.clean_table(load_combined(spark, combined_path)), ["series"]
    )
    layout = Layout.measure(clean)
    bad_days = audits.find_implausible_days(clean)
    periods = sort_by_series_and_time(
        split_by_time(revisions.pivot_wide(layout.gather(clean)), layout, valid_share),
        layout,
    )
    wide, _ = run_concurrently(
        spark,
        lambda: out.series_table("wide", periods),
        lambda: out.report("bad_days", bad_days),
    )
    train, valid, _ = run_concurrently(
        spark,
        lambda: out.series_table("train", wide.filter(is_train()).drop("split")),
        lambda: out.series_table("valid", wide.filter(is_valid()).drop("split")),
        lambda: out.report("split_rows", audits.count_splits(wide)),
    )
    return PreparedTables(clean, bad_days, wide, train, valid)


def _read_or_restore_tree(
    data_dir: str,
    tree_dir: str | None,
    out: Outputs,
    leaves: Sequence[Leaf],
    file_name: str,
) -> DataFrame:
    """Read the feed tree at `tree_dir` if given; otherwise restore it from `feed_csv_rows` and read that copy."""
    if tree_dir:
        return read_feed_tree(out.spark, tree_dir, leaves, file_name)
    root = out.path("restored_feeds")
    restore_feed_tree(read_table(out.spark, data_dir, "feed_csv_rows"), root, leaves)
    return read_feed_tree(out.spark, root, leaves)


def combine_series_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    series: Sequence[str] = SERIES_NAMES,
    kinds: Sequence[str] = KINDS,
    file_name: str = FILE_NAME,
) -> DataFrame:
    """Read a `<series>/<kind>` tree of CSV files into one typed table, and save it as Parquet and CSV.

    If `tree_dir` is not given, the tree is restored from the archived rows in `feed_csv_rows`.
    """
    out = Outputs(spark, out_dir)
    return save_combined(
        _read_or_restore_tree(
            data_dir, tree_dir, out, list(product(series, kinds)), file_name
        ),
        out,
    )


def preprocess_combined(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    valid_share: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Build the clean, wide, training and validation tables from the landing table, and audit daily period counts."""
    return preprocess(
        spark,
        table_path(data_dir, "publications"),
        Outputs(spark, out_dir),
        valid_share,
    ).wide


def prepare_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    valid_share: float = VALIDATION_FRACTION,
    file_name: str = FILE_NAME,
) -> DataFrame:
    """Build training and validation tables from the demand CSV feeds, and return row counts by area for each stage.

    If `tree_dir` is not given, the tree is restored from the archived rows in `feed_csv_rows`.
    """
    out = Outputs(spark, out_dir)
    combined = save_combined(
        _read_or_restore_tree(data_dir, tree_dir, out, DEMAND_LEAVES, file_name), out
    )
    prepared = preprocess(spark, out.table_path("combined"), out, valid_share)
    count_exprs = [
        count_if(revisions.is_kind(kind)).alias(f"{kind}_rows") for kind in KINDS
    ]
    report = combined.groupBy("area_id").agg(*count_exprs)
    for stage_counts in (
        prepared.clean.groupBy("area_id").agg(count("*").alias("clean_rows")),
        prepared.bad_days.groupBy("area_id").agg(count("*").alias("bad_days")),
        audits.count_splits(prepared.wide, ["area_id"]),
    ):
        report = report.join(stage_counts, "area_id", "left")
    return report.fillna(0)


def ingest_and_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: datetime.date = DEFAULT_TODAY,
    days: int | None = None,
    valid_share: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Ingest stored responses into the feed tree, then build the demand training and validation tables from it.

    All four feeds are saved, but only demand is prepared, since supply mirrors it.
    """
    out = Outputs(spark, out_dir)
    feeds, written_leaves = collect_feeds(
        read_payloads(spark, data_dir), out, today, days
    )
    # Read only the leaves written by this run: an empty feed writes nothing, so stale files may remain.
    leaves = [leaf for leaf in DEMAND_LEAVES if leaf in written_leaves]
    empty_df = feeds.select(*COMBINED).limit(0)
    save_combined(
        (
            read_feed_tree(spark, out.path(FEED_TREE), leaves, multiline=False)
            if leaves
            else empty_df
        ),
        out,
    )
    return preprocess(spark, out.table_path("combined"), out, valid_share).wide.drop(
        "series"
    )


def split_counts(
    spark: SparkSession, data_dir: str, valid_share: float = VALIDATION_FRACTION
) -> DataFrame:
    """Return the training and validation row counts and the validation start time for each archived series."""
    return audits.count_splits(
        split_by_time(*read_history_with_layout(spark, data_dir), valid_share)
    )
