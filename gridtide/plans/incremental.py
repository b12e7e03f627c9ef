"""Incremental updates to stored tables.

The `merge_*` and `append_*` functions are the entry points for daily runs. Each job performs an initial load
up to a cutoff, unless the output table already exists, and then applies everything that arrived since.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from gridtide.columns import FEED_PERIOD, KINDS, PERIOD, quote_column_names
from gridtide.functions.clock import timestamp_literal
from gridtide.operators import revisions
from gridtide.operators.features import (
    FEATURES,
    add_features,
    extend_features,
    feature_context,
    restate_features,
)
from gridtide.operators.layout import Layout
from gridtide.operators.partitions import deal
from gridtide.sources.files import Outputs, materialize
from gridtide.sources.stored_table import MergedTable, StoredTable
from gridtide.sources.tables import read_history, read_publications

DEFAULT_FETCH_CUTOFF = datetime.datetime(2025, 11, 10, tzinfo=datetime.UTC)
DEFAULT_PERIOD_CUTOFF = datetime.datetime(2025, 11, 3, tzinfo=datetime.UTC)


def open_clean(spark: SparkSession, path: str, grain: str = "month") -> MergedTable:
    """Open a clean table that tracks when each period was inserted and last updated."""
    return MergedTable(spark, path, revisions.tracked_clean_table, grain=grain)


def open_wide(spark: SparkSession, path: str, grain: str = "month") -> MergedTable:
    """Open a wide table that tracks the source version of each value."""
    return MergedTable(spark, path, revisions.latest_versions, grain=grain)


def open_features(spark: SparkSession, path: str, grain: str = "month") -> MergedTable:
    """Open a feature table that deduplicates by period, keeping the row with the highest `edition`."""

    def get_latest_editions(df: DataFrame) -> DataFrame:
        latest = F.max(struct("edition", *KINDS, *FEATURES)).alias("latest")
        return df.groupBy(*PERIOD).agg(latest).select(*PERIOD, "latest.*")

    return MergedTable(spark, path, get_latest_editions, grain=grain)


def merge_into_clean(
    table: MergedTable, publications: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert publications into a clean table. Stale or duplicate publications have no effect."""
    table.upsert(revisions.add_arrival_tracking(publications), batch_id)


def merge_into_wide(
    table: MergedTable, publications: DataFrame, update: str
) -> DataFrame:
    """Upsert publications into an existing wide table and return the changed periods with their `outcome`.

    The manifest records the base version of the named `update`, so a rerun returns the same changes.
    """
    metadata = table.manifest.notes
    base_version = (
        metadata["began_at"]
        if metadata.get("update") == update
        else table.manifest.version
    )
    table.upsert(
        revisions.to_versioned_rows(publications),
        notes={"update": update, "began_at": base_version},
    )
    changed_spans = table.spans_changed(since=base_version)
    n_rows = table.count_stored(changed_spans)
    before_df, after_df = (
        deal(table.read(changed_spans, version), PERIOD, n_rows)
        for version in (base_version, None)
    )
    changes_df = revisions.classify_changes(before_df, after_df, PERIOD, KINDS)
    return changes_df.filter("outcome != 'unchanged'").select(
        *PERIOD, "outcome", "old_actual", "old_forecast", *KINDS
    )


def append_features(table: StoredTable, arrivals: DataFrame) -> None:
    """Append features for periods not yet in the table, without rewriting existing files."""
    if not table.exists():
        table.append(add_features(arrivals, Layout.measure(arrivals)))
        return
    (min_start_micros,) = arrivals.agg(unix_micros(F.min("start_time"))).first()
    overlap_df = table.read().filter(
        col("start_time") >= timestamp_micros(lit(min_start_micros).cast("long"))
    )
    new_periods_df = arrivals.join(overlap_df, list(PERIOD), "left_anti")
    lookback_df = _refresh_lookback_rows(table, arrivals.columns)
    table.append(
        extend_features(
            lookback_df,
            new_periods_df,
            Layout.measure(lookback_df.unionByName(arrivals)),
        )
    )


def _refresh_lookback_rows(table: StoredTable, columns: list[str]) -> DataFrame:
    """Refresh and return the lookback rows needed to compute features for new periods.

    They are stored in a sidecar table and updated from the latest appends to avoid rescanning the full history.
    """
    lookback_table = StoredTable(table.spark, f"{table.path}/_context")
    appended_df = table.read_appends(
        after=lookback_table.manifest.notes.get("n_appends", 0)
    )
    recent_df = lookback_table.with_rows(
        appended_df.select(*quote_column_names(columns))
    )
    lookback_table.replace(
        feature_context(recent_df, Layout.measure(recent_df)),
        notes={"n_appends": table.n_appends},
    )
    return lookback_table.read()


def upsert_clean_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.datetime = DEFAULT_FETCH_CUTOFF,
    grain: str = "month",
) -> DataFrame:
    """Merge the publications fetched since `cutoff` into the clean table, and return each row with its `outcome`."""
    table = open_clean(spark, Outputs(spark, out_dir).path("clean"), grain)
    publications_df = read_publications(spark, data_dir)
    is_new = col("fetched_at") >= timestamp_literal(cutoff)
    if not table.exists():
        merge_into_clean(table, publications_df.filter(~is_new))
    merge_into_clean(table, publications_df.filter(is_new))
    outcome = (
        when(col("inserted_at") >= timestamp_literal(cutoff), "inserted")
        .when(col("updated_at") >= timestamp_literal(cutoff), "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *FEED_PERIOD, "publish_time", "value_mw", outcome.alias("outcome")
    )


def refresh_wide_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.datetime = DEFAULT_FETCH_CUTOFF,
    grain: str = "month",
) -> DataFrame:
    """Merge the publications fetched since `cutoff` into the wide table, and return the changed periods."""
    table, new_publications_df = _load_wide_and_new_publications(
        data_dir, Outputs(spark, out_dir), cutoff, grain
    )
    return merge_into_wide(table, new_publications_df, cutoff.isoformat())


def restate_engineered_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.datetime = DEFAULT_FETCH_CUTOFF,
    grain: str = "month",
) -> DataFrame:
    """Recompute, upsert and return the feature rows affected by publications fetched since `cutoff`."""
    out = Outputs(spark, out_dir)
    wide_table, new_publications_df = _load_wide_and_new_publications(
        data_dir, out, cutoff, grain
    )
    feature_table = open_features(spark, out.path("features"), grain)

    def upsert_features(df: DataFrame, edition: int) -> None:
        feature_table.upsert(
            df.select(*PERIOD, lit(edition).alias("edition"), *KINDS, *FEATURES)
        )

    changes_df = materialize(
        merge_into_wide(wide_table, new_publications_df, cutoff.isoformat())
    )
    base_version = wide_table.manifest.notes["began_at"]
    # Use the base snapshot plus the changes to avoid also reading, resolving and measuring the updated table.
    base_df = wide_table.read(version=base_version).select(*PERIOD, *KINDS)
    layout = Layout.measure(
        base_df.unionByName(
            changes_df.filter("outcome = 'inserted'").select(*base_df.columns)
        )
    )
    if not feature_table.exists():
        upsert_features(add_features(base_df, layout), base_version)
    restated_df = materialize(restate_features(base_df, changes_df, layout))
    upsert_features(
        deal(restated_df, PERIOD, restated_df.count()), wide_table.manifest.version
    )
    return restated_df.select(*PERIOD, "reason", *KINDS, *FEATURES)


def _load_wide_and_new_publications(
    data_dir: str, out: Outputs, cutoff: datetime.datetime, grain: str
) -> tuple[MergedTable, DataFrame]:
    """Return the wide table, initialized as of `cutoff` if missing, and the publications fetched since `cutoff`."""
    table = open_wide(out.spark, out.path("wide"), grain)
    publications_df = read_publications(out.spark, data_dir)
    is_new = col("fetched_at") >= timestamp_literal(cutoff)
    if not table.exists():
        table.upsert(revisions.to_versioned_rows(publications_df.filter(~is_new)))
    return table, publications_df.filter(is_new)


def append_engineered_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.datetime = DEFAULT_PERIOD_CUTOFF,
) -> DataFrame:
    """Append features for periods starting at or after `cutoff`, and return those rows from the stored table."""
    table = StoredTable(spark, Outputs(spark, out_dir).path("engineered"))
    history_df = read_history(spark, data_dir)
    is_new = col("start_time") >= timestamp_literal(cutoff)
    if not table.exists():
        append_features(table, history_df.filter(~is_new))
    append_features(table, history_df.filter(is_new))
    return table.read().filter(is_new)
