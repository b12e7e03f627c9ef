"""Deduplicate each period's publications and pivot actuals and forecasts into a wide table.

The latest publication has the greatest `publish_time`; a null time ranks above all others, and ties are
broken by the greater value. This is computed as a max aggregate, so duplicates can be combined before the
shuffle, and the result does not depend on how the rows are ordered, batched or duplicated.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    lit,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtide.columns import (
    FEED,
    FEED_PERIOD,
    KINDS,
    PERIOD,
    SERIES,
    quote_column_names,
)
from gridtide.functions.clock import settlement_columns, utc_date, utc_timestamp
from gridtide.operators.partitions import aggregate_sorted
from gridtide.operators.reshape import named

# UTC bounds of the publication window used to select the next day's forecast.
WIDE_WINDOW_OPENS = datetime.time(18, 0, 0)
WINDOW_OPENS = datetime.time(22, 0, 0)
DAY_AHEAD_CUTOFF = datetime.time(23, 59, 59)


def version(*tiebreakers: Column | str) -> Column:
    """Build a struct whose maximum is the latest publication. Ties are broken by `tiebreakers`, in order."""
    return struct(
        col("publish_time").isNull().alias("undated"), "publish_time", *tiebreakers
    )


def is_kind(kind: str) -> Column:
    return col("kind") == kind


def is_day_ahead() -> Column:
    """Return whether a row was published by the end of the UTC day before its period."""
    return col("publish_time") <= utc_timestamp(
        date_sub(utc_date(), 1), DAY_AHEAD_CUTOFF
    )


def filter_day_ahead(publications: DataFrame) -> DataFrame:
    """Keep all actuals, and the forecasts published before their target day."""
    return publications.filter(is_kind("actual") | is_day_ahead())


def latest_publications(
    publications: DataFrame, keys: Sequence[str] = FEED
) -> DataFrame:
    """Return the latest row, with all columns, per key and period. Rows with a null `start_time` are dropped."""
    period_keys = [*keys, "start_time"]
    other_cols = quote_column_names(
        name
        for name in publications.columns
        if name not in (*period_keys, "publish_time", "value_mw")
    )
    return (
        publications.dropna(subset=["start_time"])
        .groupBy(*period_keys)
        .agg(F.max(version("value_mw", *other_cols)).alias("latest"))
        .select(*period_keys, "latest.*")
        .drop("undated")
    )


def clean_table(publications: DataFrame) -> DataFrame:
    """Return the latest publication per feed and period, with its settlement date and period."""
    return latest_publications(publications).withColumns(settlement_columns())


def add_arrival_tracking(publications: DataFrame) -> DataFrame:
    """Convert publications to tracked rows, initialising `inserted_at` and `updated_at` from `fetched_at`."""
    audit_cols = [
        col("fetched_at").alias(name) for name in ("inserted_at", "updated_at")
    ]
    return publications.dropna(subset=["start_time"]).select(
        *FEED_PERIOD, "publish_time", "value_mw", *audit_cols
    )


def tracked_clean_table(rows: DataFrame) -> DataFrame:
    """Build `clean_table` with the first arrival of each period (`inserted_at`) and latest version (`updated_at`)."""
    earliest_arrival_tiebreaker = (-unix_micros("updated_at")).alias("earliness")
    return (
        rows.groupBy(*FEED_PERIOD)
        .agg(
            F.max(version("value_mw", earliest_arrival_tiebreaker)).alias("latest"),
            F.min("inserted_at").alias("inserted_at"),
        )
        .select(
            *FEED_PERIOD,
            "latest.publish_time",
            "latest.value_mw",
            *named(settlement_columns()),
            "inserted_at",
            timestamp_micros(-col("latest.earliness")).alias("updated_at"),
        )
    )


def get_day_ahead_forecasts(
    forecasts: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return each period's latest forecast as of the end of the previous day."""
    return latest_publications(forecasts.filter(is_day_ahead()), keys)


def get_end_of_day_forecasts(
    forecasts: DataFrame,
    keys: Sequence[str] = SERIES,
    window_start: datetime.time = WINDOW_OPENS,
    fallback_start: datetime.time = WIDE_WINDOW_OPENS,
    window_end: datetime.time = DAY_AHEAD_CUTOFF,
) -> DataFrame:
    """Return next-day forecasts from the late-evening window, `widened` to `fallback_start` on days it is empty."""
    publish_time = col("publish_time")
    day = utc_date("publish_time")
    in_primary_window = publish_time >= utc_timestamp(day, window_start)
    candidates = forecasts.filter(
        publish_time.between(
            utc_timestamp(day, fallback_start), utc_timestamp(day, window_end)
        )
    )
    fallback_flags = candidates.groupBy(*keys, day.alias("day")).agg(
        (~bool_or(in_primary_window)).alias("widened")
    )
    latest = latest_publications(
        candidates.filter(utc_date() == date_add(day, 1)), keys
    )
    return (
        latest.withColumn("day", day)
        .join(fallback_flags, [*keys, "day"])
        .filter(in_primary_window | col("widened"))
        .drop("day")
    )


def to_versioned_rows(publications: DataFrame) -> DataFrame:
    """Convert each publication to a period row with its `version` struct in the matching `<kind>_version` column."""
    version_cols = [
        when(is_kind(kind), version("value_mw")).alias(f"{kind}_version")
        for kind in KINDS
    ]
    return publications.dropna(subset=["start_time"]).select(*PERIOD, *version_cols)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return one row per period, with the latest version of each kind and its `actual` or `forecast` value.

    The result can be passed back in with newer versions to update a stored wide table incrementally.
    """
    version_aggs = {f"{kind}_version": F.max(f"{kind}_version") for kind in KINDS}
    # Sort by series first so that a write partitioned by series needs no extra sort.
    latest = aggregate_sorted(
        versions, ["series", "area_id", "start_time"], *named(version_aggs)
    ).select(*PERIOD, *version_aggs)
    return latest.withColumns({kind: col(f"{kind}_version.value_mw") for kind in KINDS})


def resolve_and_pivot(publications: DataFrame) -> DataFrame:
    """Build the wide table from raw publications, resolving revisions and pivoting in a single shuffle."""
    return latest_versions(to_versioned_rows(publications)).select(*PERIOD, *KINDS)


def pivot_wide(clean_df: DataFrame) -> DataFrame:
    """Pivot each period's actual and forecast into columns. Fails if a period has duplicate rows of a kind."""
    error_message = concat_ws(" ", lit("Unresolved revisions for period"), *PERIOD)
    pivot_cols = [
        when(count_if(is_kind(kind)) > 1, raise_error(error_message))
        .otherwise(F.max(when(is_kind(kind), col("value_mw"))))
        .alias(kind)
        for kind in KINDS
    ]
    return clean_df.groupBy(*PERIOD).agg(*pivot_cols)


def classify_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return `after` with previous values as `old_<name>` and an `outcome` of inserted, updated or unchanged."""
    previous = before.select(
        *keys,
        lit(True).alias("stored"),
        *(col(name).alias(f"old_{name}") for name in value_cols),
    )
    is_unchanged = struct(*value_cols) == struct(
        *(col(f"old_{name}").alias(name) for name in value_cols)
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(previous.hint("merge"), list(keys), "left")
        .withColumn("outcome", outcome)
        .drop("stored")
    )
