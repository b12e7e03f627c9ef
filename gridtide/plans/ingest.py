"""Ingest stored API responses into the four deduplicated feeds."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridtide.columns import FEED, KINDS, SERIES_NAMES
from gridtide.operators import backfill
from gridtide.operators.revisions import DAY_AHEAD_CUTOFF, is_kind, latest_publications
from gridtide.sources import payloads
from gridtide.sources.feed_tree import FILE_NAME, Leaf, write_feed_tree
from gridtide.sources.files import Outputs
from gridtide.sources.tables import read_payloads, read_table

log = logging.getLogger(__name__)

DEFAULT_TODAY = datetime.date(2025, 11, 10)
DEFAULT_FIRST_DAY = datetime.date(2024, 3, 31)
DEFAULT_LAST_DAY = datetime.date(2025, 11, 3)
FEED_TREE = "feeds"


def land_records(responses_df: DataFrame, out: Outputs) -> DataFrame:
    """Parse each response once, write the `records` and `quarantine` tables, and return the valid records."""
    records_df = out.table(
        "records",
        payloads.flatten_records(payloads.parse_payloads(responses_df)),
        ["status"],
    )
    out.table("quarantine", payloads.get_invalid_payloads(records_df))
    return records_df.filter(col("status") == "ok")


def collect_feeds(
    responses_df: DataFrame, out: Outputs, today: datetime.date, days: int | None
) -> tuple[DataFrame, list[Leaf]]:
    """Write a date range's latest eligible publications to the feed tree. Return them and the non-empty leaves."""
    records_df = land_records(
        responses_df.filter(backfill.requested_in_last_days(today, days)), out
    )
    latest_df = latest_publications(
        backfill.records_to_publications(backfill.filter_eligible_records(records_df))
    )
    feeds_df = out.table("resolved", latest_df, ["series", "kind"])
    row_counts = write_feed_tree(feeds_df, out.path(FEED_TREE))
    for (series, kind), n_rows in row_counts.items():
        log.info("The %s %s feed has %d rows", series, kind, n_rows)
    out.report(
        "feed_rows", feeds_df.groupBy("series", "kind").agg(count("*").alias("n_rows"))
    )
    return feeds_df, [leaf for leaf, n_rows in row_counts.items() if n_rows]


def backfill_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: datetime.date = DEFAULT_TODAY,
    days: int | None = None,
) -> DataFrame:
    """Build the feed tree of day-ahead forecasts and latest actuals for `today` and the preceding `days`.

    If `days` is None or 0, the lookback defaults to two years. Invalid responses are written to `quarantine`.
    """
    feeds_df, _ = collect_feeds(
        read_payloads(spark, data_dir), Outputs(spark, out_dir), today, days
    )
    return feeds_df


def payload_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten responses of every schema into typed records, and quarantine invalid responses."""
    records_df = land_records(read_payloads(spark, data_dir), Outputs(spark, out_dir))
    return records_df.select(
        "payload_id",
        "record_no",
        *FEED,
        "publish_time",
        "start_time",
        "fuel_type",
        "value_mw"
    )


def payload_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each response's status and counts of unparseable fields, and quarantine invalid responses."""
    out = Outputs(spark, out_dir)
    records_df = payloads.flatten_records(
        payloads.parse_payloads(read_payloads(spark, data_dir))
    )
    audit_df = out.table("audit", backfill.audit_records(records_df))
    out.table("quarantine", payloads.get_invalid_payloads(audit_df))
    return audit_df.select(
        "payload_id", "status", "n_records", "n_bad_times", "n_bad_values"
    )


def backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand backfill requests into one API call per request, day and feed, with its time bounds."""
    request_days_df = backfill.explode_request_days(
        read_table(spark, data_dir, "backfill_requests")
    )
    return backfill.build_daily_calls(
        request_days_df.select("request_id", "area_id", "request_day")
    )


def backfill_outstanding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `work_list` for resuming a backfill: the requested API calls that have returned no records yet."""
    parsed_df = payloads.parse_payloads(read_payloads(spark, data_dir))
    pending_calls_df = backfill.find_pending_calls(
        read_table(spark, data_dir, "backfill_requests"), parsed_df
    )
    return Outputs(spark, out_dir).table("work_list", pending_calls_df)


def extract_feed_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: datetime.date = DEFAULT_FIRST_DAY,
    last_day: datetime.date = DEFAULT_LAST_DAY,
    series: Sequence[str] = SERIES_NAMES,
    kinds: Sequence[str] = KINDS,
    file_name: str = FILE_NAME,
    window_opens: datetime.time | None = None,
    window_closes: datetime.time = DAY_AHEAD_CUTOFF,
) -> DataFrame:
    """Write all publications collected for a date range to a feed tree, including revisions.

    If `window_opens` is set, forecasts are kept only if published within that window on the day before the
    request day. Invalid responses in the range are written to `quarantine`.
    """
    out = Outputs(spark, out_dir)
    payload_filter = (
        col("series").isin(*series)
        & col("kind").isin(*kinds)
        & backfill.requested_within(first_day, last_day)
    )
    records_df = land_records(
        read_payloads(spark, data_dir).filter(payload_filter), out
    )
    if window_opens is not None:
        records_df = records_df.filter(
            is_kind("actual")
            | backfill.published_on_previous_day(window_opens, window_closes)
        )
    columns = [
        "payload_id",
        *FEED,
        "request_day",
        "publish_time",
        "start_time",
        "value_mw",
    ]
    publications_df = out.table(
        "extracted",
        backfill.records_to_publications(records_df, columns=columns),
        ["series", "kind"],
    )
    write_feed_tree(publications_df, out.path(FEED_TREE), file_name)
    return publications_df


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: payloads.Feed,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Read all of a feed's publications for a range of request days, without applying cutoffs or resolving revisions."""
    responses_df = read_payloads(spark, data_dir).filter(
        feed.owns_row() & backfill.requested_within(first_day, last_day)
    )
    records_df = payloads.flatten_records(payloads.parse_payloads(responses_df, [feed]))
    return backfill.records_to_publications(records_df, [feed]).drop("series", "kind")


def feed_forecast_supply(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return all published generation forecasts, as received from the API."""
    return read_feed(spark, data_dir, payloads.SUPPLY_FORECAST, first_day, last_day)


def feed_actual_supply(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return all published generation actuals, summed across fuel types within each response."""
    return read_feed(spark, data_dir, payloads.SUPPLY_ACTUAL, first_day, last_day)


def feed_forecast_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return all published demand forecasts, as received from the API."""
    return read_feed(spark, data_dir, payloads.DEMAND_FORECAST, first_day, last_day)


def feed_actual_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return all published demand actuals, including station load, pumping and exports."""
    return read_feed(spark, data_dir, payloads.DEMAND_ACTUAL, first_day, last_day)
