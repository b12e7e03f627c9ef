"""Daily backfill of the four feeds: plan the API calls and convert their responses to publications."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    nullifzero,
    sequence,
    zeroifnull,
)

from gridtide.columns import FEED
from gridtide.functions.clock import iso_utc, utc_date, utc_timestamp
from gridtide.operators.reshape import stack_rows
from gridtide.operators.revisions import (
    DAY_AHEAD_CUTOFF,
    WIDE_WINDOW_OPENS,
    WINDOW_OPENS,
    is_day_ahead,
    is_kind,
)
from gridtide.sources.payloads import REQUEST_COLUMNS, FEEDS, Feed
from gridtide.sources.tables import COMBINED

DEFAULT_DAYS_BACK = 730
DAILY_CALL_KEYS = ("area_id", "request_day", "series", "kind")


def requested_in_last_days(today: datetime.date, days: int | None) -> Column:
    """Check whether `request_day` is `today` or up to `days` earlier. None or 0 defaults to two years."""
    return col("request_day").between(
        today - datetime.timedelta(days or DEFAULT_DAYS_BACK), today
    )


def requested_within(
    first_day: datetime.date | None, last_day: datetime.date | None
) -> Column:
    """Check whether `request_day` is in the inclusive date range. A bound of None leaves that side open."""
    day = col("request_day")
    return (day >= first_day if first_day else lit(True)) & (
        day <= last_day if last_day else lit(True)
    )


def published_on_previous_day(
    window_start: datetime.time, window_end: datetime.time
) -> Column:
    """Check whether a record was published between two UTC times on the day before `request_day`."""
    previous_day = date_sub("request_day", 1)
    return col("publish_time").between(
        utc_timestamp(previous_day, window_start),
        utc_timestamp(previous_day, window_end),
    )


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode each backfill request into one row per `request_day`. A negative `days_back` yields no rows."""
    days_back = coalesce(nullifzero("days_back"), lit(DEFAULT_DAYS_BACK))
    with_offsets = requests.filter(days_back > 0).withColumn(
        "age", explode(sequence(lit(0), days_back))
    )
    return with_offsets.withColumn("request_day", date_sub("today_utc", "age")).drop(
        "age"
    )


def expand_by_feed(days: DataFrame) -> DataFrame:
    return stack_rows(
        days,
        days.columns,
        ({"series": feed.series, "kind": feed.kind} for feed in FEEDS),
    )


def build_daily_calls(days: DataFrame) -> DataFrame:
    """Build each day's four API calls. Actuals query the day itself and forecasts query the previous evening."""
    previous_day = date_sub("request_day", 1)
    bound_times = {
        "bound_from": WINDOW_OPENS,
        "bound_to": DAY_AHEAD_CUTOFF,
        "fallback_from": WIDE_WINDOW_OPENS,
    }
    with_bounds = days.withColumns(
        {
            name: iso_utc(utc_timestamp(previous_day, time))
            for name, time in bound_times.items()
        }
    )
    day = col("request_day").cast("string")
    bounds = {
        "actual": {"bound_from": day, "bound_to": day, "fallback_from": None},
        "forecast": {name: col(name) for name in bound_times},
    }
    calls = (
        {"series": feed.series, "kind": feed.kind, **bounds[feed.kind]}
        for feed in FEEDS
    )
    return stack_rows(with_bounds, days.columns, calls)


def find_pending_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requested calls that have no records in any stored response, with their attempt counts."""
    distinct_requests = requests.select("area_id", "today_utc", "days_back").distinct()
    calls = expand_by_feed(
        explode_request_days(distinct_requests)
        .select("area_id", "request_day")
        .distinct()
    )
    attempts = responses.groupBy(*DAILY_CALL_KEYS).agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        bool_or(col("status") == "ok").alias("done"),
    )
    return (
        calls.join(attempts, list(DAILY_CALL_KEYS), "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            *DAILY_CALL_KEYS,
            zeroifnull("attempts").alias("attempts"),
            "last_fetched_at"
        )
    )


def audit_records(records: DataFrame) -> DataFrame:
    """Count the records in each response, and those with an unparseable timestamp or value."""
    is_record = col("record_no").isNotNull()
    has_invalid_time = col("publish_time").isNull() | col("start_time").isNull()
    return records.groupBy(*REQUEST_COLUMNS, "status", "payload").agg(
        count_if(is_record).alias("n_records"),
        count_if(is_record & has_invalid_time).alias("n_bad_times"),
        count_if(is_record & col("value_mw").isNull()).alias("n_bad_values"),
    )


def filter_eligible_records(records: DataFrame) -> DataFrame:
    """Keep actuals, and forecasts for the requested day that were published by the end of the previous day."""
    is_requested_day_ahead = (utc_date() == col("request_day")) & is_day_ahead()
    return records.filter(
        col("start_time").isNotNull() & (is_kind("actual") | is_requested_day_ahead)
    )


def records_to_publications(
    records: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    columns: Collection[str] = COMBINED,
) -> DataFrame:
    """Convert records to area-level publications, summing the feeds that are reported by component.

    Components are summed per response, so a response that is stored twice is not double-counted.
    """
    is_component_feed = lit(False)
    for feed in feeds:
        if feed.in_components:
            is_component_feed |= feed.owns_row()
    totals = (
        records.filter(is_component_feed)
        .dropna(subset=["publish_time", "start_time"])
        .groupBy("payload_id", *FEED, "request_day", "publish_time", "start_time")
        .agg(zeroifnull(F.sum("value_mw")).alias("value_mw"))
    )
    area_records = records.filter(~is_component_feed & col("record_no").isNotNull())
    return area_records.select(*columns).unionByName(totals.select(*columns))
