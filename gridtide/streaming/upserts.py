"""Idempotent upsert sinks whose output is independent of row order, batch boundaries and duplicates."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtide.columns import KINDS, PERIOD, SERIES
from gridtide.functions.numeric import forecast_error
from gridtide.models.bias import corrected_forecast
from gridtide.operators import audits, backfill, components, revisions
from gridtide.operators.joins import lookup_join
from gridtide.session import run_concurrently
from gridtide.sources import payloads
from gridtide.sources.files import Outputs
from gridtide.sources.stored_table import MergedTable, StoredTable
from gridtide.sources.tables import COMBINED

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertSink:
    """Applies `select` to each micro-batch and upserts the result into `table`.

    For results that can't be updated incrementally, such as totals, the table stores the inputs and `derive`
    computes the result on read.
    """

    table: MergedTable
    select: Transform
    derive: Transform | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.select(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.derive(self.table.read()) if self.derive else self.table.read()


@dataclass(frozen=True)
class ResolvedFeedsSink:
    """Parses responses, upserts the four feeds' latest publications and quarantines invalid payloads."""

    table: MergedTable
    quarantine: StoredTable

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = payloads.flatten_records(
            payloads.parse_payloads(batch_df)
        ).persist()
        publications_df = backfill.records_to_publications(
            backfill.filter_eligible_records(records_df)
        )
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.quarantine.append(
                    payloads.get_invalid_payloads(records_df), batch_id
                ),
                lambda: self.table.upsert(publications_df, batch_id),
            )
        finally:
            records_df.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


def build_resolved_feeds_sink(out: Outputs, grain: str = "month") -> ResolvedFeedsSink:
    feeds_table = MergedTable(
        out.spark, out.path("feeds"), revisions.latest_publications, grain=grain
    )
    return ResolvedFeedsSink(
        feeds_table, StoredTable(out.spark, out.path("quarantine"))
    )


def build_clean_publications_sink(out: Outputs, grain: str = "month") -> UpsertSink:
    """Build a sink that keeps the latest publication per feed and period."""
    table = MergedTable(
        out.spark, out.path("clean"), revisions.clean_table, grain=grain
    )
    return UpsertSink(
        table, lambda batch_df: batch_df.select(*COMBINED).dropna(subset=["start_time"])
    )


def corrected_forecasts(
    out: Outputs, coefficients_df: DataFrame, grain: str = "month"
) -> UpsertSink:
    """Build a sink that keeps the latest forecast per period, with its series' linear bias correction applied."""
    n_models = coefficients_df.count()

    def apply_correction(batch_df: DataFrame) -> DataFrame:
        forecasts_df = batch_df.filter(revisions.is_kind("forecast")).dropna(
            subset=["start_time"]
        )
        joined_df = lookup_join(forecasts_df, coefficients_df, SERIES, "left", n_models)
        return joined_df.select(
            *PERIOD,
            "publish_time",
            "value_mw",
            corrected_forecast("value_mw").alias("corrected_mw")
        )

    keep_latest = partial(revisions.latest_publications, keys=SERIES)
    return UpsertSink(
        MergedTable(
            out.spark, out.path("corrected_forecasts"), keep_latest, grain=grain
        ),
        apply_correction,
    )


def build_component_totals_sink(
    out: Outputs, feed: components.ComponentSpec, grain: str = "month"
) -> UpsertSink:
    """Build a sink that totals each period's latest publication, whose components may arrive in different batches."""
    table = MergedTable(
        out.spark,
        out.path("latest_parts"),
        partial(components.newest_parts, feed=feed),
        grain=grain,
    )
    return UpsertSink(
        table,
        partial(components.dated_parts, feed=feed),
        partial(components.publication_totals, feed=feed),
    )


def build_day_counts_sink(out: Outputs, grain: str = "month") -> UpsertSink:
    """Build a sink that counts distinct periods per feed and day across all batches."""
    last_fetched = F.max("last_fetched_at").alias("last_fetched_at")

    def merge_bitmasks(bitmasks_df: DataFrame) -> DataFrame:
        return audits.merge_period_bitmasks(bitmasks_df, last_fetched)

    return UpsertSink(
        MergedTable(
            out.spark,
            out.path("periods_seen"),
            merge_bitmasks,
            "settlement_date",
            grain,
        ),
        lambda batch_df: audits.encode_period_bitmasks(
            batch_df, col("fetched_at").alias("last_fetched_at")
        ),
        lambda bitmasks_df: audits.count_periods_per_day(bitmasks_df, last_fetched),
    )


def build_forecast_errors_sink(out: Outputs, grain: str = "month") -> UpsertSink:
    """Build a sink that computes the day-ahead error for each period with both an actual and a forecast.

    If either value is revised to null, the period is dropped from the result.
    """

    def compute_errors(wide_df: DataFrame) -> DataFrame:
        matched_df = wide_df.select(*PERIOD, *KINDS).dropna()
        return matched_df.withColumns(
            {"error": forecast_error(), "abs_error": F.abs(forecast_error())}
        )

    table = MergedTable(
        out.spark, out.path("versions"), revisions.latest_versions, grain=grain
    )
    return UpsertSink(
        table,
        lambda batch_df: revisions.to_versioned_rows(
            revisions.filter_day_ahead(batch_df)
        ),
        compute_errors,
    )
