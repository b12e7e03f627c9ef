"""Jobs that resolve published revisions to a single value per period."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.columns import KINDS, PERIOD, SERIES
from gridtide.functions.clock import timestamp_literal
from gridtide.operators import components, revisions
from gridtide.operators.components import FUELS, ZONES
from gridtide.sources.tables import COMBINED, read_publications, read_table

DEFAULT_MOMENT = datetime.datetime(2025, 11, 9, 23, 59, 59, tzinfo=datetime.UTC)


def _read_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        read_publications(spark, data_dir)
        .filter(revisions.is_kind(kind))
        .select(*PERIOD, "publish_time", "value_mw")
    )


def clean_latest_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest publication per feed and period, and add its settlement date and period."""
    return revisions.clean_table(read_publications(spark, data_dir).select(*COMBINED))


def latest_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual for each period, including late-arriving corrections."""
    return revisions.latest_publications(_read_kind(spark, data_dir, "actual"), SERIES)


def day_ahead_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for each period as of the end of the previous UTC day."""
    return revisions.get_day_ahead_forecasts(_read_kind(spark, data_dir, "forecast"))


def end_of_day_forecasts(
    spark: SparkSession,
    data_dir: str,
    opens: datetime.time = revisions.WINDOW_OPENS,
    widens_to: datetime.time = revisions.WIDE_WINDOW_OPENS,
    closes: datetime.time = revisions.DAY_AHEAD_CUTOFF,
) -> DataFrame:
    """Return next-day forecasts published from 22:00 UTC, falling back to 18:00 when that window is empty."""
    return revisions.get_end_of_day_forecasts(
        _read_kind(spark, data_dir, "forecast"), SERIES, opens, widens_to, closes
    )


def wide_as_published(
    spark: SparkSession, data_dir: str, moment: datetime.datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Build a point-in-time snapshot of the wide table as of `moment`, to reproduce a past training run."""
    publications = read_publications(spark, data_dir).filter(
        col("publish_time") <= timestamp_literal(moment)
    )
    publish_time_cols = [
        col(f"{kind}_version.publish_time").alias(f"{kind}_published") for kind in KINDS
    ]
    return revisions.latest_versions(revisions.to_versioned_rows(publications)).select(
        *PERIOD, *KINDS, *publish_time_cols
    )


def actual_supply_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum generation across fuel types, using each period's latest publication."""
    return components.latest_totals(read_table(spark, data_dir, "fuel_outturns"), FUELS)


def partial_fuel_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supply totals that are incomplete because the latest publication revised only some fuel types."""
    return components.find_partial_revisions(
        read_table(spark, data_dir, "fuel_outturns"), FUELS
    )


def zone_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zonal forecasts to area level, using each period's day-ahead publication."""
    zone_forecasts = components.deduplicate_components(
        read_table(spark, data_dir, "zone_forecasts"), ZONES
    )
    return revisions.get_day_ahead_forecasts(
        components.publication_totals(zone_forecasts, ZONES)
    )
