"""Batch jobs that measure the accuracy of the published forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from gridtide.columns import SERIES
from gridtide.functions import clock
from gridtide.functions.numeric import forecast_error
from gridtide.operators import accuracy, revisions, sketches
from gridtide.operators.backfill import filter_eligible_records
from gridtide.plans.inputs import read_history_with_layout
from gridtide.sources import payloads
from gridtide.sources.tables import read_history, read_payloads, read_publications

ERROR_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def day_ahead_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for day-ahead forecasts against the latest actuals, from raw publications."""
    wide = revisions.resolve_and_pivot(
        revisions.filter_day_ahead(read_publications(spark, data_dir))
    )
    return accuracy.errors_by(wide, *SERIES, clock.utc_date().alias("settlement_date"))


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for all forecast versions by lead time, in whole hours from publication to period."""
    lead_hours = floor(
        clock.seconds_between("publish_time", "start_time") / clock.HOUR
    ).cast("int")
    forecast_versions = accuracy.join_forecasts_to_actuals(
        read_publications(spark, data_dir)
    )
    return accuracy.errors_by(
        forecast_versions, *SERIES, lead_hours.alias("lead_hours")
    )


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail absolute errors by hour of day, across all forecast versions and areas."""
    forecast_versions = accuracy.join_forecasts_to_actuals(
        read_publications(spark, data_dir)
    )
    errors = forecast_versions.select(
        "series",
        clock.utc_hour().alias("hour_of_day"),
        F.abs(forecast_error()).alias("value"),
    )
    return sketches.estimate_percentiles(
        errors, ["series", "hour_of_day"], ERROR_PERCENTILES
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics overall and by segment: weekday, weekend, peak, off-peak, winter and summer."""
    return accuracy.errors_by_segment(read_history(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for the two baselines: the persistence forecast and the published forecast."""
    return accuracy.score_baselines(*read_history_with_layout(spark, data_dir))


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a centred rolling mean makes the forecast less volatile and more accurate."""
    return accuracy.score_smoothing(*read_history_with_layout(spark, data_dir))


def supply_demand_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether supply tracks demand closely enough in each area to use one model for both."""
    return accuracy.compare_supply_to_demand(read_history(spark, data_dir))


def demand_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the demand forecast's shortfall is explained by differing definitions of demand.

    The actuals include station load, pumping and exports, which the forecast excludes.
    """
    responses = read_payloads(spark, data_dir).filter(col("series") == "demand")
    feeds = [payloads.DEMAND_ACTUAL, payloads.DEMAND_FORECAST]
    parsed = payloads.parse_payloads(
        responses, feeds, {"narrow_mw": payloads.NARROW_DEMAND_FIELD}
    )
    return accuracy.compare_demand_definitions(
        filter_eligible_records(payloads.flatten_records(parsed))
    )
