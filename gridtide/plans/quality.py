"""Data quality reports on feed completeness, parse failures and revisions."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.columns import PERIOD
from gridtide.functions.clock import SETTLEMENT_ZONE
from gridtide.operators import audits, sketches
from gridtide.sources.files import Outputs, materialize
from gridtide.sources.tables import read_history, read_publications, read_table


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing table's rows by series, by kind and by feed, ranked by count within each dimension."""
    return audits.count_feeds(read_table(spark, data_dir, "publications"))


def coercion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the CSV cells that type coercion would turn into nulls, and write unparseable rows to `quarantine`."""
    raw_rows = read_table(spark, data_dir, "feed_csv_rows")
    classified = materialize(audits.classify_cells(raw_rows))
    Outputs(spark, out_dir).table(
        "quarantine", audits.select_unparseable_lines(classified)
    )
    return audits.count_cells(classified)


def day_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the UTC days on which a feed has an implausible number of periods."""
    return audits.find_implausible_days(read_table(spark, data_dir, "publications"))


def local_day_audit(
    spark: SparkSession, data_dir: str, zone: str = SETTLEMENT_ZONE
) -> DataFrame:
    """List the local days on which a feed is missing periods. Unlike the UTC audit, this includes days with no rows."""
    return audits.find_incomplete_local_days(
        read_table(spark, data_dir, "publications"), zone
    )


def local_settlement_periods(
    spark: SparkSession, data_dir: str, zone: str = SETTLEMENT_ZONE
) -> DataFrame:
    """Number every archived period within its local day, which is shorter or longer at DST transitions."""
    return audits.add_local_settlement_periods(
        read_history(spark, data_dir).select(*PERIOD), zone
    )


def missing_period_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series' actuals, which cause row-based lags to reference the wrong period."""
    return audits.find_outages(read_history(spark, data_dir))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, magnitude and lateness of each feed's revisions, to size the refetch lookback window."""
    return audits.summarise_revisions(read_publications(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct period and version counts per feed and month without shuffling the distinct keys."""
    return sketches.estimate_coverage(read_table(spark, data_dir, "publications"))
