"""Shared input loading for jobs that read the wide history table."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.layout import Layout
from gridtide.sources.tables import DEFAULT_SERIES, WIDE, read_history


def read_history_with_layout(
    spark: SparkSession,
    data_dir: str,
    keep_extras: bool = False,
    series: str = DEFAULT_SERIES,
) -> tuple[DataFrame, Layout]:
    """Return the wide history table and its layout. Columns outside `WIDE` are dropped unless `keep_extras` is set."""
    history = read_history(spark, data_dir, series)
    return history if keep_extras else history.select(*WIDE), Layout.measure(history)
