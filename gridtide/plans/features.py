"""Feature tables for the models."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.columns import PERIOD
from gridtide.operators import features
from gridtide.plans.inputs import read_history_with_layout
from gridtide.sources.files import Outputs
from gridtide.sources.tables import DEFAULT_SERIES


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    series: str = DEFAULT_SERIES,
) -> DataFrame:
    """Add the ten lag, rolling, calendar and error features to the wide table, and write it partitioned by series.

    `series` is the series name to use when the input has no series column.
    """
    history_df, layout = read_history_with_layout(
        spark, data_dir, keep_extras=True, series=series
    )
    features_df = features.add_features(history_df, layout.led_by("series"))
    return Outputs(spark, out_dir).table("engineered", features_df, ["series"])


def volatility_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build load anomaly and volatility features lagged by one day, plus peak and winter flags."""
    return features.add_regime_features(
        *read_history_with_layout(spark, data_dir)
    ).select(*PERIOD, *features.REGIME_FEATURES)


def same_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags and weekly statistics from timestamp offsets, so that missing periods can't misalign them."""
    features_df = features.add_same_time_features(
        *read_history_with_layout(spark, data_dir)
    )
    return features_df.select(*PERIOD, *features.SAME_TIME_FEATURES)
