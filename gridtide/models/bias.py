"""The simplest correction: an intercept and a slope on the published forecast, from built-in aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, regr_slope, when

from gridtide.columns import KINDS
from gridtide.functions.numeric import forecast_error
from gridtide.functions.statistics import error_metrics
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import (
    VALIDATION_FRACTION,
    is_train,
    is_valid,
    split_by_time,
)


def split_pairs(
    wide: DataFrame, layout: Layout, valid_share: float = VALIDATION_FRACTION
) -> DataFrame:
    """The rows with both measures, split by time with at least one training row."""
    return split_by_time(
        wide.dropna(subset=list(KINDS)), layout, valid_share, min_train=1
    )


def fit_bias_correction(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' `intercept` and `slope` over its training rows. A constant forecast gets slope 0."""
    slope = when(
        F.min("forecast") < F.max("forecast"), regr_slope("actual", "forecast")
    ).otherwise(0.0)
    intercept = avg("actual") - slope * avg("forecast")
    return (
        pairs.filter(is_train())
        .groupBy(*keys)
        .agg(intercept.alias("intercept"), slope.alias("slope"))
    )


def corrected_forecast(forecast: str) -> Column:
    """The corrected value of a row that has been joined to its series' line."""
    return col("intercept") + col("slope") * col(forecast)


def score_bias_correction(pairs: DataFrame, layout: Layout) -> DataFrame:
    """Each series' line, and its validation errors before and after the correction."""
    return (
        layout.attach(pairs, fit_bias_correction(pairs, layout.keys))
        .groupBy(*layout.keys)
        .agg(
            count_if(is_train()).alias("n_train"),
            count_if(is_valid()).alias("n_valid"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            *error_metrics(when(is_valid(), forecast_error()), "_published"),
            *error_metrics(
                when(is_valid(), forecast_error(corrected_forecast("forecast"))),
                "_corrected",
            ),
        )
    )
