"""Accuracy metrics for the published forecast and simple baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from gridtide.columns import KINDS, PERIOD, SERIES, SERIES_NAMES
from gridtide.functions import clock
from gridtide.functions.numeric import forecast_error, percent_of, relative_delta
from gridtide.functions.statistics import error_metrics, sample_std
from gridtide.operators.joins import null_safe_join
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import time_ordered_window, apply_row_windows
from gridtide.operators.ranks import spearman
from gridtide.operators.reshape import named
from gridtide.operators.revisions import is_kind, latest_publications, version

SMOOTHING_WIDTHS = (1, 3, 5, 9)


def error_summary(error: Column) -> list[Column]:
    """Return aggregates over the non-null errors: count (`n`), mean (`bias`), `mae` and `rmse`."""
    return [count(error).alias("n"), avg(error).alias("bias"), *error_metrics(error)]


def errors_by(wide: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute the published forecast's `error_summary` per group, over periods with both a forecast and an actual."""
    return (
        wide.dropna(subset=list(KINDS))
        .groupBy(*group_keys)
        .agg(*error_summary(forecast_error()))
    )


def errors_by_segment(wide: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute forecast errors overall and per segment. Segments overlap, but the input is scanned only once."""

    def summarize_segment(name: str, in_segment: Column) -> Column:
        forecast = when(in_segment, col("forecast"))
        actual = when(in_segment, col("actual"))
        delta_pct = relative_delta(avg(forecast), avg(actual)).alias("delta_pct")
        return struct(
            lit(name).alias("segment"), *error_summary(actual - forecast), delta_pct
        )

    flags = {"all": lit(True), **clock.segment_flags()}
    flagged = wide.dropna(subset=list(KINDS)).withColumns(flags)
    summaries = array(*(summarize_segment(name, col(name)) for name in flags)).alias(
        "summaries"
    )
    return (
        flagged.groupBy(*keys)
        .agg(summaries)
        .select(*keys, inline("summaries"))
        .filter(col("n") > 0)
    )


def join_forecasts_to_actuals(publications: DataFrame) -> DataFrame:
    """Join every forecast published at or before the start of its period to that period's latest actual.

    The join key uses epoch microseconds instead of `start_time`. This forces Spark to shuffle both sides for the
    join, so adaptive query execution can split a skewed period with many forecast versions across tasks.
    """
    join_keys = [*SERIES, unix_micros("start_time").alias("instant")]
    forecasts = (
        publications.filter(
            is_kind("forecast") & (col("publish_time") <= col("start_time"))
        )
        .groupBy(*PERIOD, "publish_time")
        .agg(F.max("value_mw").alias("forecast"))
        .select(*join_keys, "start_time", "publish_time", "forecast")
    )
    actual_versions = publications.filter(is_kind("actual")).select(
        *PERIOD, "publish_time", "value_mw"
    )
    actuals = latest_publications(actual_versions, SERIES).select(
        *join_keys, col("value_mw").alias("actual")
    )
    return (
        forecasts.join(actuals.hint("merge"), [*SERIES, "instant"])
        .drop("instant")
        .dropna(subset=list(KINDS))
    )


def score_baselines(wide: DataFrame, layout: Layout) -> DataFrame:
    """Compute monthly errors of the forecast and a persistence baseline (a one-day row lag) on the same rows."""

    def add_baseline(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "baseline",
            lag("actual", clock.PERIODS_PER_DAY).over(
                time_ordered_window(df, partition_keys)
            ),
        )

    return (
        apply_row_windows(wide, layout, add_baseline, before=clock.PERIODS_PER_DAY)
        .dropna(subset=[*KINDS, "baseline"])
        .groupBy(*layout.keys, clock.utc_month_start().alias("month_start"))
        .agg(
            count("*").alias("n"),
            *error_metrics(forecast_error("baseline"), "_baseline"),
            *error_metrics(forecast_error(), "_published"),
        )
    )


def score_smoothing(
    wide: DataFrame, layout: Layout, widths: Sequence[int] = SMOOTHING_WIDTHS
) -> DataFrame:
    """Compute the forecast's errors and excess volatility after a centered rolling mean of each odd width."""
    if any(width < 1 or width % 2 == 0 for width in widths):
        raise ValueError(f"A centred mean needs an odd, positive width; got {widths}")

    def add_rolling_means(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = time_ordered_window(df, partition_keys)
        return df.withColumns(
            {
                f"smooth_{n}": avg("forecast").over(
                    window.rowsBetween(-(n // 2), n // 2)
                )
                for n in widths
            }
        )

    def score_width(width: int) -> Column:
        smoothed_column = f"smooth_{width}"
        return struct(
            lit(width).alias("width"),
            count("*").alias("n"),
            *error_metrics(forecast_error(smoothed_column)),
            (sample_std(smoothed_column) - sample_std("actual")).alias("std_diff"),
        )

    half_width = max(widths) // 2
    smoothed = apply_row_windows(
        wide, layout, add_rolling_means, half_width, half_width
    ).dropna(subset=list(KINDS))
    scores = smoothed.groupBy(*layout.keys).agg(
        array(*map(score_width, widths)).alias("scores")
    )
    return scores.select(*layout.keys, inline("scores"))


def compare_supply_to_demand(wide: DataFrame) -> DataFrame:
    """Compute the gap and the Spearman correlation between actual supply and actual demand per area."""
    actuals = wide.dropna(subset=["actual"])
    pivot_aggs = {
        name: F.max(when(col("series") == name, col("actual"))) for name in SERIES_NAMES
    }
    layout = Layout.measure(actuals, ["area_id"])
    pairs = layout.staged(
        layout.gather(actuals)
        .groupBy("area_id", "start_time")
        .agg(*named(pivot_aggs))
        .dropna()
    )
    gap = col("supply") - col("demand")
    gap_stats = pairs.groupBy("area_id").agg(
        count("*").alias("n"),
        avg(gap).alias("mean_gap"),
        avg(F.abs(gap)).alias("mean_abs_gap"),
        F.max(F.abs(gap)).alias("max_abs_gap"),
        percent_of(avg(gap), avg("demand")).alias("gap_pct"),
    )
    return null_safe_join(
        gap_stats,
        spearman(pairs, layout, {"mirror": SERIES_NAMES}).select("area_id", "rho"),
        ["area_id"],
    )


def compare_demand_definitions(records: DataFrame) -> DataFrame:
    """Compute each area's demand forecast shortfall against broad (`value_mw`) and narrow (`narrow_mw`) actuals."""
    latest = records.groupBy("area_id", "start_time").agg(
        *(
            F.max(when(is_kind(kind), version("value_mw", "narrow_mw"))).alias(kind)
            for kind in KINDS
        )
    )
    measures = {
        "forecast": "forecast.value_mw",
        "broad": "actual.value_mw",
        "narrow": "actual.narrow_mw",
    }
    complete = latest.select(
        "area_id", *(col(path).alias(name) for name, path in measures.items())
    ).dropna()
    means = complete.groupBy("area_id").agg(
        count("*").alias("n"), *(avg(name).alias(f"mean_{name}") for name in measures)
    )
    return means.withColumns(
        {
            f"delta_pct_{name}": relative_delta("mean_forecast", f"mean_{name}")
            for name in ("broad", "narrow")
        }
    )
