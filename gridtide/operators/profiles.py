"""Descriptive statistics for each series: its distribution, its daily, weekly and yearly profiles, and its trend."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gridtide.columns import KINDS, SERIES
from gridtide.functions import clock
from gridtide.functions.numeric import (
    finite_or_null,
    forecast_error,
    relative_delta,
    round_half_even,
)
from gridtide.functions.statistics import sample_std
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import SLOT, apply_period_windows
from gridtide.operators.ranks import describe
from gridtide.operators.reshape import named, stack_rows
from gridtide.sources.files import materialize

SUMMARY_PERCENTILES = {"5%": 0.05, "25%": 0.25, "50%": 0.5, "75%": 0.75, "95%": 0.95}
MONTHLY_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
CYCLES = {
    "hour_of_day": clock.utc_hour,
    "dow": clock.utc_weekday,
    "month_of_year": clock.utc_month,
}
MOMENTS = {"n": count, "mean": avg, "std": sample_std, "min": F.min, "max": F.max}
MONTHLY = "monthly"


def distributions(
    wide: DataFrame, layout: Layout, kinds: Sequence[str] = (*KINDS, MONTHLY)
) -> DataFrame:
    """Run `describe` per series and `kind` in one pass: each measure overall, and actuals by `month_of_year`."""
    all_months = lit(None).cast("int")
    columns_by_kind = {
        kind: {"month_of_year": all_months, "value": col(kind)} for kind in KINDS
    }
    columns_by_kind[MONTHLY] = {
        "month_of_year": clock.utc_month(),
        "value": col("actual"),
    }
    rows = ({"kind": kind, **columns_by_kind[kind]} for kind in kinds)
    values = stack_rows(layout.gather(wide), [*layout.keys, "start_time"], rows)
    return describe(
        values, layout, ["kind", "month_of_year"], list(SUMMARY_PERCENTILES.values())
    )


def compare_summaries(wide: DataFrame, layout: Layout) -> DataFrame:
    """Compute ten statistics per series for both measures, with forecast minus actual as `delta` and `delta_pct`."""
    return extract_summary_comparison(distributions(wide, layout, KINDS), layout.keys)


def extract_summary_comparison(
    distribution_stats: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Build the `compare_summaries` result from the output of `distributions`."""
    statistics = {
        "count": col("n").cast("double"),
        "mean": col("mean"),
        "std": col("std"),
        "min": col("min"),
        **{
            name: get("percentiles", index)
            for index, name in enumerate(SUMMARY_PERCENTILES)
        },
        "max": col("max"),
    }
    rows = (
        {"stat_order": order, "stat": name, "value": value}
        for order, (name, value) in enumerate(statistics.items(), start=1)
    )
    return (
        stack_rows(
            distribution_stats.filter(col("kind") != MONTHLY), [*keys, "kind"], rows
        )
        .groupBy(*keys, "stat_order", "stat")
        .agg(
            *(
                F.max(when(col("kind") == kind, col("value"))).alias(kind)
                for kind in KINDS
            )
        )
        .withColumns(
            {
                "delta": col("forecast") - col("actual"),
                "delta_pct": relative_delta("forecast", "actual"),
            }
        )
    )


def format_summary(summary: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    decimal_places = {"actual": 1, "forecast": 1, "delta": 1, "delta_pct": 2}
    rounded = summary.withColumns(
        {name: round_half_even(name, n) for name, n in decimal_places.items()}
    )
    return rounded.orderBy(*keys, "stat_order")


def compute_profile(
    wide: DataFrame, cycle: str, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the mean and standard deviation of both measures at each point of one of the `CYCLES`.

    A positive `std_diff` means that the forecast is more volatile than the actuals.
    """
    return _select_profile_stats(
        _aggregate_moments(wide.groupBy(*keys, CYCLES[cycle]().alias(cycle))),
        [*keys, cycle],
    )


def compute_all_profiles(wide: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute `MOMENTS` of both measures and the error for all `CYCLES` in one aggregation, by `cycle` and `point`."""
    points = (
        {"cycle": cycle, "point": get_point()} for cycle, get_point in CYCLES.items()
    )
    return _aggregate_moments(
        stack_rows(wide, [*keys, "start_time", *KINDS], points).groupBy(
            *keys, "cycle", "point"
        )
    )


def extract_cycle_profile(
    profiles: DataFrame, cycle: str, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Build the `compute_profile` result for one cycle from the output of `compute_all_profiles`."""
    return _select_profile_stats(
        profiles.filter(col("cycle") == cycle).withColumnRenamed("point", cycle),
        [*keys, cycle],
    )


def _aggregate_moments(grouped: GroupedData) -> DataFrame:
    measures = {kind: col(kind) for kind in KINDS} | {"error": forecast_error()}
    moments = {
        f"{name}_{moment}": agg_func(value)
        for name, value in measures.items()
        for moment, agg_func in MOMENTS.items()
    }
    return grouped.agg(
        count("*").alias("n_periods"),
        F.min("start_time").alias("first_start"),
        *named(moments),
    )


def _select_profile_stats(moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    stat_cols = (f"{kind}_{moment}" for kind in KINDS for moment in ("mean", "std"))
    std_diff = col("forecast_std") - col("actual_std")
    return moments.select(
        *group_cols, "n_periods", *stat_cols, std_diff.alias("std_diff")
    )


def actuals_by_month(wide: DataFrame) -> DataFrame:
    """Keep rows with a non-null actual, copy it to `value`, and add `month_of_year` for grouping across years."""
    return wide.dropna(subset=["actual"]).withColumns(
        {"month_of_year": clock.utc_month(), "value": col("actual")}
    )


def percentiles_by_month(wide: DataFrame, layout: Layout) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of actuals per series and month of the year."""
    return extract_monthly_percentiles(
        distributions(wide.dropna(subset=["actual"]), layout, [MONTHLY]), layout.keys
    )


def extract_monthly_percentiles(
    distribution_stats: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Build the `percentiles_by_month` result from the output of `distributions`."""
    quantiles = list(SUMMARY_PERCENTILES.values())
    percentiles = {
        name: get("percentiles", quantiles.index(q))
        for name, q in MONTHLY_PERCENTILES.items()
    }
    monthly_stats = distribution_stats.filter((col("kind") == MONTHLY) & (col("n") > 0))
    return monthly_stats.select(*keys, "month_of_year", "n", *named(percentiles))


def decompose(wide: DataFrame, layout: Layout) -> DataFrame:
    """Decompose actuals additively into `trend`, a daily `seasonal` component that sums to 0, and `residual`.

    The trend is the centred one-day moving average and requires a value for every half-hour in the window.
    """
    keys = list(layout.keys)
    half_day = clock.PERIODS_PER_DAY // 2

    def add_trend(df: DataFrame, partition: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition).orderBy(SLOT)

        def get_endpoints(name: str) -> tuple[Column, Column]:
            return lag(name, half_day).over(window), lead(name, half_day).over(window)

        (first, last), (first_slot, last_slot) = get_endpoints("actual"), get_endpoints(
            SLOT
        )
        is_contiguous = last_slot - first_slot == clock.PERIODS_PER_DAY
        # A null actual makes the sum NaN, which avoids a separate count over the window frame.
        total = F.sum(coalesce("actual", lit(math.nan))).over(
            window.rowsBetween(-half_day, half_day)
        )
        return df.withColumn(
            "trend",
            when(
                is_contiguous,
                finite_or_null((total - (first + last) / 2) / clock.PERIODS_PER_DAY),
            ),
        )

    actuals = wide.select(*keys, "start_time", "actual")
    with_trend = materialize(
        apply_period_windows(
            actuals, layout, add_trend, before=half_day, after=half_day
        )
    )
    detrended = col("actual") - col("trend")
    effects = with_trend.groupBy(*keys, clock.period_of_day().alias("period")).agg(
        avg(detrended).alias("effect")
    )
    patterns = effects.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("period", "effect"))).alias("effects"),
        avg("effect").alias("mean_effect"),
    )
    seasonal = try_element_at("effects", clock.period_of_day()) - col("mean_effect")
    return (
        layout.attach_stored(with_trend, materialize(patterns))
        .select(*keys, "start_time", "actual", "trend", seasonal.alias("seasonal"))
        .withColumn("residual", detrended - col("seasonal"))
    )
