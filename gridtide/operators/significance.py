"""Hypothesis tests on load and forecast error, for every series at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    format_string,
    inline,
    lit,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridtide.columns import SERIES
from gridtide.functions import clock
from gridtide.functions.numeric import forecast_error, round_half_even
from gridtide.functions.statistics import (
    HIGH_SIGNIFICANCE,
    SIGNIFICANCE,
    correlation_p_value,
    sample_std,
    sample_variance,
    t_p_value,
)
from gridtide.operators.joins import null_safe_join
from gridtide.operators.layout import Layout
from gridtide.operators.profiles import MOMENTS, compute_all_profiles
from gridtide.operators.ranks import spearman
from gridtide.operators.reshape import named, stack_rows
from gridtide.sources.files import materialize

# Maps each test name to its measure, its cycle, and the two segments of that cycle whose means are compared.
MEAN_TESTS = {
    "weekday_vs_weekend (actual)": ("actual", "dow", "weekday", "weekend"),
    "peak_vs_offpeak (actual)": ("actual", "hour_of_day", "peak", "offpeak"),
    "winter_vs_summer (actual)": ("actual", "month_of_year", "winter", "summer"),
    "winter_vs_summer_error": ("error", "month_of_year", "winter", "summer"),
    "weekday_vs_weekend_error": ("error", "dow", "weekday", "weekend"),
}

# Maps each test name to the two `add_error_context` columns to correlate.
RANK_TESTS = {
    "actual_vs_forecast": ("actual", "forecast"),
    "error_vs_hour": ("error", "hour"),
    "error_vs_month": ("error", "month"),
    "error_vs_abs_hour": ("error", "peak_distance"),
    "error_vs_load_level": ("error", "actual"),
}

# Maps each output column to the two columns to correlate. `{}` is a placeholder for the predictor name.
DIAGNOSTIC_RANKS = {
    "rho_actual_prediction": ("actual", "{}_prediction"),
    "rho_error_hour": ("{}_error", "hour"),
    "rho_error_peak_distance": ("{}_error", "peak_distance"),
    "rho_error_actual": ("{}_error", "actual"),
}
CALENDAR_COLUMNS = ("hour", "month", "peak_distance")
DIAGNOSTIC_PLACES = 6
REPORT_PLACES = 4


def add_error_context(wide: DataFrame) -> DataFrame:
    """Add the forecast error, calendar features that may explain it, and a flag for each segment."""
    return wide.withColumns(
        {
            "error": forecast_error(),
            "abs_error": F.abs(forecast_error()),
            "hour": clock.utc_hour(),
            "dow": clock.utc_weekday(),
            "month": clock.utc_month(),
            "peak_distance": clock.peak_distance(),
            **clock.segment_flags(),
        }
    )


def _sample_stats(value: Column) -> Column:
    """Aggregate `value` into a struct of its count (`n`), `mean` and the variance of the mean (`noise`)."""
    n = F.count(value)
    return struct(
        *named(
            {"n": n, "mean": avg(value), "noise": try_divide(sample_variance(value), n)}
        )
    )


def _welch_t(a: Column, b: Column) -> Column:
    return try_divide(a["mean"] - b["mean"], sqrt(a["noise"] + b["noise"]))


def compare_means(wide: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Run Welch's two-sided t-test for each of the `MEAN_TESTS`, from a single aggregation.

    `t`, `dof` and `p` are null if a group has fewer than two values or both groups are constant.
    """
    return compare_means_from_profiles(compute_all_profiles(wide, keys), keys)


def compare_means_from_profiles(
    profiles: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the `compare_means` result from the output of `compute_all_profiles`."""
    a, b = col("a"), col("b")
    diff_variance = a["noise"] + b["noise"]
    dof = diff_variance**2 / (
        a["noise"] ** 2 / (a["n"] - 1) + b["noise"] ** 2 / (b["n"] - 1)
    )
    p = col("p")
    label = when(p < HIGH_SIGNIFICANCE, "VERY significant").when(
        p < SIGNIFICANCE, "significant"
    )
    return (
        _pooled_samples(profiles, keys)
        .select(
            *keys,
            "test_name",
            a["n"].alias("n1"),
            b["n"].alias("n2"),
            _welch_t(a, b).alias("t"),
            when(diff_variance > 0, dof).alias("dof"),
        )
        .withColumn("p", t_p_value("t", "dof"))
        .withColumn("label", label.otherwise("not significant"))
    )


def _pooled_samples(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool profile moments into each test's samples `a` and `b`. Valid as no point of a cycle spans its segments."""
    segments = clock.segment_flags("first_start")
    test_rows = (
        {
            "test_name": name,
            "used": col("cycle") == cycle,
            "side": when(segments[segment_a], "a").when(segments[segment_b], "b"),
            **{moment: col(f"{measure}_{moment}") for moment in MOMENTS},
        }
        for name, (measure, cycle, segment_a, segment_b) in MEAN_TESTS.items()
    )
    n = col("n")
    mean = col("mean")
    segment_window = Window.partitionBy(*keys, "test_name", "side")
    pooled_mean = try_divide(
        F.sum(n * mean).over(segment_window), F.sum(n).over(segment_window)
    )
    sum_of_squares = (n - 1) * zeroifnull("std") ** 2 + n * (mean - pooled_mean) ** 2
    partial_stats = (
        stack_rows(profiles, keys, test_rows).filter("used").repartition(*keys)
    )

    def aggregate_sample(side: str) -> Column:
        def side_value(name: str) -> Column:
            return when(col("side") == side, col(name))

        count = zeroifnull(F.sum(side_value("n")))
        has_variance = F.min(side_value("min")) != F.max(side_value("max"))
        variance_of_mean = try_divide(
            F.sum(side_value("scatter")) * has_variance.cast("double"),
            count * (count - 1.0),
        )
        return struct(
            *named(
                {
                    "n": count,
                    "mean": F.max(side_value("centre")),
                    "noise": variance_of_mean,
                }
            )
        ).alias(side)

    centred_stats = partial_stats.withColumns(
        {"centre": pooled_mean, "scatter": sum_of_squares}
    )
    return centred_stats.groupBy(*keys, "test_name").agg(
        aggregate_sample("a"), aggregate_sample("b")
    )


def correlate_ranks(wide: DataFrame, layout: Layout) -> DataFrame:
    """Compute Spearman's correlation for each of the `RANK_TESTS`. `n` is 0 for a series with no complete pair."""
    return extract_rank_tests(rank_correlations(wide, layout), wide, layout.keys)


def rank_correlations(wide: DataFrame, layout: Layout) -> DataFrame:
    """Compute `n` and `rho` for series with a complete pair. This is the expensive step of `correlate_ranks`."""
    return spearman(add_error_context(wide), layout, RANK_TESTS, CALENDAR_COLUMNS)


def extract_rank_tests(
    correlations: DataFrame, series_df: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Build the `correlate_ranks` result from the output of `rank_correlations`, for every series in `series_df`."""
    all_tests = stack_rows(
        series_df.select(*keys).distinct(),
        keys,
        ({"test_name": name} for name in RANK_TESTS),
    )
    return null_safe_join(
        all_tests, correlations, [*keys, "test_name"], "left"
    ).withColumns(
        {
            "n": zeroifnull("n"),
            "p": correlation_p_value("rho", "n"),
            "direction": when(col("rho") > 0, "positive").otherwise("negative"),
        }
    )


def diagnose_predictors(
    scored: DataFrame, layout: Layout, predictors: Mapping[str, str]
) -> DataFrame:
    """Compute bias, excess standard deviation, weekday effect and `DIAGNOSTIC_RANKS` per series and `predictor`.

    `predictors` maps names to columns of `scored`, whose rows must have no missing values. Predictions and errors
    are rounded so that floating-point noise does not break ties.
    """
    keys = list(layout.keys)
    join_keys = [*layout.keys, "predictor"]
    predictor_cols = {}
    for name, column in predictors.items():
        predictor_cols[f"{name}_prediction"] = round_half_even(
            column, DIAGNOSTIC_PLACES
        )
        predictor_cols[f"{name}_error"] = round_half_even(
            forecast_error(column), DIAGNOSTIC_PLACES
        )
    calendar_cols = {
        "hour": clock.utc_hour(),
        "peak_distance": clock.peak_distance(),
        "weekend": clock.is_weekend(),
    }
    predictions = materialize(
        scored.select(
            *keys, "start_time", "actual", *named(predictor_cols | calendar_cols)
        )
    )

    def aggregate_metrics(name: str) -> Column:
        error = col(f"{name}_error")
        is_weekend = col("weekend")
        metrics = {
            "predictor": name,
            "n": F.count("*"),
            "bias": avg(error),
            "std_diff": sample_std(f"{name}_prediction") - sample_std("actual"),
            "weekday_error_t": _welch_t(
                _sample_stats(when(~is_weekend, error)),
                _sample_stats(when(is_weekend, error)),
            ),
        }
        return struct(*named(metrics))

    pairs = {
        f"{name} {rho}": tuple(template.format(name) for template in pair)
        for name in predictors
        for rho, pair in DIAGNOSTIC_RANKS.items()
    }
    name_parts = split("test_name", " ")
    rhos = {
        rho: F.max(when(name_parts[1] == rho, col("rho"))) for rho in DIAGNOSTIC_RANKS
    }
    correlations = spearman(predictions, layout, pairs, CALENDAR_COLUMNS)
    pivoted_correlations = correlations.groupBy(
        *keys, name_parts[0].alias("predictor")
    ).agg(*named(rhos))
    metrics_df = predictions.groupBy(*keys).agg(
        array(*map(aggregate_metrics, predictors)).alias("figures")
    )
    return null_safe_join(
        metrics_df.select(*keys, inline("figures")), pivoted_correlations, join_keys
    )


def format_test_results(
    tests: DataFrame, statistic: str, keys: Sequence[str] = SERIES
) -> DataFrame:
    rounded = tests.withColumns(
        {name: round_half_even(name, REPORT_PLACES) for name in (statistic, "p")}
    )
    return rounded.orderBy(*keys, "test_name")


def interpret_test_results(
    mean_tests: DataFrame, rank_tests: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return a human-readable `finding` for each series and test."""

    def build_findings(tests: DataFrame, family: str, message: Column) -> DataFrame:
        finding = when(col("p").isNotNull(), message).otherwise(
            "too little data or no variation"
        )
        return tests.select(
            *keys, lit(family).alias("family"), "test_name", finding.alias("finding")
        )

    mean_findings = build_findings(
        mean_tests, "welch", format_string("%s difference (p=%.2e)", "label", "p")
    )
    rank_message = format_string(
        "%s correlation (rho=%.3f, p=%.2e)", "direction", "rho", "p"
    )
    return mean_findings.unionByName(
        build_findings(rank_tests, "spearman", rank_message)
    )
