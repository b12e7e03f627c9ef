"""Exploratory analysis of every series: distributions, seasonality, anomalies and hypothesis tests."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gridtide.columns import KINDS, PERIOD, SERIES, SERIES_NAMES
from gridtide.functions.numeric import all_not_null
from gridtide.operators import anomalies, profiles, revisions, significance, sketches
from gridtide.operators.features import FEATURES, add_features
from gridtide.operators.joins import null_safe_join
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import first_rows
from gridtide.operators.reshape import named
from gridtide.operators.sharing import Parts, arranged_once, apply_and_union
from gridtide.plans.inputs import read_history_with_layout
from gridtide.session import run_concurrently
from gridtide.sources.files import Outputs, materialize
from gridtide.sources.tables import (
    read_history,
    read_publications,
    read_wide_files,
    write_wide_files,
)

PREVIEW_ROWS = 5
PREVIEW_ANOMALIES = 20
BAND_COLUMNS = (
    "actual_mean_7d",
    "actual_std_7d",
    "forecast_mean_7d",
    "forecast_std_7d",
)


def _write_summary(summary: DataFrame, out: Outputs) -> DataFrame:
    stored_df = out.table("summary", summary)
    out.report("summary", profiles.format_summary(stored_df))
    return stored_df


def _write_mean_tests(tests_df: DataFrame, out: Outputs) -> DataFrame:
    stored_df = out.table("welch_tests", tests_df)
    out.report("welch_tests", significance.format_test_results(stored_df, "t"))
    return stored_df


def _write_rank_tests(tests_df: DataFrame, out: Outputs) -> DataFrame:
    stored_df = out.table("spearman_tests", tests_df)
    out.report("spearman_tests", significance.format_test_results(stored_df, "rho"))
    return stored_df


def _write_bands_and_anomalies(parts: Parts, layout: Layout, out: Outputs) -> DataFrame:
    bands_df = out.table("rolling", apply_and_union(parts, anomalies.add_bands))
    anomalies_df = out.table(
        "anomalies",
        anomalies.number_anomalies(anomalies.outside_band(bands_df), layout),
    )
    out.report(
        "first_anomalies",
        anomalies_df.filter(col("anomaly_no") <= PREVIEW_ANOMALIES).orderBy(*PERIOD),
    )
    return anomalies_df


def _write_distributions(parts: Parts, out: Outputs) -> DataFrame:
    """Compute the summary and monthly percentiles in a single pass, write both, and return the summary."""
    distributions_df = materialize(apply_and_union(parts, profiles.distributions))
    return run_concurrently(
        out.spark,
        partial(
            _write_summary, profiles.extract_summary_comparison(distributions_df), out
        ),
        partial(
            out.table,
            "monthly_percentiles",
            profiles.extract_monthly_percentiles(distributions_df),
        ),
    )[0]


def _write_means(parts: Parts, out: Outputs) -> list[DataFrame]:
    """Write and return the mean tests and all seasonal profiles, computed from a single scan."""
    profiles_df = materialize(
        apply_and_union(parts, lambda df, _: profiles.compute_all_profiles(df))
    )
    return run_concurrently(
        out.spark,
        lambda: _write_mean_tests(
            significance.compare_means_from_profiles(profiles_df), out
        ),
        *(
            partial(
                out.table,
                f"profile_{cycle}",
                profiles.extract_cycle_profile(profiles_df, cycle),
            )
            for cycle in profiles.CYCLES
        ),
    )


def _write_tests_and_profiles(parts: Parts, out: Outputs) -> list[DataFrame]:
    """Write all tests and profiles, and return the rank tests, the mean tests and the hourly profile."""
    correlations_df, (mean_tests_df, hourly_profile_df, *_) = run_concurrently(
        out.spark,
        lambda: materialize(apply_and_union(parts, significance.rank_correlations)),
        partial(_write_means, parts, out),
    )
    rank_tests_df = _write_rank_tests(
        significance.extract_rank_tests(correlations_df, hourly_profile_df), out
    )
    out.report(
        "test_findings",
        significance.interpret_test_results(mean_tests_df, rank_tests_df),
    )
    return [rank_tests_df, mean_tests_df, hourly_profile_df]


def _summarize_findings(
    hours: DataFrame,
    summary: DataFrame,
    anomalies_df: DataFrame,
    mean_tests_df: DataFrame,
    rank_tests_df: DataFrame,
) -> DataFrame:
    """Return the key findings per series, using a union and a single aggregation instead of joins."""

    def get_stat_value(name: str, column: str) -> Column:
        return F.max(when(col("stat") == name, col(column)))

    def get_test_value(name: str, column: str) -> Column:
        return F.max(when(col("test_name") == name, col(column)))

    input_dfs = [
        hours.select(*SERIES, "n_periods"),
        summary.select(*SERIES, "stat", "delta", "delta_pct"),
        anomalies_df.select(*SERIES, "anomaly_no"),
        mean_tests_df.select(*SERIES, "test_name", "t"),
        rank_tests_df.select(*SERIES, "test_name", "rho"),
    ]
    aggregations = {
        "n_periods": F.sum("n_periods"),
        "mean_delta_pct": get_stat_value("mean", "delta_pct"),
        "std_diff": get_stat_value("std", "delta"),
        "n_anomalies": count("anomaly_no"),
        "weekday_error_t": get_test_value("weekday_vs_weekend_error", "t"),
        "rho_actual_forecast": get_test_value("actual_vs_forecast", "rho"),
        "rho_error_hour": get_test_value("error_vs_hour", "rho"),
        "rho_error_actual": get_test_value("error_vs_load_level", "rho"),
    }
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    return unioned_df.groupBy(*SERIES).agg(*named(aggregations))


def fundamentals_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all analysis tables and return one row per series with the findings that inform the model design."""
    return write_analysis(
        *read_history_with_layout(spark, data_dir), Outputs(spark, out_dir)
    )


def wide_files_to_findings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    series: Sequence[str] = SERIES_NAMES,
) -> DataFrame:
    """Build features and write the analysis from wide files with only time, actual and forecast columns.

    The files are read from `files_dir`. If it is not set, they are first exported from the archive.
    """
    out = Outputs(spark, out_dir)
    if files_dir is None:
        files_dir = out.path("wide_files")
        write_wide_files(read_history(spark, data_dir), files_dir, series)
    history_df = read_wide_files(spark, files_dir, series)
    layout = Layout.measure(history_df)
    with arranged_once(history_df, layout) as parts:
        features_df, findings_df = run_concurrently(
            spark,
            partial(
                out.table,
                "engineered",
                apply_and_union(parts, add_features),
                ["series"],
            ),
            partial(write_analysis, history_df, layout, out, parts),
        )
    is_complete = all_not_null([*KINDS, *FEATURES])
    coverage_df = features_df.groupBy(*SERIES).agg(
        count("*").alias("n_periods"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        count_if(is_complete).alias("n_complete"),
        F.min(when(is_complete, col("start_time"))).alias("complete_from"),
    )
    return null_safe_join(
        coverage_df,
        findings_df.select(
            *SERIES, "mean_delta_pct", "n_anomalies", "rho_actual_forecast"
        ),
        SERIES,
    )


def write_analysis(
    history: DataFrame, layout: Layout, out: Outputs, parts: Parts = ()
) -> DataFrame:
    """Write all analysis tables for a wide table and return the key findings per series.

    If `parts` from `arranged_once` are provided, they are read instead of `history`.
    """
    parts = parts or [(history, layout)]
    (rank_tests_df, mean_tests_df, hourly_profile_df), anomalies_df, summary_df = (
        run_concurrently(
            out.spark,
            partial(_write_tests_and_profiles, parts, out),
            partial(_write_bands_and_anomalies, parts, layout, out),
            partial(_write_distributions, parts, out),
        )
    )
    return _summarize_findings(
        hourly_profile_df, summary_df, anomalies_df, mean_tests_df, rank_tests_df
    )


def series_preview(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest `n` periods of each series."""
    return first_rows(*read_history_with_layout(spark, data_dir), n)


def summary_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare actual and forecast on ten summary statistics, and write a report with rounded values."""
    return _write_summary(
        profiles.compare_summaries(*read_history_with_layout(spark, data_dir)),
        Outputs(spark, out_dir),
    )


def profile_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of actual and forecast by UTC hour, showing the morning ramp and evening peak."""
    return profiles.compute_profile(read_history(spark, data_dir), "hour_of_day").drop(
        "n_periods"
    )


def profile_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of actual and forecast by day of week (Monday = 0)."""
    return profiles.compute_profile(read_history(spark, data_dir), "dow").drop(
        "n_periods"
    )


def profile_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of actual and forecast by month, across all years."""
    return profiles.compute_profile(
        read_history(spark, data_dir), "month_of_year"
    ).drop("n_periods")


def hourly_profile_from_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly profile of actual and forecast directly from raw publications."""
    return profiles.compute_profile(
        revisions.resolve_and_pivot(read_publications(spark, data_dir)), "hour_of_day"
    )


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of actuals by series and month."""
    return profiles.percentiles_by_month(*read_history_with_layout(spark, data_dir))


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly percentiles of actuals, pooled across all areas."""
    actuals_df = profiles.actuals_by_month(read_history(spark, data_dir))
    return sketches.estimate_percentiles(
        actuals_df, ["series", "month_of_year"], profiles.MONTHLY_PERCENTILES
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' actuals into trend (one-day moving average), daily seasonality and residual."""
    return profiles.decompose(*read_history_with_layout(spark, data_dir))


def rolling_trend_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean and stddev of actual and forecast for each period."""
    return anomalies.add_bands(*read_history_with_layout(spark, data_dir)).select(
        *PERIOD, *BAND_COLUMNS
    )


def zscore_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.ANOMALY_ZSCORE
) -> DataFrame:
    """Return the periods whose actual is outside the forecast's seven-day z-score band, numbered in time order."""
    history_df, layout = read_history_with_layout(spark, data_dir)
    return anomalies.number_anomalies(
        anomalies.find_anomalies(history_df, layout, "forecast", threshold), layout
    )


def zscore_anomalies_own_baseline(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.ANOMALY_ZSCORE
) -> DataFrame:
    """Return the periods whose actual is outside the seven-day z-score band computed from the actuals."""
    anomalies_df = anomalies.find_anomalies(
        *read_history_with_layout(spark, data_dir), "actual", threshold
    )
    band_columns = [
        col(f"actual_{name}").alias(f"roll_{name}") for name in ("mean_7d", "std_7d")
    ]
    return anomalies_df.select(*PERIOD, "actual", *band_columns, "zscore_7d")


def anomaly_spells(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.ANOMALY_ZSCORE
) -> DataFrame:
    """Sessionize anomalies into spells, such as cold snaps, and compute the forecast error for each."""
    return anomalies.group_spells(
        anomalies.find_anomalies(
            *read_history_with_layout(spark, data_dir), "forecast", threshold
        )
    )


def segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add forecast error, calendar columns and segment flags to each period, as input for further tests."""
    return significance.add_error_context(read_history(spark, data_dir))


def welch_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run Welch's t-tests for differences in load and forecast error by day type, peak hours and season."""
    return _write_mean_tests(
        significance.compare_means(read_history(spark, data_dir)),
        Outputs(spark, out_dir),
    )


def spearman_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run Spearman correlation tests of forecast against actual, and of forecast error against time and load."""
    return _write_rank_tests(
        significance.correlate_ranks(*read_history_with_layout(spark, data_dir)),
        Outputs(spark, out_dir),
    )


def hypothesis_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text interpretation of the ten hypothesis tests for each series."""
    history_df, layout = read_history_with_layout(spark, data_dir)
    return significance.interpret_test_results(
        significance.compare_means(history_df),
        significance.correlate_ranks(history_df, layout),
    )


def approx_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five rank correlations, pooled across all areas, without ranking every row."""
    complete_df = read_history(spark, data_dir).dropna(subset=list(KINDS))
    pairs_df = significance.add_error_context(complete_df)
    return sketches.estimate_rank_correlation(
        pairs_df, ["series"], significance.RANK_TESTS, [*KINDS, "error"]
    )
