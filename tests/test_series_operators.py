"""Tests for ordering, rolling windows, ranks and features on single-task series and series split into blocks."""

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, when
from gridtide.operators import features, joins, ranks, significance, sketches
from gridtide.operators.layout import BUCKET, Layout
from gridtide.operators.ordering import (
    LENGTH,
    POSITION,
    is_train,
    add_row_positions,
    apply_row_windows,
    split_by_time,
    split_subsets,
)
from gridtide.operators.rolling import RollingSpec, add_rolling
from gridtide.sources.files import materialize
from tests.support import (
    HALF_HOUR,
    to_pandas,
    assert_same_rows,
    parse_utc,
    make_half_hourly_rows,
    collect_sorted_tuples,
    make_input_df,
)


@pytest.fixture(params=[None, 2], ids=["whole", "cut"])
def measured(spark, request):
    """Return a factory that builds a DataFrame and its layout from wide table rows."""

    def build_df_with_layout(rows):
        wide_df = make_input_df(spark, "load_history", rows)
        return wide_df, Layout.measure(wide_df, task_rows=request.param)

    return build_df_with_layout


def to_sorted_pandas(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(["area_id", "start_time"], ignore_index=True)


def test_only_series_over_row_limit_are_marked_long(spark):
    wide_df = make_input_df(
        spark,
        "load_history",
        make_half_hourly_rows([1.0] * 5) + make_half_hourly_rows([1.0] * 6, area=2),
    )
    assert Layout.measure(wide_df, task_rows=6).fits_tasks
    assert collect_sorted_tuples(Layout.measure(wide_df, task_rows=5).long_series) == [
        (2, "demand")
    ]


def test_window_partition_size_is_bounded_for_dense_long_series(spark):
    wide_df = spark.range(40_000).select(
        lit(1).alias("area_id"),
        lit("demand").alias("series"),
        timestamp_seconds("id").alias("start_time"),
    )
    layout = Layout.measure(wide_df, task_rows=8_000)

    def add_block_size(df, partition):
        return df.join(df.groupBy(*partition).count(), list(partition))

    block_sizes_df = apply_row_windows(wide_df, layout, add_block_size, before=100)
    assert block_sizes_df.agg(count("*"), F.max("count")).first() == (40_000, 1_100)


def test_skewed_timestamps_are_bucketed_by_row_count(spark):
    seconds = when(col("id") > 0, col("id") / 10 + 1e9).otherwise(0)
    wide_df = spark.range(40_000).select(
        lit(1).alias("area_id"), timestamp_seconds(seconds).alias("start_time")
    )
    bucket_sizes_df = (
        Layout.measure(wide_df, ["area_id"], task_rows=8_000)
        .with_buckets(wide_df)
        .groupBy(BUCKET)
        .count()
    )
    max_bucket_rows, n_buckets = bucket_sizes_df.agg(F.max("count"), count("*")).first()
    assert max_bucket_rows <= 8_000 and n_buckets < 400


def split_where_stored(wide, layout, valid_share, min_train):
    return split_subsets(
        materialize(add_row_positions(wide, layout)),
        layout,
        layout.keys,
        valid_share,
        min_train,
    )


def test_null_timestamps_are_numbered_last(measured):
    rows = [(1, "demand", None, 9.0, 9.0), *make_half_hourly_rows([1.0, 2.0, 3.0])]
    numbered_df = add_row_positions(*measured(rows))
    assert collect_sorted_tuples(numbered_df, POSITION, LENGTH, "actual") == [
        (0, 4, 1),
        (1, 4, 2),
        (2, 4, 3),
        (3, 4, 9),
    ]


@pytest.mark.parametrize(
    ("n", "valid_share", "min_train", "n_train"),
    [(10, 0.2, 0, 8), (90, 0.3, 0, 62), (1, 0.2, 0, 0), (1, 0.2, 1, 1)],
)
@pytest.mark.parametrize("split", [split_by_time, split_where_stored])
def test_earliest_rows_are_assigned_to_training_set(
    measured, split, n, valid_share, min_train, n_train
):
    split_df = split(
        *measured(make_half_hourly_rows([float(i) for i in range(n)])),
        valid_share,
        min_train,
    )
    assert collect_sorted_tuples(split_df.where(is_train()), "actual") == [
        (i,) for i in range(n_train)
    ]


@pytest.mark.parametrize(
    ("width", "min_values", "shift"), [(1, 1, 0), (5, 3, 0), (7, 1, 9)]
)
def test_rolling_stats_match_per_window_pandas_results(
    measured, width, min_values, shift
):
    rng = random.Random(width)
    values = [rng.choice([None, 0.1, 0.1, 0.1, rng.uniform(-5, 5)]) for _ in range(80)]
    values[30] = 1e12
    rolling_step = partial(
        add_rolling,
        frames=[RollingSpec("actual", "m", "s", shift)],
        width=width,
        min_values=min_values,
    )
    result = to_sorted_pandas(
        apply_row_windows(
            *measured(make_half_hourly_rows(values)),
            rolling_step,
            before=width + shift - 1,
        )
    )
    reference_windows = (
        pd.Series(values).shift(shift).rolling(width, min_periods=min_values)
    )
    np.testing.assert_allclose(
        result.m, reference_windows.apply(pd.Series.mean), rtol=1e-12
    )
    np.testing.assert_allclose(
        result.s, reference_windows.apply(pd.Series.std), rtol=1e-12, atol=1e-15
    )


def test_features_require_warmup_and_use_row_offsets(measured):
    result = to_sorted_pandas(
        features.add_features(
            *measured(
                make_half_hourly_rows([float(i) for i in range(500)], [0.0] * 500)
            )
        )
    )
    assert result.roll7d_same_time.first_valid_index() == 191
    assert list(result.roll7d_same_time[[191, 383, 384]]) == [71.5, 167.5, 168.5]
    assert list(
        result.loc[100, ["lag_1", "lag_48", "lag_96", "forecast_error_lag1"]]
    ) == [99, 52, 4, 52]


def test_gap_shifts_row_based_lags_but_not_time_based_lags(measured):
    rows = make_half_hourly_rows([float(i) for i in range(101)])
    del rows[60]
    wide_df, layout = measured(rows)
    assert (
        to_sorted_pandas(features.add_features(wide_df, layout)).lag_48.iloc[-1] == 51
    )
    time_based_features = to_sorted_pandas(
        features.add_same_time_features(wide_df, layout)
    ).iloc[-1]
    assert (time_based_features.lag_24h, time_based_features.row_lag_shifted) == (
        52,
        True,
    )


def test_features_do_not_leak_from_current_row_future_rows_or_other_series(measured):
    rng = random.Random(1)
    values = [rng.uniform(0, 9) for _ in range(500)]

    def compute_early_features(rows):
        wide_df, layout = measured(rows)
        features_df = apply_row_windows(
            wide_df, layout, features.all_features_step, features.REGIME_LOOKBACK_ROWS
        )
        return to_sorted_pandas(features_df).drop(columns=["actual", "forecast"])[:451]

    modified_rows = make_half_hourly_rows(
        values[:450] + [99.0] * 50
    ) + make_half_hourly_rows([7.0] * 300, area=2)
    pd.testing.assert_frame_equal(
        compute_early_features(modified_rows),
        compute_early_features(make_half_hourly_rows(values)),
        check_exact=True,
    )


def test_extend_features_rejects_backfilling_gap_in_stored_rows(measured):
    rows = make_half_hourly_rows([1.0] * 10)
    context = features.feature_context(*measured(rows[:3] + rows[4:6]))
    new_df, layout = measured([rows[3], *rows[6:]])
    with pytest.raises(PySparkException, match="earlier than stored"):
        features.extend_features(context, new_df, layout).collect()


def test_percentiles_interpolate(measured):
    wide_df, layout = measured(
        make_half_hourly_rows([8.0, 1.0, None, 4.0, 2.0])
        + make_half_hourly_rows([-3.0, 0.0, -1e-9, -3.0], area=2)
    )
    result = ranks.describe(
        wide_df.withColumn("value", col("actual")),
        layout,
        [],
        [0.05, 0.25, 0.5, 0.75, 0.95],
    )
    (_, n, area1_percentiles), (_, _, area2_percentiles) = collect_sorted_tuples(
        result, "area_id", "n", "percentiles"
    )
    assert (n, area1_percentiles) == (4, pytest.approx([1.15, 1.75, 3, 5, 7.4]))
    assert area2_percentiles == pytest.approx(
        np.percentile([-3.0, 0.0, -1e-9, -3.0], [5, 25, 50, 75, 95])
    )


def test_spearman_averages_tied_ranks_and_is_exact_for_edge_cases(measured):
    x = [1.0, 2.0, 3.0, 4.0, 5.0]
    y_by_area = [
        [5.0, 6.0, 7.0, 8.0, 7.0],
        [2.0] * 5,
        [9.0, 0.0, -1.0, -8.0, -9.0],
        [1.0, 2.0, 3.0, 2.0, 1.0],
    ]
    rows = [
        row
        for area, y in enumerate(y_by_area)
        for row in make_half_hourly_rows(x, y, area)
    ]
    result = ranks.spearman(*measured(rows), {"pair": ("actual", "forecast")})
    assert collect_sorted_tuples(result, "area_id", "rho") == [
        (0, pytest.approx(0.820783)),
        (1, None),
        (2, -1),
        (3, 0),
    ]


def test_welch_statistics_and_findings_match_worked_example(spark):
    peak = [1.0, 2.0, 3.0, 4.0, None]
    offpeak = [2.0, 4.0, 6.0, 8.0, 10.0]
    wide_df = make_input_df(
        spark, "load_history", make_half_hourly_rows(offpeak + [None] * 27 + peak)
    )
    welch_df = significance.compare_means(wide_df)
    row = welch_df.where("test_name like 'peak%'").first()
    assert (row.n1, row.n2, row.t, row.dof, row.p) == pytest.approx(
        (4, 5, -2.251436, 5.520788, 0.069134), abs=1e-6
    )
    findings_df = significance.interpret_test_results(
        welch_df, significance.correlate_ranks(wide_df, Layout.measure(wide_df))
    )
    findings_by_test = dict(collect_sorted_tuples(findings_df, "test_name", "finding"))
    assert len(findings_by_test) == 10
    assert (
        findings_by_test["peak_vs_offpeak (actual)"]
        == "not significant difference (p=6.91e-02)"
    )
    assert (
        findings_by_test["actual_vs_forecast"]
        == "positive correlation (rho=1.000, p=0.00e+00)"
    )
    assert findings_by_test["error_vs_hour"] == "too little data or no variation"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "on", [["area_id"], ["area_id", "series"]], ids=["by pool", "by series"]
)
def test_lookup_over_broadcast_threshold_matches_plain_join(
    spark, measured, monkeypatch, on, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    wide_df, layout = measured(
        make_half_hourly_rows([1.0] * 200)
        + make_half_hourly_rows([2.0], area=2)
        + make_half_hourly_rows([3.0], area=3)
    )
    lookup_df = spark.sql(
        "SELECT *, 'demand' series FROM VALUES (1L, 'a'), (3L, 'c') t(area_id, label)"
    )
    lookup_df = lookup_df.select(*on, "label")
    assert_same_rows(
        layout.attach_stored(wide_df, lookup_df, on, how),
        wide_df.join(lookup_df, on, how),
    )
    assert_same_rows(
        joins.lookup_join(wide_df, lookup_df, on, how), wide_df.join(lookup_df, on, how)
    )


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.sql(
        """SELECT id AS area_id, 'demand' AS series, 'actual' AS kind, timestamp_seconds(0) AS start_time,
        timestamp(NULL) AS publish_time FROM range(200000)"""
    )
    estimate = sketches.estimate_coverage(df.coalesce(1)).first()
    assert estimate.approx_periods == pytest.approx(200_000, rel=0.03)
    assert (
        sketches.estimate_coverage(df.union(df).repartition(5)).first()[4:]
        == estimate[4:]
    )


def test_estimated_rank_correlation_handles_heavy_ties_and_single_outlier(spark):
    rng = np.random.default_rng(0)
    x = np.where(rng.random(20_000) < 0.6, 0.0, rng.standard_cauchy(20_000))
    zeros_with_outlier = np.r_[np.zeros(19_999), 1.0]
    wide_df = make_input_df(
        spark,
        "load_history",
        make_half_hourly_rows(x, x + rng.normal(size=20_000))
        + make_half_hourly_rows(zeros_with_outlier, zeros_with_outlier, 2),
    )
    pairs = {"pair": ("actual", "forecast")}
    estimate_df = sketches.estimate_rank_correlation(
        wide_df, ["area_id", "series"], pairs, ["actual", "forecast"]
    )
    assert_same_rows(
        estimate_df, ranks.spearman(wide_df, Layout.measure(wide_df), pairs), atol=0.001
    )
