"""Compare the statistical and ML jobs with brute-force computations on row-level data."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from gridtide.operators.features import FEATURES
from gridtide.plans import (
    accuracy,
    accuracy_sql,
    analysis,
    analysis_sql,
    quality,
    quality_sql,
)
from gridtide.plans.features_sql import ENGINEER_FEATURES, VOLATILITY_REGIME_FEATURES
from gridtide.plans.ingest_sql import BACKFILL_FEEDS
from gridtide.plans.shared_sql import DAY_AHEAD_WIDE, wide
from gridtide.sources.files import read_csv
from tests import brute_force
from tests.brute_force import KEYS
from tests.support import (
    to_pandas,
    assert_no_nan,
    assert_same_rows,
    run_sql,
    write_table,
)

PERIOD_KEYS = [*KEYS, "start_time"]
PREDICTION_COLUMNS = [*PERIOD_KEYS, "actual", "pred_linreg", "pred_baseline"]
REGRESSION_TERMS = ["forecast", *FEATURES]

DAY_AHEAD_PERIODS_SQL = f"WITH {DAY_AHEAD_WIDE} SELECT * FROM day_ahead_wide"
BACKFILLED_PERIODS_SQL = f"WITH feeds AS ({BACKFILL_FEEDS}) {wide('feeds')}"


@cache
def engineered(data_dir: str, periods: str | None = None) -> pd.DataFrame:
    sql = (
        f"WITH load_history AS ({periods}) SELECT * FROM ({ENGINEER_FEATURES})"
        if periods
        else ENGINEER_FEATURES
    )
    return to_pandas(run_sql(sql, data_dir))


@cache
def selection(data_dir: str) -> pd.DataFrame:
    return brute_force.screen_candidates(
        engineered(data_dir), ["forecast"], FEATURES, greedy=True
    )


def assert_matches_reference(result, expected) -> None:
    table = result.toArrow()
    assert_no_nan(table)
    assert_same_rows(table, pd.DataFrame(expected), rtol=1e-6, atol=1e-6)


def test_welch_tests(spark, data_dir):
    expected = to_pandas(run_sql(analysis_sql.WELCH_STATISTICS, data_dir))
    expected["p"] = list(map(brute_force.two_sided, expected.t, expected.dof))
    labels = ["VERY significant", "significant"]
    expected["label"] = np.select(
        [expected.p < 0.001, expected.p < 0.05], labels, "not significant"
    )
    assert_matches_reference(analysis.welch_tests(spark, data_dir), expected)


def test_spearman_tests(spark, data_dir):
    expected = to_pandas(run_sql(analysis_sql.RANK_CORRELATIONS, data_dir))
    expected["p"] = list(map(brute_force.correlation_p, expected.rho, expected.n))
    expected["direction"] = np.where(expected.rho > 1e-15, "positive", "negative")
    assert_matches_reference(analysis.spearman_tests(spark, data_dir), expected)


def iter_training_sets(data_dir: str):
    for key, series_df in brute_force.iter_series(engineered(data_dir).dropna()):
        yield key, brute_force.split(series_df, min_train=1)[0]


def test_hypothesis_findings(spark, data_dir):
    expected = []
    for row in to_pandas(run_sql(analysis_sql.WELCH_STATISTICS, data_dir)).itertuples():
        p = brute_force.two_sided(row.t, row.dof)
        first_word = (
            "too"
            if np.isnan(p)
            else "VERY" if p < 0.001 else "significant" if p < 0.05 else "not"
        )
        expected.append((row.area_id, row.series, "welch", row.test_name, first_word))
    for row in to_pandas(
        run_sql(analysis_sql.RANK_CORRELATIONS, data_dir)
    ).itertuples():
        first_word = (
            "too"
            if np.isnan(row.rho)
            else "positive" if row.rho > 1e-15 else "negative"
        )
        expected.append(
            (row.area_id, row.series, "spearman", row.test_name, first_word)
        )
    findings = analysis.hypothesis_findings(spark, data_dir).collect()
    assert sorted((*row[:4], row.finding.split()[0]) for row in findings) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("job", "values_sql", "shares"),
    [
        (
            analysis.approx_monthly_percentiles,
            analysis_sql.POOLED_MONTHLY_ACTUALS,
            [0.05, 0.5, 0.95],
        ),
        (
            accuracy.approx_error_percentiles,
            accuracy_sql.POOLED_HOURLY_ERRORS,
            [0.5, 0.95, 0.99],
        ),
    ],
    ids=["monthly actuals", "hourly errors"],
)
def test_approx_percentile_rank_error_is_within_half_a_percent(
    spark, data_dir, job, values_sql, shares
):
    result = to_pandas(job(spark, data_dir))
    values = to_pandas(run_sql(values_sql, data_dir))
    sorted_groups = {
        key: np.sort(group.value)
        for key, group in values.groupby(list(result.columns[:2]))
    }
    assert len(result) == len(sorted_groups)
    for series, time_bucket, n, *estimates in result.itertuples(index=False):
        group = sorted_groups[series, time_bucket]
        assert n == len(group)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(shares, estimates, strict=True):
            min_rank, max_rank = np.clip(
                [np.floor((quantile - 0.005) * n), np.ceil((quantile + 0.005) * n) + 1],
                1,
                n,
            ).astype(int)
            assert group[min_rank - 1] <= estimate <= group[max_rank - 1]


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    result = quality.approx_feed_coverage(spark, data_dir)
    exact = to_pandas(run_sql(quality_sql.EXACT_FEED_COVERAGE, data_dir))
    merged_df = to_pandas(result).merge(
        exact, how="outer", on=["series", "kind", "month_start", "n_rows"]
    )
    np.testing.assert_allclose(
        merged_df[["approx_periods", "approx_versions"]],
        merged_df[["periods", "versions"]],
        rtol=0.05,
    )


def test_approx_rank_correlation_is_within_tolerance(spark, data_dir):
    exact = run_sql(analysis_sql.POOLED_RANK_CORRELATIONS, data_dir)
    assert_same_rows(
        analysis.approx_rank_correlation(spark, data_dir), exact, rtol=0, atol=0.01
    )
