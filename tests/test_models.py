import math
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from gridtide.models import least_squares, linear
from gridtide.models.moments import GROUPS_PER_BATCH, Moments
from tests.support import assert_same_rows, write_table


def make_noisy_series(n=400, seed=0):
    rng = np.random.default_rng(seed)
    forecast = 30_000 + 2_000 * np.sin(np.arange(n) / 7) + rng.normal(0, 300, n)
    return 500 + 1.05 * forecast + rng.normal(0, 200, n), forecast


@settings(database=None, deadline=None)
@given(st.integers(0, 1_000), st.integers(1, 29))
def test_merged_partial_moments_match_full_moments(seed, split_index):
    matrix = np.random.default_rng(seed).normal(30_000, 1, (30, 3))
    merged = Moments.of(matrix[:split_index]) + Moments.of(matrix[split_index:])
    expected = Moments.of(matrix)
    np.testing.assert_allclose(merged.mean, expected.mean, rtol=1e-13)
    np.testing.assert_allclose(merged.scatter, expected.scatter, atol=1e-8)


@settings(database=None, deadline=None, derandomize=True)
@given(st.integers(0, 1_000), st.integers(1, 12))
def test_singular_and_underdetermined_fits_return_minimum_norm_solution(seed, n):
    rng = np.random.default_rng(seed)
    a, b, c = rng.integers(-50, 50, (3, n)).astype(float)
    x = np.column_stack([100 * a, b, a + b, np.full(n, 7.0), c])
    y = rng.normal(size=n)
    expected = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-12) @ (y - y.mean())
    np.testing.assert_allclose(
        least_squares.fit(Moments.of(np.column_stack([x, y]))).coefficients,
        expected,
        atol=1e-7,
    )


@pytest.mark.parametrize(
    ("third", "infinite"),
    [
        (lambda a: 2 * a, [False, True, False, True]),
        (lambda a: a + 1, [True, True, False, True]),
        (lambda a: 0 * a, [False, False, False, True]),
        (lambda a: 0 * a + 0.1, [True, False, False, True]),
    ],
    ids=["a multiple", "a shifted copy", "all zeros", "a constant"],
)
def test_vif_is_infinite_only_for_collinear_terms(third, infinite):
    a, b = np.random.default_rng(0).normal(5, 1, (2, 50))
    moments = Moments.of(np.column_stack([a, b, third(a)]))
    assert list(np.isinf(least_squares.variance_inflation(moments))) == infinite
    assert least_squares.condition_number(moments) == math.inf


def test_fits_all_groups_when_count_exceeds_batch_size(spark):
    n_groups = 3 * GROUPS_PER_BATCH
    df = spark.range(0, 12 * n_groups, numPartitions=2).selectExpr(
        f"id % {n_groups} AS g", f"id div {n_groups} AS x"
    )
    models = linear.fit_models(
        df.withColumn("actual", expr("g * x + 1")), ["g"], linear.Design(("x",))
    )
    expected = pd.DataFrame(
        {
            "g": range(n_groups),
            "n_train": 12,
            "intercept": 1.0,
            "coef_x": range(n_groups),
        }
    )
    assert_same_rows(models, expected)


@pytest.fixture
def encoded(spark):
    """Return all combinations of three hour and two weekday indices, plus nulls. `x` is null when the hour is null."""
    index_pairs = [(hour, dow) for hour in (None, 1, 2, 3) for dow in (None, 4, 5)]
    rows = [(0.5 if hour else None, hour, dow, 6) for hour, dow in index_pairs]
    return spark.createDataFrame(
        rows, "x double, hour_index int, dow_index int, width int"
    )


HOUR_DOW_DESIGN = linear.Design(("x",), {"hour": 24, "dow": 7})
