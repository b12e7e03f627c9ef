import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from gridtide.functions import clock
from gridtide.functions.cells import is_blank, parse_number, parse_time
from gridtide.functions.numeric import finite_or_null, relative_delta, round_half_even
from gridtide.functions.statistics import (
    correlation_p_value,
    error_metrics,
    sample_std,
    t_p_value,
)
from gridtide.models import least_squares
from tests.awkward_tables import BAD_NUMBER_CELLS, BAD_TIME_CELLS
from tests.support import parse_utc, collect_sorted_tuples


def evaluate_expression(spark, expression, type_name, values):
    """Evaluate the expression on a column `x` of the given values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"i int, x {type_name}")
    return [result for _, result in collect_sorted_tuples(df.select("i", expression))]


def test_parse_time_converts_supported_formats_to_utc(spark):
    cases = {
        "2024-06-01T00:30:00+01:00": parse_utc("2024-05-31T23:30"),
        "2024-06-01 00:30-03:30": parse_utc("2024-06-01T04:00"),
        "2024-01-01T00:30Z": parse_utc("2024-01-01T00:30"),
        " 2024-03-10 02:30 ": parse_utc("2024-03-10T02:30"),
        "2024-02-29": parse_utc("2024-02-29"),
        "2024-01-01T23:59:59.5": parse_utc("2024-01-01T23:59:59.500"),
    }
    assert evaluate_expression(spark, parse_time("x"), "string", cases) == list(
        cases.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_values = [
        *BAD_TIME_CELLS,
        "2023-02-29T00:00:00Z",
        "2024-01-01T10",
        "2024-01-01T00:00:60Z",
        "2024-01-01\n",
        "now",
    ]
    assert set(
        evaluate_expression(spark, parse_time("x"), "string", invalid_values)
    ) == {None}


def test_parse_number_accepts_only_finite_decimals(spark):
    assert evaluate_expression(
        spark, parse_number("x"), "string", ["1e3", " +12.5 ", "-.5", "7."]
    ) == [1000, 12.5, -0.5, 7]
    assert set(
        evaluate_expression(spark, parse_number("x"), "string", BAD_NUMBER_CELLS)
    ) == {None}


def test_is_blank_matches_null_empty_and_space_only_strings(spark):
    assert evaluate_expression(
        spark, is_blank("x"), "string", [None, "", "  ", "\t", "0"]
    ) == [True, True, True, False, False]


def test_nan_and_infinities_become_null(spark):
    assert evaluate_expression(
        spark, finite_or_null("x"), "double", [math.nan, math.inf, -math.inf, -1.5]
    ) == [None, None, None, -1.5]


def test_relative_delta_is_null_for_zero_baseline(spark):
    assert evaluate_expression(
        spark, relative_delta(lit(90.0), "x"), "double", [100.0, 0.0]
    ) == [-10.0, None]


def test_rounds_ties_to_even(spark):
    assert evaluate_expression(
        spark, round_half_even("x", 1), "double", [0.25, 0.75, -1.25]
    ) == [0.2, 0.8, -1.2]


def test_settlement_period_is_one_based_half_hour_index(spark):
    timestamps = [
        parse_utc(f"2024-01-01T{time}") for time in ("00:00", "00:29", "00:30", "23:30")
    ] + [parse_utc("1969-12-31T23:59:59.9")]
    assert evaluate_expression(
        spark,
        clock.settlement_columns("x")["settlement_period"],
        "timestamp",
        timestamps,
    ) == [1, 1, 2, 48, 48]


def test_periods_in_local_day_handles_dst_transitions(spark):
    days = [
        datetime.date(2024, 3, 31),
        datetime.date(2024, 10, 27),
        datetime.date(2024, 7, 1),
    ]
    assert evaluate_expression(
        spark, clock.periods_in_local_day("x", "Europe/London"), "date", days
    ) == [46, 50, 48]


def test_iso_utc_formats_with_second_precision(spark):
    assert evaluate_expression(
        spark, clock.iso_utc("x"), "timestamp", [parse_utc("2024-03-10T02:30:05.9")]
    ) == ["2024-03-10T02:30:05Z"]


def test_timestamp_literal_treats_naive_datetime_as_utc(spark):
    assert evaluate_expression(
        spark, clock.timestamp_literal(datetime.datetime(2024, 7, 1)), "int", [0]
    ) == [parse_utc("2024-07-01")]


def test_error_metrics(spark):
    errors_df = spark.createDataFrame([(3.0,), (-4.0,), (None,)], "x double")
    assert errors_df.agg(*error_metrics(col("x"))).first() == pytest.approx(
        (3.5, 3.535534)
    )


def test_sample_std_of_constant_is_exactly_zero_across_partitions(spark):
    assert (
        spark.range(0, 1003, numPartitions=7)
        .agg(sample_std(lit(30_000.1) + 0 * col("id")))
        .first()[0]
        == 0
    )


def test_t_probability_matches_known_p_values():
    assert least_squares.t_probability(1, 1) == pytest.approx(0.5, rel=1e-12)
    assert least_squares.t_probability(-2.228138852, 10) == pytest.approx(0.05)
    assert [least_squares.t_probability(t, 5_000) for t in (0, 60, math.inf)] == [
        1,
        0,
        0,
    ]


def test_t_p_value_matches_python_implementation(spark):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, 1.7, 1.8, -9.0, 36.0, 500.0)
        for dof in (1.0, 5.52, 300.0, 35_000.0, 2e6)
    ]
    spark_p_values = evaluate_expression(
        spark, t_p_value("x.t", "x.dof"), "struct<t: double, dof: double>", cases
    )
    assert spark_p_values == pytest.approx(
        [least_squares.t_probability(*case) for case in cases], rel=1e-7, abs=0
    )


def test_correlation_p_value_edge_cases(spark):
    assert evaluate_expression(
        spark, correlation_p_value("x", lit(5)), "double", [1.0, -1.0, 0.0, None]
    ) == [0, 0, 1, None]
