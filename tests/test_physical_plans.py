"""Tests for the physical plan properties that scalability depends on."""

import datetime
import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from gridtide.operators import significance
from gridtide.plans import accuracy, analysis, features, ingest, quality, resolve
from gridtide.plans.inputs import read_history_with_layout
from gridtide.sources.files import Outputs


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job, session=spark) -> str:
        job(session, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.local_settlement_periods, 0),
        (ingest.backfill_manifest, 0),
        (resolve.clean_latest_publications, 1),
        (resolve.wide_as_published, 1),
        (resolve.actual_supply_totals, 3),
        (resolve.zone_forecast_totals, 3),
        (resolve.partial_fuel_revisions, 4),
        (analysis.profile_hour, 1),
        (analysis.monthly_percentiles, 1),
        (analysis.rolling_trend_volatility, 1),
        (analysis.zscore_anomalies, 1),
        (analysis.anomaly_spells, 1),
        (analysis.hourly_profile_from_revisions, 2),
        (accuracy.smoothed_forecast, 1),
        (features.volatility_regime_features, 1),
        (features.same_time_features, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_runs_in_jvm(plan_of, job, shuffles):
    plan = plan_of(job)
    assert extract_operators(plan).count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_write_analysis_scans_input_four_times(spark, awkward, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    history_df, layout = read_history_with_layout(spark, awkward)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    analysis.write_analysis(history_df, layout, Outputs(spark, str(tmp_path)))
    assert len(re.findall("FileScan .*awkward", "\n".join(plans))) == 4


def test_rank_correlation_sorts_periods_by_only_three_measures(plan_of):
    plan = plan_of(
        lambda spark, data_dir: significance.correlate_ranks(
            *read_history_with_layout(spark, data_dir)
        )
    )
    sort_inputs = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", plan)
    assert (
        sum("hour" in columns and "weight" not in columns for columns in sort_inputs)
        == 3
    )


def test_revisions_are_preaggregated_before_shuffle(plan_of):
    operators = extract_operators(plan_of(resolve.clean_latest_publications))
    assert any(
        operator.endswith("Aggregate")
        for operator in operators[: operators.index("Exchange")]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(resolve.day_ahead_forecasts)
    assert re.search(r"PushedFilters: .*EqualTo\(kind,forecast\)", plan)
    assert "fetched_at" not in plan


def test_date_range_is_pushed_down_to_payload_scan(plan_of):
    date_range = {
        "first_day": datetime.date(2024, 1, 2),
        "last_day": datetime.date(2024, 1, 3),
    }
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(partial(ingest.feed_actual_supply, **date_range))
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(request_day,2024-01-02)" in filters
        for filters in pushed_filters
    )
    assert all(
        "LessThanOrEqual(request_day,2024-01-03)" in filters
        for filters in pushed_filters
    )


def test_skewed_period_triggers_adaptive_skew_join(spark, tmp_path, capsys):
    session = spark.newSession()
    # Simulate a large dataset with many map tasks and low partition size thresholds.
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.sql(
        """SELECT if(id % 3 = 0, 0, id div 4) AS area_id, 'demand' AS series, double(id) AS value_mw,
            if(id % 4 = 0, 'actual', 'forecast') AS kind, timestamp_seconds(0) AS start_time,
            timestamp_millis(-id) AS publish_time, timestamp_seconds(0) AS fetched_at
        FROM range(90000)"""
    ).write.parquet(str(tmp_path / "publications.parquet"))
    result = accuracy.error_by_lead_time(session, str(tmp_path))
    result.collect()
    result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_filters_do_not_reparse_json_payloads(plan_of):
    assert not re.search(
        r"Condition : .*from_json", plan_of(accuracy.demand_definition_gap)
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.rolling_trend_volatility,
        features.same_time_features,
        accuracy.baseline_metrics,
    ],
)
def test_only_short_series_are_partitioned_by_series_key_alone(
    plan_of, tiny_tasks, job
):
    series_shuffle_pattern = r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(area_id#\w+, series#\w+, \d+\)"
    plan = plan_of(job, tiny_tasks)
    full_series_shuffles = [
        columns
        for columns in re.findall(series_shuffle_pattern, plan)
        if "start_time" in columns
    ]
    assert len(full_series_shuffles) == plan.count("Join type: LeftAnti") == 1
    assert (
        plan.index("Join type: LeftAnti")
        < re.search(series_shuffle_pattern, plan).start()
        < plan.index("Join type: LeftSemi")
    )
