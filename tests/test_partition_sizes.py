"""Tests that operators sorting periods scale their partition count with table size without changing results."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from gridtide.operators import revisions
from gridtide.operators.features import add_features
from gridtide.operators.layout import Layout
from gridtide.plans import features, incremental
from gridtide.sources.files import materialize
from gridtide.sources.stored_table import StoredTable
from gridtide.sources.tables import read_history
from tests.support import HALF_HOUR, parse_utc, collect_sorted_tuples, write_table

PARTITION_ROWS = 700
AREAS, PERIODS = 4, 750
# Early enough for a week of training rows before November, and late enough for periods after the append cutoff.
FIRST_START = parse_utc("2025-10-20")
SORTING_OPERATOR_PATTERN = r"- (?:Window|SortAggregate|SortMergeJoin|FlatMapGroupsInArrow).*\b(?:start_time|_period|actual)#"
UPSTREAM_SOURCE_PATTERN = r"(?=(?s:.*?)- ((?:Exchange|FileScan) .*))"


def small_partitions(spark):
    """Create a session with a small target partition size, where default shuffles use a single partition."""
    session = spark.newSession()
    session.conf.set("spark.gridtide.partitionRows", PARTITION_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def get_max_partition_rows(df: DataFrame) -> int:
    with_partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()
    return np.bincount(with_partition_ids["partition"].to_numpy()).max()


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write synthetic load data for eight series. Every actual is republished later, some with corrections."""
    rng = np.random.default_rng(0)
    history = []
    publications = []
    forecast_time = parse_utc("2025-10-01")
    revision_time = parse_utc("2025-11-11")
    for area in range(AREAS):
        for series in ("demand", "supply"):
            for i, (forecast, error) in enumerate(
                rng.normal([1000, 0], [100, 10], (PERIODS, 2))
            ):
                start = FIRST_START + i * HALF_HOUR
                actual = forecast + error
                history.append((area, series, start, actual, forecast))
                publications += [
                    (
                        area,
                        series,
                        "forecast",
                        forecast_time,
                        start,
                        forecast,
                        forecast_time,
                    ),
                    (
                        area,
                        series,
                        "actual",
                        start,
                        start,
                        actual + (i % 100 == 99),
                        start,
                    ),
                    (
                        area,
                        series,
                        "actual",
                        revision_time,
                        start,
                        actual,
                        revision_time,
                    ),
                ]
    data_dir = tmp_path_factory.mktemp("tables")
    write_table(data_dir, "publications", publications)
    return write_table(data_dir, "load_history", history)


@pytest.fixture(scope="module")
def runs(request, spark, tables):
    """Map each selected job to a future of (small-partition plans, small-partition result, default result)."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[writer._df.sparkSession].append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    def run_job(job):
        session = small_partitions(spark)
        result = materialize(job(session, tables)).toArrow()
        return "\n".join(plans[session]), result, job(spark, tables).toArrow()

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return {
            job: pool.submit(run_job, job)
            for job in (case.callspec.params["job"] for case in cases)
        }


@pytest.mark.parametrize(
    "area", ["id div 50", "0"], ids=["short_series", "one_long_series"]
)
def test_feature_partition_size_stays_bounded_as_table_grows(spark, area):
    for n_rows in (7_000, 28_000):
        wide_df = small_partitions(spark).sql(
            f"""SELECT {area} AS area_id, 'demand' AS series, timestamp_seconds(id * 1800) AS start_time,
                double(id % 97) AS actual, double(id % 89) AS forecast FROM range({n_rows})"""
        )
        assert (
            get_max_partition_rows(
                add_features(wide_df, Layout.measure(wide_df, task_rows=1_000))
            )
            < 4 * PARTITION_ROWS
        )


def test_skewed_period_is_preaggregated_and_other_periods_are_repartitioned(
    spark, capsys
):
    publications_df = small_partitions(spark).sql(
        """SELECT if(id < 20000, id div 2, NULL) AS area_id, 'demand' AS series, double(id) AS value_mw,
            'actual' AS kind, timestamp_seconds(0) AS start_time, timestamp_seconds(id) AS publish_time
        FROM range(40000)"""
    )
    wide_df = revisions.resolve_and_pivot(materialize(publications_df))
    wide_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert re.search(r"ENSURE_REQUIREMENTS.*\n.*partial_max", plan)
    assert collect_sorted_tuples(wide_df, "area_id", "actual") == [
        (None, 39_999),
        *((area, 2 * area + 1) for area in range(10_000)),
    ]


def test_small_append_is_repartitioned_based_on_context_size(spark, tables, tmp_path):
    session = small_partitions(spark)
    history_df = read_history(session, tables)
    table = StoredTable(session, str(tmp_path))
    is_last_period = col("start_time") == lit(FIRST_START + (PERIODS - 1) * HALF_HOUR)
    incremental.append_features(table, history_df.filter(~is_last_period))
    incremental.append_features(table, history_df.filter(is_last_period))
    appended_df = table.read_appends(after=1)
    assert appended_df.count() == 2 * AREAS
    assert appended_df.select(input_file_name()).distinct().count() > 1
