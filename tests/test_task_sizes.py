"""Test that writes, model fits and joins keep task size bounded as the table grows, without changing results."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, explode, lit, nullifzero

from gridtide.columns import SERIES
from gridtide.operators import joins
from gridtide.operators.layout import Layout
from gridtide.plans import features
from gridtide.sources.tables import table_path
from tests.support import assert_same_rows
from tests.test_partition_sizes import get_max_partition_rows, small_partitions
from tests.test_split_sizes import SPLIT_ROWS


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def load(session, n_rows: int, n_periods: int) -> DataFrame:
    """Generate synthetic load series of `n_periods` periods each, starting ten days before month end."""
    return session.sql(
        f"""SELECT id div {2 * n_periods} AS area_id, if(id div {n_periods} % 2 = 0, 'demand', 'supply') AS series,
            timestamp_seconds((1008 + id % {n_periods}) * 1800) AS start_time,
            double(1000 + hash(id) % 100 + hash(-id) % 10) AS actual, double(1000 + hash(id) % 100) AS forecast
        FROM range({n_rows})"""
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    wide_df = load(spark, 30_000, 750)
    wide_df.write.parquet(table_path(tables_dir, "load_history"))
    wide_df.unpivot(
        ["area_id", "series", "start_time"], ["actual", "forecast"], "kind", "value_mw"
    ).selectExpr(
        "*",
        "timestamp_seconds(0) AS publish_time",
        "timestamp_seconds(0) AS fetched_at",
    ).write.parquet(
        table_path(tables_dir, "publications")
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def run(spark, tables):
    """Provide a memoized job runner (small partitions, no broadcasts) that returns written tables and `result`."""
    outputs_by_job = {}
    original_write = DataFrameWriter.parquet

    def run_job(job) -> dict[str, DataFrame]:
        outputs = {}

        def capture_write(writer, path):
            outputs[path.rpartition("/")[2]] = writer._df
            original_write(writer, path)

        if job not in outputs_by_job:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(DataFrameWriter, "parquet", capture_write)
                patch.setattr(joins, "BROADCAST_ROWS", 0)
                outputs["result"] = job(small_partitions(spark), tables)
            outputs_by_job[job] = outputs
        return outputs_by_job[job]

    return run_job


def assert_periods_repartitioned_by_num(*tables: DataFrame) -> None:
    plans = "\n".join(
        df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in tables
    )
    shuffles = re.findall(r"\) Exchange\nInput .*\bactual#.*\nArguments: (.*)", plans)
    assert "ShuffledHashJoin" in plans
    assert (
        shuffles
        and [shuffle for shuffle in shuffles if "REPARTITION_BY_NUM" not in shuffle]
        == []
    )


@pytest.mark.parametrize(
    "task_rows", [1_000, 60], ids=["short_series", "one_long_series"]
)
def test_join_partition_size_stays_bounded_as_table_grows(spark, task_rows):
    for n_rows in (3 * SPLIT_ROWS, 24 * SPLIT_ROWS):
        session = small_partitions(spark)
        wide_df = load(session, n_rows, 50).union(load(session, 50, 50))
        joined_df = Layout.measure(wide_df, task_rows=task_rows).attach(
            wide_df, wide_df.groupBy(*SERIES).count()
        )
        assert get_max_partition_rows(joined_df) < 2 * SPLIT_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_hash_join_handles_null_duplicate_and_unmatched_keys(spark, how):
    wide_df = load(small_partitions(spark), 1_000, 50).withColumn(
        "area_id", nullifzero("area_id")
    )
    lookup_df = (
        wide_df.filter("area_id IS DISTINCT FROM 3")
        .select(col("area_id").cast("int"), "series")
        .distinct()
    )
    lookup_df = lookup_df.withColumn("copy", explode(lit([1, 2])))
    joined_df = joins.hash_join(wide_df, lookup_df, SERIES, how, 3 * SPLIT_ROWS)
    expected_df = joins.null_safe_join(wide_df, lookup_df, SERIES, how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)
