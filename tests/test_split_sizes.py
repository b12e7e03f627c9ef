"""Test that the row count per input split is bounded regardless of the file compression ratio."""

import pytest
from pyspark.sql import DataFrame

from gridtide.sources.files import materialize, write_parquet
from gridtide.sources.stored_table import StoredTable
from gridtide.sources.tables import read_history, read_publications, table_path
from tests.support import assert_same_rows
from tests.test_partition_sizes import (
    PARTITION_ROWS,
    get_max_partition_rows,
    small_partitions,
)

SPLIT_ROWS = 8 * PARTITION_ROWS


@pytest.fixture
def session(spark):
    """Return a session that writes small row groups and, by default, reads a whole table in one task."""
    session = small_partitions(spark)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("parquet.block.size", 8_192)
    return session


def make_synthetic_load_df(session, splits_per_core: int = 2) -> DataFrame:
    """Generate synthetic load data for many short series."""
    n_rows = splits_per_core * session.sparkContext.defaultParallelism * SPLIT_ROWS
    return session.sql(
        f"""SELECT id div 50 AS area_id, 'demand' AS series, timestamp_seconds(id * 1800) AS start_time,
            double(nullif(id % 97, 0)) AS actual, double(id % 89) AS forecast FROM range(0, {n_rows}, 1, 1)"""
    )


def assert_round_trip_in_small_splits(
    actual_df: DataFrame, expected_df: DataFrame
) -> None:
    assert get_max_partition_rows(actual_df) < 2 * SPLIT_ROWS
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("splits_per_core", [2, 6])
def test_history_split_size_stays_bounded_as_table_grows(
    session, tmp_path, splits_per_core
):
    wide_df = make_synthetic_load_df(session, splits_per_core)
    wide_df.write.parquet(table_path(tmp_path, "load_history"))
    assert_round_trip_in_small_splits(read_history(session, str(tmp_path)), wide_df)


def test_intermediate_and_output_tables_are_read_in_small_splits(session, tmp_path):
    wide_df = make_synthetic_load_df(session)
    assert_round_trip_in_small_splits(materialize(wide_df), wide_df)
    assert_round_trip_in_small_splits(
        write_parquet(wide_df, str(tmp_path), ["series"]), wide_df
    )


def test_small_splits_preserve_session_config_and_predicate_pushdown(
    session, tmp_path, capsys
):
    make_synthetic_load_df(session).write.parquet(table_path(tmp_path, "load_history"))
    session.conf.set("spark.sql.parquet.enableVectorizedReader", False)
    original_conf = session.conf.getAll
    history_df = read_history(session, str(tmp_path))
    history_df.filter("area_id = 3").select("area_id").distinct().explain("formatted")
    plan = capsys.readouterr().out
    assert history_df.sparkSession is session and session.conf.getAll == original_conf
    assert "Batched: false" in plan and ", 1), ENSURE_REQUIREMENTS" in plan
    assert (
        "EqualTo(area_id,3)" in plan and "forecast" not in plan and "Union" not in plan
    )


def test_stored_table_is_read_in_small_splits(session, tmp_path):
    wide_df = make_synthetic_load_df(session)
    table = StoredTable(session, str(tmp_path))
    table.append(wide_df)
    table.append(wide_df)
    assert_round_trip_in_small_splits(table.read(), wide_df.union(wide_df))


def test_publications_are_read_in_small_splits(session, tmp_path):
    timestamp_exprs = [
        f"start_time AS {name}" for name in ("publish_time", "start_time", "fetched_at")
    ]
    publications_df = make_synthetic_load_df(session).selectExpr(
        "area_id", "series", "'actual' AS kind", "actual AS value_mw", *timestamp_exprs
    )
    publications_df.write.parquet(table_path(tmp_path, "publications"))
    assert_round_trip_in_small_splits(
        read_publications(session, str(tmp_path)), publications_df
    )
