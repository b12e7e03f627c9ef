"""Test helpers for building small inputs and comparing results."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtide.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
P_VALUE_COLUMNS = ("p", "p_value", "ols_pvalue", "spearman_p")
HALF_HOUR = datetime.timedelta(minutes=30)


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[type_name] for name, type_name in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write an input table as Parquet and return the data directory to pass to a job."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), data_dir / f"{table_name}.parquet"
    )
    return str(data_dir)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SCHEMAS[table_name], rows))


def make_half_hourly_rows(
    actuals: Sequence, forecasts: Sequence | None = None, area: int = 1
) -> list[tuple]:
    """Build wide-table rows for one demand series starting on Monday 1 January 2024."""
    pairs = zip(actuals, actuals if forecasts is None else forecasts, strict=True)
    return [
        (area, "demand", parse_utc("2024-01-01") + i * HALF_HOUR, *pair)
        for i, pair in enumerate(pairs)
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with UTC timestamps and nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_pandas(result: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark or Arrow result to pandas with timezone-naive UTC timestamps. Return pandas input unchanged."""
    if isinstance(result, pd.DataFrame):
        return result
    return strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    ).to_pandas()


def assert_same_rows(result, expected, rtol: float = 1e-9, atol: float = 1e-7) -> None:
    """Assert that columns and rows match, ignoring order. P-values are compared with a relative tolerance only."""
    result, expected = to_pandas(result), to_pandas(expected)
    assert len(result) == len(expected)
    if not len(expected):
        return
    assert sorted(result.columns) == sorted(expected.columns)
    sort_columns = sorted(
        result.columns, key=lambda name: result[name].dtype.kind == "f"
    )
    result, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (result, expected)
    )
    for name in sort_columns:
        if result[name].dtype.kind == "f":
            tolerance = (
                {"rtol": 1e-5, "atol": 0}
                if name in P_VALUE_COLUMNS
                else {"rtol": rtol, "atol": atol}
            )
            np.testing.assert_allclose(
                result[name], expected[name].astype(float), err_msg=name, **tolerance
            )
        else:
            pd.testing.assert_series_equal(
                result[name], expected[name], check_dtype=False, check_exact=True
            )


def assert_no_nan(table: pa.Table) -> None:
    """Assert that all floats are finite or null. Uses Arrow because pandas cannot distinguish null from NaN."""
    for field in table.schema:
        if pa.types.is_floating(field.type):
            assert np.isfinite(
                table[field.name].drop_null().to_numpy()
            ).all(), field.name


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    actual = strip_timezones(result)
    expected = strip_timezones(run_sql(sql, data_dir))
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_no_nan(actual)
    assert_same_rows(actual, expected)
