"""Input table schemas, and readers that coerce loosely typed files to them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import NumericType, StructField, TimestampType

from gridtide.columns import FEED, KINDS, quote_column_names, require_columns
from gridtide.functions.cells import parse_number, parse_time
from gridtide.functions.numeric import finite_or_null
from gridtide.sources.files import read_parquet_or_csv, write_parquet
from gridtide.sources.filesystem import exists, list_names

Schema = Mapping[str, str]

_SERIES = {"area_id": "bigint", "series": "string"}
_FEED = {**_SERIES, "kind": "string"}
_TIMES = {"publish_time": "timestamp", "start_time": "timestamp"}

COMBINED: Schema = {**_FEED, **_TIMES, "value_mw": "double"}
WIDE: Schema = {
    **_SERIES,
    "start_time": "timestamp",
    "actual": "double",
    "forecast": "double",
}

SCHEMAS: Mapping[str, Schema] = {
    "publications": {**COMBINED, "fetched_at": "timestamp"},
    "load_history": WIDE,
    "feed_payloads": {
        "payload_id": "bigint",
        **_FEED,
        "request_day": "date",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "feed_csv_rows": {
        **_FEED,
        "publish_time": "string",
        "start_time": "string",
        "value_mw": "string",
    },
    "fuel_outturns": {
        "area_id": "bigint",
        "fuel_type": "string",
        **_TIMES,
        "generation_mw": "double",
    },
    "zone_forecasts": {
        **_SERIES,
        "zone_code": "string",
        **_TIMES,
        "value_mw": "double",
    },
    "backfill_requests": {
        "request_id": "bigint",
        "area_id": "bigint",
        "today_utc": "date",
        "days_back": "int",
    },
}

# Maps column names in raw data service exports to their standard names.
SERVICE_COLUMN_MAPPING = {
    "publishTime": "publish_time",
    "startTime": "start_time",
    "value": "value_mw",
}
DEFAULT_AREA_ID = 0
DEFAULT_SERIES = "demand"


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in schema.items())


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename data service columns to their standard names and default `area_id` to 0 for single-area files."""
    existing_columns = set(df.columns)
    renamed_df = df.withColumnsRenamed(
        {
            old: new
            for old, new in SERVICE_COLUMN_MAPPING.items()
            if new not in existing_columns
        }
    )
    return (
        renamed_df
        if "area_id" in existing_columns
        else renamed_df.withColumn("area_id", lit(DEFAULT_AREA_ID).cast("string"))
    )


def coerce_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to the schema's types, keeping any extra columns at the end.

    No rows are dropped: missing columns, unparseable values, NaN and infinities all become null.
    """
    fields = {field.name: field for field in df.schema}
    typed_columns = [
        _cast_field(fields.get(name), type_name).alias(name)
        for name, type_name in schema.items()
    ]
    return df.select(
        *typed_columns,
        *quote_column_names(name for name in fields if name not in schema),
    )


def _cast_field(field: StructField | None, type_name: str) -> Column:
    if field is None:
        return lit(None).cast(type_name)
    column = col(field.name)
    if type_name == "timestamp":
        return (
            column
            if isinstance(field.dataType, TimestampType)
            else parse_time(column.cast("string"))
        )
    if type_name == "double":
        is_numeric = isinstance(field.dataType, NumericType)
        return (
            finite_or_null(column.cast("double"))
            if is_numeric
            else parse_number(column.cast("string"))
        )
    return column.try_cast(type_name)


def load(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read Parquet or its sibling CSV and coerce it to `schema`. All schema columns are required by default."""
    df = standardize_columns(read_parquet_or_csv(spark, path))
    require_columns(df, schema if required is None else required, path)
    return coerce_to_schema(df, schema)


def load_combined(spark: SparkSession, path: str) -> DataFrame:
    """Load the combined table of all publications across feeds."""
    return load(spark, path, COMBINED, required=[*FEED, "value_mw"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, table_path(data_dir, name), SCHEMAS[name])


def read_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `publications` landing table."""
    return read_table(spark, data_dir, "publications").select(*SCHEMAS["publications"])


def load_wide(
    spark: SparkSession, path: str, series: str = DEFAULT_SERIES
) -> DataFrame:
    """Load a wide table. Only start time, actual and forecast are required; the series column defaults to `series`."""
    df = standardize_columns(read_parquet_or_csv(spark, path))
    require_columns(df, ["start_time", *KINDS], path)
    return coerce_to_schema(
        df if "series" in df.columns else df.withColumn("series", lit(series)), WIDE
    )


def read_history(
    spark: SparkSession, data_dir: str, series: str = DEFAULT_SERIES
) -> DataFrame:
    """Read the wide history table: one row per series and period, with its actual and forecast.

    Falls back to the `wide` table when `data_dir` is the output of a data preparation job.
    """
    names = list_names(spark, data_dir)
    use_wide_table = "wide.parquet" in names and not any(
        name.startswith("load_history.") for name in names
    )
    return load_wide(
        spark,
        table_path(data_dir, "wide" if use_wide_table else "load_history"),
        series,
    )


def read_wide_files(
    spark: SparkSession, data_dir: str, series: Sequence[str]
) -> DataFrame:
    """Read `<series>_wide.parquet`, or else `<series>_wide.csv`, for each series. A missing one fails.

    Each is the file of a sole area, or a folder with files under `area_id=…`.
    """
    dfs = [
        load_wide(spark, table_path(data_dir, f"{name}_wide"), name).select(*WIDE)
        for name in series
    ]
    return reduce(DataFrame.unionByName, dfs)


def write_wide_files(wide_df: DataFrame, out_dir: str, series: Sequence[str]) -> None:
    """Export a wide table for `read_wide_files`, in files that hold only `startTime`, `actual` and `forecast`."""
    for name in series:
        series_df = wide_df.filter(col("series") == name).select(
            "area_id", col("start_time").alias("startTime"), *KINDS
        )
        write_parquet(
            series_df.hint("rebalance", "area_id"),
            table_path(out_dir, f"{name}_wide"),
            ["area_id"],
        )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored responses from the `responses` directory of JSON files, falling back to the `feed_payloads` table.

    The table is repartitioned because payloads compress so well that split size is a poor proxy for parsing cost.
    """
    responses_dir = f"{data_dir}/responses"
    if exists(spark, responses_dir):
        return read_response_files(spark, responses_dir)
    return read_table(spark, data_dir, "feed_payloads").repartition("payload_id")


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one response per file into the `feed_payloads` schema.

    Expects Hive-style partitioning by `area_id`, `series`, `kind` and `request_day`.
    """
    responses_df = spark.read.text(root, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("payload_id"),
        *FEED,
        "request_day",
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )
    return coerce_to_schema(responses_df, SCHEMAS["feed_payloads"])
