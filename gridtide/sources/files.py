"""Parquet and CSV readers and writers, and job output directories."""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide.columns import quote_column_names
from gridtide.operators.partitions import split_rows
from gridtide.session import unique_shared_path, clone_session
from gridtide.sources.filesystem import delete_dir_on_exit, exists, list_names

log = logging.getLogger(__name__)

# RFC 4180 quoting, no whitespace trimming and microsecond timestamps keep round trips lossless.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with a header as string columns. Mismatched part file headers fail instead of misaligning columns.

    Quoted fields may contain line breaks, so each file is read by a single task. Disable `multiline` for files
    known to have none, so that large files can be split.
    """
    return spark.read.options(
        **CSV_DIALECT, multiLine=multiline, enforceSchema=False
    ).csv(path)


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, scaling the number of input splits with the row count. Row groups are never split.

    Spark sizes splits by bytes, and period data compresses so well that one split can hold tens of millions of
    rows. A map task that writes to many shuffle partitions buffers its whole split in memory.
    """

    def scan(session: SparkSession) -> DataFrame:
        return (
            session.read if schema is None else session.read.schema(schema)
        ).parquet(*paths)

    df = scan(spark)
    rows_per_split = split_rows(df)
    parallelism = spark.sparkContext.defaultParallelism
    # Every core gets a split anyway, so skip the count if the table is small even assuming one byte per row.
    n_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if (
        n_bytes <= rows_per_split * parallelism
        or (n_splits := math.ceil(df.count() / rows_per_split)) <= parallelism
    ):
        return df
    # A scan uses the split settings of the session that created it, and a union keeps its left side's session.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(n_splits),
        "spark.sql.files.openCostInBytes": "0",
    }
    return df.limit(0).union(scan(clone_session(spark, split_settings)))


def read_parquet_or_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `<name>.parquet`, falling back to `<name>.csv` in the same directory."""
    if exists(spark, path):
        return read_parquet(spark, path)
    csv_path = f"{path.removesuffix('.parquet')}.csv"
    if exists(spark, csv_path):
        return read_csv(spark, csv_path)
    raise FileNotFoundError(f"No table at {path} or {csv_path}")


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the whole table, even if the session uses dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps don't recompute it."""
    overwrite_parquet(df, path, partition_by)
    if partition_by and not any(
        "=" in name for name in list_names(df.sparkSession, path)
    ):
        # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
        df.limit(0).write.mode("overwrite").parquet(path)
    return _read_back(df, path).select(*quote_column_names(df.columns))


def _read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the stored copy of `df`, sizing input splits by row count if it has a `start_time` column."""
    if "start_time" in df.columns:
        return read_parquet(df.sparkSession, path, schema=df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def write_both_formats(df: DataFrame, stem: str) -> DataFrame:
    """Overwrite `<stem>.parquet` and `<stem>.csv`, and return the Parquet copy."""
    stored = write_parquet(df, f"{stem}.parquet")
    write_csv(stored, f"{stem}.csv")
    return stored


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Truncate the lineage of `df` by staging it as Parquet in the shared directory.

    The table survives executor loss and is deleted when the application exits. Its size is known, so Spark
    broadcasts it only if it is small, and can split skewed join partitions. `options` are passed to the Parquet writer.
    """
    staging_dir = unique_shared_path(df.sparkSession, "stage")
    df.write.options(**(options or {})).parquet(staging_dir)
    delete_dir_on_exit(df.sparkSession, staging_dir)
    return _read_back(df, staging_dir)


class Outputs:
    """A job's output directory. Defaults to a unique path under the cluster's shared directory.

    Every write overwrites, so rerunning an interrupted job is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else unique_shared_path(spark, "run")
        )
        log.info("Writing outputs to %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table_path(self, name: str) -> str:
        return self.path(f"{name}.parquet")

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `<name>.parquet` and return the stored table."""
        return write_parquet(df, self.table_path(name), partition_by)

    def series_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table partitioned by series, with each file sorted by area and start time."""
        return self.table(
            name, df.sortWithinPartitions("series", "area_id", "start_time"), ["series"]
        )

    def csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(f"{name}.csv"))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report to `reports/<name>.csv`."""
        self.csv(f"reports/{name}", df)
