"""Stream files from a landing directory, and replay archived tables as file streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile, when
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.clock import HOUR, interval_index
from gridtide.sources.files import overwrite_parquet
from gridtide.sources.filesystem import exists, list_names, move
from gridtide.sources.tables import Schema, coerce_to_schema, schema_to_ddl

REPLAY_BATCHES = 3

Sink = Callable[[DataFrame, int], None]
"""Takes a micro-batch and its id."""


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    sink: Sink,
    checkpoint_dir: str,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Stream new Parquet files from `landing_dir` to `sink`, resuming from `checkpoint_dir`.

    `every` is the trigger interval, such as "30 minutes". If omitted, the query processes available files and stops.
    `options` are passed to the file source, for example `maxFilesPerTrigger`.
    Batch IDs come from the checkpoint, so retain it for as long as the sink's tables.
    """
    stream_df = (
        spark.readStream.schema(schema_to_ddl(schema))
        .options(recursiveFileLookup=True, **options)
        .parquet(landing_dir)
    )
    writer = (
        coerce_to_schema(stream_df, schema)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    archive_df: DataFrame,
    schema: Schema,
    arrival_column: str,
    sink: Sink,
    work_dir: str,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay an archive to `sink` in roughly equal batches, ordered by `arrival_column`.

    The stream stops after each batch and restarts from its checkpoint for the next. To resume an
    interrupted replay, pass the same `work_dir`.
    """
    spark = archive_df.sparkSession
    staging_dir = f"{work_dir}/staging"
    landing_dir = f"{work_dir}/landing"
    if not exists(spark, landing_dir):
        batched_df = archive_df.select(
            *schema,
            _assign_batch_number(archive_df, arrival_column, batches).alias("delivery"),
        )
        overwrite_parquet(batched_df, staging_dir, ["delivery"])
        if not _list_staged_batches(spark, staging_dir):
            overwrite_parquet(
                archive_df.select(*schema).limit(0), f"{staging_dir}/delivery=0"
            )
    else:
        start_file_stream(
            spark, landing_dir, schema, sink, f"{work_dir}/checkpoint"
        ).awaitTermination()
    for batch_number in _list_staged_batches(spark, staging_dir):
        move(
            spark,
            f"{staging_dir}/delivery={batch_number}",
            f"{landing_dir}/{batch_number}",
        )
        start_file_stream(
            spark, landing_dir, schema, sink, f"{work_dir}/checkpoint"
        ).awaitTermination()


def _list_staged_batches(spark: SparkSession, staging_dir: str) -> list[int]:
    return sorted(
        int(name.partition("=")[2])
        for name in list_names(spark, staging_dir)
        if name.startswith("delivery=")
    )


def _assign_batch_number(
    archive_df: DataFrame, arrival_column: str, batches: int
) -> Column:
    """Bucket rows into batches by quantile of arrival hour. Rows with a null arrival time go in the first batch."""
    hour = interval_index(arrival_column, HOUR)
    quantiles = [i / batches for i in range(1, batches + 1)]
    hourly_counts_df = archive_df.groupBy(hour.alias("hour")).count()
    (boundaries,) = hourly_counts_df.agg(
        percentile("hour", quantiles, col("count"))
    ).first()
    return sum(
        (when(hour > boundary, 1).otherwise(0) for boundary in boundaries or ()), lit(0)
    )
