"""Repartitioning that scales the partition count with the row count.

Spark shuffles into a fixed number of partitions and coalesces them by compressed size. Periods compress to a few
bytes each, while a chain of windows buffers a wider copy of its partition for every sort. With Spark's defaults,
a task would therefore hold several copies of millions of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

PARTITION_ROWS_SETTING = "spark.gridtide.partitionRows"
PARTITION_ROWS = 125_000
# An aggregation sorts its rows only once, so its partitions can be larger by this factor.
AGGREGATE_FACTOR = 8
# A scan also buffers its rows only once, for the shuffle write.
SPLIT_FACTOR = 8

# Number of hash buckets in which rows are counted to detect skewed keys.
_SLOTS = 1_024


def deal(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Repartition up to `n_rows` rows by `keys`, into partitions of at most `rows_per_partition` rows on average.

    Spark skips the shuffle if the input is already partitioned the same way.
    """
    n_partitions = math.ceil(
        n_rows / (rows_per_partition or _get_rows_per_partition(df))
    )
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute sort-based aggregates, such as the maximum of a struct.

    An input split can hold tens of millions of rows, so large tables are repartitioned before the sort. Skewed groups
    would overload a partition, so they skip this step and are partially aggregated in their existing partitions.
    """

    def aggregate_by_keys(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*aggregates)

    hash_bucket = pmod(xxhash64(*keys), _SLOTS)
    limit = AGGREGATE_FACTOR * _get_rows_per_partition(df)
    counts = dict(df.groupBy(hash_bucket).count().collect())
    n_rows = sum(counts.values())
    if n_rows <= limit:
        return aggregate_by_keys(df)
    skewed_buckets = [
        bucket_id
        for bucket_id, count in counts.items()
        if count > n_rows / _SLOTS + limit
    ]
    if not skewed_buckets:
        return aggregate_by_keys(deal(df, keys, n_rows, limit))
    is_skewed = hash_bucket.isin(skewed_buckets)
    return aggregate_by_keys(
        deal(df.filter(~is_skewed), keys, n_rows, limit)
    ).unionByName(aggregate_by_keys(df.filter(is_skewed)))


def split_rows(df: DataFrame) -> int:
    """Return the target number of rows for one task to read from files."""
    return SPLIT_FACTOR * _get_rows_per_partition(df)


def _get_rows_per_partition(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(PARTITION_ROWS)))
