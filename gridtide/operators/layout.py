"""Skew-aware partitioning of a table's series across tasks.

Most series are short, so the cheapest plan shuffles once and processes each series in a single task.
However, one series may hold a large fraction of the table. As with a broadcast join, that plan is therefore
guarded by a size check, and operators split the series that exceed the limit into blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from gridtide.columns import SERIES
from gridtide.operators import joins, partitions
from gridtide.sources.files import materialize

TASK_ROWS_SETTING = "spark.gridtide.taskRows"
TASK_ROWS = 100_000
BLOCKS_PER_TASK = 8

BUCKET = "_bucket"
# Time buckets span 2**40 microseconds, about 13 days. Oversized ones are split 256 ways, down to one microsecond.
_BUCKET_BITS = (40, 32, 24, 16, 8, 0)
_NULL_TIME_BUCKET = 2**63 - 1


@dataclass(frozen=True)
class Layout:
    """A table's series keys and the size statistics collected by `measure`.

    A layout stays valid for any table derived from the measured one, as long as no series gains rows.
    """

    keys: tuple[str, ...]
    task_rows: int
    long_series: DataFrame | None = None
    n_long: int = 0
    crowded_buckets: tuple[tuple[DataFrame, int], ...] = ()
    n_rows: int = 0
    constant_keys: tuple[str, ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str] = SERIES, task_rows: int | None = None
    ) -> "Layout":
        """Count the rows, and find the series and time buckets in which a single series exceeds `task_rows`."""
        limit = task_rows or int(
            df.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))
        )

        def count_rows(*group_cols: Column) -> DataFrame:
            return df.groupBy(*keys, *group_cols).agg(F.count("*").alias("_rows"))

        def find_oversized(*group_cols: Column) -> DataFrame:
            return count_rows(*group_cols).filter(col("_rows") > limit)

        size_aggs = [zeroifnull(agg_func("_rows")) for agg_func in (F.sum, F.max)]
        constant_checks = [F.min(struct(key)) == F.max(struct(key)) for key in keys]
        n_rows, max_series_rows, *is_constant = (
            count_rows().agg(*size_aggs, *constant_checks).first()
        )
        constant_keys = tuple(compress(keys, is_constant))
        if max_series_rows <= limit:
            return cls(tuple(keys), limit, n_rows=n_rows, constant_keys=constant_keys)
        long_series = materialize(find_oversized().select(*keys))
        oversized_buckets = []
        for bits in _BUCKET_BITS[:-1]:
            buckets = (
                find_oversized(_bucket_start(bits).alias(BUCKET))
                .select(BUCKET)
                .dropna()
            )
            if buckets.isEmpty():
                break
            buckets = materialize(buckets.distinct())
            oversized_buckets.append((buckets, buckets.count()))
        return cls(
            tuple(keys),
            limit,
            long_series,
            long_series.count(),
            tuple(oversized_buckets),
            n_rows,
            constant_keys,
        )

    def with_buckets(self, df: DataFrame) -> DataFrame:
        """Add a time-ordered `BUCKET` in which each series fits one task, unless too many rows share a timestamp."""
        df = df.withColumn(BUCKET, _bucket_start(_BUCKET_BITS[0]))
        for (buckets, count), finer_bits in zip(self.crowded_buckets, _BUCKET_BITS[1:]):
            flagged = joins.lookup_join(
                df, buckets.withColumn("_crowded", lit(True)), [BUCKET], "left", count
            )
            refined_bucket = when(col("_crowded"), _bucket_start(finer_bits)).otherwise(
                col(BUCKET)
            )
            df = flagged.withColumn(BUCKET, refined_bucket).drop("_crowded")
        return df.withColumn(BUCKET, coalesce(BUCKET, lit(_NULL_TIME_BUCKET)))

    @property
    def block_rows(self) -> int:
        """The block size for splitting long series. Each task takes several blocks, which balances the load."""
        return max(self.task_rows // BLOCKS_PER_TASK, 1)

    @property
    def fits_tasks(self) -> bool:
        """Whether every series is short enough for one task."""
        return self.n_long == 0

    def led_by(self, key: str) -> "Layout":
        """Return a copy whose windows sort by `key` first, so a write partitioned by `key` needs no extra sort."""
        return replace(
            self, keys=tuple(sorted(self.keys, key=lambda name: name != key))
        )

    def deal(
        self, df: DataFrame, partition_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Repartition by `partition_cols` (the keys by default), scaling the partition count with the row count."""
        partition_cols = partition_cols or self.keys
        # Spark drops literal keys from window specs, so repartitioning by one would cause a second shuffle.
        non_constant_cols = [
            name for name in partition_cols if name not in self.constant_keys
        ]
        return partitions.deal(df, non_constant_cols or partition_cols, self.n_rows)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by series if every series fits one task, so that later per-series steps avoid a shuffle."""
        return self.deal(df) if self.fits_tasks else df

    def route(
        self,
        df: DataFrame,
        short: Callable[[DataFrame], DataFrame],
        long: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `short` to the series that fit one task and `long` to the rest, then union the results."""
        if self.fits_tasks:
            return short(df)
        short_rows = joins.lookup_join(
            df, self.long_series, self.keys, "left_anti", self.n_long
        )
        long_rows = joins.lookup_join(
            df, self.long_series, self.keys, "left_semi", self.n_long
        )
        return short(short_rows).unionByName(long(long_rows))

    def attach(
        self,
        df: DataFrame,
        table: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join `df` to a table with a few rows per series. Uses a shuffle join because the table grows with the data.

        `on` defaults to the series keys. If it omits any of them, group sizes are unknown, so every key is salted.
        """
        on = list(on or self.keys)
        has_series_keys = set(self.keys).issubset(on)
        if has_series_keys and self.fits_tasks:
            return joins.hash_join(df, table, on, how, self.n_rows)
        hot_keys = (
            self.long_series
            if has_series_keys and self.n_long <= joins.BROADCAST_ROWS
            else None
        )
        return joins.salted_join(df, table, on, how, hot_keys, self.n_rows)

    def attach_stored(
        self,
        df: DataFrame,
        table: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Like `attach`, but for a materialized table, which is cheap to count and is broadcast if small enough."""
        if table.count() <= joins.BROADCAST_ROWS:
            return joins.null_safe_join(df, broadcast(table), on or self.keys, how)
        return self.attach(df, table, on, how)

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive result if there are long series, since their plans read the input twice."""
        return df if self.fits_tasks else materialize(df)


def _bucket_start(bits: int) -> Column:
    return shiftleft(shiftright(unix_micros("start_time"), bits), bits)
