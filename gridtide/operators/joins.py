"""Skew-aware joins between a large DataFrame and a lookup table with a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridtide.operators.partitions import deal, split_rows

SALTS = 64
# Lookup tables hold at most one model per row, so this threshold corresponds to tens of megabytes.
BROADCAST_ROWS = 20_000

_KEY = "_join_key"
_SALT = "_salt"
_SHARES = "_shares"


def salt(*columns: str) -> Column:
    """Hash `columns` to one of `SALTS` values. The salt is deterministic so that task retries are safe."""
    return pmod(xxhash64(*columns), SALTS).cast("int")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null keys treated as equal, as in `groupBy`. Supports inner and all left join types."""
    right_names = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(right_name))
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def hash_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_rows: int = 0,
) -> DataFrame:
    """Run a null-safe shuffle hash join on up to `n_rows` rows, with partitions the size of an input split.

    A task that feeds another shuffle buffers all of its joined rows, so the rows per task must stay bounded.
    """
    rows_per_split = split_rows(rows)
    if n_rows <= rows_per_split:
        return null_safe_join(rows, table.hint("shuffle_hash"), on, how)

    # A struct join key treats nulls as equal and, unlike a null-safe join, preserves the input partitioning.
    def repartition_by_key(df: DataFrame) -> DataFrame:
        return deal(df.withColumn(_KEY, struct(*on)), [_KEY], n_rows, rows_per_split)

    return (
        repartition_by_key(rows)
        .join(repartition_by_key(table).drop(*on).hint("shuffle_hash"), _KEY, how)
        .drop(_KEY)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join after salting `rows` by `start_time` into `SALTS` groups per key and replicating `table` for each salt.

    If `hot_keys` is given, only those keys are salted. It is broadcast, so it must be small.
    """

    def add_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn(_SHARES, lit(SALTS))
        salt_counts = broadcast(hot_keys.withColumn(_SHARES, lit(SALTS)))
        return null_safe_join(df, salt_counts, hot_keys.columns, "left").fillna(
            1, [_SHARES]
        )

    replicated = add_salt_count(table).withColumn(
        _SALT, explode(sequence(lit(0), col(_SHARES) - 1))
    )
    salted = add_salt_count(rows).withColumn(_SALT, salt("start_time") % col(_SHARES))
    return hash_join(
        salted.drop(_SHARES), replicated.drop(_SHARES), [*on, _SALT], how, n_rows
    ).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join to a materialized table, using a broadcast join if its row count is small and a salted join otherwise."""
    if (table.count() if table_rows is None else table_rows) <= BROADCAST_ROWS:
        return null_safe_join(rows, broadcast(table), on, how)
    return salted_join(rows, table, on, how)
