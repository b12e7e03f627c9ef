"""Aggregate groups of any size into sufficient statistics for least squares: counts, means and cross-products.

Each task pre-aggregates its rows and emits one small matrix per group, so fitting never shuffles the input rows
and a skewed group is processed in parallel by all the tasks that hold its rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.functions.numeric import finite_or_null
from gridtide.operators.partitions import deal, split_rows

GROUPS_PER_BATCH = 1_000

Encoder = Callable[[pa.RecordBatch], np.ndarray]
"""Converts a record batch to a matrix with the same number of rows."""


@dataclass(frozen=True)
class Moments:
    """The row count, column means and centered cross-products of a matrix.

    Centering avoids the precision loss caused by squaring raw values in the tens of thousands.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix.mean(axis=0)
        centered = matrix - mean
        return cls(len(matrix), mean, centered.T @ centered)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n / n * other.n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def take(self, columns: Sequence[int]) -> "Moments":
        columns = np.asarray(columns, dtype=int)
        return Moments(
            self.n, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    def without(self, column: int) -> "Moments":
        return self.take(np.delete(np.arange(len(self.mean)), column))


def solve_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    encode: Encoder,
    solve: Callable[[Moments], Iterable[dict]],
    schema: str,
    n_rows: int = 0,
) -> DataFrame:
    """Apply `solve` to each group's moments. Output rows have the group keys followed by the columns in `schema`."""
    return solve_strata(
        df, group_keys, (), encode, lambda strata: solve(strata[()]), schema, n_rows
    )


def solve_strata(
    df: DataFrame,
    group_keys: Sequence[str],
    stratum_keys: Sequence[str],
    encode: Encoder,
    solve: Callable[[dict[tuple, Moments]], Iterable[dict]],
    schema: str,
    n_rows: int = 0,
) -> DataFrame:
    """Like `solve_groups`, but pass `solve` separate moments for each value of the low-cardinality `stratum_keys`.

    `n_rows` is the source table's row count. Each task merges the partial aggregates of roughly one input split.
    """
    group_keys = list(group_keys)
    all_keys = [*group_keys, *stratum_keys]
    partial_type, partial_schema = keyed_schema(
        df, all_keys, "n long, mean array<double>, scatter array<double>"
    )
    result_type, result_schema = keyed_schema(df, group_keys, schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: dict[tuple, Moments] = {}
        for batch in batches:
            matrix = encode(batch)
            for key, row_indices in _group_row_indices(batch, all_keys):
                _accumulate(pending, key, Moments.of(matrix[row_indices]))
            if len(pending) >= GROUPS_PER_BATCH:
                yield _serialize_moments(pending, partial_schema)
                pending = {}
        yield _serialize_moments(pending, partial_schema)

    def merge_and_solve(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group, items in groupby(
            _deserialize_moments(batches, all_keys),
            key=lambda item: item[0][: len(group_keys)],
        ):
            merged: dict[tuple, Moments] = {}
            for key, moments in items:
                _accumulate(merged, key[len(group_keys) :], moments)
            for solution in solve(merged):
                yield dict(zip(group_keys, group)) | solution

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result_rows in batched(merge_and_solve(batches), GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(result_rows, result_schema)

    partials = deal(
        df.mapInArrow(aggregate_partition, partial_type),
        group_keys,
        n_rows,
        split_rows(df),
    )
    return nullify_non_finite(
        partials.sortWithinPartitions(*group_keys).mapInArrow(
            solve_partition, result_type
        )
    )


def keyed_schema(
    df: DataFrame, keys: Sequence[str], value_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Return Spark and Arrow schemas with the key columns of `df` followed by the columns in `value_ddl`."""
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(value_ddl)]
    ).toNullable()
    return schema, to_arrow_schema(schema)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which NumPy returns for undefined results, with null."""
    return df.withColumns(
        {
            name: finite_or_null(df[name])
            for name, type_name in df.dtypes
            if type_name == "double"
        }
    )


def _keys(table: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _group_row_indices(
    batch: pa.RecordBatch, columns: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed = pa.table(batch.select(columns)).append_column(
        "_row", pa.array(np.arange(batch.num_rows))
    )
    grouped = indexed.group_by(columns, use_threads=False).aggregate([("_row", "list")])
    return zip(
        _keys(grouped, columns),
        (row_indices.values.to_numpy() for row_indices in grouped["_row_list"]),
    )


def _accumulate(totals: dict[tuple, Moments], key: tuple, moments: Moments) -> None:
    totals[key] = totals[key] + moments if key in totals else moments


def _serialize_moments(
    partials: dict[tuple, Moments], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        dict(zip(schema.names, (*key, m.n, m.mean, m.scatter.ravel())))
        for key, m in partials.items()
    ]
    return pa.RecordBatch.from_pylist(rows, schema)


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[tuple, Moments]]:
    for batch in batches:
        for key, n, mean, scatter in zip(
            _keys(batch, columns), batch["n"], batch["mean"], batch["scatter"]
        ):
            yield key, Moments(
                n.as_py(),
                mean.values.to_numpy(),
                scatter.values.to_numpy().reshape(len(mean), -1),
            )
