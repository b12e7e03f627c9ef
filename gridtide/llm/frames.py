"""Shared DataFrame helpers for passing input columns through operators and processing Arrow batches in slices."""

import json
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.sources.files import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Bounds Python worker memory, since NumPy needs tens of bytes per byte of text.
SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the text size, which also bounds the number of rows in a slice.
ROW_BYTES = 64

Columns = Mapping[str, Any]


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `extra_columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or overwriting the columns in `updates`."""
    row = col("row")
    for name, column in updates.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def document_key_columns() -> dict[str, Column]:
    """Return the document key columns. `version` is a hash that distinguishes different texts with the same id."""
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text`, dropping rows with a null id or text."""
    key_columns = (
        column.alias(name) for name, column in document_key_columns().items()
    )
    return docs.select(*key_columns, "text").dropna(subset=["doc_id", "text"])


def materialize_for_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize a corpus-scale table and hint a sort-merge join, so skewed keys can be split at any data size."""
    return materialize(df).hint("merge")


def array_literal(values: Sequence[int]) -> Column:
    """Create an array literal that is sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(values)), "array<long>")


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a fixed-size object along with its code. Workers reuse the object and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as `value`. Unlike a plain broadcast, it doesn't need the class to be importable."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def slices(
    batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about `limit` bytes (or list elements) in `column`."""
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(batch[column].type)
        else pc.binary_length
    )
    sizes = (
        length_func(batch[column]).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows. It must return a mapping of column names to values matching `ddl`.

    Workers are reused across tasks, and Arrow and NumPy don't reuse each other's freed memory, so unused memory is
    explicitly released from both allocators.
    """
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, column, limit):
                yield pa.RecordBatch.from_pydict(func(batch_slice), schema)
                pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_batches, ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group as one batch. The caller must ensure group sizes are bounded."""
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(group.combine_chunks().to_batches()[0]), schema
        )

    return df.groupBy(key).applyInArrow(process_group, ddl)
