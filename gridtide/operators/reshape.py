"""Helpers for unpivoting wide results into rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def named(columns: Mapping[str, object]) -> list[Column]:
    """Return each column or literal value as a column aliased to its key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def stack_rows(
    df: DataFrame, id_cols: Sequence[str], rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row of `df` into one row per mapping in `rows`, with `id_cols` as the leading columns."""
    return df.select(*id_cols, inline(array(*(struct(*named(row)) for row in rows))))
