"""Join byte ranges to their documents and remove them from the text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
)

from gridtide.llm.frames import (
    materialize_for_shuffle_join,
    document_key_columns,
    pack_row,
)

CUT_COLUMNS = ("doc_id", "version", "start", "end")
OFFSET_BITS = 32


def apply_cuts(
    docs: DataFrame, cuts: DataFrame, join_segments: Callable[[list[bytes]], bytes]
) -> DataFrame:
    """Return each packed row of `docs` with its `removed` byte ranges and `kept` bytes, combined by `join_segments`.

    Overlapping or adjacent ranges are merged. Texts with nothing to remove are never sent to a Python worker.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        def remove_spans(text: bytes, spans: list[dict]) -> bytes:
            bounds = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(text),
            ]
            return join_segments(
                [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            )

        cleaned = (
            remove_spans(text.as_py(), spans.as_py()) if text.is_valid else None
            for text, spans in zip(texts, removed)
        )
        return pa.array(cleaned, pa.binary(), size=len(texts))

    text_bytes = col("row.text").cast("binary")
    cleaned = coalesce(
        remove_spans_udf(when(isnotnull("removed"), text_bytes), col("removed")),
        text_bytes,
    )
    joined = pack_row(docs, **document_key_columns()).join(
        materialize_for_shuffle_join(_merge_cut_ranges(cuts)),
        list(document_key_columns()),
        "left",
    )
    return joined.select(
        "row", cleaned.alias("kept"), coalesce("removed", array()).alias("removed")
    )


def removed_bytes() -> Column:
    """Return the total length in bytes of the ranges in `removed`."""
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _merge_cut_ranges(cuts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges within each document.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    Identical ranges are deduplicated before the shuffle, so group size is bounded by the text length no matter how
    many times a row is duplicated.
    """
    packed_range = shiftleft(col("start").cast("long"), OFFSET_BITS) + col("end")
    distinct_ranges = cuts.groupBy(*document_key_columns()).agg(
        sort_array(collect_set(packed_range)).alias("cuts")
    )
    bounds = distinct_ranges.select(
        *document_key_columns(),
        transform(
            "cuts", lambda packed: shiftright(packed, OFFSET_BITS).cast("int")
        ).alias("starts"),
        sort_array(
            transform("cuts", lambda packed: (packed % (1 << OFFSET_BITS)).cast("int"))
        ).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(get("ends", i - 1) < start, lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return bounds.select(
        *document_key_columns(),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed"),
    )
