"""Byte-balanced sharding by histogram sort: splitters are found by aggregation, and rows are shuffled once."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gridtide.llm.frames import array_literal, pack_row, unpack_row
from gridtide.sources.files import materialize

ROW_OVERHEAD_BYTES = 16
# A key holds the text hash in its high bits and the id hash in its low bits.
KEY_BITS, ID_BITS = 62, 24
# Candidate boundaries per histogram round, which also bounds the rows a round collects to the driver.
ROUND_PROBES = 1 << 14
# Shards larger than this are range-partitioned by key and sorted by several tasks.
PART_BYTES = 512 << 20
MAX_PARTS = 1 << 17


class Probe(NamedTuple):
    """A key boundary, with the exact byte and row counts below it."""

    key: int
    size: int
    rows: int


class Splitters(NamedTuple):
    """The start boundary of each partition, and whether all boundaries are within tolerance."""

    starts: list[Probe]
    balanced: bool


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return every row with its `size`, `shard` and `slot` within the shard (both 0-based), partitioned and sorted.

    A row's size is the UTF-8 length of its full text (0 if null) plus 16. Each shard boundary deviates from its
    target by at most `tolerance` times the shard size, or half the largest row if that is greater.

    Rows with equal text are adjacent, and are split across shards only when needed to meet the tolerance. The same
    applies to rows that also share an id, including null. Those have identical keys, so if a boundary falls among
    them the table is first materialized with unique row ids. Some shards may be empty if there are few rows, and
    empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    rows = pack_row(docs, key=_shuffle_key(col("doc_id")), size=size)
    starts, balanced = find_splitters(
        materialize(rows.drop("row")), num_shards, tolerance, part_bytes
    )
    if not balanced:
        rows = materialize(
            pack_row(docs, key=_shuffle_key(monotonically_increasing_id()), size=size)
        )
        starts, _ = find_splitters(rows.drop("row"), num_shards, tolerance, part_bytes)

    partitions_per_shard = len(starts) // num_shards
    slot_offsets = [
        start.rows - starts[partition - partition % partitions_per_shard].rows
        for partition, start in enumerate(starts)
    ]
    assigned = rows.withColumn(
        "part", _binary_search_floor([start.key for start in starts], col("key"))
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy("key", "row.doc_id")) - 1
    )
    partitioned = assigned.repartitionById(len(starts), "part").withColumn(
        "within", index_in_partition
    )
    slot = get(array_literal(slot_offsets), "part") + col("within")
    return unpack_row(
        partitioned,
        size=col("size"),
        shard=(col("part") / partitions_per_shard).cast("int"),
        slot=slot,
    )


def find_splitters(
    sizes: DataFrame, num_shards: int, tolerance: float, part_bytes: int
) -> Splitters:
    """Find partition boundaries for rows of `key` and `size`. Every shard has the same number of partitions.

    Each round sums the bytes between evenly spaced probes. A splitter uses the nearest probe if it is within
    tolerance; otherwise the next round refines the interval that contains the splitter's target.
    """
    total_bytes, num_rows, max_row_bytes = (
        value or 0
        for value in sizes.agg(F.sum("size"), count("*"), F.max("size")).first()
    )
    partitions_per_shard = max(
        min(math.ceil(total_bytes / num_shards / part_bytes), MAX_PARTS // num_shards),
        1,
    )
    num_partitions = num_shards * partitions_per_shard
    probes = [Probe(0, 0, 0), Probe(1 << KEY_BITS, total_bytes, num_rows)]
    starts = [probes[0]] * num_partitions
    shift = KEY_BITS
    intervals = {partition: probes[0] for partition in range(1, num_partitions)}
    while intervals and shift:
        interval_starts = set(intervals.values())
        bits = (
            max(ROUND_PROBES, 4 * num_partitions) // len(interval_starts)
        ).bit_length() - 1
        bin_shift = max(shift - bits, ID_BITS if shift > ID_BITS else 0)
        probes, shift = (
            _count_below(sizes, interval_starts, shift, bin_shift),
            bin_shift,
        )
        for partition in list(intervals):
            target = total_bytes * partition / num_partitions
            allowed_error = (
                total_bytes / num_partitions / 4
                if partition % partitions_per_shard
                else tolerance * total_bytes / num_shards
            )
            upper_index = bisect_right(probes, target, key=lambda probe: probe.size)
            intervals[partition] = probes[upper_index - 1]
            starts[partition] = min(
                probes[upper_index - 1 : upper_index + 1],
                key=lambda probe: abs(probe.size - target),
            )
            if abs(starts[partition].size - target) <= max(
                allowed_error, max_row_bytes / 2
            ):
                del intervals[partition]
    return Splitters(sorted(starts), balanced=not intervals)


def _shuffle_key(row_id: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - KEY_BITS + ID_BITS)
    return shiftleft(text_hash, ID_BITS) + shiftrightunsigned(
        xxhash64(row_id), 64 - ID_BITS
    )


def _count_below(
    sizes: DataFrame, interval_starts: set[Probe], shift: int, bin_shift: int
) -> list[Probe]:
    """Split intervals of `2**shift` keys into bins of `2**bin_shift`, and probe both ends of each non-empty bin."""
    running_totals = {probe.key >> shift: probe for probe in interval_starts}
    in_range = sizes.filter(shiftright("key", shift).isin(list(running_totals)))
    histogram = (
        in_range.groupBy(shiftright("key", bin_shift))
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    probes = set(interval_starts)
    for bin_id, size, num_rows in sorted(histogram):
        lower = running_totals[bin_id >> (shift - bin_shift)]._replace(
            key=bin_id << bin_shift
        )
        running_totals[bin_id >> (shift - bin_shift)] = upper = Probe(
            (bin_id + 1) << bin_shift, lower.size + size, lower.rows + num_rows
        )
        probes |= {lower, upper}
    return sorted(probes)


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last entry less than or equal to `value`, using binary search."""
    entries = array_literal(sorted_values)
    strides = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(entries, index + stride) <= value, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)
