"""Remove long repeated byte substrings by finding equal adjacent entries in a suffix array.

The suffix array is built in buckets, each sorted within one task. A *window* is the first `length` bytes of a
suffix. Its bucket key is its minimizer, the substring with the smallest hash, so equal windows always land in the
same bucket. Consecutive windows usually share a minimizer and are shuffled together as one *segment* of text.

Two cases skip sorting: a segment that is alone in its bucket has no repeats, and identical segments are
deduplicated to one representative. A bucket with too many distinct segments is split using more of the window bytes.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridtide.llm.cuts import apply_cuts
from gridtide.llm.frames import (
    Columns,
    materialize_for_shuffle_join,
    map_groups,
    map_slices,
    select_keyed_texts,
    unpack_row,
)
from gridtide.llm.suffix_sort import sort_suffixes
from gridtide.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    MIX_FIRST,
    Texts,
    sliding_uint64,
    run_start_mask,
    concat_ranges,
    find_runs,
)
from gridtide.sources.files import materialize

MAX_BUCKET_SEGMENTS = 1000
# Each split of an oversized bucket divides the maximum windows per segment by this factor.
NARROWING_FACTOR = 5
# Windows per chunk when computing minimizers. The position within a chunk is packed into the low bits of the hash.
STEP_WINDOWS = 1 << 14
POSITION_MASK = np.uint64((1 << 24) - 1)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_bucket_segments: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Return every row with the byte ranges `removed` from its UTF-8 text and the remaining `kept_bytes`.

    A byte is removed if it lies in a substring of `length` bytes that also occurs elsewhere, including in the same
    document. All occurrences are removed, and a cut may split a character. Substrings never cross documents.

    Texts are read in full, and null is treated as empty. Rows with a null id are excluded from matching and keep all
    their bytes. Rows with the same id and text count as one document, not a repeat. Empty input gives empty output.
    `max_bucket_segments` bounds how much a task sorts at once and does not affect the result.
    """
    if not 0 < length <= 1 << 20:
        raise ValueError(f"A repeat can't be {length} bytes long")
    deduplicated = apply_cuts(
        docs,
        _find_repeated_ranges(select_keyed_texts(docs), length, max_bucket_segments),
        b"".join,
    )
    return unpack_row(
        deduplicated, removed=col("removed"), kept_bytes=coalesce("kept", lit(b""))
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, max_bucket_segments: int
) -> DataFrame:
    """Return byte ranges that together cover all repeated windows."""
    ddl = "bucket long, content long, doc_id long, version int, start int, windows int, lead int, copies int"
    segments = map_slices(texts, partial(_extract_segments, length), ddl)
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("bucket")
    )
    duplicate_ranges, unresolved = _deduplicate_segments(
        segments.join(
            materialize_for_shuffle_join(candidate_buckets), "bucket", "left_semi"
        ),
        length,
    )
    unresolved = materialize(_with_bytes(unresolved, texts, length))

    is_oversized = col("rivals") > max_bucket_segments
    cuts = [duplicate_ranges]
    sortable = [unresolved.filter(~is_oversized)]
    width = length - _minimizer_bytes(length) + 1
    while not (oversized := unresolved.filter(is_oversized)).isEmpty():
        width = max(width // NARROWING_FACTOR, 1)
        duplicate_ranges, unresolved = _deduplicate_segments(
            _split_segments(oversized, width, length), length
        )
        unresolved = materialize(unresolved)
        cuts.append(duplicate_ranges)
        sortable.append(unresolved.filter(~is_oversized))

    unsorted = reduce(DataFrame.unionByName, sortable)
    num_groups = max(math.ceil(unsorted.count() / MAX_BUCKET_SEGMENTS), 1)
    grouped = unsorted.withColumn("lot", pmod("bucket", lit(num_groups)))
    repeated_ranges = map_groups(
        grouped,
        "lot",
        partial(_find_repeats_by_suffix_sort, length),
        "doc_id long, version int, start int, end int",
    )
    return reduce(DataFrame.unionByName, cuts, repeated_ranges)


def _deduplicate_segments(
    segments: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the byte ranges of duplicated segments, and the distinct segments of buckets that still need sorting.

    A bucket needs sorting if it has several distinct segments, counted in `rivals`, and at least one has no duplicate.
    """
    segments = materialize(segments)
    payload_columns = [
        name for name in segments.columns if name not in ("bucket", "content", "copies")
    ]
    location_hash = xxhash64("doc_id", "version", "start")
    has_duplicates = (F.min(location_hash) != F.max(location_hash)) | (
        F.max("copies") > 1
    )
    distinct = materialize(
        segments.groupBy("bucket", "content")
        .agg(
            has_duplicates.alias("copied"),
            F.min(struct(*payload_columns)).alias("first"),
        )
        .select("bucket", "content", "copied", "first.*")
    )
    duplicates = segments.join(
        distinct.filter("copied"), ["bucket", "content"], "left_semi"
    )
    end = col("start") + col("windows") * col("copies") + (length - 1)
    bucket_stats = distinct.groupBy("bucket").agg(
        count("*").alias("rivals"), bool_and("copied").alias("settled")
    )
    unresolved = distinct.join(
        materialize(bucket_stats.filter("rivals > 1 AND NOT settled")), "bucket"
    )
    return duplicates.select(
        "doc_id", "version", "start", end.alias("end")
    ), unresolved.select("bucket", "rivals", *payload_columns)


def _with_bytes(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each segment's `bytes`, reading each text once for all its segments."""
    segment_struct = struct("bucket", "rivals", "start", "windows", "lead")
    segments_by_doc = segments.groupBy("doc_id", "version").agg(
        collect_list(segment_struct).alias("wanted")
    )

    def extract_bytes(rows: pa.RecordBatch) -> Columns:
        batch_texts = Texts(rows["text"])
        text_indices = rows["wanted"].value_parent_indices().to_numpy()
        segment_rows = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
        starts = batch_texts.bounds[text_indices] + segment_rows["start"].to_numpy()
        ends = starts + segment_rows["windows"].to_numpy() + (length - 1)
        return {
            **{name: rows[name].take(text_indices) for name in ("doc_id", "version")},
            **{name: segment_rows[name] for name in segment_rows.column_names},
            "bytes": [
                batch_texts.data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }

    unique_docs = texts.join(segments_by_doc, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    ddl = "bucket long, rivals long, doc_id long, version int, start int, windows int, lead int, bytes binary"
    return map_slices(unique_docs, extract_bytes, ddl)


def _split_segments(segments: DataFrame, width: int, length: int) -> DataFrame:
    """Split segments into subsegments of at most `width` windows, bucketed by the bytes those windows share.

    Split points depend on a window's distance from its minimizer, which is the same wherever the window occurs.
    """
    minimizer_offset = col("lead")
    num_windows = col("windows")

    def subsegment_index(distance: Column) -> Column:
        return (distance / width).cast("int")

    def slice_bytes(offset: Column, size: Column) -> Column:
        return col("bytes").substr(offset + 1, size)

    exploded = segments.withColumn(
        "step",
        explode(
            sequence(
                subsegment_index(minimizer_offset - num_windows + 1),
                subsegment_index(minimizer_offset),
            )
        ),
    )
    shared_start = minimizer_offset - col("step") * width
    first_window = greatest(shared_start - (width - 1), lit(0))
    subsegment_windows = least(shared_start, num_windows - 1) - first_window + 1
    subsegment_bytes = slice_bytes(first_window, subsegment_windows + (length - 1))
    return exploded.select(
        xxhash64(
            "bucket", "step", slice_bytes(shared_start, lit(length - width + 1))
        ).alias("bucket"),
        xxhash64(subsegment_bytes).alias("content"),
        "doc_id",
        "version",
        (col("start") + first_window).alias("start"),
        subsegment_windows.alias("windows"),
        (minimizer_offset - first_window).alias("lead"),
        subsegment_bytes.alias("bytes"),
        lit(1).alias("copies"),
    )


def _find_repeats_by_suffix_sort(length: int, rows: pa.RecordBatch) -> Columns:
    """Sort the suffixes of complete buckets, and return the runs of windows that equal an adjacent entry."""
    rows = rows.sort_by("bucket")
    segments = Texts(rows["bytes"])
    window_counts = rows["windows"].to_numpy()
    run_starts, _ = find_runs(run_start_mask(rows["bucket"].to_numpy()))
    sizes = np.add.reduceat(window_counts, run_starts, dtype=np.int64)
    suffix_array, is_group_start = sort_suffixes(
        segments.data, concat_ranges(segments.bounds[:-1], window_counts), sizes, length
    )
    repeated = np.sort(
        suffix_array[~is_group_start | ~np.append(is_group_start[1:], True)]
    )
    run_starts, sizes = find_runs(
        run_start_mask(repeated - np.arange(len(repeated)))
        | run_start_mask(segments.owners(repeated))
    )
    segment_indices = segments.owners(repeated[run_starts])
    starts = (
        rows["start"].to_numpy()[segment_indices]
        + repeated[run_starts]
        - segments.bounds[segment_indices]
    )
    doc_keys = {
        name: rows[name].take(segment_indices) for name in ("doc_id", "version")
    }
    return {**doc_keys, "start": starts, "end": starts + sizes + (length - 1)}


def _minimizer_bytes(length: int) -> int:
    """Return the minimizer size: the largest power of two up to a third of the window length, and at least 1."""
    return 1 << (max(length // 3, 1).bit_length() - 1)


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes, and the offset of each new minimizer."""
    minimizer_size = _minimizer_bytes(length)
    num_candidates = length - minimizer_size + 1
    packed_bytes = sliding_uint64(data)
    change_points = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - length + 1, STEP_WINDOWS):
        num_windows = min(STEP_WINDOWS, len(data) - length + 1 - chunk_start)
        covered = min(minimizer_size, 8)
        hashes = (
            packed_bytes[chunk_start : chunk_start + num_windows + length - covered]
            & LOW_BYTE_MASKS[covered]
        ) * MIX_FIRST
        while covered < minimizer_size:
            hashes = hashes[:-covered] * GOLDEN_GAMMA + hashes[covered:]
            covered *= 2
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            stride = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-stride], minima[stride:])
            covered = covered + stride
        run_starts = np.flatnonzero(run_start_mask(minima))
        change_points.append(chunk_start + run_starts)
        minimizers.append(
            chunk_start + (minima[run_starts] & POSITION_MASK).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)
    is_new = run_start_mask(minimizers)
    return change_points[is_new], minimizers[is_new]


def _extract_segments(length: int, rows: pa.RecordBatch) -> Columns:
    """Return each segment's location, its number of `windows`, and its minimizer's offset from its start (`lead`).

    Text with a short period produces one segment per period. These are collapsed into one row and counted in `copies`.
    """
    texts = Texts(rows["text"])
    change_points, minimizers = _find_minimizers(texts.data, length)
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    boundaries = np.sort(np.concatenate([change_points, texts.bounds, start_limits]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_indices = texts.owners(boundaries[:-1])
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    starts, window_counts, text_indices = (
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
        text_indices[in_bounds],
    )
    content_hashes = texts.hashes(starts, starts + window_counts + (length - 1))
    run_starts, run_lengths = find_runs(
        run_start_mask(content_hashes) | run_start_mask(text_indices)
    )
    starts, text_indices = starts[run_starts], text_indices[run_starts]
    minimizers = minimizers[np.searchsorted(change_points, starts, "right") - 1]
    return {
        "bucket": texts.hashes(minimizers, minimizers + _minimizer_bytes(length)).view(
            np.int64
        ),
        "content": content_hashes[run_starts].view(np.int64),
        **{name: rows[name].take(text_indices) for name in ("doc_id", "version")},
        "start": starts - texts.bounds[text_indices],
        "windows": window_counts[run_starts],
        "lead": minimizers - starts,
        "copies": run_lengths,
    }
