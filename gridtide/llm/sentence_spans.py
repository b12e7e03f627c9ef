"""Deduplicate sentence spans and long passages across a corpus, keeping the first occurrence."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, struct

from gridtide.llm.cuts import CUT_COLUMNS, apply_cuts
from gridtide.llm.frames import (
    Columns,
    materialize_for_shuffle_join,
    map_slices,
    select_keyed_texts,
    unpack_row,
)
from gridtide.llm.texts import Texts, Words, run_start_mask, concat_ranges, find_runs
from gridtide.sources.files import materialize

SENTENCE_MARKS = list(b".!?")
CLOSING_MARKS = list(b"\"')]")
SPAN_HASH = ("hash_high", "hash_low")
HASHED_DDL = "doc_id long, version int, start int, end int, hash_high long, hash_low long, again boolean"
POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for a span: at least `sentences` sentences and `min_words` words, or at least `enough_words` words.

    `min_words` keeps short sentences such as "Yes. No. Why?" from matching by chance. `enough_words` catches
    long passages that have few full stops.

    Spans consist of whole sentences, so a duplicate that starts or ends mid-sentence may contain none. Any
    `passage_words` consecutive words therefore form a passage, which is matched regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if (
            min(self.sentences, self.min_words, self.enough_words, self.passage_words)
            < 1
        ):
            raise ValueError(f"{self} has a value below 1")

    def spans(
        self, sentence_bounds: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of the shortest span starting at each sentence and the shortest ending at each.

        Both arguments are word offsets. Together, the forward and backward spans cover every longer span.
        """
        index = np.arange(len(sentence_bounds))

        def find_boundary(word_offset: int) -> np.ndarray:
            return np.searchsorted(sentence_bounds, sentence_bounds + word_offset)

        ends = np.minimum(
            np.maximum(index + self.sentences, find_boundary(self.min_words)),
            find_boundary(self.enough_words),
        )
        starts = np.minimum(
            index - self.sentences, find_boundary(1 - self.min_words) - 1
        )
        starts = np.maximum(starts, find_boundary(1 - self.enough_words) - 1)
        forward = ends < len(index)
        backward = (starts >= 0) & (ends[np.maximum(starts, 0)] != index)
        start_words = sentence_bounds[
            np.concatenate([index[forward], starts[backward]])
        ]
        end_words = sentence_bounds[np.concatenate([ends[forward], index[backward]])]
        in_one_text = (
            end_words <= text_bounds[np.searchsorted(text_bounds, start_words, "right")]
        )
        return start_words[in_one_text], end_words[in_one_text]

    def hash_spans(self, rows: pa.RecordBatch) -> Columns:
        """Return each span's byte range, a 128-bit hash of its words, and whether it occurs earlier in its text."""
        texts = Texts(rows["text"])
        words = texts.words()
        start_words, end_words = self.spans(
            _sentence_bounds(texts, words), words.bounds
        )
        order = np.argsort(start_words, kind="stable")
        return _hash_ranges(rows, texts, words, start_words[order], end_words[order])

    def hash_stretches(self, rows: pa.RecordBatch) -> Columns:
        """Like `hash_spans`, but hash each segment: a run of overlapping passages with the same `seed`.

        A passage's seed is its minimizer, the shingle with the smallest hash, so equal passages have equal seeds.
        """
        texts = Texts(rows["text"])
        words = texts.words()
        seed_words = max(self.passage_words // 3, 1)
        shingles, shingle_bounds = texts.shingles(words, seed_words)
        passage_counts = np.maximum(np.diff(words.bounds) - self.passage_words + 1, 0)
        seed_indices = _sliding_argmin(shingles, self.passage_words - seed_words + 1)[
            concat_ranges(shingle_bounds[:-1], passage_counts)
        ]
        run_starts, run_lengths = find_runs(run_start_mask(seed_indices))
        start_words = concat_ranges(words.bounds[:-1], passage_counts)[run_starts]
        hashed = _hash_ranges(
            rows,
            texts,
            words,
            start_words,
            start_words + run_lengths + self.passage_words - 1,
        )
        return {**hashed, "seed": shingles[seed_indices[run_starts]].view(np.int64)}

    def hash_passages(self, rows: pa.RecordBatch) -> Columns:
        """Like `hash_spans`, but hash each passage within the sorted byte ranges of the `stretches` column."""
        texts = Texts(rows["text"])
        words = texts.words()
        segments = rows["stretches"].flatten()
        text_offsets = np.repeat(
            texts.bounds[:-1], rows["stretches"].value_lengths().to_numpy()
        )
        start_words, end_words = (
            np.searchsorted(words.starts, text_offsets + offsets.to_numpy())
            for offsets in segments.flatten()
        )
        start_words = concat_ranges(
            start_words, end_words - start_words - self.passage_words + 1
        )
        return _hash_ranges(
            rows, texts, words, start_words, start_words + self.passage_words
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return every row with duplicate spans and passages cut from `text`, and their byte ranges in `removed`.

    The first occurrence is kept, ordered by document id and then position. Spans and passages are compared by their
    words, ignoring whitespace. A sentence ends at every line break and at any word ending in `.`, `!` or `?`,
    optionally followed by a closing quote or bracket. Removing a passage leaves the rest of any sentence it partly
    overlaps. Of the two whitespace gaps around a removed range, the one with more line breaks is kept.

    Texts are read in full. Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    Rows with a null id are excluded from matching and returned unchanged. Rows that share an id are not
    duplicates of one another. Empty input gives empty output.

    Duplicates are matched by hash. Span and segment hashes are numerous, so they are computed twice rather than stored.
    """
    texts = select_keyed_texts(docs)
    spans = _with_first_id(map_slices(texts, rule.hash_spans, HASHED_DDL))
    cuts = _select_duplicate_ranges(spans).unionByName(
        _find_repeated_passages(texts, rule)
    )
    return unpack_row(
        apply_cuts(docs, cuts, _join_pieces),
        text=col("kept").cast("string"),
        removed=col("removed"),
    )


def _find_repeated_passages(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return byte ranges that cover exactly the duplicate passages, without shuffling a hash for every word.

    A segment with a unique seed has no duplicates, and later copies of a segment are removed in full. Only when
    distinct segments share a seed is the first occurrence of each compared passage by passage.
    """
    segments = map_slices(texts, rule.hash_stretches, f"{HASHED_DDL}, seed long")
    has_distinct_segments = (F.min("hash_high") != F.max("hash_high")).alias(
        "contested"
    )
    repeated_seeds = (
        segments.groupBy("seed")
        .agg(has_distinct_segments, count("*").alias("times"))
        .where("times > 1")
        .drop("times")
    )
    candidates = materialize(
        segments.join(materialize_for_shuffle_join(repeated_seeds), "seed")
    )
    candidates = materialize(_with_first_id(candidates, "left"))
    first_occurrences = candidates.where(
        "contested AND NOT again AND doc_id = coalesce(first_id, doc_id)"
    )
    sorted_ranges = sort_array(collect_set(struct("start", "end"))).alias("stretches")
    candidate_texts = texts.join(
        materialize_for_shuffle_join(
            first_occurrences.groupBy("doc_id", "version").agg(sorted_ranges)
        ),
        ["doc_id", "version"],
    )
    passages = materialize(map_slices(candidate_texts, rule.hash_passages, HASHED_DDL))
    return _select_duplicate_ranges(candidates).unionByName(
        _select_duplicate_ranges(_with_first_id(passages))
    )


def _with_first_id(hashed: DataFrame, how: str = "inner") -> DataFrame:
    """Join in `first_id`, the minimum `doc_id`, for each hash that occurs more than once."""
    hash_stats = hashed.groupBy(*SPAN_HASH).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("times")
    )
    return hashed.join(
        materialize_for_shuffle_join(hash_stats.where("times > 1").drop("times")),
        list(SPAN_HASH),
        how,
    )


def _select_duplicate_ranges(hashed: DataFrame) -> DataFrame:
    return hashed.where("again OR doc_id > first_id").select(*CUT_COLUMNS)


def _hash_ranges(
    rows: pa.RecordBatch,
    texts: Texts,
    words: Words,
    start_words: np.ndarray,
    end_words: np.ndarray,
) -> Columns:
    """Compute the `HASHED_DDL` columns for word ranges, which must be sorted by `start_words`."""
    word_hashes = memoryview(texts.hashes(words.starts, words.ends))
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(word_hashes[start:end])
            for start, end in zip(start_words.tolist(), end_words.tolist())
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    text_indices = texts.owners(words.starts[start_words])
    return {
        "doc_id": rows["doc_id"].take(text_indices),
        "version": rows["version"].take(text_indices),
        "start": words.starts[start_words] - texts.bounds[text_indices],
        "end": words.ends[end_words - 1] - texts.bounds[text_indices],
        "hash_high": high,
        "hash_low": low,
        "again": pd.Index(high + text_indices).duplicated(),
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` hashes, comparing their upper 32 bits. Ties go to the leftmost."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        stride = min(covered, width - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered = covered + stride
    return (minima & POSITION_MASK).astype(np.int64)


def _sentence_bounds(texts: Texts, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    has_closing_mark = np.isin(texts.data[words.ends - 1], CLOSING_MARKS)
    final_bytes = texts.data[
        np.maximum(words.ends - 1 - has_closing_mark, words.starts)
    ]
    is_sentence_start = np.concatenate([[True], np.isin(final_bytes, SENTENCE_MARKS)])
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)


def _join_pieces(pieces: list[bytes]) -> bytes:
    parts, gaps = [], []
    for index, piece in enumerate(pieces):
        stripped = piece.lstrip()
        gaps.append(piece[: len(piece) - len(stripped)])
        if not stripped:
            continue
        if parts:
            parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        body = stripped if index else piece
        parts.append(body if index == len(pieces) - 1 else body.rstrip())
        gaps = [body[len(parts[-1]) :]]
    return b"".join(parts)
