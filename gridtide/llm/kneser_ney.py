"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte-level models need no vocabulary or tokenizer, so all scripts are handled the same way. Spark counts all
n-grams and estimates all probabilities, without pruning. The model is stored as a table keyed by hash, which
tasks load into sorted arrays for binary search.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridtide.llm.frames import (
    ROW_BYTES,
    Columns,
    arrow_schema,
    map_groups,
    map_slices,
    slices,
)
from gridtide.llm.texts import Texts, sliding_uint64, run_start_mask, find_runs
from gridtide.sources.files import materialize

# Start padding and end-of-text markers. Neither byte occurs in valid UTF-8.
BEFORE, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 256
# An n-gram is packed into an integer with its last byte least significant, leaving room for a tag or row index.
MAX_ORDER, TAG_SHIFT, ROW_BITS = 6, 56, 16
CONTEXT_TAG = 8
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each broadcast entry takes 16 bytes in every Python worker.
BROADCAST_ENTRIES = 4_000_000
COUNTING_SLICE_BYTES = 4 << 20
BUNDLE_BYTES = 16 << 20

# The XXH64 primes and the initial seed of Spark's `xxhash64`.
PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
SPARK_SEED = np.array([42], np.uint64)

Scoring = Callable[[pa.RecordBatch, np.ndarray], Columns]


def language_key(fold: int | None = None) -> Column:
    """Hash `lang`, including null, to a key. `fold` adds the row's own fold (0) or the opposite fold (1) to it."""
    fold_cols = [] if fold is None else [(xxhash64("text") < 0) != lit(bool(fold))]
    return xxhash64("lang", *fold_cols).alias("language")


@dataclass(frozen=True)
class HashArrays:
    """In-memory lookup table of n-gram log probabilities and context log backoff weights, sorted by `keys`."""

    order: int
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, order: int, entries: pa.Table) -> "HashArrays":
        entries = entries.sort_by("key")
        return cls(order, entries["key"].to_numpy(), entries["value"].to_numpy())

    def log_probabilities(self, language: np.int64, ngrams: np.ndarray) -> np.ndarray:
        """Return log P(last byte | context) for each n-gram. Unseen n-grams back off to shorter suffixes."""
        result = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for level in range(self.order, 0, -1):
            ngram_keys, context_keys = _entry_keys(language, ngrams[pending], level)
            found, values = self._look_up(ngram_keys)
            result[pending] += values
            pending = pending[~found]
            result[pending] += self._look_up(context_keys[~found])[1]
        result[pending] -= math.log(ALPHABET_SIZE)
        return result

    def surprisals(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the negative log-likelihood of each `text`, including its end marker, under its `language` model."""
        result = np.empty(rows.num_rows)
        for language, row_indices, ngrams, sizes in _grams_by_language(
            rows, self.order
        ):
            # Sort across texts so that each distinct n-gram is looked up only once.
            tagged = ngrams << ROW_BITS | np.repeat(
                np.arange(len(row_indices), dtype=np.uint64), sizes
            )
            tagged.sort()
            run_starts, counts = find_runs(run_start_mask(tagged >> ROW_BITS))
            distinct = tagged[run_starts] >> ROW_BITS
            scores = self.log_probabilities(language, distinct) * _is_predicted(
                distinct
            )
            result[row_indices] = -np.bincount(
                tagged.astype(np.uint16), np.repeat(scores, counts)
            )
        return result

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, self.values[indices] * found


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model. `entries` has `key` and `value` columns and can be saved and loaded like any table."""

    order: int
    entries: DataFrame
    halved: bool = False

    def score(
        self,
        rows: DataFrame,
        score_fn: Scoring,
        ddl: str,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Apply `score_fn` to each slice of `rows` and its surprisals. `rows` must have `lang` and `text` columns.

        A model with at most `broadcast_entries` entries is broadcast. Otherwise, texts are hash-partitioned into
        bundles, and each bundle is joined to only the entries it can use. Both strategies give the same scores.
        """
        order = self.order
        rows = rows.select("*", language_key(1 if self.halved else None))
        if self.entries.count() <= broadcast_entries:
            lookup = HashArrays.of(order, self.entries.toArrow())
            broadcast = rows.sparkSession.sparkContext.broadcast(
                (lookup.keys, lookup.values)
            )
            return map_slices(
                rows,
                lambda chunk: score_fn(
                    chunk, HashArrays(order, *broadcast.value).surprisals(chunk)
                ),
                ddl,
            )

        schema = arrow_schema(ddl)

        def score_bundle(texts: pa.Table, entries: pa.Table) -> pa.Table:
            bundle_lookup = HashArrays.of(order, entries)
            chunks = (
                chunk for batch in texts.to_batches() for chunk in slices(batch, "text")
            )
            scored = [
                pa.RecordBatch.from_pydict(
                    score_fn(chunk, bundle_lookup.surprisals(chunk)), schema
                )
                for chunk in chunks
            ]
            return pa.Table.from_batches(scored, schema)

        total_bytes = (
            rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[
                0
            ]
            or 1
        )
        bundle = pmod(
            xxhash64(monotonically_increasing_id()),
            lit(math.ceil(total_bytes / BUNDLE_BYTES)),
        )
        bundled = materialize(rows.withColumn("bundle", bundle))
        lookup_keys = map_groups(
            bundled,
            "bundle",
            partial(_collect_lookup_keys, order),
            "asker long, key long",
        )
        entries_by_bundle = lookup_keys.join(self.entries, "key").groupBy("asker")
        return (
            bundled.groupBy("bundle")
            .cogroup(entries_by_bundle)
            .applyInArrow(score_bundle, ddl)
        )


def fit_language_model(
    docs: DataFrame, order: int = 4, halved: bool = False
) -> LanguageModel:
    """Fit a model for each `lang` on the full `text` of every row. Null text is treated as empty.

    A model assigns high probability to its own training data, even gibberish. To score `docs` themselves, set
    `halved`: each language is split into two folds by text hash, and each fold is scored with the other's counts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    ddl = "language long, gram long, n long"
    texts = docs.select(language_key(0 if halved else None), "text")
    partial_counts = map_slices(
        texts, partial(_count_grams, order), ddl, limit=COUNTING_SLICE_BYTES
    )
    highest_order_counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    weights = materialize(
        _apply_discounts(materialize(_adjusted_counts(highest_order_counts, order)))
    )

    def build_entry_columns(
        tag: Column, packed_bytes: Column, value_col: str
    ) -> list[Column]:
        key = xxhash64(
            "language", shiftleft(tag.cast("long"), TAG_SHIFT) + packed_bytes
        )
        return [key.alias("key"), log(value_col).alias("value")]

    ngrams = _interpolate_probabilities(weights).select(
        build_entry_columns(col("level"), col("gram"), "probability")
    )
    contexts = weights.filter("leads").select(
        build_entry_columns(
            col("level") + CONTEXT_TAG, shiftright("gram", 8), "backoff"
        )
    )
    return LanguageModel(
        order,
        materialize(ngrams.unionByName(contexts).sortWithinPartitions("key")),
        halved,
    )


def _last_bytes(ngram_col: str, num_bytes: Column) -> Column:
    return col(ngram_col) % F.pow(lit(ALPHABET_SIZE), num_bytes).cast("long")


def _adjusted_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Return n-gram counts by `level`. Lower orders use continuation counts (distinct preceding bytes)."""
    level = col("level")
    continuation_counts = (
        highest_order_counts.withColumn(
            "level", explode(lit(list(range(1, order))).cast("array<int>"))
        )
        .groupBy("language", "level", _last_bytes("gram", level).alias("gram"))
        .agg(size(collect_set(_last_bytes("gram", level + 1))).cast("long").alias("n"))
    )
    return continuation_counts.unionByName(
        highest_order_counts.withColumn("level", lit(order))
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight.

    `leads` flags one n-gram per context. A context has at most 256 n-grams, so window partitions stay small.
    """
    count_of_counts = {count: count_if(col("n") == count) for count in range(1, 5)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = count - (count + 1) * ratio * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    discounts_by_level = materialize(
        counts.groupBy("language", "level").agg(array(*discounts).alias("discounts"))
    )

    context_window = Window.partitionBy("language", "level", "context")
    discount_index = least(col("n"), lit(3)).cast("int") - 1
    context_total = F.sum("n").over(context_window)
    total_discount = sum(
        col("discounts")[index] * count_if(discount_index == index).over(context_window)
        for index in range(3)
    )
    return (
        counts.join(discounts_by_level, ["language", "level"])
        .withColumn("context", shiftright("gram", 8))
        .select(
            "language",
            "level",
            "gram",
            ((col("n") - get("discounts", discount_index)) / context_total).alias(
                "share"
            ),
            (total_discount / context_total).alias("backoff"),
            (col("gram") == F.min("gram").over(context_window)).alias("leads"),
        )
    )


def _interpolate_probabilities(weights: DataFrame) -> DataFrame:
    """Compute each n-gram's `probability` as `share` plus `backoff` times the next lower-order probability."""
    suffixes = (
        weights.select(
            "language", col("level").alias("length"), col("gram").alias("whole")
        )
        .withColumn("level", explode(sequence(lit(1), "length")))
        .withColumn("gram", _last_bytes("whole", col("level")))
    )
    terms = sort_array(collect_list(struct("level", "share", "backoff")))
    probability = aggregate(
        terms,
        lit(1 / ALPHABET_SIZE),
        lambda acc, term: term["share"] + term["backoff"] * acc,
    )
    by_ngram = suffixes.join(weights, ["language", "level", "gram"]).groupBy(
        "language", "length", "whole"
    )
    return by_ngram.agg(probability).toDF("language", "level", "gram", "probability")


def _grams_by_language(
    rows: pa.RecordBatch, order: int
) -> Iterator[tuple[np.int64, ...]]:
    """Yield (language, row indices, concatenated n-grams, n-gram count per text) for each language.

    The output includes `order - 1` padding n-grams after each text's end marker, which are not prediction targets.
    """
    texts = Texts(rows["text"])
    languages = rows["language"].to_numpy()
    view = memoryview(texts.data)
    padding = BEFORE * (order - 1)
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages == language)
        starts, ends = texts.bounds[row_indices], texts.bounds[row_indices + 1]
        padded = padding + (END + padding).join(
            [*(view[start:end] for start, end in zip(starts, ends)), b""]
        )
        sizes = ends - starts + order
        ngrams = sliding_uint64(np.frombuffer(padded, np.uint8), ">")[
            : sizes.sum()
        ].astype(np.uint64)
        ngrams >>= 64 - 8 * order
        yield language, row_indices, ngrams, sizes


def _is_predicted(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & 0xFF != BEFORE[0]


def _count_grams(order: int, rows: pa.RecordBatch) -> Columns:
    counts_by_language = []
    for language, _, ngrams, _ in _grams_by_language(rows, order):
        ngrams = ngrams.astype(np.min_scalar_type(ALPHABET_SIZE**order - 1), copy=False)
        ngrams.sort()
        run_starts, counts = find_runs(run_start_mask(ngrams))
        ngram_counts = np.stack(
            [
                np.full(len(run_starts), language),
                ngrams[run_starts].astype(np.int64),
                counts,
            ]
        )
        counts_by_language.append(ngram_counts[:, _is_predicted(ngram_counts[1])])
    return dict(
        zip(("language", "gram", "n"), np.concatenate(counts_by_language, axis=1))
    )


def _collect_lookup_keys(order: int, bundle: pa.RecordBatch) -> Columns:
    keys = np.empty(0, np.int64)
    for rows in slices(bundle, "text", COUNTING_SLICE_BYTES):
        ngram_counts = _count_grams(order, rows)
        for level in range(1, order + 1):
            level_keys = _entry_keys(
                ngram_counts["language"], ngram_counts["gram"].astype(np.uint64), level
            )
            keys = np.sort(np.concatenate([keys, *level_keys]))
            keys = keys[run_start_mask(keys)]
    return {"asker": np.full(len(keys), bundle["bundle"][0].as_py()), "key": keys}


def _entry_keys(
    language: np.ndarray, ngrams: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lookup keys for each n-gram's `level`-byte suffix and for that suffix's context."""
    seed = _xxhash64(np.atleast_1d(language).astype(np.uint64), SPARK_SEED)
    suffixes = ngrams & (ALPHABET_SIZE**level - 1)
    tagged = (
        level << TAG_SHIFT | suffixes,
        (level + CONTEXT_TAG) << TAG_SHIFT | suffixes >> 8,
    )
    return _xxhash64(tagged[0], seed).view(np.int64), _xxhash64(tagged[1], seed).view(
        np.int64
    )


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash 8-byte values with XXH64, so that keys computed in Python match those stored by Spark."""
    lane = values * PRIMES[1]
    state = (seed + PRIMES[4] + 8) ^ (lane << 31 | lane >> 33) * PRIMES[0]
    state = (state << 27 | state >> 37) * PRIMES[0] + PRIMES[3]
    state = (state ^ state >> 33) * PRIMES[1]
    state = (state ^ state >> 29) * PRIMES[2]
    return state ^ state >> 32
