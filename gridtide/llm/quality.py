"""Quality filtering: heuristics for short or repetitive text, followed by per-language perplexity bands."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, struct, when, xxhash64

from gridtide.llm.frames import (
    Columns,
    materialize_for_shuffle_join,
    pack_row,
    unpack_row,
)
from gridtide.llm.kneser_ney import (
    BROADCAST_ENTRIES,
    LanguageModel,
    fit_language_model,
    language_key,
)
from gridtide.llm.texts import Texts, Words, sizes_to_offsets
from gridtide.sources.files import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
IS_LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)
# Log-scale bin width of the score histogram. Keeps each language to a few thousand bins at most.
LOG_STEP = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: at least `min_words`, at most `max_repeat_percent` repeated, and perplexity in the band.

    Each language's band is computed from the log perplexities of its distinct texts that pass the first two rules.
    On a log scale, it extends `spreads_below` and `spreads_above` times the spread from the median. High outliers
    are gibberish, markup and other languages; low outliers are templates and filler. The spread is the
    interquartile range, floored at `min_spread` so that large numbers of near-duplicates can't collapse the band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads_below: float = 7.0
    spreads_above: float = 5.5
    min_spread: float = 0.05


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Return quality metrics and a pass/fail result for every row of `docs`.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (occurrences of `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text
    - `base_failed`: the text has too few words or too many repeated words
    - `log_perplexity`: per word, including the end marker and excluding words with no letter or digit
    - `kept`: not `base_failed`, and `log_perplexity` is between `band_low` and `band_high` for its `lang`

    By default the model is fitted on `docs` in two folds, so no document is scored with its own counts. That model
    and the bands use texts deduplicated per language, so exact duplicates never affect the results.

    Texts are not truncated. Null and empty texts have no words and fail. A null language forms its own group, and
    a language whose documents all fail has no band. Results depend only on text and language, so duplicate texts
    and rows get the same result, and null ids have no effect. Empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules, model, broadcast_entries).drop(
        "fingerprint"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = materialize_for_shuffle_join(
        _apply_quality_rules(docs, rules, model)
        .where(~col("kept"))
        .select(_join_key("fingerprint"))
    )
    return unpack_row(
        pack_row(docs, name=_join_key(_fingerprint())).join(
            rejected, "name", "left_anti"
        )
    )


def _fingerprint() -> Column:
    return xxhash64(xxhash64("lang"), "text").alias("fingerprint")


def _join_key(fingerprint: Column | str) -> Column:
    """Build the key that joins a row to its quality result. The struct makes the join null-safe for `doc_id`."""
    return struct(col("doc_id").cast("long").alias("doc_id"), fingerprint).alias("name")


def _apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules,
    model: LanguageModel | None,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    model = model or fit_language_model(
        docs.select("lang", "text").distinct(), halved=True
    )
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), "lang", _fingerprint(), "text"
    )
    ddl = "doc_id long, lang string, fingerprint long, log_perplexity double, "
    ddl += ", ".join(f"{name} long" for name in COUNTS)
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    scored = model.score(rows, _compute_text_metrics, ddl, broadcast_entries)
    metrics = materialize(
        scored.select("*", language_key(), base_failed.alias("base_failed"))
    )
    bands = materialize(
        _compute_perplexity_bands(metrics.where(~col("base_failed")), rules)
    )
    passes_rules = ~col("base_failed") & col("log_perplexity").between(
        col("band_low"), col("band_high")
    )
    detail_cols = "lang", "log_perplexity", "band_low", "band_high", "fingerprint"
    metrics_with_bands = metrics.join(bands, "language", "left")
    return metrics_with_bands.select(
        "doc_id", *COUNTS, "base_failed", passes_rules.alias("kept"), *detail_cols
    )


def _compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's perplexity band from a score histogram of all its distinct texts."""
    score_bin = F.round(log("log_perplexity") / LOG_STEP).alias("step")
    histogram = (
        metrics.select("language", "fingerprint", score_bin)
        .distinct()
        .groupBy("language", "step")
        .count()
    )
    window = Window.partitionBy("language")
    cdf = histogram.withColumn(
        "rank",
        F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window),
    )
    q1, median, q3 = (
        F.min(when(col("rank") >= quantile, col("step"))) * LOG_STEP
        for quantile in (0.25, 0.5, 0.75)
    )
    spread = greatest(q3 - q1, lit(rules.min_spread))
    return cdf.groupBy("language").agg(
        exp(median - rules.spreads_below * spread).alias("band_low"),
        exp(median + rules.spreads_above * spread).alias("band_high"),
    )


def _compute_text_metrics(rows: pa.RecordBatch, surprisals: np.ndarray) -> Columns:
    texts = Texts(rows["text"])
    words = texts.words()
    word_bytes = np.diff(sizes_to_offsets(words.ends - words.starts)[words.bounds])
    has_alnum = np.logical_or.reduceat(
        IS_LETTER_OR_DIGIT.take(texts.data), words.starts
    )
    return {
        **{name: rows[name] for name in ("doc_id", "lang", "fingerprint")},
        "log_perplexity": surprisals
        / (np.diff(sizes_to_offsets(has_alnum)[words.bounds]) + 1),
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - texts.count(texts.continuations()),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.bounds[1:]]))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    doc_indices = texts.owners(starts)
    is_duplicate = pd.Index(
        texts.hashes(starts, ends).view(np.int64) + doc_indices
    ).duplicated()
    return np.bincount(doc_indices[is_duplicate], minlength=len(texts))


def _count_repeated_words(texts: Texts, words: Words) -> np.ndarray:
    shingles, offsets = texts.shingles(words, REPEAT_WINDOW)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    repeat_indices = np.flatnonzero(
        pd.Index(shingles.view(np.int64) + doc_indices).duplicated(keep=False)
    )
    first_word_indices = (
        repeat_indices + (words.bounds - offsets)[doc_indices[repeat_indices]]
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[first_word_indices[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))
