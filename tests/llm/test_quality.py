import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridtide.llm import jobs
from gridtide.llm.kneser_ney import HashArrays, fit_language_model, language_key
from gridtide.llm.quality import COUNTS, evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    read_input_rows,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
    words_of,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of a byte-level modified Kneser-Ney model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for level in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            for count in (1, 2, 3):
                can_estimate = (
                    count_of_counts[count] and count_of_counts[1] + count_of_counts[2]
                )
                ratio = (
                    can_estimate
                    and count_of_counts[1]
                    / (count_of_counts[1] + 2 * count_of_counts[2])
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                )
                estimate = count - (count + 1) * ratio
                self.discounts[level, count] = (
                    estimate if 0 < estimate < count else count / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        next_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (
            (discounted_count + sum(discounts.values()) * lower_order_prob)
            / sum(next_counts.values())
            if next_counts
            else lower_order_prob
        )

    def log_perplexity(self, text: str | None) -> float:
        words = [
            word
            for word in words_of(text)
            if not word.isascii() or any(map(str.isalnum, word))
        ]
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text)) / (
            len(words) + 1
        )


TRAINING_TEXTS = {
    "en": [*map(prose, range(12)), *EDGE_CASE_TEXTS],
    None: ["abracadabra", "abracadabra", "cadabra"],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(
            spark,
            [
                (0, text, lang)
                for lang, texts in TRAINING_TEXTS.items()
                for text in texts
            ],
        )
    )


@pytest.mark.parametrize("broadcast_entries", [1_000_000, 0])
def test_perplexity_matches_reference_on_seen_and_unseen_text(
    spark, model, broadcast_entries
):
    cases = [
        (text, lang)
        for lang in ("en", None, "new")
        for text in (prose(0), prose(99), "abra qq", *EDGE_CASE_TEXTS)
    ]
    docs_df = table(spark, [(doc_id, *case) for doc_id, case in enumerate(cases)])
    scored_rows = collect_sorted_rows(
        evaluate_quality(docs_df, model=model, broadcast_entries=broadcast_entries)
    )
    reference_models = {
        lang: ReferenceKneserNeyModel(TRAINING_TEXTS.get(lang, []), 4)
        for lang in ("en", None, "new")
    }
    expected = [reference_models[lang].log_perplexity(text) for text, lang in cases]
    assert [row["log_perplexity"] for row in scored_rows] == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(spark, model):
    arrays = HashArrays.of(model.order, model.entries.toArrow())
    english_key = np.int64(table(spark, [(0, "")]).select(language_key()).first()[0])
    for context in (b"ren", b" ka", b"qqa", b"\xff\xff\xff", b"\x01\x02\x03"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
        assert np.exp(
            arrays.log_probabilities(english_key, ngrams)
        ).sum() == pytest.approx(1)


def test_rejects_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(4)

    def make_random_text(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(100))

    # Synthetic outliers: random letters, and text containing only the most frequent words.
    gibberish = make_random_text("abcdefghijklmnopqrstuvwxyz")
    filler = " ".join(rng.choices(SYLLABLES, k=100))
    valid_rows = [
        *((n, prose(n)) for n in range(60)),
        *((n, make_random_text("qwxz"), None) for n in range(60, 90)),
    ]
    valid_rows += [
        *((n, prose(0)) for n in range(100, 140)),
        (139, prose(0)),
        (None, prose("no id")),
    ]
    low_quality_texts = [
        gibberish,
        filler,
        make_random_text("qwxz"),
        prose(1, 1, 49),
        "round and round " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(
        table(
            spark,
            [
                *valid_rows,
                *enumerate(low_quality_texts, 200),
                (None, gibberish),
                (3, gibberish),
            ],
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_rows(filtered_df)
    ] == [row[:2] for row in valid_rows]


@pytest.mark.parametrize("copied", ["junk", "clean"])
def test_heavily_duplicated_text_does_not_change_quality_results(spark, copied):
    # Synthetic low-quality text: words interleaved with random symbols.
    rng = random.Random(5)
    noisy_texts = [
        " ".join(
            f"{word} {''.join(rng.choices('#*$%&|', k=4))}" for word in prose(n).split()
        )
        for n in "abcd"
    ]
    texts = [*map(prose, range(60)), *noisy_texts]
    baseline = collect_sorted_rows(evaluate_quality(table(spark, enumerate(texts))))
    assert [row["kept"] for row in baseline] == [True] * 60 + [False] * 4
    assert not any(row["base_failed"] for row in baseline)

    source_index = (
        60
        if copied == "junk"
        else max(range(60), key=lambda i: baseline[i]["log_perplexity"])
    )
    with_duplicates = collect_sorted_rows(
        evaluate_quality(table(spark, enumerate(texts + [texts[source_index]] * 32)))
    )
    expected = baseline + [baseline[source_index]] * 32
    for name in ("kept", "band_low", "band_high", "log_perplexity"):
        assert [row[name] for row in with_duplicates] == pytest.approx(
            [row[name] for row in expected]
        )


def test_counts_match_reference_on_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n \n \na\r\na",
        "a",
        "x x x x",
        "a b c a b c d",
        "#*$%&|<> @",
    ]
    texts += ["b c a", "\n", "a\n", "a\n"]
    scored_rows = collect_sorted_rows(
        evaluate_quality(table(spark, enumerate(texts), 1), model=model)
    )
    assert [tuple(row[name] for name in COUNTS) for row in scored_rows] == [
        compute_reference_counts(text) for text in texts
    ]


def test_quality_job_matches_reference_counts_and_labels(spark, given):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_rows(jobs.document_quality(spark, given))
    }
    for row in read_input_rows(given):
        counts, actual = (
            compute_reference_counts(row["text"]),
            scored_by_id[row["doc_id"]],
        )
        assert tuple(actual[name] for name in COUNTS) == counts
        assert actual["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
        assert not (actual["base_failed"] and actual["kept"])
    kept_by_label = defaultdict(list)
    for label in read_input_rows(given, "labels"):
        if not scored_by_id[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(
                scored_by_id[label["doc_id"]]["kept"]
            )
    assert np.mean(kept_by_label[1]) >= 0.97 and np.mean(kept_by_label[0]) <= 0.5
