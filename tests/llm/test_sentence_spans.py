import random
import re
from itertools import compress

import pytest

from gridtide.llm import jobs
from gridtide.llm.sentence_spans import SpanRule, remove_repeated_sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
    words_of,
)


def brute_force_dedup_spans(texts: dict, rule: SpanRule) -> dict:
    """Return each document's words after removing previously seen sentence or word spans that meet the rule's thresholds."""
    seen_spans = set()
    seen_passages = set()
    remaining_words = {}
    for doc_id in sorted(texts):
        segments = re.split(
            r"""\n|(?:(?<=[.!?])|(?<=[.!?]["')\]]))[\x20\x09-\x0D]""",
            texts[doc_id] or "",
        )
        sentences = [tuple(words) for words in map(words_of, segments) if words]
        duplicate_indices = set()
        for start in range(len(sentences)):
            span = ()
            for end in range(start, min(start + 2 * rule.enough_words, len(sentences))):
                span += (sentences[end],)
                n_words = sum(map(len, span))
                if n_words >= rule.enough_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    duplicate_indices.update(
                        range(start, end + 1) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        doc_words = words_of(texts[doc_id])
        keep_mask = [
            i not in duplicate_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for start in range(len(doc_words) - rule.passage_words + 1):
            passage = tuple(doc_words[start : start + rule.passage_words])
            if passage in seen_passages:
                keep_mask[start : start + len(passage)] = [False] * len(passage)
            seen_passages.add(passage)
        remaining_words[doc_id] = list(compress(doc_words, keep_mask))
    return remaining_words


@pytest.mark.parametrize(
    "rule",
    [SpanRule(), SpanRule(3, 1, 50), SpanRule(2, 6, 9), SpanRule(passage_words=7)],
)
def test_span_dedup_matches_brute_force(spark, rule):
    rng = random.Random(3)
    sentence_pool = [
        prose(seed, 1, n_words)
        for seed, n_words in enumerate([1, 1, 2, 4, 7, 12, 18, 33])
    ] + ['"Why not?"', "end\n"]
    lengths = (rng.randrange(25) for _ in range(80))
    texts = [
        "".join(rng.choice(sentence_pool) + rng.choice(" \n") for _ in range(length))
        for length in lengths
    ]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, prose("long", 1500) + " " + prose("long", 1500)]
        )
    )
    deduped_rows = collect_sorted_rows(
        remove_repeated_sentences(table(spark, texts.items()), rule)
    )
    assert {
        row["doc_id"]: words_of(row["text"]) for row in deduped_rows
    } == brute_force_dedup_spans(texts, rule)
    assert all(
        row["text"] == texts[row["doc_id"]]
        for row in deduped_rows
        if not row["removed"]
    )


@pytest.mark.parametrize("sentence_words", [12, 28, 500])
def test_removes_mid_sentence_duplicate_passages_over_fifty_words(
    spark, sentence_words
):
    rows, expected = [], []
    for size in range(51, 81):
        cross_doc_passage, intra_doc_passage = (
            " ".join(prose(seed, 10, sentence_words).split()[3 : 3 + size])
            for seed in (size, f"{size}")
        )
        original = f"a{size} {cross_doc_passage} b{size}."
        rows += [
            (size, original),
            (size, original),
            (100 + size, f"c{size} {cross_doc_passage.replace(' ', '  ')} d{size}."),
        ]
        rows += [(200 + size, f"e {intra_doc_passage} f {intra_doc_passage} g.")]
        expected += [
            (size, original),
            (size, original),
            (100 + size, f"c{size} d{size}."),
            (200 + size, f"e {intra_doc_passage} f g."),
        ]
    below_threshold_rows = [
        (n, f"h{n} {prose('short', 1, 50)[:-1]} i{n}.") for n in (300, 301)
    ]
    deduped_rows = collect_sorted_rows(
        remove_repeated_sentences(table(spark, rows + below_threshold_rows))
    )
    assert [(row["doc_id"], row["text"]) for row in deduped_rows] == sorted(
        expected + below_threshold_rows
    )


def test_sentence_span_dedup_job_matches_brute_force(spark, given):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(given)}
    deduped_rows = collect_sorted_rows(jobs.sentence_span_dedup(spark, given))
    assert {
        row["doc_id"]: words_of(row["text"]) for row in deduped_rows
    } == brute_force_dedup_spans(texts, SpanRule())


def test_preserves_first_occurrence_and_line_breaks(spark):
    passage = prose("shared", 6)
    original = f"Early. {passage}"
    rows = [
        (1, original),
        (1, original),
        (2, f"Before. {passage}\n\nAfter."),
        (3, passage),
        (4, None),
        (None, passage),
    ]
    rows += [(5, f"{passage} Tail. "), (5, "Another text under the same id.")]
    deduped_rows = collect_sorted_rows(
        remove_repeated_sentences(with_clashing_columns(table(spark, rows)))
    )
    texts = [row["text"] for row in deduped_rows]
    assert texts[:5] + texts[7:] == [
        original,
        original,
        "Before.\n\nAfter.",
        "",
        None,
        passage,
    ]
    assert set(texts[5:7]) == {"Tail. ", "Another text under the same id."}
    assert deduped_rows[2]["removed"] == [
        {"start": 8, "end": 8 + len(passage.encode())}
    ]
    assert {row["version"] for row in deduped_rows} == {"mine"}
