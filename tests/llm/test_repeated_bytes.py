import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_any
from hypothesis import settings
from hypothesis import strategies as st

from gridtide.llm import jobs
from gridtide.llm.repeated_bytes import remove_repeated_bytes
from gridtide.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)


def brute_force_dedup_bytes(texts: dict, length: int) -> dict:
    """Return each document's retained bytes and number of removed spans by counting every byte window."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts.values()
        for i in range(len(text) - length + 1)
    )
    results = {}
    for doc_id, text in encoded_texts.items():
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                is_duplicate[i : i + length] = True
        results[doc_id] = (
            np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            (np.diff(is_duplicate, prepend=False) & is_duplicate).sum(),
        )
    return results


@settings(max_examples=60, deadline=None)
@for_any(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 9, b"\x00", b"\xff", b"b"]), min_size=1
    ),
    st.integers(1, 60),
)
def test_sorts_suffixes_and_marks_group_starts(parts, depth):
    text = b"".join(parts) + b"a" * depth
    count = len(text) - depth + 1
    sizes = np.array([count // 2, count - count // 2])
    order, is_group_start = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(count), sizes, depth
    )
    keys = [(start >= sizes[0], text[start : start + depth]) for start in order]
    assert sorted(order) == list(range(count)) and keys == sorted(keys)
    assert list(is_group_start) == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@pytest.mark.parametrize(
    ("length", "bucket_stretches"), [(200, 1000), (200, 4), (10, 1000)]
)
def test_byte_dedup_matches_brute_force(spark, length, bucket_stretches):
    rng = random.Random(5)
    passage = prose("shared", 6)
    excerpts = {
        seed: passage[rng.randrange(60) : -rng.randrange(1, 60)]
        for seed in range(1, 40)
    }
    texts = [
        prose(seed, 2) + excerpt + prose(f"after {seed}", 2)
        for seed, excerpt in excerpts.items()
    ]
    at_threshold = prose("exact").replace("é", "e")[:length]
    below_threshold = prose("short").replace("é", "e")[: length - 1]
    text_to_split = prose("halves", 4)[:220]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        text_to_split,
        text_to_split[:110],
        text_to_split[110:],
    ]
    texts += [
        "a" * length,
        "b" * (length + 1),
        "xyz" * 500,
        "é" * 300,
        *EDGE_CASE_TEXTS,
        *[prose("copy")] * 3,
    ]
    texts = dict(enumerate([*texts, prose("long", 2500) + passage]))
    deduped_rows = collect_sorted_rows(
        remove_repeated_bytes(table(spark, texts.items()), length, bucket_stretches)
    )
    assert {
        row["doc_id"]: (row["kept_bytes"], len(row["removed"])) for row in deduped_rows
    } == brute_force_dedup_bytes(texts, length)


def test_suffix_array_dedup_job_matches_brute_force(spark, given):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(given)}
    expected = []
    for doc_id, (kept_bytes, n_spans) in sorted(
        brute_force_dedup_bytes(texts, 200).items()
    ):
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                n_spans,
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(jobs.suffix_array_dedup(spark, given))
    ] == expected


def test_duplicate_rows_count_once_and_null_ids_pass_through(spark):
    texts = {1: prose(1) + prose(2), 2: prose(2)[:300] + prose(3)}
    rows = [(1, texts[1]), *texts.items(), (None, prose(3))]
    deduped_rows = collect_sorted_rows(
        remove_repeated_bytes(with_clashing_columns(table(spark, rows)))
    )
    expected = brute_force_dedup_bytes(texts, 200)
    assert [row["kept_bytes"] for row in deduped_rows] == [
        *(expected[n][0] for n in (1, 1, 2)),
        prose(3).encode(),
    ]
