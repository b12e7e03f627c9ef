import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridtide.llm import jobs, jobs_sql
from gridtide.llm.components import find_connected_components
from gridtide.llm.minmax import SimilarityConfig
from gridtide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


def brute_force_clusters(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    )


def make_near_duplicate_corpus() -> dict:
    """Build texts with random IDs: variants around the similarity threshold, an edit chain, duplicates and edge cases."""
    rng = random.Random(1)

    def replace_random_words(words, num_edits):
        words = list(words)
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = rng.choice(["x", "y"])
        return words

    original = generate_random_words(rng, 70)
    chain = [generate_random_words(rng, 60)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 1))
    texts = [
        " ".join(replace_random_words(original, rng.randint(1, 3))) for _ in range(120)
    ] + [" ".join(step) for step in chain]
    long_text = prose("long", 4000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "É b c",
        "é b c",
        *[prose(2)] * 30,
        long_text,
        f"{long_text} End.",
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_documents", [1024, 8])
def test_clusters_match_brute_force_pairwise_comparison(spark, block_documents):
    texts = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        table(spark, texts.items()), SimilarityConfig(3, 85), block_documents
    )
    assert collect_sorted_tuples(result_df) == brute_force_clusters(texts, 3, 85)


def test_job_matches_reference_sql(spark, given):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, given).toArrow(),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        given,
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(20)]
    adjacency = SimilarityConfig(1, 85).links(
        pa.array([" ".join(words[:count]) for count in (20, 17, 16)])
    )
    assert adjacency[0, 1] and not adjacency[0, 2]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    shingle_hashes = (
        np.random.default_rng(0).integers(1 << 63, size=(400, 4)).astype(np.uint64)
    )
    pairs = np.hstack([shingle_hashes[:, :3], shingle_hashes[:, 1:]]).ravel()
    signatures = SimilarityConfig().signatures(pairs, np.arange(0, len(pairs), 3))
    minmax_hashes = (
        np.ascontiguousarray(signatures).view(np.uint32).reshape(400, 2, -1, 2)
    )
    estimates = (minmax_hashes[:, 0] == minmax_hashes[:, 1]).mean(axis=2)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 2)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), *((50, leaf) for leaf in range(40)), (7, 7)]
    roots = dict(
        collect_sorted_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "node long, other long")
            )
        )
    )
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(1, 40), 50], 0
    )


def test_dedup_keeps_one_row_per_cluster_and_rows_with_null_id_or_text(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (6, prose(1)),
        (None, prose(1)),
        (None, prose(1)),
        (7, None),
        (8, None),
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [
        (row["doc_id"], row["kept"]) for row in collect_sorted_rows(deduped_df)
    ] == [(n, "mine") for n in (5, 7, 8, None, None)]
