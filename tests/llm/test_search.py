import math
import random

import pytest

from gridtide.llm import jobs, jobs_sql
from gridtide.llm.search import top_k
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    neighbors = []
    for query_id in sorted(quantized):
        scores = sorted(
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, min(-neg_score, 2**63 - 1))
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize(("block_rows", "block_queries"), [(8192, 1024), (50, 70)])
def test_top_k_matches_brute_force(spark, block_rows, block_queries):
    rng = random.Random(2)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(100)]
    vectors += [[rng.choice([-1.0, 0.0, 1.0]) for _ in range(6)] for _ in range(40)] + [
        [0.9] * 6
    ] * 40
    vectors += [[0.0] * 6, [], [0.5], [-0.3] * 9, [-4e4, 7e5], [1e13], [2e13], [3e13]]
    vectors = dict(zip(rng.sample(range(-100, 500), len(vectors)), vectors))
    invalid_rows = [
        (600, None),
        (601, [None, 1.0]),
        (602, [math.nan]),
        (603, [math.inf]),
        (604, [1e30]),
        (None, [1.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            [*vectors.items(), *vectors.items(), *invalid_rows], SCHEMA
        )
    )
    assert collect_sorted_tuples(
        top_k(df, df, 5, 256, block_rows, block_queries)
    ) == brute_force_top_k(vectors, 5)


@pytest.mark.parametrize(
    "vectors", [{0: [1.0], 1: [-1.0], 2: [0.5]}, {0: [1.0]}, {0: [], 1: []}]
)
def test_top_k_with_fewer_than_k_rows(spark, vectors):
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    assert collect_sorted_tuples(top_k(df, df, 5)) == brute_force_top_k(vectors, 5)


def test_nearest_embeddings_job_matches_sql(spark, given):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, given).toArrow(),
        jobs_sql.NEAREST_EMBEDDINGS,
        given,
    )
