from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from gridtide.llm import jobs
from gridtide.llm.mixing import (
    MixtureConfig,
    Weights,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm.corpus import (
    read_input_rows,
    collect_sorted_rows,
    table,
    with_clashing_columns,
    words_of,
)

MIXTURE_CONFIG = {
    "domains": Weights({"books": 1, "web": 1}),
    "sources": Weights({"a": 3, "off": 0}),
    "max_epochs": 1,
}
AVAILABLE_TOKENS = {
    ("books", "en", "a"): 100,
    ("books", "en", "b"): 1000,
    ("books", "de", "a"): 1000,
    ("books", "de", "off"): 1000,
    ("web", None, None): 10_000,
}


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(400, [75, 25, 100, 200], id="no shortage"),
        pytest.param(2000, [100, 400, 500, 1000], id="a sibling makes up for it"),
        pytest.param(4100, [100, 950, 1000, 2050], id="then the other language"),
        pytest.param(6001, [100, 1000, 1000, 3901], id="then the other domain"),
        pytest.param(99_999, [100, 1000, 1000, 10_000], id="until nothing is left"),
    ],
)
def test_reallocates_budget_shortfall_to_nearest_leaves(spark, tokens, expected):
    sizes_df = spark.createDataFrame(
        [(list(leaf), n) for leaf, n in AVAILABLE_TOKENS.items()],
        "leaf array<string>, tokens long",
    )
    budgets = {
        tuple(row.leaf): row.budget
        for row in compute_leaf_budgets(
            sizes_df, MixtureConfig(**MIXTURE_CONFIG, tokens=tokens)
        ).collect()
    }
    assert budgets == dict(
        zip([leaf for leaf in AVAILABLE_TOKENS if "off" not in leaf], expected)
    )


def test_samples_full_epochs_then_prefix_of_seeded_shuffle(spark):
    rows = [
        (n, "word " * (1 + n % 17), "en", "small" if n % 10 == 0 else "large")
        for n in range(600)
    ]
    config = MixtureConfig(tokens=2600, max_epochs=3, seed=7)
    expected = []
    for source in ("small", "large"):
        source_df = table(spark, rows).filter(col("source") == source)
        remaining_tokens = 1300
        for epoch in range(3):
            sort_key = xxhash64(
                lit(7), lit(epoch).cast("long"), xxhash64("doc_id", "text")
            )
            for row in source_df.orderBy(sort_key).collect():
                if remaining_tokens > 0:
                    expected.append((row.doc_id, epoch))
                    remaining_tokens -= len(words_of(row.text))
    mixed_rows = collect_sorted_rows(
        mix_sources(table(spark, rows, partitions=7), config)
    )
    assert sorted((row["doc_id"], row["epoch"]) for row in mixed_rows) == sorted(
        expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", None),
        (2, None),
        (3, " "),
    ]
    rows += [(4, "long " * 200_000, None, "x")]
    mixed_rows = collect_sorted_rows(
        mix_sources(
            with_clashing_columns(table(spark, rows)), MixtureConfig(max_epochs=1)
        )
    )
    actual = [
        (row["doc_id"], row["n_tokens"], row["epoch"], row["domain"], row["leaf"])
        for row in mixed_rows
    ]
    assert actual == [
        (*id_and_count, 0, "web", "mine")
        for id_and_count in [(1, 2), (1, 2), (4, 200_000), (None, 1)]
    ]


def test_job_meets_token_budget_without_python_udfs(spark, given):
    input_tokens = sum(len(words_of(row["text"])) for row in read_input_rows(given))
    mixture_df = jobs.source_mixture(spark, given)
    mixed_rows = collect_sorted_rows(mixture_df)
    max_doc_tokens = Counter()
    for row in mixed_rows:
        max_doc_tokens[row["lang"], row["source"]] = max(
            max_doc_tokens[row["lang"], row["source"]], row["n_tokens"]
        )
    assert (
        input_tokens
        <= sum(row["n_tokens"] for row in mixed_rows)
        < input_tokens + max_doc_tokens.total()
    )
    assert max(Counter(row["doc_id"] for row in mixed_rows).values()) == 2
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()
