import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from gridtide.llm import jobs
from gridtide.llm.sharding import shard_by_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)


def group_by_shard(sharded_rows: list[dict]) -> dict:
    shards = defaultdict(list)
    for row in sharded_rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def assert_balanced(sharded_rows: list[dict], n_shards: int) -> None:
    shards = group_by_shard(sharded_rows)
    total_bytes = sum(row["size"] for row in sharded_rows)
    tolerance = max(
        0.001 * total_bytes / n_shards, max(row["size"] for row in sharded_rows) / 2
    )
    for shard, cumulative_bytes in enumerate(
        accumulate(sum(row["size"] for row in shards[n]) for n in range(n_shards)), 1
    ):
        assert abs(cumulative_bytes - total_bytes * shard / n_shards) <= tolerance


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_shards_are_balanced_with_heavily_duplicated_text(spark, part_bytes):
    rows = [
        (n, "the same" * 4 if n % 3 == 0 else f"{n} " * (n % 13)) for n in range(3000)
    ]
    sharded_rows = collect_sorted_rows(
        shard_by_bytes(table(spark, rows), 7, part_bytes=part_bytes)
    )
    assert [(row["doc_id"], row["text"]) for row in sharded_rows] == rows
    assert_balanced(sharded_rows, 7)
    assert sharded_rows == collect_sorted_rows(
        shard_by_bytes(table(spark, rows[::-1], 5), 7, part_bytes=part_bytes)
    )


@pytest.mark.parametrize("doc_id", [None, -1])
def test_shards_are_balanced_with_heavily_duplicated_row(spark, doc_id):
    rows = [
        (doc_id, "the same" * 4) if n % 3 == 0 else (n, f"{n} " * (n % 13))
        for n in range(1500)
    ]
    sharded_rows = collect_sorted_rows(
        shard_by_bytes(with_clashing_columns(table(spark, rows)), 7)
    )
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    assert_balanced(sharded_rows, 7)


def test_small_duplicate_groups_share_a_shard(spark):
    rows = [(n, f"text {n // 3}") for n in range(900)]
    sharded_rows = collect_sorted_rows(
        shard_by_bytes(table(spark, rows), 7, tolerance=0.05)
    )
    assert len({(row["text"], row["shard"]) for row in sharded_rows}) == 300


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "x" * 3_000_000),
        *[(21, "again")] * 3,
        (None, None),
        (None, None),
    ]
    sharded_rows = collect_sorted_rows(
        shard_by_bytes(with_clashing_columns(table(spark, rows)), 40)
    )
    assert [row["size"] for row in sharded_rows] == [
        len((text or "").encode()) + 16 for _, text in rows
    ]
    assert set(group_by_shard(sharded_rows)) <= set(range(40)) and {
        row["key"] for row in sharded_rows
    } == {"mine"}


def test_sharding_job_shuffles_once_without_python_udfs(spark, given):
    sharded_df = jobs.byte_balanced_shards(spark, given)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    sharded_rows = collect_sorted_rows(sharded_df)
    assert_balanced(sharded_rows, 40)
    checksums = {
        row["doc_id"]: zlib.crc32((row["text"] or "").encode())
        for row in read_input_rows(given)
    }
    assert {row["doc_id"]: row["text_crc32"] for row in sharded_rows} == checksums
