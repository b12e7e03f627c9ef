"""Exact top-k search by inner product, over a bit-sliced index that is built and searched in blocks."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gridtide.llm.bit_slices import SlicedIndex
from gridtide.llm.frames import Columns, map_groups, map_slices
from gridtide.sources.files import materialize

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
# Queries scored per vectorised step: few enough for their bitmaps to stay in the CPU cache.
STEP_QUERIES = 64
LONG = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` highest-scoring rows per query.

    Both inputs have `vec_id` and `embedding`. Each component x is quantised to `floor(scale * x)`, and the score is
    the integer inner product. Ties go to the smaller id, and the row with the query's own id is never returned.

    A vector is skipped if it or its id is null, or if a component is null, not finite, or exceeds 62 bits after
    scaling. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Scores outside the range of a long are clamped to that range. If either input is empty, so is the result.

    Nothing is broadcast: each pair of index block and query batch is searched in a task, yielding up to `k` rows
    per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus_vectors = materialize(_quantise_vectors(rows, scale))
    query_vectors = materialize(_quantise_vectors(queries, scale))
    num_blocks = max(math.ceil(corpus_vectors.count() / block_rows), 1)
    num_batches = max(math.ceil(query_vectors.count() / block_queries), 1)

    ddl = "block long, ids array<long>, lows array<long>, digits int, slices binary"
    index = map_groups(
        corpus_vectors.withColumn("block", _hash_bucket(num_blocks)),
        "block",
        _index_block,
        ddl,
    )
    query_batches = query_vectors.groupBy(_hash_bucket(num_batches).alias("batch")).agg(
        collect_list(struct("*")).alias("queries")
    )
    num_tiles = num_blocks * num_batches
    num_partitions = min(num_tiles, 1 << 16)
    tile_id = (col("block") * num_batches + col("batch")).alias("tile")
    index = index.withColumn("batch", _explode_buckets(num_batches)).select(
        tile_id, "ids", "lows", "digits", "slices"
    )
    query_batches = query_batches.withColumn(
        "block", _explode_buckets(num_blocks)
    ).select(tile_id, "queries")
    tiles = index.repartition(num_partitions, "tile").join(
        query_batches.repartition(num_partitions, "tile").hint("merge"), "tile"
    )

    ddl = "query_id long, vec_id long, score long, beyond double"
    candidates = map_slices(
        tiles, partial(_search_tile, k), ddl, column="slices", limit=1
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("beyond"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _quantise_vectors(rows: DataFrame, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < float(1 << 62)) & isnotnull("vec_id")
    by_id = rows.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(transform(scaled, lambda x: floor(x))).alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _index_block(rows: pa.RecordBatch) -> Columns:
    index = SlicedIndex.build(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]))
    index_fields = {
        "ids": index.ids,
        "lows": index.lows,
        "digits": len(index.slices),
        "slices": index.slices.tobytes(),
    }
    return {
        "block": rows["block"][:1],
        **{name: [value] for name, value in index_fields.items()},
    }


def _search_tile(k: int, tile: pa.RecordBatch) -> Columns:
    """Return one index block's top `k` rows for each query in a batch. `beyond` is a score's overflow past a long."""
    ids, lows = (tile[name].flatten().to_numpy() for name in ("ids", "lows"))
    shape = tile["digits"][0].as_py(), len(lows), math.ceil(len(ids) / 64)
    index = SlicedIndex(
        ids, lows, np.frombuffer(tile["slices"][0].as_py(), np.uint64).reshape(shape)
    )
    queries = tile["queries"].flatten()
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_matrix(queries.field("vector"), len(lows))
    chunks = (
        slice(start, start + STEP_QUERIES)
        for start in range(0, len(query_ids), STEP_QUERIES)
    )
    hit_query_ids, hit_vec_ids, scores = map(
        np.concatenate,
        zip(*(index.top(query_ids[chunk], weights[chunk], k) for chunk in chunks)),
    )
    clamped = np.clip(scores, LONG.min, LONG.max)
    overflow = (scores - clamped).astype(float)
    return {
        "query_id": hit_query_ids,
        "vec_id": hit_vec_ids,
        "score": clamped.astype(np.int64),
        "beyond": overflow,
    }
