"""Near-duplicate clustering: LSH on min-max signatures finds candidates, which are verified on full shingle sets.

Candidate pairs are never materialized. Identical sets are deduplicated first. The rest are compared in blocks of
bounded size, and each block emits only its connected components:

1. Candidates are grouped by their *anchor*, the smallest id in any of their buckets. Each group is
   hash-partitioned into blocks, and its most central document is replicated to every block. This resolves nearly
   all links, regardless of cluster size, and sends each text only once.
2. Buckets that still have unconnected members in different blocks are resolved exactly, one block pair at a time.
   Only this step can take superlinear time, in the number of documents that resemble a large cluster without
   belonging to it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridtide.llm.components import find_connected_components
from gridtide.llm.frames import (
    WORD,
    Columns,
    materialize_for_shuffle_join,
    map_groups,
    map_slices,
    pack_row,
    unpack_row,
)
from gridtide.llm.minmax import SimilarityConfig, label_components
from gridtide.sources.files import materialize

BLOCK_DOCUMENTS = 1024
# A document with more shingles than this counts as multiple documents when sizing blocks.
DOCUMENT_SHINGLES = 256


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` per row.

    Texts are compared in full after ASCII lowercasing. A text shorter than one shingle counts as a single
    shingle. Null and blank texts have no shingles and match nothing. Rows with a null id match nothing, have no
    component and are kept. Rows with the same id are treated as one document, which can match on any of its
    texts. Empty input gives empty output. `block_size` affects performance, not the match criteria.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    ddl = "doc_id long, n_shingles long, set_id binary, buckets array<long>"
    sketches = materialize(map_slices(texts, similarity.sketch, ddl))
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            any_value("buckets").alias("buckets"),
        )
    )
    representatives = distinct_sets.filter("copies > 1").select(
        "set_id", col("doc_id").alias("other")
    )
    exact_edges = (
        sketches.join(representatives, "set_id")
        .select(col("doc_id").alias("node"), "other")
        .dropna()
    )
    fuzzy_edges = _verify_candidate_links(
        _find_candidate_buckets(distinct_sets), texts, similarity, block_size
    )
    roots = find_connected_components(
        fuzzy_edges.unionByName(exact_edges)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, deduplicated to one row per id.

    All rows with a null id are kept. See `find_near_duplicates` for other edge cases.
    """
    duplicate_ids = materialize_for_shuffle_join(
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    packed = pack_row(docs, doc_id=col("doc_id").cast("long"))
    dedup_window = Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
    deduplicated = (
        packed.dropna(subset="doc_id")
        .withColumn("delivery", row_number().over(dedup_window))
        .filter("delivery = 1")
    )
    return unpack_row(deduplicated.join(duplicate_ids, "doc_id", "left_anti")).union(
        docs.filter(isnull("doc_id"))
    )


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per member of each multi-document bucket, with the bucket's `size` and smallest id (`leader`)."""
    weight = ceil(col("n_shingles") / DOCUMENT_SHINGLES).alias("weight")
    bucket_members = distinct_sets.select(
        "doc_id", weight, explode("buckets").alias("bucket")
    )
    buckets = bucket_members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    return materialize(
        bucket_members.join(
            materialize_for_shuffle_join(buckets.filter("size > 1")), "bucket"
        )
    )


def _verify_candidate_links(
    bucket_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return (`node`, `other`) edges connecting all near-duplicates that share a bucket."""
    candidates = bucket_members.groupBy("doc_id").agg(
        F.min("leader").alias("anchor"),
        F.sum("size").alias("centrality"),
        F.max("weight").alias("weight"),
    )
    non_blank_texts = texts.filter(col("text").rlike(WORD))
    candidates = materialize(
        non_blank_texts.join(
            materialize_for_shuffle_join(candidates), "doc_id"
        ).distinct()
    )
    labelled = materialize(_label_large_buckets(candidates, similarity, block_size))
    tiles = _build_pending_tiles(bucket_members, labelled, block_size).join(
        candidates.select("doc_id", "text"), "doc_id"
    )
    cross_block_edges = map_groups(
        tiles, "tile", partial(_link_labels, similarity), "node long, other long"
    )
    return labelled.select(
        col("doc_id").alias("node"), col("label").alias("other")
    ).unionByName(cross_block_edges)


def _block_count(block_size: int) -> Column:
    return least(ceil(F.sum("weight") / block_size), count("*")).alias("blocks")


def _block_id() -> Column:
    return pmod(xxhash64("doc_id"), col("blocks"))


def _label_large_buckets(
    candidates: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Partition each anchor group into blocks and label the connected components within each block.

    Candidates connected to the group's centre take its id as their label. Others take their component's smallest id.
    """
    centre = max_by("doc_id", struct("centrality", bitwise_not("doc_id"))).alias(
        "centre"
    )
    anchor_groups = materialize_for_shuffle_join(
        candidates.groupBy("anchor").agg(_block_count(block_size), centre)
    )
    all_block_ids = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("centre"), all_block_ids).otherwise(
        array(_block_id())
    )
    assignments = candidates.join(anchor_groups, "anchor").withColumn(
        "number", explode(block_ids)
    )
    assignments = assignments.select(
        "doc_id",
        "anchor",
        "weight",
        "centre",
        "text",
        xxhash64("anchor", "number").alias("met_in"),
    )
    ddl = "doc_id long, anchor long, weight long, met_in long, label long, central boolean"
    return map_groups(assignments, "met_in", partial(_label_block, similarity), ddl)


def _label_block(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Columns:
    doc_ids = rows["doc_id"].to_numpy()
    centre_id = rows["centre"][0].as_py()
    component_ids = label_components(similarity.links(rows["text"]), doc_ids)
    linked_to_centre = component_ids == component_ids[np.argmax(doc_ids == centre_id)]
    passthrough = {
        name: rows[name] for name in ("doc_id", "anchor", "weight", "met_in")
    }
    return {
        **passthrough,
        "label": np.where(linked_to_centre, centre_id, component_ids),
        "central": linked_to_centre,
    }


def _build_pending_tiles(
    bucket_members: DataFrame, labelled: DataFrame, block_size: int
) -> DataFrame:
    """Return the `doc_id` and `label` of documents still to be compared, keyed by `tile` (a pair of blocks).

    Each anchor group is repartitioned to separate documents connected to its centre from the rest. Blocks of
    centre-connected documents share one label, so they are never compared with each other.
    """
    doc_labels = labelled.groupBy("doc_id", "anchor", "weight", "label", "central").agg(
        F.min("met_in").alias("met_in")
    )
    block_counts = materialize(
        labelled.groupBy("anchor", "central").agg(_block_count(block_size))
    )
    block = xxhash64("anchor", "central", _block_id()).alias("block")
    assignments = doc_labels.join(block_counts, ["anchor", "central"]).select(
        "doc_id", "label", "met_in", block
    )
    bucket_blocks = materialize(
        bucket_members.join(assignments, "doc_id")
        .groupBy("bucket", "block")
        .agg(
            collect_set(struct("doc_id", "label")).alias("members"),
            _single_value_or_null("label"),
            _single_value_or_null("met_in"),
        )
    )
    unresolved = bucket_blocks.groupBy("bucket").agg(
        _single_value_or_null("label"), _single_value_or_null("met_in")
    )
    unresolved = materialize(
        unresolved.filter("label IS NULL AND met_in IS NULL").select("bucket")
    )
    bucket_blocks = materialize(bucket_blocks.join(unresolved, "bucket", "left_semi"))
    other_blocks = bucket_blocks.select(
        "bucket", col("block").alias("other"), col("label").alias("other_label")
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    return (
        bucket_blocks.join(other_blocks, "bucket")
        .filter(coalesce(col("label") != col("other_label"), lit(True)))
        .groupBy(tile)
        .agg(flatten(collect_list("members")).alias("members"))
        .select("tile", array_sort("members").alias("members"))
        .select(
            "tile",
            inline(
                F.filter(
                    "members",
                    lambda member, i: ~member.eqNullSafe(get("members", i - 1)),
                )
            ),
        )
    )


def _single_value_or_null(name: str) -> Column:
    """Aggregate a column to its value if all rows have the same one, otherwise to null."""
    return when(
        (F.min(name) == F.max(name)) & (count(name) == count("*")), F.min(name)
    ).alias(name)


def _link_labels(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Columns:
    labels = rows["label"].to_numpy()
    component_ids = label_components(
        similarity.links(rows["text"]) | (labels[:, None] == labels), labels
    )
    nodes, first_indices = np.unique(labels, return_index=True)
    return {"node": nodes, "other": component_ids[first_indices]}
