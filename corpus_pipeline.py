"""Pipeline that turns raw documents into token ids for a training mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from gridtide.llm import bpe
from gridtide.llm.frames import pack_row, unpack_row
from gridtide.llm.jobs import STANDARD_RECIPE, read_table
from gridtide.llm.mixing import mix_sources
from gridtide.llm.near_duplicates import drop_near_duplicates
from gridtide.llm.quality import filter_by_quality
from gridtide.llm.sentence_spans import remove_repeated_sentences
from gridtide.sources.files import Outputs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or outside their language's perplexity range."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80%. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_sentences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate sentence spans and update `n_chars`. Drop a document only if all its text was removed."""
    deduped = remove_repeated_sentences(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = size("removed") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_row(deduped.filter(is_unchanged | (col("text") != "")), **updates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard recipe, dropping those with no words. A null source is treated as web."""
    packed = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return unpack_row(mix_sources(packed, STANDARD_RECIPE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and SHA-256 of the decoded bytes. Null text yields no tokens."""
    return bpe.encode(docs, bpe.load_vocabulary(), decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_sentences),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to Parquet and read by the next."""
    outputs = Outputs(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
