"""Jobs that run each operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from gridtide.columns import require_columns
from gridtide.llm import bpe
from gridtide.llm.cuts import removed_bytes
from gridtide.llm.html.extraction import extract_main_text
from gridtide.llm.minmax import SimilarityConfig
from gridtide.llm.mixing import MixtureConfig, Weights, mix_sources
from gridtide.llm.near_duplicates import find_near_duplicates
from gridtide.llm.quality import evaluate_quality
from gridtide.llm.repeated_bytes import remove_repeated_bytes
from gridtide.llm.search import top_k
from gridtide.llm.sentence_spans import remove_repeated_sentences
from gridtide.llm.sharding import shard_by_bytes
from gridtide.llm.training_order import write_training_shards
from gridtide.sources.files import Outputs

TABLES = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# The token budget equals the corpus size, with curated sources and lower-resource languages upsampled.
STANDARD_RECIPE = MixtureConfig(
    domains=Weights({"web": 0.5, "reference": 0.3, "books": 0.2}),
    languages=Weights({"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}, other=0.02),
    domain_of={f"src{source_id}": "reference" for source_id in range(1, 6)}
    | {f"src{source_id}": "books" for source_id in range(6, 10)},
    max_epochs=2.0,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    require_columns(df, TABLES[table_name], table_name)
    return df


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on three-word shingles, flagging one per cluster to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=85)
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's cleaned text, removed spans and removal counts."""
    deduped_df = remove_repeated_sentences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.withColumns(
        {"n_removed": removed_bytes(), "n_spans": size("removed").cast("long")}
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard data mixture, returning one row per document for each epoch that includes it."""
    return mix_sources(read_table(spark, data_dir, "documents"), STANDARD_RECIPE)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 200
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    main_text_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return main_text_df.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs, decoded bytes and token offsets.

    Offsets are measured in characters and hashed as all start offsets followed by all end offsets.
    """
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.load_vocabulary(ranks_path)
    return bpe.encode(docs, vocabulary, offsets=True, decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        sha2(concat_ws(",", concat("starts", "ends").cast("array<string>")), 256).alias(
            "offsets_sha256"
        ),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Write all documents to `tokens` as shuffled 2,048-token sequences and return each sequence's location."""
    tokens_dir = Outputs(spark, out_dir).path("tokens")
    return write_training_shards(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        bpe.load_vocabulary(ranks_path),
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, returning each one's shard, slot and text checksum."""
    return shard_by_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each `vec_id` divisible by 50, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.filter(col("vec_id") % 50 == 0), embeddings, k)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count statistics, perplexity under a model of the full corpus, and filter decision."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
