"""Write token sequences to pre-shuffled, fixed-stride shards that are read sequentially during training.

The output folder contains the shards (`shard-00000.bin`, ...), `index.parquet`, and `manifest.json`, which is written
last. Shards store raw little-endian token ids, so the byte offset of any slot can be computed from the manifest.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from gridtide.llm.bpe import Vocabulary, sanitize_utf8_texts
from gridtide.llm.frames import (
    Columns,
    arrow_schema,
    array_literal,
    map_groups,
    map_slices,
    broadcast_with_code,
)
from gridtide.llm.texts import (
    Texts,
    binary_array,
    run_start_mask,
    concat_ranges,
    find_runs,
    mix64,
)
from gridtide.sources.files import materialize, write_parquet
from gridtide.sources.filesystem import exists, qualify_path, publish_text

MANIFEST = "manifest.json"
PIECES_DDL = (
    "shard int, slot long, sequence long, position int, n_tokens int, packed binary"
)
DOCUMENTS_PER_READ = 512
DENSE_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "7"}


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate any slot. The last sequence of the corpus is padded with `separator`."""

    tokens: int
    sequence_tokens: int
    shard_sequences: int
    separator: int
    dtype: str
    seed: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.token_bytes


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:05d}.bin"


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Map `numbers` through a seeded permutation of `range(count)` without building a lookup table.

    An eight-round Feistel network permutes integers of an even bit width. Out-of-range results are permuted again
    until they fall below `count` (cycle walking), which takes fewer than four iterations on average.
    """
    half_bits = np.uint64(max(math.ceil((count - 1).bit_length() / 2), 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(hashlib.sha512(str(seed).encode()).digest(), "<u8")
    permuted = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents, write them to `folder` in training order, and return the sequence index.

    Documents are concatenated in id order, each followed by a separator, and split into sequences. `permute` assigns
    each sequence a slot, and consecutive slots form a shard. The index has columns `slot`, `sequence`, `shard`,
    `byte_offset`, `n_tokens` (excluding padding) and `crc32`. Shard contents are independent of partitioning.

    Long texts span multiple sequences, and a null or empty text produces only a separator. Duplicate rows are
    kept, and null ids sort first. Empty input produces a manifest and no shards. Completed output is never
    overwritten; an interrupted run restarts from scratch. Tasks write through PyArrow, so `folder` and
    `spark.checkpoint.dir` must be on a file system that it supports.

    Texts are encoded once and tokens are shuffled once: token offsets are computed on a narrow table and then
    passed to the tasks that read the materialized tokens.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("Sequences and shards can't be empty")
    spark = docs.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds training shards")
    dtype = "<u2" if vocabulary.size < 1 << 16 else "<u4"
    encode_batch = partial(
        _encode_documents, broadcast_with_code(spark, vocabulary), dtype
    )
    encoded = map_slices(
        sanitize_utf8_texts(docs),
        encode_batch,
        "doc_id long, n_tokens long, tokens binary",
    )
    materialized = materialize(
        encoded.withColumn("digest", xxhash64("tokens")), DENSE_PARQUET
    )
    token_offsets, total_tokens = _compute_token_offsets(materialized)

    manifest = Manifest(
        total_tokens, sequence_tokens, shard_sequences, vocabulary.size, dtype, seed
    )
    by_file = token_offsets.groupBy("file").agg(
        sort_array(collect_list(struct("row", "place"))).alias("rows")
    )
    files = by_file.select("file", col("rows.place").alias("places")).repartition(
        max(len(materialized.inputFiles()), 1)
    )
    pieces = files.mapInArrow(
        partial(_split_files_into_pieces, manifest, arrow_schema(PIECES_DDL)),
        PIECES_DDL,
    )
    by_shard = pieces.repartitionById(max(manifest.shards, 1), "shard")
    index_ddl = "slot long, sequence long, shard int, byte_offset long, n_tokens int, crc32 long"
    index_rows = map_groups(
        by_shard,
        "shard",
        partial(_write_shard, manifest, qualify_path(spark, folder)),
        index_ddl,
    )
    index = write_parquet(index_rows, f"{folder}/index.parquet")
    publish_text(spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest)))
    return index


def read_sequences(folder: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from `folder` (a URI or absolute path), starting at `from_slot`, without Spark."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    for shard_id in range(from_slot // manifest.shard_sequences, manifest.shards):
        with fs.open_input_file(f"{path}/{shard_name(shard_id)}") as stream:
            stream.seek(
                min(
                    max(from_slot - shard_id * manifest.shard_sequences, 0)
                    * manifest.stride,
                    stream.size(),
                )
            )
            while sequence := stream.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)


def _encode_documents(shared: Broadcast, dtype: str, rows: pa.RecordBatch) -> Columns:
    vocabulary = shared.value
    token_ids = vocabulary.encode(rows["text"])
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(
        token_ids.values.to_numpy().astype(dtype), offsets[1:], vocabulary.size
    )
    offsets = offsets + np.arange(len(offsets))
    packed = binary_array(tokens.view(np.uint8), offsets * tokens.itemsize)
    return {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets), "tokens": packed}


def _compute_token_offsets(materialized: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's global token offset (`place`), keyed by `file` and `row`, and the total token count."""
    sort_keys = "doc_id", "digest", "file", "row"
    metadata_columns = "_metadata.file_path AS file", "_metadata.row_index AS row"
    sizes = materialized.selectExpr("doc_id", "digest", "n_tokens", *metadata_columns)
    sizes = materialize(
        sizes.repartitionByRange(*sort_keys).withColumn("part", spark_partition_id())
    )
    partition_totals = sorted(sizes.groupBy("part").sum("n_tokens").collect())
    partition_offsets = [0] * (partition_totals[-1].part + 1 if partition_totals else 0)
    total_tokens = 0
    for partition_id, n_tokens in partition_totals:
        partition_offsets[partition_id], total_tokens = (
            total_tokens,
            total_tokens + n_tokens,
        )
    window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    token_offset = (
        get(array_literal(partition_offsets), "part")
        + F.sum("n_tokens").over(window)
        - col("n_tokens")
    )
    return sizes.select("file", "row", token_offset.alias("place")), total_tokens


def _split_files_into_pieces(
    manifest: Manifest, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_uri, token_offsets in zip(batch["file"].to_pylist(), batch["places"]):
            fs, path = FileSystem.from_uri(file_uri)
            token_offsets = token_offsets.values.to_numpy()
            with pq.ParquetFile(path, filesystem=fs) as parquet_file:
                for rows in parquet_file.iter_batches(
                    DOCUMENTS_PER_READ, columns=["tokens"], use_threads=False
                ):
                    yield pa.RecordBatch.from_pydict(
                        _pieces(manifest, rows["tokens"], token_offsets[: len(rows)]),
                        schema,
                    )
                    token_offsets = token_offsets[len(rows) :]


def _pieces(
    manifest: Manifest, token_column: pa.Array, token_offsets: np.ndarray
) -> Columns:
    """Merge contiguous documents, split them at sequence boundaries, and assign each piece to its slot."""
    documents = Texts(token_column)
    token_bytes = manifest.token_bytes
    seq_len = manifest.sequence_tokens
    bounds = documents.bounds // token_bytes
    run_starts, run_lengths = find_runs(run_start_mask(token_offsets - bounds[:-1]))
    starts = token_offsets[run_starts]
    shifts = token_offsets[run_starts] - bounds[run_starts]
    ends = bounds[run_starts + run_lengths] + shifts
    pieces_per_run = (ends - 1) // seq_len - starts // seq_len + 1
    sequence_ids = concat_ranges(starts // seq_len, pieces_per_run)
    starts = np.maximum(np.repeat(starts, pieces_per_run), sequence_ids * seq_len)
    sizes = (
        np.minimum(np.repeat(ends, pieces_per_run), (sequence_ids + 1) * seq_len)
        - starts
    )
    slots = permute(sequence_ids, manifest.sequences, manifest.seed)
    codec = pa.Codec("zstd", 3)
    byte_offsets = (starts - np.repeat(shifts, pieces_per_run)) * token_bytes
    return {
        "shard": slots // manifest.shard_sequences,
        "slot": slots,
        "sequence": sequence_ids,
        "position": starts % seq_len,
        "n_tokens": sizes,
        "packed": [
            codec.compress(documents.data[a:b], asbytes=True)
            for a, b in zip(byte_offsets, byte_offsets + sizes * token_bytes)
        ],
    }


def _write_shard(manifest: Manifest, folder: str, pieces: pa.RecordBatch) -> Columns:
    """Assemble a shard, write it to a temporary file and rename it into place. Task retries are idempotent."""
    shard_id = pieces["shard"][0].as_py()
    first_slot = shard_id * manifest.shard_sequences
    n_sequences = min(manifest.shard_sequences, manifest.sequences - first_slot)
    rows = pieces["slot"].to_numpy() - first_slot
    sizes = pieces["n_tokens"].to_numpy()
    tokens = np.full(
        (n_sequences, manifest.sequence_tokens), manifest.separator, manifest.dtype
    )
    codec = pa.Codec("zstd")
    for row, position, size, compressed in zip(
        rows, pieces["position"].to_numpy(), sizes.tolist(), pieces["packed"]
    ):
        piece = codec.decompress(compressed.as_buffer(), size * manifest.token_bytes)
        tokens[row, position : position + size] = np.frombuffer(piece, manifest.dtype)

    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(tokens)
    fs.move(temp_path, f"{path}/{shard_name(shard_id)}")

    sequence_ids = np.empty(n_sequences, np.int64)
    sequence_ids[rows] = pieces["sequence"].to_numpy()
    return {
        "slot": first_slot + np.arange(n_sequences),
        "sequence": sequence_ids,
        "shard": np.full(n_sequences, shard_id),
        "byte_offset": np.arange(n_sequences) * manifest.stride,
        "n_tokens": np.bincount(rows, sizes, n_sequences).astype(np.int32),
        "crc32": [zlib.crc32(sequence) for sequence in tokens],
    }
