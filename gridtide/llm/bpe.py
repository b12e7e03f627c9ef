"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library."""

import base64
import codecs
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from gridtide.llm.frames import Columns, map_slices, broadcast_with_code
from gridtide.llm.piece_cache import PieceCache
from gridtide.llm.texts import Texts, binary_array, sizes_to_offsets

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
WORDS_PER_CALL = 128
# Each worker caches up to two million words, which takes 64 MB with 16-bit token ids.
CACHE_BITS = 21
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Byte-level alphabet: printable bytes map to themselves, and the rest map to code points starting at U+0100.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHARACTER = {byte: byte for byte in PRINTABLE} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}
# No byte maps to this character and no merge includes it, so it can delimit words encoded as a single string.
WORD_BREAK = "\0"
WORD_ALPHABET = WORD_BREAK + "".join(
    chr(BYTE_TO_CHARACTER[byte]) for byte in range(1, 256)
)

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
STARTS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class Vocabulary:
    """A byte-level BPE vocabulary with the GPT-2 split pattern and no special tokens. Ids are less than `size`."""

    def __init__(self, ranks: Mapping[bytes, int]):
        """Derive merges from `ranks`: any two tokens that concatenate to a third can merge, ordered by its rank."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary lacks the single bytes {missing}")
        token_to_id = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        self.size = max(ranks.values()) + 1
        tokenizer = Tokenizer(
            models.BPE(
                token_to_id | {WORD_BREAK: self.size}, merges, ignore_merges=True
            )
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.definition = tokenizer.to_str()

    def __getstate__(self) -> dict:
        """Serialize only the size and definition. Each process builds its own tokenizer and cache."""
        return {"size": self.size, "definition": self.definition}

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(CACHE_BITS, self.size)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes. The entry at index `size` is the replacement for unknown ids."""
        tokens = [REPLACEMENT] * (self.size + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            if token != WORD_BREAK:
                tokens[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(tokens, pa.large_binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Texts are split at word boundaries, and only uncached pieces are tokenized."""
        texts = Texts(column)
        splits = _find_safe_split_offsets(texts)
        encoded = self._cache.ids(texts.data, splits, self._encode_each)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(splits, texts.bounds)), encoded.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to concatenated raw bytes, which reassembles characters split across tokens."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = Texts(
            self._token_bytes.take(
                np.where((ids >= 0) & (ids < self.size), ids, self.size)
            )
        )
        return binary_array(
            tokens.data,
            tokens.bounds[
                sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def offsets(
        self, column: pa.Array, token_ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets. Tokens that split a character all include it."""
        texts = Texts(column)
        counts = token_ids.value_lengths().to_numpy()
        char_offsets = sizes_to_offsets(~texts.continuations()).astype(np.int32)
        byte_bounds = self._byte_bounds(token_ids.flatten().to_numpy())
        base = np.repeat(char_offsets[texts.bounds[:-1]], counts)
        starts = char_offsets[byte_bounds[:-1] + 1] - 1 - base
        ends = char_offsets[byte_bounds[1:]] - base
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), starts
        ), pa.ListArray.from_arrays(sizes_to_offsets(counts), ends)

    def _byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(np.diff(Texts(self._token_bytes).bounds)[ids])

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Plain words are a single split-pattern match, so they skip the costly pre-tokenizer.

        Words that are already vocabulary tokens can't use this fast path: the tokenizer must receive them
        individually to emit them without applying merges.
        """
        is_plain = pc.match_substring_regex(pieces.cast(pa.string()), PLAIN_WORD)
        is_token = pc.is_in(pieces.cast(pa.large_binary()), self._token_bytes)
        use_fast_path = pc.and_not(is_plain, is_token).to_numpy(zero_copy_only=False)
        order = np.argsort(~use_fast_path, kind="stable")
        n_fast_path = use_fast_path.sum()
        pieces = pieces.take(order)
        id_batches = [
            *_encode_pieces(
                pieces[:n_fast_path],
                Tokenizer(self._tokenizer.model),
                _to_byte_level_chars,
            ),
            *_encode_pieces(
                pieces[n_fast_path:],
                self._tokenizer,
                lambda batch: list(map(bytes.decode, batch)),
            ),
        ]
        ids = np.concatenate([np.empty(0, np.int32), *id_batches])
        ids = ids[ids != self.size]
        encoded = pa.ListArray.from_arrays(
            np.searchsorted(self._byte_bounds(ids), Texts(pieces).bounds), ids
        )
        return encoded.take(np.argsort(order))


def _find_safe_split_offsets(texts: Texts) -> np.ndarray:
    """Return byte offsets where texts can be split without changing any match of the split pattern.

    A match ends at a letter followed by an ASCII non-letter. A match also starts at the last whitespace character
    before a visible one, and covers only that character unless it is a space. Ambiguous positions are left to the
    pre-tokenizer.
    """
    data = texts.data
    is_split = np.zeros(len(texts.data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter_end = (data | 0x20) - ord("a") < 26
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter_end[1:] |= (prev_bytes == 0xC3) & (next_bytes | 0x20 != 0xB7)
    is_split[1:-1] = is_letter_end[:-1] & ~is_letter_end[1:] & (next_bytes < 0x80)

    is_visible = np.append(STARTS_VISIBLE[data], False)
    is_visible[texts.bounds] = False
    is_last_whitespace = ((data == 0x20) | (data - 0x09 < 5)) & is_visible[1:]
    is_split[:-1] |= is_last_whitespace
    is_split[1:] |= is_last_whitespace & (data != 0x20)
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)


def _to_byte_level_chars(words: Sequence[bytes]) -> list[str]:
    return [
        codecs.charmap_decode(WORD_BREAK.encode().join(words), "strict", WORD_ALPHABET)[
            0
        ]
    ]


def _encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, to_words: Callable[..., list[str]]
) -> Iterator[np.ndarray]:
    for start in range(0, len(pieces), WORDS_PER_CALL):
        words = to_words(
            pieces.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        yield np.array(encoding.ids, np.int32)


def load_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    """Load a file with one base64 token and rank per line. Defaults to the multilingual file in `$TOKENIZER_DIR`.

    The file is read on the driver. The vocabulary is broadcast and takes a few MB regardless of corpus size.
    """
    return _parse_ranks(
        Path(
            ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def sanitize_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 sequences with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row without a shuffle, returning `doc_id` and `token_ids`.

    `offsets` adds each token's character range as `starts` and `ends`. `decoded` adds `decoded_bytes`, decoded from
    the ids in the same task, for round-trip verification.

    Texts are not truncated, and strings that look like special tokens are treated as ordinary text. Null or empty
    text yields no tokens. Rows are encoded independently, so null or duplicate `doc_id` values have no effect.
    Empty input produces empty output.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        token_ids = broadcast_vocab.value.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "token_ids": token_ids}
        if offsets:
            columns["starts"], columns["ends"] = broadcast_vocab.value.offsets(
                batch["text"], token_ids
            )
        if decoded:
            columns["decoded_bytes"] = broadcast_vocab.value.decode(token_ids)
        return columns

    ddl = "doc_id long, token_ids array<int>"
    ddl += (
        ", starts array<int>, ends array<int>" * offsets
        + ", decoded_bytes binary" * decoded
    )
    return map_slices(sanitize_utf8_texts(docs), encode_slice, ddl)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id`, `decoded_bytes` and `text`.

    A null list is treated as empty, and a null or unknown id decodes to U+FFFD. If a list is split mid-character,
    `decoded_bytes` keeps the partial bytes so adjacent lists can be concatenated, while `text` contains U+FFFD.
    """

    def decode_slice(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "decoded_bytes": vocabulary.decode(batch["token_ids"]),
        }

    tokens_df = encoded.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    decoded_df = map_slices(
        tokens_df, decode_slice, "doc_id long, decoded_bytes binary", column="token_ids"
    )
    return decoded_df.withColumn(
        "text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
