import base64
import copy
import hashlib
import os
import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridtide.llm import bpe, jobs
from gridtide.llm.training_order import (
    permute,
    read_sequences,
    shard_name,
    write_training_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's  <|endoftext|> they'LL 1,024.5 \n\n  x ",
    "a  　 b\u0085  c",
    "𓀀🧬",
    "z" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_encode_matches_tiktoken_on_random_strings(vocabulary, expected_ids):
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0᠎ '.,-sStTdae019²٣éß語🙂́",
        "'re",
        "'ll",
        "the",
        "ing",
        "aaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in rng.sample(range(0xD800), 3000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_encode_matches_tiktoken_on_short_edge_case_strings(vocabulary, expected_ids):
    texts = [
        "".join(text)
        for length in range(5)
        for text in product(" \n\x0b\xa0\u2003s'.1ö×я語", repeat=length)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_in_vocabulary_word_encodes_as_single_token_without_merge_path():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"da": 257}
    )
    assert vocabulary.encode(pa.array(["abc", "abcd", "abcda"])).to_pylist() == [
        [256],
        [*b"abcd"],
        [*b"abc", 257],
    ]


@pytest.mark.parametrize("cache_bits", [1, 6, 20])
def test_cache_state_does_not_affect_token_ids(
    vocabulary, expected_ids, monkeypatch, cache_bits
):
    monkeypatch.setattr(bpe, "CACHE_BITS", cache_bits)
    vocabulary = copy.copy(vocabulary)
    for texts in (
        [prose(1)],
        [prose(1)],
        [],
        [prose(2), *TEXTS],
        [None],
        [*TEXTS, prose(1), prose(3)],
    ):
        assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == [
            expected_ids(text) for text in texts
        ]


def test_pretokens_with_shared_prefix_do_not_collide_in_cache(vocabulary, expected_ids):
    for stem, length, suffix in product(
        ("internationalisations", "qzxj" * 5, "\0" * 20), range(20), ("", "s", "t")
    ):
        text = stem[:length] + suffix
        for _ in range(2):
            assert vocabulary.encode(pa.array([text])).to_pylist() == [
                expected_ids(text)
            ]


def test_cache_does_not_truncate_token_ids_to_16_bits():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 70_000}
    )
    for _ in range(2):
        assert vocabulary.encode(pa.array(["ab abc"])).to_pylist() == [
            [70_000, *b" ", 70_000, *b"c"]
        ]


def test_token_ids_offsets_and_round_trip(spark, vocabulary, expected_ids):
    rows = [
        *enumerate([*TEXTS, prose("long", 3000)]),
        (50, "again"),
        (50, "again"),
        (None, "no id"),
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(table(spark, rows)), vocabulary, offsets=True
    )
    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row, (_, text) in zip(collect_sorted_rows(encoded_df), rows, strict=True):
        assert row["token_ids"] == expected_ids(text)
        assert (
            list(zip(row["starts"], row["ends"]))
            == hf_tokenizer.encode(text or "").offsets
        )
    assert [
        row["text"] for row in collect_sorted_rows(bpe.decode(encoded_df, vocabulary))
    ] == [text or "" for _, text in rows]


def test_decode_handles_split_characters_and_unknown_ids(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a𓀀")
    id_sequences = [ids[:2], ids[2:], [ids[0], None, -1, 10**6], None, []]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = collect_sorted_rows(bpe.decode(encoded_df, vocabulary))
    assert decoded[0]["decoded_bytes"] + decoded[1]["decoded_bytes"] == "a𓀀".encode()
    assert [decoded[i]["text"] for i in (0, 2, 3, 4)] == ["a�", "a" + "�" * 3, "", ""]


def test_round_trip_job_matches_reference_tokenizers(
    spark, given, vocabulary, expected_ids
):
    expected = []
    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in read_input_rows(given):
        ids = expected_ids(row["text"])
        offsets = [
            offset
            for boundaries in zip(*hf_tokenizer.encode(row["text"] or "").offsets)
            for offset in boundaries
        ]
        hash_inputs = (
            ",".join(map(str, ids)),
            row["text"] or "",
            ",".join(map(str, offsets)),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(jobs.token_round_trip(spark, given))
    ] == sorted(expected)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(permute(np.arange(count), count, seed=1)) == list(range(count))


def test_permutation_is_pseudorandom_and_seed_dependent():
    indices = np.arange(5000)
    permutation_a = permute(indices, 5000, 1)
    permutation_b = permute(indices, 5000, 2)
    assert (
        np.abs(
            np.corrcoef(
                [indices, permutation_a, permutation_b, np.roll(permutation_a, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.05
    )
    assert list(permute(indices[[7, 4000]], 5000, 1)) == list(permutation_a[[7, 4000]])


def test_shards_contain_each_token_once_regardless_of_partitioning(
    spark, tmp_path, vocabulary, expected_ids
):
    rows = [
        (None, "no id"),
        *enumerate([*TEXTS, *map(prose, range(30))]),
        (90, "again"),
        (90, "again"),
    ]
    expected_tokens = [
        token for _, text in rows for token in (*expected_ids(text), vocabulary.size)
    ]
    multi_partition_dir = tmp_path / "one folder"
    single_partition_dir = tmp_path / "other"
    docs_df = with_clashing_columns(table(spark, rows, 4))
    index = collect_sorted_rows(
        write_training_shards(
            docs_df, str(multi_partition_dir), vocabulary, 64, 25, seed=3
        ),
        "slot",
    )
    write_training_shards(
        table(spark, rows, 1), str(single_partition_dir), vocabulary, 64, 25, seed=3
    )

    sequences = list(read_sequences(str(multi_partition_dir)))
    assert [row["slot"] for row in index] == list(range(len(sequences)))
    in_corpus_order = sorted(index, key=lambda row: row["sequence"])
    assert in_corpus_order != index
    assert [
        token
        for row in in_corpus_order
        for token in sequences[row["slot"]][: row["n_tokens"]]
    ] == expected_tokens
    for row in index:
        assert (
            zlib.crc32(
                (multi_partition_dir / shard_name(row["shard"])).read_bytes()[
                    row["byte_offset"] :
                ][:128]
            )
            == row["crc32"]
        )
    for slot in (0, 24, 25, 61, len(sequences), len(sequences) + 1):
        assert np.array_equal(
            list(read_sequences(str(single_partition_dir), slot)), sequences[slot:]
        )
    with pytest.raises(FileExistsError):
        write_training_shards(docs_df, str(multi_partition_dir), vocabulary)


def test_training_shards_job_writes_all_input_documents(
    spark, given, tmp_path, expected_ids
):
    index = collect_sorted_rows(
        jobs.training_shards(spark, given, str(tmp_path)), "slot"
    )
    assert sum(row["n_tokens"] for row in index) == sum(
        len(expected_ids(row["text"])) + 1 for row in read_input_rows(given)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("tokens/*.bin"))
        == len(index) * 2048 * 2
    )
