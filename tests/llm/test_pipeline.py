import hashlib
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

import corpus_pipeline
from gridtide.llm import (
    bpe,
    jobs,
    kneser_ney,
    minmax,
    sentence_spans,
    suffix_sort,
    training_order,
)
from gridtide.llm.html import extraction
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    read_input_rows,
    prose,
    collect_sorted_rows,
    table,
    with_clashing_columns,
)

JOBS = (
    corpus_pipeline.run,
    jobs.suffix_array_dedup,
    jobs.page_main_text,
    jobs.training_shards,
    jobs.byte_balanced_shards,
    jobs.nearest_embeddings,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: prose(n, 20) for n in range(40)}
    shared_passage = prose("shared", 6)
    duplicate_texts = {
        50: clean_texts[1],
        51: clean_texts[2] + " Kalo.",
        52: f"{prose(52)}\n{shared_passage}",
        53: f"{shared_passage}\n{prose(53)}",
        54: f"{clean_texts[3]}\n{clean_texts[4]}",
    }
    rows = [
        (n, text, "en", [None, "src0", "src1", "src7"][n % 4])
        for n, text in (clean_texts | duplicate_texts).items()
    ]
    docs = with_clashing_columns(
        table(
            spark,
            [*rows, rows[0], (None, prose("no id")), *enumerate(EDGE_CASE_TEXTS, 100)],
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenized = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    )

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    filtered, doc_deduped, span_deduped, mixed = stage_outputs = [
        read_input_rows(str(tmp_path), name) for name in stage_names
    ]
    assert all(
        list(row) == docs.columns and row["epoch"] == row["removed"] == "mine"
        for output in stage_outputs
        for row in output
    )
    assert {row["doc_id"] for row in filtered} == {*clean_texts, *duplicate_texts, None}
    assert sorted(row["doc_id"] or 0 for row in doc_deduped) == [
        0,
        *clean_texts,
        52,
        53,
        54,
    ]
    assert {row["doc_id"]: row["text"] for row in span_deduped} == clean_texts | {
        52: duplicate_texts[52],
        53: prose(53),
        None: prose("no id"),
    }
    assert all(row["n_chars"] == len(row["text"]) for row in span_deduped)
    assert all(row in span_deduped for row in mixed) and len(
        {row["doc_id"] for row in mixed}
    ) < len(mixed)
    digests = sorted(hashlib.sha256(row["text"].encode()).hexdigest() for row in mixed)
    assert sorted(row["decoded_sha256"] for row in tokenized) == digests


def test_empty_input_produces_empty_output(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "pages": pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        ),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ),
    }
    for name, schema in schemas.items():
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor() as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_callables = [
        minmax.SimilarityConfig().sketch,
        sentence_spans.SpanRule().hash_spans,
        suffix_sort.sort_suffixes,
        extraction.main_texts,
        kneser_ney.HashArrays,
        training_order.permute,
        bpe.Vocabulary,
    ]
    loader_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'gridtide' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(executor_callables),
        cwd=tmp_path,
        check=True,
    )
