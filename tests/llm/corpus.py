"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tas vu shi on el da gro pe né ul tri".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "naïve 日本語 🙂 text here\r\nand\x0bthere\x00",
    "\n\n.\n",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row version kept removed key size leaf rank epoch part name language bucket tokens a.b".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int | str, sentences: int = 10, words: int = 10) -> str:
    rng = random.Random(seed)
    return " ".join(
        " ".join(generate_random_words(rng, words)).capitalize() + "."
        for _ in range(sentences)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    full_rows = [
        (*row, *("en", "src0")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_input_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by `sort_key` with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_key] is None, row[sort_key])
    )
