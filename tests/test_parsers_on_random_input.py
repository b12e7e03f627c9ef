"""Fuzz tests comparing the JSON and cell parsers with pure Python reference implementations.

All inputs are synthetic, produced by random generation and corruption.
"""

import datetime
import json
import random
import re

from pyspark.sql.functions import array_size

from gridtide.functions.cells import parse_time
from gridtide.sources.payloads import parse_payloads
from tests.support import parse_utc, collect_sorted_tuples, make_input_df

JSON_KEYS = ("data", "data", "startTime", "nationalDemand", "other")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


def generate_random_json(rng: random.Random, depth: int):
    json_type = rng.choice(
        ["scalar", "list", "list", "object", "object", "object"]
        if depth
        else ["scalar"]
    )
    if json_type == "list":
        return [generate_random_json(rng, depth - 1) for _ in range(rng.randrange(3))]
    if json_type == "object":
        return {
            rng.choice(JSON_KEYS): generate_random_json(rng, depth - 1)
            for _ in range(rng.randrange(3))
        }
    return rng.choice([None, 1, 2.5, True, "", "[]", "x"])


def corrupt_text(text: str, rng: random.Random, alphabet: str) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


def count_records(text: str) -> int | None:
    try:
        body = json.loads(text)
    except ValueError:
        return None
    if isinstance(body, dict) and "data" in body:
        body = body["data"]
    if isinstance(body, list):
        return len(body) if all(isinstance(record, dict) for record in body) else None
    if isinstance(body, dict) and all(
        isinstance(column_values, list) for column_values in body.values()
    ):
        lengths = {len(column_values) for column_values in body.values()} or {0}
        return lengths.pop() if len(lengths) == 1 else None
    return None


def parse_reference_timestamp(text: str) -> datetime.datetime | None:
    if not TIMESTAMP_PATTERN.fullmatch(text.strip(" ")):
        return None
    try:
        timestamp = datetime.datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def test_payload_record_counts_match_reference(spark):
    rng = random.Random(0)
    payloads = [json.dumps(generate_random_json(rng, depth=5)) for _ in range(15_000)]
    payloads += [corrupt_text(payload, rng, '[]{},:" ') for payload in payloads[:5_000]]
    request_fields = (
        1,
        "demand",
        "forecast",
        datetime.date(2024, 1, 2),
        parse_utc("2024-01-02"),
    )
    parsed_df = parse_payloads(
        make_input_df(
            spark,
            "feed_payloads",
            [(i, *request_fields, payload) for i, payload in enumerate(payloads)],
        )
    )
    record_counts = collect_sorted_tuples(
        parsed_df.select("payload_id", array_size("records"))
    )
    assert (
        sorted(
            (
                (payloads[i], n)
                for i, n in record_counts
                if n != count_records(payloads[i])
            ),
            key=str,
        )
        == []
    )


def test_parsed_timestamps_match_reference(spark):
    rng = random.Random(0)
    valid_timestamps = [
        "2024-02-29",
        "2023-12-31 23:59",
        "2024-10-27T01:30:00Z",
        "2024-03-31T10:10:10.1234567-03:30",
    ]
    valid_timestamps += ["2024-06-30T20:00+10:00", "2024-01-01 00:00:00+00:00"]
    texts = sorted(
        {
            corrupt_text(rng.choice(valid_timestamps), rng, "0123456789TZ +-:.")
            for _ in range(30_000)
        }
    )
    cells_df = spark.createDataFrame(list(enumerate(texts)), "i int, cell string")
    parsed_rows = collect_sorted_tuples(cells_df.select("i", parse_time("cell")))
    assert [
        (texts[i], timestamp)
        for i, timestamp in parsed_rows
        if timestamp != parse_reference_timestamp(texts[i])
    ] == []
