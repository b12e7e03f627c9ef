import datetime
import json
from types import SimpleNamespace

import pytest

from gridtide.plans.ingest import backfill_feeds
from gridtide.plans.prepare import combine_series_tree
from gridtide.session import unique_shared_path, run_concurrently, get_shared_dir
from gridtide.sources import payloads
from gridtide.sources.feed_tree import read_feed_tree, write_feed_tree
from gridtide.sources.files import read_csv, write_csv, write_parquet
from gridtide.sources.tables import COMBINED, WIDE, load, load_combined
from tests.awkward_tables import INVALID_RESPONSES
from tests.support import (
    make_arrow_table,
    parse_utc,
    collect_sorted_tuples,
    make_input_df,
)


def make_payloads_df(spark, bodies):
    request_fields = (
        1,
        "demand",
        "forecast",
        datetime.date(2024, 1, 2),
        parse_utc("2024-01-02"),
    )
    return make_input_df(
        spark,
        "feed_payloads",
        [(i, *request_fields, body) for i, body in enumerate(bodies)],
    )


def write_partition_file(root, partition_dir, text):
    path = root / partition_dir / "data.csv"
    path.parent.mkdir(parents=True)
    path.write_text(text)


def test_all_payload_formats_flatten_to_same_records(spark):
    records = [
        {"startTime": "2024-01-02T00:00Z", "nationalDemand": 5},
        {"nationalDemand": "6.5", "startTime": None},
    ]
    columns = {"nationalDemand": [5, "6.5"], "startTime": ["2024-01-02T00:00Z", None]}
    bodies = [
        json.dumps(body)
        for body in (
            records,
            {"data": records},
            columns,
            {"data": columns, "startTime": []},
        )
    ]
    flattened_df = payloads.flatten_records(
        payloads.parse_payloads(make_payloads_df(spark, bodies))
    )
    expected = [(0, None, parse_utc("2024-01-02"), 5.0)] * 4 + [
        (1, None, None, 6.5)
    ] * 4
    assert (
        collect_sorted_tuples(
            flattened_df, "record_no", "publish_time", "start_time", "value_mw"
        )
        == expected
    )


def test_invalid_payloads_are_quarantined_unchanged(spark):
    # The invalid response bodies are synthetic.
    invalid_bodies = [
        *INVALID_RESPONSES,
        "[]]",
        "[],[]",
        "{}{}",
        '[{"nationalDemand": NaN}]',
    ]
    invalid_bodies += ["[{}],null]} junk", '[{}],null],"x":[1', '[]],"items":[[{}]']
    quarantine_df = payloads.get_invalid_payloads(
        payloads.parse_payloads(
            make_payloads_df(spark, [*invalid_bodies, "[]", "[{}]"])
        )
    )
    expected = [
        (i, body, "malformed" if (body or "").strip() else "missing")
        for i, body in enumerate(invalid_bodies)
    ]
    assert (
        collect_sorted_tuples(quarantine_df, "payload_id", "payload", "status")
        == expected
    )


def test_backfill_supports_one_file_per_response(spark, tmp_path):
    partition_dir = (
        tmp_path
        / "responses/area_id=7/series=supply/kind=actual/request_day=2024-01-02"
    )
    partition_dir.mkdir(parents=True)
    records = [
        {"publishTime": "2024-01-03", "startTime": "2024-01-02", "generation": mw}
        for mw in (1, 2)
    ]
    for name in ("first.json", "again.json"):
        (partition_dir / name).write_text(json.dumps({"data": records}, indent=2))
    expected = [
        (7, "supply", "actual", parse_utc("2024-01-02"), parse_utc("2024-01-03"), 3.0)
    ]
    assert collect_sorted_tuples(backfill_feeds(spark, str(tmp_path))) == expected


def test_feed_tree_unions_partitions_by_column_name(spark, tmp_path, caplog):
    write_partition_file(
        tmp_path,
        "demand/actual",
        'value_mw,note,start_time,area_id\n7,"a, ""b""",2024-01-01,1\n',
    )
    write_partition_file(
        tmp_path,
        "supply/forecast",
        "area_id,publish_time,start_time,value_mw\n2,2024-01-02,x,8\n",
    )
    assert collect_sorted_tuples(read_feed_tree(spark, str(tmp_path))) == [
        (1, "demand", "actual", None, parse_utc("2024-01-01"), 7.0, 'a, "b"'),
        (2, "supply", "forecast", parse_utc("2024-01-02"), None, 8.0, None),
    ]
    assert "demand forecast feed is skipped" in caplog.text


def test_feed_tree_accepts_single_area_with_api_column_names(spark, tmp_path):
    write_partition_file(
        tmp_path,
        "demand/actual",
        "publishTime,startTime,value\n2024-01-01 00:30:00+00:00,2024-01-01,7\n",
    )
    expected = [
        (
            0,
            "demand",
            "actual",
            parse_utc("2024-01-01T00:30"),
            parse_utc("2024-01-01"),
            7.0,
        )
    ]
    assert collect_sorted_tuples(read_feed_tree(spark, str(tmp_path))) == expected


def test_quoted_newline_does_not_split_csv_row(spark, tmp_path):
    write_partition_file(
        tmp_path,
        "wind/actual",
        'area_id,publish_time,start_time,value_mw\n1,"bad\ncell",2024-01-01,5\n',
    )
    combined_df = combine_series_tree(
        spark, "", tree_dir=str(tmp_path), series=["wind"], kinds=["actual"]
    )
    assert collect_sorted_tuples(combined_df) == [
        (1, "wind", "actual", None, parse_utc("2024-01-01"), 5.0)
    ]


def test_feed_tree_raises_when_empty_or_missing_value_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_tree(spark, str(tmp_path))
    write_partition_file(
        tmp_path, "demand/actual", "area_id,start_time\n1,2024-01-01\n"
    )
    with pytest.raises(ValueError, match="demand/actual.*value_mw"):
        read_feed_tree(spark, str(tmp_path))


def test_feed_tree_round_trips_exactly_and_skips_empty_feeds(spark, tmp_path):
    rows = [
        (
            1,
            "demand",
            "actual",
            None,
            parse_utc("2024-11-03T04:00:00.000001"),
            0.1 + 0.2,
        ),
        (
            2**62 + 1,
            "supply",
            "actual",
            parse_utc("1969-12-31T23:59:59.999999"),
            parse_utc("2024-01-01"),
            -1e-300,
        ),
    ]
    counts = write_feed_tree(
        spark.createDataFrame(make_arrow_table(COMBINED, rows)), str(tmp_path)
    )
    assert list(counts.values()) == [1, 0, 1, 0]
    assert sorted(path.name for path in (tmp_path / "demand").glob("*/*")) == [
        "data.csv",
        "data.parquet",
    ]
    assert collect_sorted_tuples(read_feed_tree(spark, str(tmp_path))) == rows


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [(1, ' a, "b" \\'), (2, "two\nlines"), (3, "\t"), (4, None)]
    write_csv(
        spark.createDataFrame(rows, "n int, cell string"), str(tmp_path / "cells")
    )
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path / "cells"))) == [
        (str(n), cell) for n, cell in rows
    ]


def test_load_prefers_parquet_over_csv_and_raises_if_neither_exists(spark, tmp_path):
    path = str(tmp_path / "combined.parquet")
    with pytest.raises(FileNotFoundError, match="combined.csv"):
        load_combined(spark, path)
    (tmp_path / "combined.csv").write_text("series,kind,value_mw\ndemand,actual,1e1\n")
    assert collect_sorted_tuples(load_combined(spark, path), "value_mw") == [(10.0,)]
    write_parquet(spark.sql("SELECT 'demand' series, 'actual' kind, 20 value_mw"), path)
    assert collect_sorted_tuples(load_combined(spark, path), "value_mw") == [(20.0,)]


def test_load_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("series,actual\ndemand,1\n")
    with pytest.raises(ValueError, match="forecast, start_time"):
        load(spark, str(tmp_path / "wide.parquet"), WIDE)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    path = str(tmp_path / "combined.parquet")
    ntz_query = "SELECT 'demand' series, 'actual' kind, 1 value_mw, TIMESTAMP_NTZ'2024-03-10 02:30:00' start_time"
    write_parquet(spark.sql(ntz_query), path)
    assert collect_sorted_tuples(load_combined(spark, path), "start_time") == [
        (parse_utc("2024-03-10T02:30"),)
    ]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    write_parquet(
        make_input_df(spark, "load_history", []), str(tmp_path / "wide"), ["series"]
    )
    assert spark.read.parquet(str(tmp_path / "wide")).columns == list(WIDE)


def test_shared_path_uses_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert unique_shared_path(cluster_session, "run").startswith(
        "hdfs:///shared/gridtide/run-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
