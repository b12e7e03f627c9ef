"""Tests for the files that jobs write to their output directories."""

import datetime
import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridtide import cli
from gridtide.plans import analysis, features, ingest, prepare, quality
from gridtide.plans.ingest_sql import PAYLOAD_AUDIT
from gridtide.sources.files import read_csv
from tests.support import (
    HALF_HOUR,
    to_pandas,
    assert_same_rows,
    parse_utc,
    collect_sorted_tuples,
    run_sql,
    write_table,
)


def list_file_names(directory):
    return {path.name for path in directory.iterdir()}


def read_report(output_dir, name) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(output_dir.glob(f"reports/{name}.csv/*.csv"))),
        ignore_index=True,
    )


@pytest.mark.parametrize("job", cli.all_jobs().values())
def test_empty_input_returns_empty_result(spark, empty, job, result_of):
    assert result_of(job, spark, empty).num_rows == 0


def test_ingest_writes_all_stages_and_is_idempotent(spark, awkward, tmp_path):
    first_result = to_pandas(prepare.ingest_and_prepare(spark, awkward, str(tmp_path)))
    tables = {
        f"{name}.parquet"
        for name in ("quarantine", "combined", "clean", "wide", "train", "valid")
    }
    assert tables | {"combined.csv"} <= list_file_names(tmp_path)
    assert len(list(tmp_path.glob("feeds/*/*/data.*"))) == 8
    assert list_file_names(tmp_path / "reports") == {
        "feed_rows.csv",
        "combined_rows.csv",
        "bad_days.csv",
        "split_rows.csv",
    }

    assert_same_rows(
        prepare.ingest_and_prepare(spark, awkward, str(tmp_path)), first_result
    )
    invalid_payloads = run_sql(
        f"SELECT payload_id, status FROM ({PAYLOAD_AUDIT}) WHERE status LIKE 'm%'",
        awkward,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine.parquet")).select(
            "payload_id", "status"
        ),
        invalid_payloads,
    )
    counts = read_report(tmp_path, "split_rows")
    prepared_counts_df = prepare.split_counts(spark, str(tmp_path))
    assert_same_rows(
        prepared_counts_df.drop("valid_from"), counts.drop(columns="valid_from")
    )
    for name in ("wide", "train", "valid"):
        file_tables = [
            pq.ParquetFile(path).read()
            for path in tmp_path.glob(f"{name}.parquet/series=demand/*.parquet")
        ]
        assert sum(map(len, file_tables)) == counts[f"{name}_rows"].sum() > 0
        assert all(
            table
            == table.sort_by([("area_id", "ascending"), ("start_time", "ascending")])
            for table in file_tables
        )


def test_backfill_includes_only_requested_days(spark, awkward):
    feeds_df = ingest.backfill_feeds(
        spark, awkward, today=datetime.date(2025, 10, 22), days=1
    )
    assert {
        start.day
        for (start,) in collect_sorted_tuples(
            feeds_df.where("kind = 'forecast'"), "start_time"
        )
    } == {21, 22}


def test_rows_with_unparseable_cells_are_quarantined_unchanged(spark, tmp_path):
    # The corrupted cells are synthetic test data.
    invalid_rows = [
        (1, "demand", "actual", None, " 2024-02-30 ", "1"),
        *[(1, "demand", "actual", "", "2024-01-01", "1d")] * 2,
    ]
    data_dir = write_table(
        tmp_path / "data",
        "feed_csv_rows",
        [*invalid_rows, (1, "demand", "actual", " ", None, "1")],
    )
    quality.coercion_report(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine.parquet")))
        == invalid_rows
    )


def test_analysis_writes_all_tables_and_rounds_reports(spark, awkward, tmp_path):
    analysis.fundamentals_report(spark, awkward, str(tmp_path))
    tables = "summary monthly_percentiles rolling anomalies welch_tests spearman_tests".split()
    tables += ["profile_hour_of_day", "profile_dow", "profile_month_of_year"]
    assert list_file_names(tmp_path) == {
        "reports",
        *(f"{name}.parquet" for name in tables),
    }

    sort_columns = ["area_id", "series", "stat_order"]
    summary = pd.read_parquet(tmp_path / "summary.parquet").sort_values(
        sort_columns, ignore_index=True
    )
    rounded_summary = summary.round(
        {"actual": 1, "forecast": 1, "delta": 1, "delta_pct": 2}
    )
    pd.testing.assert_frame_equal(
        read_report(tmp_path, "summary"), rounded_summary, check_dtype=False, rtol=1e-12
    )
    welch_results = pd.read_parquet(tmp_path / "welch_tests.parquet")
    assert_same_rows(
        read_report(tmp_path, "welch_tests"), welch_results.round({"t": 4, "p": 4})
    )
    assert read_report(tmp_path, "first_anomalies").anomaly_no.max() == 20

    standalone_jobs = {
        "summary": analysis.summary_compare,
        "monthly_percentiles": analysis.monthly_percentiles,
        "profile_dow": analysis.profile_dow,
        "spearman_tests": analysis.spearman_tests,
    }
    for name, job in standalone_jobs.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")).drop("n_periods"),
            job(spark, awkward),
        )


def test_features_from_csv_preserve_extra_columns(spark, tmp_path):
    (tmp_path / "load_history.csv").write_text(
        "series,startTime,actual,forecast,temp.c\ndemand,2024-01-01T00:30Z,2,x,4\ndemand,2024-01-01,1,1,3\n"
    )
    features_df = features.engineer_features(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(features_df, "`temp.c`", "forecast", "lag_1") == [
        ("3", 1.0, None),
        ("4", None, 1.0),
    ]
    assert "series=demand" in list_file_names(tmp_path / "out" / "engineered.parquet")


def test_features_and_analysis_accept_three_column_csv(spark, tmp_path):
    csv_text = (
        "forecast,startTime,actual\n2,2024-01-01T00:30Z,4\n1,2024-01-01T00:00Z,2\n"
    )
    for name in ("wind_wide.csv", "load_history.csv"):
        (tmp_path / name).write_text(csv_text)
    findings_df = analysis.wide_files_to_findings(
        spark, "", files_dir=str(tmp_path), series=["wind"]
    )
    assert collect_sorted_tuples(
        findings_df, "area_id", "series", "n_periods", "mean_delta_pct"
    ) == [(0, "wind", 2, -50.0)]
    features_df = features.engineer_features(spark, str(tmp_path), series="wind")
    assert collect_sorted_tuples(features_df, "series", "lag_1") == [
        ("wind", None),
        ("wind", 2.0),
    ]
    with pytest.raises(FileNotFoundError, match="demand_wide"):
        analysis.wide_files_to_findings(spark, "", files_dir=str(tmp_path))


def test_extract_applies_series_file_name_and_publish_window_options(spark, tmp_path):
    day = datetime.date(2024, 5, 2)
    records = [
        {"publishTime": f"2024-05-01T{hour}:00", "nationalDemand": hour}
        for hour in (19, 20, 23)
    ]
    payload_fields = day, parse_utc("2024-05-02"), json.dumps(records)
    rows = [
        (1, 1, "demand", "forecast", *payload_fields),
        (2, 1, "supply", "forecast", *payload_fields),
    ]
    options = {
        "series": ["demand"],
        "file_name": "may.csv",
        "window_opens": datetime.time(20),
    }
    extracted_df = ingest.extract_feed_range(
        spark, write_table(tmp_path, "feed_payloads", rows), str(tmp_path), **options
    )
    assert collect_sorted_tuples(extracted_df, "payload_id", "value_mw") == [
        (1, 20.0),
        (1, 23.0),
    ]
    assert list_file_names(tmp_path / "feeds") == {"demand"}
    assert list_file_names(tmp_path / "feeds/demand/forecast") == {
        "may.csv",
        "may.parquet",
    }


def test_cli_runs_job_with_options(spark, awkward, tmp_path):
    cli.main(
        ["series_preview", awkward, "--n", "1", "--save", str(tmp_path / "result")]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result")), "row_no")
    ) == {(1,)}


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.all_jobs() if f"| `{name}`" not in readme] == []
