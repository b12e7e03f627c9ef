"""Failure recovery and idempotency tests for stored tables and streams."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridtide.operators.components import FUELS
from gridtide.plans import incremental, incremental_sql
from gridtide.plans.features_sql import ENGINEER_FEATURES
from gridtide.plans.prepare_sql import PREPROCESS_COMBINED
from gridtide.plans.resolve_sql import CLEAN_LATEST_PUBLICATIONS
from gridtide.sources import stored_table
from gridtide.sources.files import Outputs
from gridtide.sources.stored_table import MergedTable, StoredTable
from gridtide.sources.tables import SCHEMAS
from gridtide.streaming import feed, jobs, jobs_sql, upserts
from gridtide.streaming.ordered import AnomalyAlertSink, SettledActualsSink
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    make_half_hourly_rows,
    collect_sorted_tuples,
    run_sql,
    make_input_df,
    write_table,
)

WIDE_TABLE_SQL = f"SELECT * EXCLUDE (split) FROM ({PREPROCESS_COMBINED})"


class Stopped(Exception):
    pass


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a one-time failure after a table version's data is written but before its manifest is committed."""
    original_publish = stored_table.publish_text

    def inject_failure(table: str, version: int):
        def publish_or_fail(spark, path, text):
            if path.endswith(f"/{table}/_manifests/v{version:010d}.json"):
                monkeypatch.setattr(stored_table, "publish_text", original_publish)
                raise Stopped
            original_publish(spark, path, text)

        monkeypatch.setattr(stored_table, "publish_text", publish_or_fail)

    return inject_failure


def make_publications_df(spark, *rows):
    """Build publications from (kind, publish_time, start_time, value_mw) tuples, with fetched_at = publish_time."""
    typed_rows = [
        (
            1,
            "demand",
            kind,
            parse_utc(publish_time),
            parse_utc(start),
            mw,
            parse_utc(publish_time),
        )
        for kind, publish_time, start, mw in rows
    ]
    return make_input_df(spark, "publications", typed_rows)


def count_stored_rows(table_dir) -> int:
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


@pytest.mark.parametrize(("grain", "n_spans"), [("day", 10), ("week", 2), ("month", 1)])
def test_single_row_upsert_writes_one_row(spark, tmp_path, grain, n_spans):
    daily_rows = [
        ("actual", "2024-02-01", f"2024-01-{day:02}", 1.0) for day in range(1, 11)
    ]
    incremental.merge_into_clean(
        incremental.open_clean(spark, str(tmp_path), grain),
        make_publications_df(spark, *daily_rows),
    )
    table = incremental.open_clean(spark, str(tmp_path))
    snapshot_df = table.read()
    incremental.merge_into_clean(
        table, make_publications_df(spark, ("actual", "2024-02-02", "2024-01-03", 3.0))
    )

    assert (
        count_stored_rows(tmp_path),
        table.manifest.grain,
        len(table.manifest.layers()),
    ) == (11, grain, n_spans)
    assert collect_sorted_tuples(table.read(), "value_mw") == [(1.0,)] * 9 + [(3.0,)]
    assert collect_sorted_tuples(snapshot_df, "value_mw") == [(1.0,)] * 10


def test_auto_compaction_skips_large_layer_and_cleanup_removes_superseded_layers(
    spark, tmp_path, monkeypatch
):
    def make_numbers_df(*bounds):
        return spark.range(*bounds).selectExpr(
            "xxhash64(id) AS number", "DATE'2024-01-03' AS day"
        )

    monkeypatch.setattr(stored_table, "MAX_LAYERS", 3)
    table = MergedTable(spark, str(tmp_path), lambda df: df.distinct(), "day")
    table.upsert(make_numbers_df(5_000))
    for number in range(5_000, 5_005):
        table.upsert(make_numbers_df(number - 1, number + 1))
        assert len(table.manifest.folders) <= 3
    assert table.read().count() == 5_005 and count_stored_rows(tmp_path) < 5_050
    with pytest.raises(ValueError, match="compact"):
        StoredTable(spark, str(tmp_path)).read()

    table.compact()
    MergedTable(spark, str(tmp_path), table.resolve, "day").clear_superseded()
    assert count_stored_rows(tmp_path) > 10_000
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )
    table.clear_superseded()
    assert (
        StoredTable(spark, str(tmp_path)).read().count()
        == count_stored_rows(tmp_path)
        == 5_005
    )


def test_stale_writer_fails_without_corrupting_table(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [(0,)]


def test_overlapping_daily_appends_match_full_rebuild(spark, tmp_path):
    rows = make_half_hourly_rows([float(i * i % 101) for i in range(900)])
    table = StoredTable(spark, str(tmp_path / "engineered"))
    for start, end in [(0, 450), (400, 500), (500, 548), (500, 900)]:
        incremental.append_features(
            table, make_input_df(spark, "load_history", rows[start:end])
        )
    assert_matches_sql(
        table.read().toArrow(),
        ENGINEER_FEATURES,
        write_table(tmp_path, "load_history", rows),
    )


def test_append_skips_replayed_batch_and_rejects_batch_id_reset(spark, tmp_path):
    for batch_id in (0, 1, 1):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    with pytest.raises(ValueError, match="checkpoint"):
        StoredTable(spark, str(tmp_path)).append(spark.range(9), 0)
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    ("job", "table", "opener", "rebuild"),
    [
        (
            incremental.upsert_clean_table,
            "clean",
            incremental.open_clean,
            CLEAN_LATEST_PUBLICATIONS,
        ),
        (incremental.refresh_wide_table, "wide", incremental.open_wide, WIDE_TABLE_SQL),
        (
            incremental.append_engineered_features,
            "engineered",
            StoredTable,
            ENGINEER_FEATURES,
        ),
        (
            incremental.restate_engineered_features,
            "features",
            incremental.open_features,
            incremental_sql.FEATURES_OF_PUBLICATIONS,
        ),
    ],
    ids=["clean", "wide", "appended", "restated"],
)
def test_update_retried_after_failure_matches_full_rebuild(
    spark, awkward, tmp_path, stop_once, job, table, opener, rebuild
):
    stop_once(table, version=2)
    with pytest.raises(Stopped):
        job(spark, awkward, str(tmp_path))
    assert not opener(spark, str(tmp_path / table)).read().isEmpty()

    expected = run_sql(rebuild, awkward)
    for _ in range(2):
        result = job(spark, awkward, str(tmp_path))
        assert_matches_sql(
            result.toArrow(), getattr(incremental_sql, job.__name__.upper()), awkward
        )
        assert_same_rows(
            opener(spark, str(tmp_path / table)).read().select(*expected.column_names),
            expected,
        )


def test_restatement_retried_after_failed_initial_commit_matches_full_rebuild(
    spark, awkward, tmp_path, stop_once
):
    stop_once("features", version=1)
    with pytest.raises(Stopped):
        incremental.restate_engineered_features(spark, awkward, str(tmp_path))
    result = incremental.restate_engineered_features(spark, awkward, str(tmp_path))
    assert_matches_sql(
        result.toArrow(), incremental_sql.RESTATE_ENGINEERED_FEATURES, awkward
    )
    stored_df = (
        incremental.open_features(spark, str(tmp_path / "features"))
        .read()
        .drop("edition")
    )
    assert_same_rows(
        stored_df, run_sql(incremental_sql.FEATURES_OF_PUBLICATIONS, awkward)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_payload_ingest, "feeds"),
        (jobs.stream_latest_publications, "clean"),
        (jobs.stream_forecast_errors, "versions"),
        (jobs.stream_supply_totals, "latest_parts"),
        (jobs.stream_zone_totals, "latest_parts"),
        (jobs.stream_corrected_forecasts, "corrected_forecasts"),
        (jobs.stream_day_counts, "periods_seen"),
        (jobs.stream_settled_actuals, "open_periods"),
        (jobs.stream_anomaly_alerts, "recent_periods"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, stop_once, job, table
):
    stop_once(table, version=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, awkward, str(tmp_path), batches=4)
    for _ in range(2):
        result = job(spark, awkward, str(tmp_path), batches=4)
        assert_matches_sql(
            result.toArrow(), getattr(jobs_sql, job.__name__.upper()), awkward
        )
    assert len(list(tmp_path.glob("stream/checkpoint/commits/[0-9]*"))) == 4


def test_resumed_stream_reuses_corrections_after_history_changes(
    spark, tmp_path, stop_once
):
    days = [parse_utc(f"2024-02-0{day}") for day in (1, 2, 3)]
    write_table(
        tmp_path,
        "publications",
        [(1, "demand", "forecast", day, day, 10.0, day) for day in days],
    )
    data_dir = write_table(
        tmp_path,
        "load_history",
        make_half_hourly_rows([2.0, 4.0, 6.0], [1.0, 2.0, 3.0]),
    )
    stop_once("corrected_forecasts", version=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        jobs.stream_corrected_forecasts(spark, data_dir, f"{data_dir}/out")
    write_table(
        tmp_path,
        "load_history",
        make_half_hourly_rows([5.0, 10.0, 15.0], [1.0, 2.0, 3.0]),
    )
    assert (
        collect_sorted_tuples(
            jobs.stream_corrected_forecasts(spark, data_dir, f"{data_dir}/out"),
            "corrected_mw",
        )
        == [(20.0,)] * 3
    )


def test_redelivered_period_alerts_once(spark, tmp_path):
    baseline_values = [float(i % 7) for i in range(200)]
    rows = make_half_hourly_rows([*baseline_values, 99.0], [*baseline_values, 3.0])
    sink = AnomalyAlertSink(Outputs(spark, str(tmp_path)))
    for batch_id, batch in enumerate([[*rows, rows[-1]], rows[-1:]]):
        sink(make_input_df(spark, "load_history", batch), batch_id)
    assert (
        collect_sorted_tuples(sink.table.read(), "actual")
        == collect_sorted_tuples(sink.late.read(), "actual")
        == [(99.0,)]
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "out"))
    sink = upserts.build_clean_publications_sink(outputs)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = feed.start_file_stream(
        spark,
        str(landing_dir),
        SCHEMAS["publications"],
        sink,
        outputs.path("checkpoint"),
        every="1 second",
    )
    try:
        for publish_time, mw, expected_mw in [
            ("2024-01-03", 2.0, 2.0),
            ("2024-01-02", 1.0, 2.0),
            ("2024-01-04", math.nan, None),
        ]:
            make_publications_df(
                spark, ("actual", publish_time, "2024-01-01", mw)
            ).write.parquet(str(landing_dir / publish_time))
            query.processAllAvailable()
            assert collect_sorted_tuples(sink.read(), "value_mw") == [(expected_mw,)]
    finally:
        query.stop()


def test_component_totals_handle_partial_and_out_of_order_publications(spark, tmp_path):
    sink = upserts.build_component_totals_sink(Outputs(spark, str(tmp_path)), FUELS)
    batches = [
        (("gas", "2024-01-02", 5.0), (5.0, 1)),
        (("wind", "2024-01-03", 1.0), (1.0, 1)),
        (("wind", "2024-01-02", 9.0), (1.0, 1)),
        (("gas", "2024-01-03", 2.0), (3.0, 2)),
        (("gas", "2024-01-03", 2.0), (3.0, 2)),
    ]
    for batch_id, ((fuel, publish_time, mw), expected) in enumerate(batches):
        sink(
            make_input_df(
                spark,
                "fuel_outturns",
                [(1, fuel, parse_utc(publish_time), parse_utc("2024-01-01"), mw)],
            ),
            batch_id,
        )
        assert collect_sorted_tuples(sink.read(), "value_mw", "n_fuels") == [expected]


def test_null_revision_removes_forecast_error_and_stale_revision_is_ignored(
    spark, tmp_path
):
    sink = upserts.build_forecast_errors_sink(Outputs(spark, str(tmp_path)))
    batches = [
        (("actual", "2024-01-03", "2024-01-02", 5.0), []),
        (("forecast", "2024-01-01", "2024-01-02", 7.0), [(-2.0,)]),
        (("actual", "2024-01-05", "2024-01-02", None), []),
        (("actual", "2024-01-04", "2024-01-02", 6.0), []),
    ]
    for batch_id, (row, expected) in enumerate(batches):
        sink(make_publications_df(spark, row), batch_id)
        assert collect_sorted_tuples(sink.read(), "error") == expected


def test_period_settles_once_immediately_after_window_closes(spark, tmp_path):
    batches = [
        (("actual", "2024-01-04T00:00", "2024-01-01", 1.0), []),
        (("actual", "2024-01-04T00:00", "2024-01-01", 2.0), []),
        (("actual", "2024-01-04T00:01", "2024-01-01", 3.0), [(2.0,)]),
        (("actual", "2024-01-02T00:00", "2024-01-01", 4.0), [(2.0,)]),
        (("actual", "2024-01-05T00:00", "2024-01-04", 5.0), [(2.0,)]),
    ]
    for batch_id, (row, expected) in enumerate(batches):
        sink = SettledActualsSink(Outputs(spark, str(tmp_path)))
        sink(make_publications_df(spark, row), batch_id)
        assert collect_sorted_tuples(sink.table.read(), "value_mw") == expected
    sink.close()
    assert collect_sorted_tuples(sink.table.read(), "value_mw") == [(2.0,), (5.0,)]
    assert collect_sorted_tuples(sink.late.read(), "value_mw") == [(3.0,), (4.0,)]
    with pytest.raises(RuntimeError, match="closed"):
        sink(make_publications_df(spark), len(batches))
