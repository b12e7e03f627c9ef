"""Jobs that replay a full archived table through a streaming sink and return the resulting table.

For a live feed, pass the same sink to `gridtide.streaming.feed.start_file_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtide.columns import SERIES
from gridtide.models import bias
from gridtide.operators.components import FUELS, ZONES
from gridtide.plans.inputs import read_history_with_layout
from gridtide.sources.files import Outputs
from gridtide.sources.stored_table import StoredTable
from gridtide.sources.tables import SCHEMAS, read_table
from gridtide.streaming import upserts
from gridtide.streaming.feed import REPLAY_BATCHES, Sink, replay
from gridtide.streaming.ordered import AnomalyAlertSink, SettledActualsSink

# The arrival time column that determines each table's replay order.
ARRIVAL = {
    "publications": "fetched_at",
    "feed_payloads": "fetched_at",
    "fuel_outturns": "publish_time",
    "zone_forecasts": "publish_time",
    "load_history": "start_time",
}


def _replay_table(
    data_dir: str, name: str, sink: Sink, out: Outputs, batches: int
) -> None:
    replay(
        read_table(out.spark, data_dir, name),
        SCHEMAS[name],
        ARRIVAL[name],
        sink,
        out.path("stream"),
        batches,
    )


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert the four feeds' latest publications from incoming responses, quarantining invalid payloads."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_resolved_feeds_sink(out)
    _replay_table(data_dir, "feed_payloads", sink, out, batches)
    return sink.read()


def stream_latest_publications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert publications into the clean table, keeping the latest regardless of arrival order."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_clean_publications_sink(out)
    _replay_table(data_dir, "publications", sink, out, batches)
    return sink.read()


def stream_day_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain daily period counts per feed and flag whether each count is valid."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_day_counts_sink(out)
    _replay_table(data_dir, "publications", sink, out, batches)
    return sink.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Match actuals with their day-ahead forecasts as either arrives, and update each period's error."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_forecast_errors_sink(out)
    _replay_table(data_dir, "publications", sink, out, batches)
    return sink.read()


def stream_supply_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain total generation from the per-fuel feed."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_component_totals_sink(out, FUELS)
    _replay_table(data_dir, "fuel_outturns", sink, out, batches)
    return sink.read()


def stream_zone_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each area's latest forecast total from the per-zone feed."""
    out = Outputs(spark, out_dir)
    sink = upserts.build_component_totals_sink(out, ZONES)
    _replay_table(data_dir, "zone_forecasts", sink, out, batches)
    return sink.read()


def stream_corrected_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Fit and save each series' bias correction, then apply it to forecasts as they are published.

    A resumed stream reuses the saved coefficients, so its output never mixes two fits.
    """
    out = Outputs(spark, out_dir)
    coefficients = StoredTable(spark, out.path("corrections"))
    if not coefficients.exists():
        coefficients.replace(
            bias.fit_bias_correction(
                bias.split_pairs(*read_history_with_layout(spark, data_dir)), SERIES
            )
        )
    sink = upserts.corrected_forecasts(out, coefficients.read())
    _replay_table(data_dir, "publications", sink, out, batches)
    return sink.read()


def stream_settled_actuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Emit each period's actual once, 72 hours after it starts, and write later corrections to `late`."""
    out = Outputs(spark, out_dir)
    sink = SettledActualsSink(out)
    _replay_table(data_dir, "publications", sink, out, batches)
    sink.close()
    return sink.table.read()


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Emit an alert in the same micro-batch when a period's actual falls outside the forecast's seven-day band."""
    out = Outputs(spark, out_dir)
    sink = AnomalyAlertSink(out)
    _replay_table(data_dir, "load_history", sink, out, batches)
    return sink.table.read()
