"""Stateful sinks for ordered feeds. They append each result once and keep a small state table between batches.

The state table is committed last, so a batch that fails partway is retried from the same state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, unix_micros

from gridtide.columns import KINDS, PERIOD, SERIES
from gridtide.functions.clock import HOUR, MICROS
from gridtide.operators.anomalies import ANOMALY_ZSCORE, find_anomalies
from gridtide.operators.joins import lookup_join
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import last_rows
from gridtide.operators.revisions import is_kind, latest_publications
from gridtide.operators.rolling import WEEK_ROWS
from gridtide.session import run_concurrently
from gridtide.sources.files import Outputs
from gridtide.sources.stored_table import StoredTable
from gridtide.sources.tables import WIDE

REVISION_HOURS = 72
_FINAL_BATCH_ID = 2**62
_MIN_ARRIVAL_TIME = -(2**62)


class AnomalyAlertSink:
    """Appends an alert for each new period whose actual is outside the forecast's band.

    Each period is evaluated once. Rows at or before their series' high-water mark are routed to `late`.
    """

    def __init__(self, out: Outputs, threshold: float = ANOMALY_ZSCORE):
        self.table = StoredTable(out.spark, out.path("alerts"))
        self.late = StoredTable(out.spark, out.path("late"))
        self.recent = StoredTable(out.spark, out.path("recent_periods"))
        self.threshold = threshold

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.recent.includes(batch_id):
            return
        if self.recent.exists():
            watermarks_df = (
                self.recent.read()
                .groupBy(*SERIES)
                .agg(F.max("start_time").alias("reached"))
            )
            joined_df = lookup_join(batch_df, watermarks_df, SERIES, "left")
            is_late = coalesce(col("start_time") <= col("reached"), lit(False))
            self.late.append(joined_df.filter(is_late).select(*WIDE), batch_id)
            batch_df = joined_df.filter(~is_late)
        deduplicated_df = batch_df.groupBy(*PERIOD).agg(
            F.max(struct(*KINDS)).alias("measures")
        )
        history_df = self.recent.with_rows(
            deduplicated_df.select(*PERIOD, "measures.*", lit(True).alias("is_new"))
        )
        layout = Layout.measure(history_df)
        alerts_df = find_anomalies(history_df, layout, threshold=self.threshold).filter(
            "is_new"
        )
        self.table.append(alerts_df.select(*PERIOD, "actual", "zscore_7d"), batch_id)
        state_df = last_rows(history_df, layout, WEEK_ROWS - 1).select(
            *WIDE, lit(False).alias("is_new")
        )
        self.recent.replace(state_df, batch_id)


class SettledActualsSink:
    """Appends each period's actual once its revision window has closed, and routes later corrections to `late`.

    The maximum `fetched_at` seen so far is the watermark that closes windows. A row that arrives after its period
    has been finalized is late regardless of its own `fetched_at`, so no period is emitted twice.
    """

    def __init__(self, out: Outputs, revision_hours: int = REVISION_HOURS):
        self.table = StoredTable(out.spark, out.path("settled"))
        self.late = StoredTable(out.spark, out.path("late"))
        self.open = StoredTable(out.spark, out.path("open_periods"))
        self.window_micros = revision_hours * HOUR * MICROS

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.open.includes(batch_id):
            return
        if self.table.includes(_FINAL_BATCH_ID):
            raise RuntimeError(
                f"{self.table.path} has been closed and takes no more rows"
            )
        fetched_at = unix_micros("fetched_at")
        deadline = unix_micros("start_time") + self.window_micros
        previous_watermark = self.open.manifest.notes.get("clock", _MIN_ARRIVAL_TIME)
        (watermark,) = batch_df.agg(
            greatest(F.max(fetched_at), lit(previous_watermark))
        ).first()

        actuals_df = batch_df.filter(is_kind("actual")).dropna(subset=["start_time"])
        is_late = deadline < greatest(fetched_at, lit(previous_watermark))
        on_time_df = actuals_df.filter(~is_late).select(
            *PERIOD, "publish_time", "value_mw"
        )
        latest_df = latest_publications(self.open.with_rows(on_time_df), SERIES)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.late.append(actuals_df.filter(is_late), batch_id),
            lambda: self.table.append(latest_df.filter(deadline < watermark), batch_id),
        )
        self.open.replace(
            latest_df.filter(deadline >= watermark),
            batch_id,
            notes={"clock": watermark},
        )

    def close(self) -> None:
        """Finalize all open periods. Call only after the feed has permanently ended."""
        if self.open.exists():
            self.table.append(self.open.read(), _FINAL_BATCH_ID)
