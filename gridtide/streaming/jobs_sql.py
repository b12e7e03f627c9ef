"""DuckDB batch queries equivalent to the final output of the streaming `jobs`."""

from gridtide.plans.analysis_sql import ZSCORE_ANOMALIES
from gridtide.plans.forecasting_sql import LINEAR_FITS
from gridtide.plans.ingest_sql import AREA_LEVEL, RECORD_FILTER
from gridtide.plans.resolve_sql import (
    ACTUAL_SUPPLY_TOTALS,
    CLEAN_LATEST_PUBLICATIONS,
    ZONE_TOTALS,
)
from gridtide.plans.shared_sql import DAY_AHEAD_WIDE, PUBLISHED, qualify_latest

STREAM_PAYLOAD_INGEST = f"""
WITH {AREA_LEVEL}
SELECT * EXCLUDE (payload_id, request_day) FROM area_level
WHERE {RECORD_FILTER} {qualify_latest("area_id, series, kind, start_time")}"""

STREAM_LATEST_PUBLICATIONS = CLEAN_LATEST_PUBLICATIONS

STREAM_DAY_COUNTS = f"""
WITH {PUBLISHED}
SELECT area_id, series, kind, start_time::DATE AS settlement_date, count(DISTINCT start_time) AS n,
    count(DISTINCT start_time) IN (46, 48, 50) AS passes, max(fetched_at) AS last_fetched_at
FROM published WHERE start_time IS NOT NULL GROUP BY ALL"""

STREAM_FORECAST_ERRORS = f"""
WITH {DAY_AHEAD_WIDE}
SELECT *, actual - forecast AS error, abs(actual - forecast) AS abs_error FROM day_ahead_wide WHERE error IS NOT NULL"""

STREAM_SUPPLY_TOTALS = ACTUAL_SUPPLY_TOTALS

STREAM_ZONE_TOTALS = f"WITH {ZONE_TOTALS} SELECT * FROM zone_totals {qualify_latest('area_id, series, start_time')}"

STREAM_CORRECTED_FORECASTS = f"""
WITH {PUBLISHED}, {LINEAR_FITS}
SELECT area_id, series, start_time, publish_time, value_mw, intercept + slope * value_mw AS corrected_mw
FROM published LEFT JOIN lines USING (area_id, series)
WHERE kind = 'forecast' AND start_time IS NOT NULL
{qualify_latest("area_id, series, start_time")}"""

STREAM_SETTLED_ACTUALS = f"""
WITH {PUBLISHED}
SELECT * EXCLUDE (kind, fetched_at) FROM published
WHERE kind = 'actual' AND fetched_at <= start_time + INTERVAL 72 HOURS
{qualify_latest("area_id, series, start_time")}"""

STREAM_ANOMALY_ALERTS = f"SELECT * EXCLUDE (anomaly_no) FROM ({ZSCORE_ANOMALIES})"
