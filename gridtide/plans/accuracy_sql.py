"""DuckDB reference queries for the `accuracy` jobs."""

from gridtide.plans.ingest_sql import RECORDS, RECORD_FILTER
from gridtide.plans.shared_sql import (
    DAY_AHEAD_WIDE,
    HISTORY,
    TIME_ORDERED_WINDOW,
    PUBLISHED,
    RANK_CORRELATION,
    SEGMENTED,
    average_rank,
    error_metrics_sql,
    qualify_latest,
    wide,
)

_ERROR_SUMMARY = f"count(*) AS n, avg(actual - forecast) AS bias, {error_metrics_sql('actual - forecast')}"

_FORECAST_VERSIONS = f"""{PUBLISHED},
versions AS (
    SELECT area_id, series, start_time, publish_time, max(value_mw) AS forecast
    FROM published WHERE kind = 'forecast' AND publish_time <= start_time GROUP BY ALL),
issues AS (
    SELECT versions.*, actual FROM versions JOIN ({wide("published")}) USING (area_id, series, start_time)
    WHERE actual IS NOT NULL AND versions.forecast IS NOT NULL)"""

DAY_AHEAD_ACCURACY = f"""
WITH {DAY_AHEAD_WIDE}
SELECT area_id, series, start_time::DATE AS settlement_date, {_ERROR_SUMMARY}
FROM day_ahead_wide WHERE actual - forecast IS NOT NULL GROUP BY ALL"""

ERROR_BY_LEAD_TIME = f"""
WITH {_FORECAST_VERSIONS}
SELECT area_id, series, date_sub('hour', publish_time, start_time)::INT AS lead_hours, {_ERROR_SUMMARY}
FROM issues GROUP BY ALL"""

POOLED_HOURLY_ERRORS = f"""
WITH {_FORECAST_VERSIONS} SELECT series, hour(start_time)::INT AS hour_of_day, abs(actual - forecast) AS value FROM issues"""

ERROR_BY_SEGMENT = f"""
WITH {SEGMENTED},
members AS (
    SELECT *, unnest(['all', 'weekday', 'weekend', 'peak', 'offpeak', 'winter', 'summer']) AS segment,
        unnest([true, weekday, weekend, peak, offpeak, winter, summer]) AS inside
    FROM segmented WHERE error IS NOT NULL)
SELECT area_id, series, segment, {_ERROR_SUMMARY},
    100 * (avg(forecast) - avg(actual)) / nullif(avg(actual), 0) AS delta_pct
FROM members WHERE inside GROUP BY ALL"""

BASELINE_METRICS = f"""
WITH {HISTORY},
lagged AS (SELECT *, lag(actual, 48) OVER w AS baseline FROM history {TIME_ORDERED_WINDOW})
SELECT area_id, series, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n,
    {error_metrics_sql("actual - baseline", "_baseline")}, {error_metrics_sql("actual - forecast", "_published")}
FROM lagged WHERE actual + forecast + baseline IS NOT NULL GROUP BY ALL"""

SMOOTHED_FORECAST = f"""
WITH {HISTORY},
smoothed AS (
    SELECT *, avg(forecast) OVER (
        PARTITION BY area_id, series, width ORDER BY start_time
        ROWS BETWEEN width // 2 PRECEDING AND width // 2 FOLLOWING
    ) AS smooth
    FROM (SELECT *, unnest([1, 3, 5, 9]) AS width FROM history))
SELECT area_id, series, width, count(*) AS n, {error_metrics_sql("actual - smooth")},
    stddev_samp(smooth) - stddev_samp(actual) AS std_diff
FROM smoothed WHERE actual - forecast IS NOT NULL GROUP BY ALL"""

SUPPLY_DEMAND_MIRROR = f"""
WITH {HISTORY},
pairs AS (
    SELECT area_id, d.actual AS demand, s.actual AS supply, s.actual - d.actual AS gap
    FROM history d JOIN history s USING (area_id, start_time)
    WHERE d.series = 'demand' AND s.series = 'supply' AND gap IS NOT NULL),
ranked AS (SELECT *, {average_rank("demand", "area_id")} AS rx, {average_rank("supply", "area_id")} AS ry FROM pairs)
SELECT area_id, count(*) AS n, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap,
    100 * avg(gap) / nullif(avg(demand), 0) AS gap_pct, {RANK_CORRELATION} AS rho
FROM ranked GROUP BY ALL"""

DEMAND_DEFINITION_GAP = f"""
WITH {RECORDS},
newest AS (
    SELECT * FROM records WHERE series = 'demand' AND {RECORD_FILTER}
    {qualify_latest("area_id, kind, start_time", "value_mw DESC NULLS LAST, narrow_mw DESC NULLS LAST")}),
means AS (
    SELECT area_id, count(*) AS n, avg(f.value_mw) AS mean_forecast, avg(a.value_mw) AS mean_broad,
        avg(a.narrow_mw) AS mean_narrow
    FROM newest a JOIN newest f USING (area_id, start_time)
    WHERE a.kind = 'actual' AND f.kind = 'forecast' AND f.value_mw + a.value_mw + a.narrow_mw IS NOT NULL
    GROUP BY ALL)
SELECT *, 100 * (mean_forecast - mean_broad) / nullif(mean_broad, 0) AS delta_pct_broad,
    100 * (mean_forecast - mean_narrow) / nullif(mean_narrow, 0) AS delta_pct_narrow
FROM means"""
